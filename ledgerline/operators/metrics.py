"""Named finance metrics over semantic models of the facts.

A semantic model is a fact DataFrame annotated with its time column,
entities (join keys), dimensions and measures. :func:`query_metrics` turns a
list of metric names and a grouping into one DataFrame:

1. each contributing fact is bucketed by its *own* time column and
   aggregated at the requested grain (plus the entity keys needed to reach
   joined dimensions), so raw facts are never joined to each other;
2. joined dimensions (``merchant__category``) are attached to those
   aggregates, the ``where`` filter is applied, and the aggregates are
   re-grouped to the requested keys;
3. facts are combined by a union and one more grouping (NULL keys group
   together), then derived metrics are evaluated on the combined sums.

Every step is an ordinary aggregation or a join of aggregates, so a skewed
merchant costs nothing beyond partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType

from ledgerline.functions.dates import GRAINS, period_start
from ledgerline.functions.money import FX_AMOUNT, USD

TIME_PREFIX = "metric_time__"


@dataclass(frozen=True)
class Measure:
    """An aggregate over one fact column: ``sum`` or non-NULL ``count``."""

    column: str
    agg: str = "sum"
    dtype: DataType = USD


@dataclass
class SemanticModel:
    """A fact (or dimension) table with the names a metric query may use."""

    name: str
    frame: DataFrame
    time_column: str | None
    primary_entity: str
    entities: dict[str, str]
    dimensions: list[str] = field(default_factory=list)
    measures: dict[str, Measure] = field(default_factory=dict)


@dataclass(frozen=True)
class Metric:
    """A simple metric (one measure, optional row filter) or a derived one."""

    name: str
    measure: str | None = None
    where: Callable[[], Column] | None = None
    inputs: tuple[str, ...] = ()
    formula: Callable[[dict[str, Column]], Column] | None = None
    dtype: DataType | None = None


def _ok_charge() -> Column:
    return (F.col("transaction_type") == "charge") & (F.col("transaction_status") != "failed")


def _ratio(n: Column, d: Column) -> Column:
    return F.try_divide(n, d).cast("double")


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


# The eleven finance metrics.
METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        Metric("gmv", "gross_amount_usd", _ok_charge),
        Metric("refunds_usd", "gross_amount_usd", lambda: F.col("transaction_type") == "refund"),
        Metric("processor_cost_usd", "fee_amount_usd", _ok_charge),
        Metric("charge_count", "charge_rows", lambda: F.col("transaction_type") == "charge"),
        Metric("bad_debt_writeoff_usd", "bad_debt_writeoff_usd"),
        Metric("dispute_count", "dispute_count"),
        Metric(
            "net_revenue",
            inputs=("gmv", "refunds_usd", "bad_debt_writeoff_usd"),
            formula=lambda m: (m["gmv"] + _z(m["refunds_usd"]) - _z(m["bad_debt_writeoff_usd"])).cast(USD),
            dtype=USD,
        ),
        Metric(
            "gross_profit_usd",
            inputs=("net_revenue", "processor_cost_usd"),
            formula=lambda m: (m["net_revenue"] - _z(m["processor_cost_usd"])).cast(USD),
            dtype=USD,
        ),
        Metric("take_rate", inputs=("processor_cost_usd", "gmv"), formula=lambda m: _ratio(m["processor_cost_usd"], m["gmv"])),
        Metric(
            "contribution_margin_pct",
            inputs=("gross_profit_usd", "net_revenue"),
            formula=lambda m: _ratio(m["gross_profit_usd"], m["net_revenue"]),
        ),
        Metric(
            "chargeback_rate",
            inputs=("dispute_count", "charge_count"),
            formula=lambda m: _ratio(_z(m["dispute_count"]), m["charge_count"]),
        ),
    ]
}


def semantic_models(fct_transactions: DataFrame, ledger: DataFrame, fct_disputes: DataFrame, dim_merchant: DataFrame) -> dict[str, SemanticModel]:
    """The four semantic models: transactions, ledger entries, disputes and merchants."""
    txn = SemanticModel(
        "transactions",
        fct_transactions.withColumn("charge_rows", F.lit(1).cast("bigint")),
        "created_at",
        "transaction",
        {"transaction": "transaction_id", "merchant": "merchant_id", "processor": "processor_id"},
        ["transaction_type", "transaction_status", "txn_currency"],
        {
            "gross_amount_usd": Measure("gross_amount_usd"),
            "fee_amount_usd": Measure("fee_amount_usd"),
            "net_amount_usd": Measure("net_amount_usd"),
            "transaction_count": Measure("transaction_id", "count", LongType()),
            "charge_rows": Measure("charge_rows", "sum", LongType()),
        },
    )
    led = SemanticModel(
        "ledger_entries",
        ledger,
        "transaction_at",
        "transaction",
        {"transaction": "transaction_id", "merchant": "merchant_id"},
        ["revenue_category"],
        {
            "bad_debt_writeoff_usd": Measure("bad_debt_writeoff_usd"),
            "fx_gain_loss_usd": Measure("fx_gain_loss_usd", "sum", FX_AMOUNT),
        },
    )
    dsp = SemanticModel(
        "disputes",
        fct_disputes,
        "opened_at",
        "dispute",
        {"dispute": "dispute_id", "transaction": "transaction_id", "merchant": "merchant_id", "processor": "processor_id"},
        ["dispute_status"],
        {
            "dispute_count": Measure("dispute_id", "count", LongType()),
            "dispute_amount_usd": Measure("dispute_amount", "sum", DecimalType(24, 2)),
        },
    )
    mer = SemanticModel(
        "merchants",
        dim_merchant,
        "signup_date",
        "merchant",
        {"merchant": "merchant_id"},
        ["merchant_name", "category", "country", "status"],
    )
    return {m.name: m for m in (txn, led, dsp, mer)}


def _simple_metrics(names: list[str]) -> list[str]:
    """The simple metrics (or bare measures) that the requested names depend on, in order."""
    out: list[str] = []

    def visit(n: str) -> None:
        m = METRICS.get(n)
        if m is not None and m.formula is not None:
            for i in m.inputs:
                visit(i)
        elif n not in out:
            out.append(n)

    for n in names:
        visit(n)
    return out


def _measure_owner(models: dict[str, SemanticModel], name: str) -> tuple[SemanticModel, Metric]:
    metric = METRICS.get(name) or Metric(name, name)
    for model in models.values():
        if metric.measure in model.measures:
            return model, metric
    raise KeyError(f"no semantic model defines measure {metric.measure!r} for {name!r}")


def query_metrics(
    models: dict[str, SemanticModel],
    metrics: list[str],
    group_by: list[str],
    where: Column | None = None,
    where_dimensions: list[str] = (),
    order_by: list[str] | None = None,
) -> DataFrame:
    """Aggregate named metrics (or bare measures) at one grouping.

    ``group_by`` items are ``metric_time__<grain>``, an entity such as
    ``merchant`` or its key column ``merchant_id``, a dimension local to each fact (``txn_currency``), or
    ``<entity>__<dimension>`` reached through the entity's own model
    (``merchant__category``). ``where`` is a predicate over group-by style
    names listed in ``where_dimensions``; it keeps fact rows, before grouping.
    """
    simple = _simple_metrics(metrics)
    by_model: dict[str, list[tuple[str, Metric]]] = {}
    for name in simple:
        model, metric = _measure_owner(models, name)
        by_model.setdefault(model.name, []).append((name, metric))

    dims_needed = list(dict.fromkeys(list(group_by) + list(where_dimensions)))
    keys = list(group_by)
    parts = []
    for model_name, wanted in by_model.items():
        model = models[model_name]
        parts.append(_aggregate_fact(models, model, wanted, dims_needed, keys, where))

    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    types = {}
    for model_name, wanted in by_model.items():
        for name, metric in wanted:
            types[name] = models[model_name].measures[metric.measure].dtype
    combined = combined.groupBy(*keys).agg(*[F.sum(n).cast(types[n]).alias(n) for n in simple])

    values: dict[str, Column] = {n: F.col(n) for n in simple}

    def value(n: str) -> Column:
        if n not in values:
            m = METRICS[n]
            values[n] = m.formula({i: value(i) for i in m.inputs})
        return values[n]

    result = combined.select(*keys, *[value(n).alias(n) for n in metrics])
    if order_by:
        result = result.orderBy(*order_by)
    return result


def _lookup(models: dict[str, SemanticModel], entity: str, dim: str, key: str) -> DataFrame:
    """One row per entity with its value of a dimension, from the model of that entity that has it.

    A fact may hold several rows of an entity, such as the legs of a
    transaction. The query fails if they disagree on the dimension.
    """
    own = [m for m in models.values() if m.primary_entity == entity]
    target = next((m for m in own if dim in m.dimensions or dim in m.entities.values()), None)
    if target is None:
        raise ValueError(f"{entity!r} has no dimension {dim!r}")
    low, high = F.min(dim), F.max(dim)
    value = F.when(low != high, F.raise_error(F.lit(f"several values of {entity}__{dim} for one {entity}"))).otherwise(high)
    return target.frame.groupBy(F.col(target.entities[entity]).alias(key)).agg(value.alias(f"{entity}__{dim}"))


def _aggregate_fact(models, model: SemanticModel, wanted, dims_needed, keys, where) -> DataFrame:
    """Bucket, filter and aggregate one fact to the requested keys."""
    df = model.frame
    local_cols: list[Column] = []
    own: list[str] = []
    joins: dict[str, list[str]] = {}
    for d in dims_needed:
        if d.startswith(TIME_PREFIX):
            grain = d[len(TIME_PREFIX):]
            if grain not in GRAINS:
                raise ValueError(f"unknown time grain in {d!r}")
            local_cols.append(period_start(F.col(model.time_column), grain).alias(d))
        elif d in model.entities:
            local_cols.append(F.col(model.entities[d]).alias(d))
        elif d in model.entities.values() or d in model.dimensions:
            local_cols.append(F.col(d))
        elif "__" in d:
            entity, dim = d.split("__", 1)
            if entity not in model.entities:
                raise ValueError(f"{d!r} is not reachable from the {model.name} model")
            if entity == model.primary_entity and dim in model.dimensions:
                local_cols.append(F.col(dim).alias(d))  # the fact's own column; no lookup needed
                own.append(d)
            else:
                joins.setdefault(entity, []).append(dim)
        else:
            raise ValueError(f"{d!r} is not a dimension or entity of the {model.name} model")
    entity_keys = [model.entities[e] for e in joins]
    measure_cols = []
    for name, metric in wanted:
        measure = model.measures[metric.measure]
        src = F.col(measure.column)
        if measure.agg == "count":
            src = F.when(src.isNotNull(), F.lit(1).cast("bigint"))
        if metric.where is not None:
            src = F.when(metric.where(), src)
        measure_cols.append(src.alias(name))
    names = [n for n, _ in wanted]
    pre_keys = [d for d in dims_needed if "__" not in d or d.startswith(TIME_PREFIX) or d in own] + [
        k for k in entity_keys if k not in dims_needed
    ]
    rows = df.select(*local_cols, *[F.col(k) for k in entity_keys if k not in dims_needed], *measure_cols)
    agg = rows.groupBy(*pre_keys).agg(*[F.sum(n).alias(n) for n in names])
    for entity, dims in joins.items():
        for dim in dims:
            agg = agg.join(_lookup(models, entity, dim, model.entities[entity]), model.entities[entity], "left")
    if where is not None:
        agg = agg.filter(where)
    if joins or where is not None:
        agg = agg.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
    return agg.select(*keys, *names)
