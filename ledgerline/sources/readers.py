"""Readers for the raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.schemas import FEED_SCHEMAS


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared column types."""


def _check_schema(name: str, found: StructType, declared: StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: expected {field.dataType.simpleString()}, "
                f"found {found_types[field.name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_feed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed ``<folder>/<name>.<fmt>`` and fail on a type mismatch.

    The file's own schema is compared with the declared one before any data is
    read (only the footer is touched), then the declared columns are selected
    in declared order. Extra columns in the file are ignored.
    """
    declared = FEED_SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return load_csv(spark, path, declared)
    df = spark.read.format(fmt).load(path)
    _check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class LazyFeeds(dict):
    """Feeds of one folder, each read (and its schema checked) on first use."""

    def __init__(self, spark: SparkSession, folder: str, names=None):
        super().__init__()
        self._spark, self._folder = spark, folder
        self._names = list(names or FEED_SCHEMAS)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        df = read_feed(self._spark, self._folder, name)
        self[name] = df
        return df

    def keys(self):
        return list(dict.fromkeys(list(self._names) + list(super().keys())))

    def __iter__(self):
        return iter(self.keys())

    def items(self):
        return [(k, self[k]) for k in self.keys()]

    def values(self):
        return [self[k] for k in self.keys()]

    def copy(self) -> "LazyFeeds":
        other = LazyFeeds(self._spark, self._folder, self._names)
        dict.update(other, dict(super().items()))
        return other


def read_feeds(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """The feeds of one folder keyed by name, each read with its declared schema on first use."""
    return LazyFeeds(spark, folder, names)


# What an unquoted empty field is read as before it becomes NULL; no text equals it, so a quoted empty field stays text.
_NO_VALUE = "\u0000no value\u0000"


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed CSV with declared types, keeping every text as it is.

    An unquoted empty field is NULL, a quoted one is empty text. Quotes inside
    a quoted field are doubled, and it may hold line breaks, so a file is read
    by one task: export large feeds as many files. A header or value that
    doesn't fit the declared columns fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", _NO_VALUE)
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
