"""Dispute risk: a distributed logistic model of how likely a charge is to be disputed.

Features are built with built-in column functions (amount, currency,
processor, hour and weekday, merchant category, country and tenure); the label
is whether a dispute names the transaction. Training, hold-out evaluation and
scoring are split by creation time, and each part knows only the disputes that
had arrived by its end. The merchant's status is no feature: the register holds
today's, which may follow from the disputes themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ledgerline.functions.dates import ntz

CATEGORICAL = ["currency", "processor_id", "category", "country"]
NUMERIC = ["log_amount", "hour_of_day", "day_of_week", "tenure_days"]


def charge_features(transactions: DataFrame, disputes: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per staged charge with its features and when its first dispute arrived (``disputed_at``, NULL without one).

    ``disputes`` holds deliveries of disputes with their ``loaded_at``.
    """
    charges = transactions.filter(F.col("transaction_type") == "charge")
    disputed = disputes.groupBy("transaction_id").agg(F.min("loaded_at").alias("disputed_at"))
    m = merchants.select(
        "merchant_id", F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce(F.upper(F.trim("country")), F.lit("unknown")).alias("country"),
        "signup_date",
    )
    df = charges.join(disputed, "transaction_id", "left").join(m, "merchant_id", "left")
    return df.select(
        "transaction_id", "merchant_id", "created_at", "gross_amount_cents",
        F.coalesce("currency", F.lit("unknown")).alias("currency"),
        F.coalesce("processor_id", F.lit("unknown")).alias("processor_id"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
        F.log1p(F.greatest(F.coalesce("gross_amount_cents", F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.hour("created_at").cast("double").alias("hour_of_day"),
        F.dayofweek("created_at").cast("double").alias("day_of_week"),
        F.coalesce(F.datediff(F.to_date("created_at"), "signup_date"), F.lit(-1)).cast("double").alias("tenure_days"),
        "disputed_at",
    )


def _known_by(charges: DataFrame, at) -> DataFrame:
    """``charges`` labelled 1 if a dispute had arrived before ``at``, else 0."""
    return charges.withColumn("label", F.coalesce(F.col("disputed_at") < at, F.lit(False)).cast("double"))


def _model() -> MLPipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric")
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["numeric"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return MLPipeline(stages=[*indexers, encoder, numeric, scaler, features, lr])


def train_and_score(features: DataFrame, train_before: _dt.datetime, score_from: _dt.datetime) -> DataFrame:
    """Fit on charges created before ``train_before``, evaluate on those up to ``score_from``, score the rest.

    Classes are weighted to balance the rare disputed label. Returns the
    scored recent charges with the hold-out area under the ROC curve.
    """
    t1 = ntz(train_before)
    t2 = ntz(score_from)
    train = _known_by(features.filter(F.col("created_at") < t1), t1)
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    pos_w = (1.0 - rate) / rate if rate > 0 else 1.0
    weighted = train.withColumn("weight", F.when(F.col("label") > 0, F.lit(pos_w)).otherwise(F.lit(1.0)))
    model = _model().fit(weighted)
    holdout = _known_by(features.filter((F.col("created_at") >= t1) & (F.col("created_at") < t2)), t2).withColumn("weight", F.lit(1.0))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(holdout))
    recent = features.filter(F.col("created_at") >= t2).withColumn("weight", F.lit(1.0))
    scored = model.transform(recent)
    return scored.select(
        "transaction_id", "merchant_id", "created_at", "gross_amount_cents", "currency",
        vector_to_array("probability")[1].alias("dispute_score"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
