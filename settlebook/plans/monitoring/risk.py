"""Predict payment failure risk with logistic regression on features known at creation time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log10,
    sqrt,
    try_divide,
)

from settlebook.functions.exact import count_sum
from settlebook.functions.times import time_bucket, utc_hour
from settlebook.instants import HOUR
from settlebook.model import PAYMENT_KEY
from settlebook.operators.skew import salted_join
from settlebook.sources.folders import materialize

FEATURES = (
    "type",
    "source_institution",
    "destination_institution",
    "payer",
    "day_part",
    "size",
)
# Feature hashing needs no vocabulary, and values unseen in training carry no weight.
NUM_HASHED_FEATURES = 2**13
# L2 penalty, divided by the payment count so that it weakens as the training set grows.
REGULARIZATION_STRENGTH = 4.0
# With so few features, the loss converges to four digits within this many iterations.
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class FailureModel:
    """A fitted failure model, or just a base rate if the training data has a single class."""

    base_rate: float
    regression: LogisticRegressionModel | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted failure probability, `risk`, to the output of `build_features`."""
        if self.regression is None:
            return features_df.withColumn("risk", lit(self.base_rate))
        scored = self.regression.transform(_hash_features(features_df))
        return scored.select(
            *features_df.columns, vector_to_array("probability")[1].alias("risk")
        )


def build_features(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the key, features and `failed` label of each payment in a terminal status."""
    completed = payments.filter(col("status").isin("failed", "settled", "reversed"))
    # Only non-active accounts need to be joined, and there are few of them.
    restricted_accounts = accounts.filter(col("status") != "active").select(
        col("id").alias("source_account_id"), col("status").alias("payer")
    )
    log_amount = log10(greatest(col("amount").cast("double"), lit(1.0)))
    joined = salted_join(
        completed,
        restricted_accounts,
        ["source_account_id"],
        "left",
        spread_by=PAYMENT_KEY,
    )
    return joined.select(
        *PAYMENT_KEY,
        (col("status") == "failed").alias("failed"),
        "type",
        "source_institution",
        "destination_institution",
        coalesce("payer", lit("unrestricted")).alias("payer"),
        (utc_hour("created_at") / 3).cast("int").cast("string").alias("day_part"),
        (F.round(least(log_amount, lit(4.0)) * 4) / 4).alias("size"),
    )


def fit(features_df: DataFrame) -> FailureModel:
    """Train a failure model on the output of `build_features`.

    All features have low cardinality, so payments with the same features and label are aggregated
    into one weighted row. The history is scanned once, and training iterates over feature
    combinations instead of individual payments.
    """
    weighted_df = features_df.groupBy(
        *FEATURES, col("failed").cast("double").alias("label")
    ).count()
    weighted_df = materialize(weighted_df, "failure-cells")
    totals = weighted_df.agg(count_sum("count"), count_sum("count", col("label") == 1))
    payment_count, failure_count = totals.first()
    base_rate = (failure_count + 1) / (payment_count + 2)
    if failure_count in (0, payment_count):
        return FailureModel(base_rate)
    regression = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / payment_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return FailureModel(base_rate, regression.fit(_hash_features(weighted_df)))


def compare_failures_to_expected(scored: DataFrame) -> DataFrame:
    """Compare actual and expected failure counts per institution and hour.

    `deviations` is the z-score of the actual count. It adjusts for the payment mix: an hour of
    large card payments to an unreliable institution is expected to fail often, so it scores low.
    """
    risk = col("risk")
    failure_count = count_if("failed")
    stddev = sqrt(F.sum(risk * (1 - risk)))
    by_hour = scored.groupBy(
        "source_institution", time_bucket("created_at", HOUR).alias("bucket")
    )
    return by_hour.agg(
        count("*").alias("tx_count"),
        failure_count.alias("failed_count"),
        F.sum(risk).alias("expected_failures"),
        try_divide(failure_count - F.sum(risk), stddev).alias("deviations"),
    )


def _hash_features(features_df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features")
    return hasher.setNumFeatures(NUM_HASHED_FEATURES).transform(features_df)
