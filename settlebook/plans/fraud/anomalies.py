"""Score payments by how far they deviate from their account's historical profile.

A score is a sum of surprisals (negative log likelihood ratios) for the amount given the payment
type, the time of day, the payee and the account status. Profiles of accounts with little history
are smoothed toward a global prior, and payments without a payer are scored on the prior alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from settlebook.functions.text import normalize_text
from settlebook.functions.times import utc_hour
from settlebook.model import PAYMENT_KEY, PAYMENT_TYPES
from settlebook.operators.skew import salted_join
from settlebook.sources.folders import materialize

HOURS_PER_DAYPART = 3
DAYPART_COLUMNS = [f"part_{n}" for n in range(24 // HOURS_PER_DAYPART)]
# Weight of the global prior, as an equivalent number of the account's own payments.
PRIOR_PAYMENTS = 5
# Variance floor: amounts are assumed to vary by at least about 10%.
MIN_VARIANCE = 0.01
# Flag payments that are 100 times less likely than the account's typical payment.
REVIEW_THRESHOLD = math.log(100)
# Surprisal of a payment from an account that is not known to be active.
INACTIVE_SURPRISAL = math.log(2)
# Scores at or above this value share one band in the review metrics.
MAX_SCORE_BAND = 20

SUM_COLUMNS = ["payments", "sum_log", "sum_log_squared", *DAYPART_COLUMNS]


@dataclass(frozen=True)
class AccountProfiles:
    """Fitted statistics: per-account sums, known payees and global means over all payments.

    Log amounts are centred on `levels`, the mean log amount for each payment type. A transfer is
    often ten times as large as a pix payment, which should not count as an anomaly by itself.
    """

    accounts: DataFrame
    payees: DataFrame
    usual: dict[str, float]
    levels: dict[str, float]
    variance_within_accounts: float

    def expected(self, name: str) -> Column:
        """Return the account's per-payment mean of `name`, smoothed toward the global mean."""
        account_sum, payment_count = (
            coalesce(column, lit(0)) for column in (name, "payments")
        )
        return (account_sum + PRIOR_PAYMENTS * self.usual[name]) / (
            payment_count + PRIOR_PAYMENTS
        )

    def amount_variance(self) -> Column:
        """Return the predictive variance of the account's next log amount.

        This is the account's own variance plus the uncertainty in its mean. Variance is harder to
        estimate from a small sample than the mean, so the prior gets twice the weight.
        """
        squared_deviations, payment_count = (
            coalesce(column, lit(0)) for column in ("scatter", "payments")
        )
        pooled_var = self.variance_within_accounts
        prior_weight = 2 * PRIOR_PAYMENTS
        account_var = (squared_deviations + prior_weight * pooled_var) / (
            greatest(payment_count - 1, lit(0)) + prior_weight
        )
        return account_var + pooled_var / (payment_count + PRIOR_PAYMENTS)


def fit_account_profiles(history: DataFrame) -> AccountProfiles:
    """Fit account profiles from historical payments."""
    by_type = history.groupBy(_payment_type_or_other()).agg(
        coalesce(avg(log("amount")), lit(0.0))
    )
    type_means = dict(by_type.collect())
    payee_stats = (
        _extract_features(history, type_means)
        .dropna(subset=["account_id", "log_amount"])
        .groupBy("account_id", "payee")
        .agg(
            count("*").alias("payments"),
            F.sum("log_amount").alias("sum_log"),
            F.sum(col("log_amount") ** 2).alias("sum_log_squared"),
            *(
                count_if(col("part") == n).alias(name)
                for n, name in enumerate(DAYPART_COLUMNS)
            ),
        )
    )
    payee_stats = materialize(payee_stats, "habits")
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    accounts = payee_stats.groupBy("account_id").agg(
        *sums, count("payee").alias("payees")
    )
    squared_deviations = col("sum_log_squared") - col("sum_log") ** 2 / col("payments")
    accounts = accounts.withColumn("scatter", squared_deviations)
    pooled_var = try_divide(F.sum("scatter"), F.sum(col("payments") - 1)).alias(
        "variance"
    )
    totals = accounts.agg(*sums, pooled_var).fillna(0).first()
    global_means = {
        name: totals[name] / max(totals.payments, 1) for name in SUM_COLUMNS
    }
    global_means.update(
        {
            name: (totals[name] + 1) / (totals.payments + len(DAYPART_COLUMNS))
            for name in DAYPART_COLUMNS
        }
    )
    payees = payee_stats.select("account_id", "payee", lit(True).alias("known_payee"))
    return AccountProfiles(
        accounts, payees, global_means, type_means, max(totals.variance, MIN_VARIANCE)
    )


def score_payments(
    payments: DataFrame, profiles: AccountProfiles, accounts: DataFrame
) -> DataFrame:
    """Score each payment and set `reason` for those that need review.

    High-scoring payments are flagged with their largest surprisal as the reason. Payments with a
    blocked or closed payer, or a non-positive amount, are flagged regardless of score.
    """
    statuses = accounts.select("id", "status").toDF("account_id", "account_status")
    features = enriched = _extract_features(payments, profiles.levels)
    for lookup_df, join_key in (
        (profiles.payees, ["account_id", "payee"]),
        (profiles.accounts.join(statuses, "account_id", "full"), ["account_id"]),
    ):
        enriched = salted_join(
            enriched,
            lookup_df,
            join_key,
            "left",
            spread_by=PAYMENT_KEY,
            keys_from=features,
        )

    history_count = coalesce("payments", lit(0))
    amount_z = (col("log_amount") - profiles.expected("sum_log")) / sqrt(
        profiles.amount_variance()
    )
    daypart_probs = array(*map(profiles.expected, DAYPART_COLUMNS))
    is_new_payee = isnotnull("payee") & isnull("known_payee")
    new_payee_prob = (coalesce("payees", lit(0)) + 1) / (history_count + 1)
    surprisals = {
        "amount_surprise": coalesce(amount_z**2 / 2, lit(0.0)),
        "hour_surprise": log(array_max(daypart_probs) / get(daypart_probs, "part")),
        "payee_surprise": when(is_new_payee, -log(new_payee_prob)).otherwise(0.0),
        "status_surprise": when(col("account_status") == "active", 0.0).otherwise(
            INACTIVE_SURPRISAL
        ),
    }
    score = sum(map(col, surprisals))
    labelled_surprisals = (
        struct(col(name).alias("size"), lit(name.split("_")[0]).alias("of"))
        for name in surprisals
    )
    reason = (
        when(col("account_status") != "active", "status")
        .when(col("amount") <= 0, "amount")
        .when(score >= REVIEW_THRESHOLD, greatest(*labelled_surprisals)["of"])
    )
    review_cols = {"score": score, "needs_review": reason.isNotNull(), "reason": reason}
    return enriched.select(
        *PAYMENT_KEY,
        "account_id",
        "account_status",
        "amount",
        history_count.alias("history_payments"),
        *(surprisal.alias(name) for name, surprisal in surprisals.items()),
    ).withColumns(review_cols)


def compute_review_metrics(scored: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Compute precision, recall and lift against confirmed fraud at each integer score threshold.

    Fraud reports are not used in scoring, so these metrics have no label leakage and can be used
    to choose a threshold. `lift` is the precision relative to reviewing payments at random.
    """
    confirmed = fraud_reports.filter(col("verdict") == "confirmed")
    confirmed = confirmed.select("transaction_id", "transaction_created_at").toDF(
        *PAYMENT_KEY
    )
    confirmed = confirmed.distinct().withColumn("fraud", lit(True))
    bands = (
        scored.join(confirmed, list(PAYMENT_KEY), "left")
        .groupBy(floor(least("score", lit(MAX_SCORE_BAND))).alias("from_score"))
        .agg(count("*").alias("payments"), count("fraud").alias("frauds"))
    )
    cumulative_window = Window.orderBy(desc("from_score"))
    global_window = Window.partitionBy()
    reviewed, true_positives = (
        F.sum(name).over(cumulative_window) for name in ("payments", "frauds")
    )
    recall = try_divide(true_positives, F.sum("frauds").over(global_window))
    review_rate = reviewed / F.sum("payments").over(global_window)
    return bands.select(
        "from_score",
        reviewed.alias("reviewed"),
        true_positives.alias("frauds_found"),
        (true_positives / reviewed).alias("precision"),
        recall.alias("recall"),
        (recall / review_rate).alias("lift"),
    )


def _payment_type_or_other() -> Column:
    """Return the normalized payment type, mapping unknown types to "other" to limit cardinality."""
    return when(
        normalize_text("type").isin(*PAYMENT_TYPES), normalize_text("type")
    ).otherwise("other")


def _extract_features(payments: DataFrame, type_means: dict[str, float]) -> DataFrame:
    type_cases = (
        when(_payment_type_or_other() == payment_type, mean)
        for payment_type, mean in type_means.items()
    )
    baseline = coalesce(*type_cases, lit(fmean(type_means.values() or [0.0])))
    return payments.select(
        *PAYMENT_KEY,
        "amount",
        col("source_account_id").alias("account_id"),
        col("destination_account_id").alias("payee"),
        (log("amount") - baseline).alias("log_amount"),
        (utc_hour("created_at") / HOURS_PER_DAYPART).cast("int").alias("part"),
    )
