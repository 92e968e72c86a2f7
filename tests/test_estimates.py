"""Test sketches and samples against exact results, and evaluate models on held-out data."""

from __future__ import annotations

import math
from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from settlebook.instants import DAY, HOUR, MINUTE
from settlebook.plans.fraud.queries import anomaly_review_yield, payment_anomaly_scores
from settlebook.plans.monitoring import risk
from settlebook.plans.monitoring.forecast import forecast_hourly_volume
from settlebook.plans.monitoring.queries import failure_risk_model
from settlebook.plans.reconciliation.events import draw_sample
from settlebook.plans.rollups import definitions, readers
from settlebook.plans.rollups import queries as rollups
from settlebook.sources.inputs import read_table
from tests.building import (
    NOON,
    make_account,
    columns,
    make_input_df,
    payment,
    records,
    values,
    write_tables,
)
from tests.comparing import connect_duckdb

GROUP_SIZES = (1, 2, 20, 150, 3_000, 200_000)


@pytest.fixture(scope="module")
def ranked_payments(spark):
    """One institution per group size; its nth payment has n cents, payer n and latency n seconds."""
    sizes = spark.range(1).select(explode(lit(list(GROUP_SIZES))).alias("size"))
    days_ago = pmod(F.hash("n"), lit(20))
    created_at = timestamp_seconds(int(NOON.timestamp()) - days_ago * 86_400)
    return sizes.withColumn("n", explode(sequence(lit(1), "size"))).select(
        col("size").alias("source_institution"),
        lit("pix").alias("type"),
        lit("settled").alias("status"),
        (col("n") / 100).cast("decimal(18,2)").alias("amount"),
        col("n").cast("string").alias("source_account_id"),
        created_at.alias("created_at"),
        timestamp_seconds(unix_seconds(created_at) + col("n")).alias("settled_at"),
    )


def assert_rank_within_tolerance(
    rank: float, size: int, quantile: float, tolerance: float
) -> None:
    min_rank = math.floor((quantile - tolerance) * size)
    max_rank = math.ceil((quantile + tolerance) * size)
    assert max(1, min_rank) <= rank <= max_rank


def test_merged_amount_sketches_have_rank_error_within_two_percent(ranked_payments):
    summaries = definitions.daily_summary(ranked_payments)
    merged_df = readers.merge_summaries(summaries, ["source_institution"])
    assert values(merged_df, "tx_count") == list(GROUP_SIZES)
    for size, amount in values(merged_df, "tx_count", "p95_amount"):
        assert_rank_within_tolerance(amount * 100, size, 0.95, 0.02)


def test_merged_latency_sketches_have_rank_error_within_one_percent(ranked_payments):
    rows = records(
        readers.monthly_latency(definitions.latency_sketches(ranked_payments))
    )
    assert sorted(row["max_latency_s"] for row in rows) == list(GROUP_SIZES)
    for row in rows:
        assert_rank_within_tolerance(
            row["p95_latency_s"], row["settled_count"], 0.95, 0.01
        )
        assert_rank_within_tolerance(
            row["p99_latency_s"], row["settled_count"], 0.99, 0.01
        )
        assert row["p95_latency_s"] <= row["p99_latency_s"]


def test_payer_sketches_deduplicate_across_days(ranked_payments):
    repeat_df = ranked_payments.withColumn("created_at", lit(NOON + DAY))
    null_payer_df = repeat_df.withColumns(
        {"source_institution": lit(0), "source_account_id": lit(None)}
    )
    sketches = definitions.payer_sketches(
        ranked_payments.union(repeat_df).union(null_payer_df)
    )
    estimates = dict(
        values(readers.monthly_payers(sketches), "source_institution", "payers")
    )
    assert estimates == {
        size: pytest.approx(size, rel=0.05) for size in (0, *GROUP_SIZES)
    }


def test_sample_is_uniform_deterministic_and_nested(spark, data_root):
    payments = read_table(spark, str(data_root / "sf0.1"), "payments")
    sample = set(values(draw_sample(payments)))
    assert sample == set(values(draw_sample(payments.repartition(5, "amount"))))
    assert set(values(draw_sample(payments, 0.05))) < sample
    assert [draw_sample(payments, rate).count() for rate in (0, 1)] == [
        0,
        payments.count(),
    ]
    total_counts, sample_counts = Counter(), Counter()
    for *key, institution in values(
        payments, "id", "created_at", "amount", "source_institution"
    ):
        groups = ["all", institution, (key[1].year, key[1].month)]
        total_counts.update(groups)
        sample_counts.update(groups if tuple(key) in sample else [])
    assert all(
        abs(sample_counts[group] - n / 5) <= 2 * math.sqrt(n) + 1
        for group, n in total_counts.items()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_moving_average_with_narrow_prediction_interval(
    spark, data_root, scale
):
    payments = read_table(spark, str(data_root / scale), "payments")
    forecasts = records(forecast_hourly_volume(payments))
    timestamps = values(payments, "created_at")
    daily_counts = Counter(ts.date() for ts in timestamps)
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    )

    def predict_baseline(row: dict) -> float:
        return (
            sum(daily_counts[row["bucket"].date() - n * DAY] for n in range(1, 29))
            / 672
        )

    baseline_mae = mean(abs(row["actual"] - predict_baseline(row)) for row in forecasts)
    assert len({row["bucket"] for row in forecasts}) == len(forecasts) == 672
    assert all(row["actual"] == hourly_counts[row["bucket"]] for row in forecasts)
    assert all(
        0 <= row["band_low"] <= row["expected"] <= row["band_high"] for row in forecasts
    )
    assert (
        mean(abs(row["actual"] - row["expected"]) for row in forecasts)
        <= 0.8 * baseline_mae
    )
    assert (
        mean(row["band_high"] - row["band_low"] for row in forecasts)
        <= 3 * baseline_mae
    )
    assert mean(row["unusual"] for row in forecasts) <= 0.3


def test_forecast_has_no_leakage_from_target_day(spark):
    history = [payment(n, NOON - n * HOUR) for n in range(400)]
    surge = [payment(f"surge {n}", NOON - DAY) for n in range(500)]
    baseline_df = forecast_hourly_volume(
        make_input_df(spark, "payments", history), days=3
    )
    surge_df = forecast_hourly_volume(
        make_input_df(spark, "payments", history + surge), days=3
    )
    assert values(baseline_df, "bucket", "expected") == values(
        surge_df, "bucket", "expected"
    )
    assert values(surge_df.filter("unusual"), "bucket") == [NOON - DAY]


def test_risk_model_beats_payment_type_baseline_auc_and_is_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    connection = connect_duckdb(data_dir)
    connection.register("scores", failure_risk_model(spark, data_dir).toArrow())
    connection.sql("""
        CREATE TABLE held_out AS
        WITH earlier AS (
            SELECT type, avg(CAST(status = 'failed' AS INTEGER)) AS type_rate
            FROM payments ANTI JOIN scores USING (id, created_at)
            WHERE status IN ('failed', 'settled', 'reversed') GROUP BY type)
        SELECT failed, risk, coalesce(type_rate, 0) AS type_rate
        FROM scores JOIN payments USING (id, created_at) LEFT JOIN earlier USING (type)
    """)

    def compute_roc_auc(score_column: str) -> float:
        rank_sql = f"rank() OVER (ORDER BY {score_column}) + (count(*) OVER (PARTITION BY {score_column}) - 1) / 2"
        rows = connection.sql(f"SELECT failed, {rank_sql} FROM held_out").fetchall()
        failure_ranks = [rank for failed, rank in rows if failed]
        return (mean(failure_ranks) - (len(failure_ranks) + 1) / 2) / (
            len(rows) - len(failure_ranks)
        )

    assert compute_roc_auc("risk") >= compute_roc_auc("type_rate") + 0.03
    totals = connection.sql("SELECT sum(risk), count_if(failed) FROM held_out")
    expected, actual = totals.fetchall()[0]
    assert expected == pytest.approx(actual, rel=0.25)


def test_risk_model_falls_back_to_base_rate_without_training_failures(spark):
    features_df = risk.build_features(
        make_input_df(spark, "payments", [payment(1)]),
        make_input_df(spark, "accounts", []),
    )
    assert values(risk.fit(features_df).score(features_df), "risk") == [
        pytest.approx(1 / 3)
    ]


def test_failure_deviations_are_risk_adjusted(spark):
    scored_df = columns(
        spark,
        source_institution=["risky"] * 4 + ["safe"] * 4,
        created_at=[NOON] * 8,
        failed=[True, True, False, False] * 2,
        risk=[0.5] * 4 + [0.1] * 4,
    )
    actual = values(
        risk.compare_failures_to_expected(scored_df), "source_institution", "deviations"
    )
    assert actual == [("risky", 0), ("safe", pytest.approx((2 - 0.4) / 0.6))]


def test_only_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    rng = Random(0)

    def make_typical_payment(key: str, days_ago: int, **overrides) -> dict:
        created_at = NOON - days_ago * DAY + rng.randrange(170) * MINUTE
        defaults = {
            "created_at": created_at,
            "amount": f"{rng.lognormvariate(4, 0.3):.2f}",
        }
        return payment(key, **{**defaults, **overrides})

    anomalies = {
        "amount large": {"amount": "9000.00"},
        "amount tiny": {"amount": "0.05"},
        "amount negative": {"amount": "-55.00"},
        "hour": {"created_at": NOON - 9 * HOUR},
        "payee": {"destination_account_id": "stranger"},
        "status": {"source_account_id": "closed"},
    }
    recent = [
        make_typical_payment(key, 0, **{"amount": "55.00", **overrides})
        for key, overrides in anomalies.items()
    ]
    recent += [make_typical_payment(f"new {n}", 0) for n in range(40)] + [
        make_typical_payment("no payer", 0, source_account_id=None)
    ]
    data_dir = write_tables(
        tmp_path,
        payments=[make_typical_payment(f"old {n}", 8 + n) for n in range(300)] + recent,
        accounts=[make_account("a1"), make_account("closed", status="closed")],
    )
    scores = records(payment_anomaly_scores(spark, data_dir))
    assert sorted(row["id"] for row in scores) == sorted(row["id"] for row in recent)
    reasons = {row["id"]: row["reason"] for row in scores if row["needs_review"]}
    assert reasons == {key: key.split()[0] for key in anomalies}


def test_high_anomaly_scores_meet_fraud_lift_and_recall_thresholds(spark, data_root):
    yields = (
        anomaly_review_yield(spark, f"{data_root}/sf0.1")
        .orderBy("from_score")
        .collect()
    )
    within_budget = next(
        row for row in yields if row.reviewed <= 0.05 * yields[0].reviewed
    )
    assert yields[0].recall == 1
    assert within_budget.lift > 8 and within_budget.recall > 0.25


CURRENT_ROWS_SQL = """(FROM payment_versions QUALIFY
    row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1)"""
MONTH_SQL = "CAST(date_trunc('month', created_at) AS DATE)"
AMOUNTS_SQL = f"source_institution, type, list(amount::DOUBLE) FROM {CURRENT_ROWS_SQL}"
LATENCIES_SQL = f"""{MONTH_SQL}, source_institution,
    list((epoch_us(settled_at) - epoch_us(created_at)) / 1e6)
    FROM payments WHERE status = 'settled' AND settled_at IS NOT NULL"""


@pytest.mark.parametrize(
    "query, groups, fractions, error",
    [
        (
            rollups.rollup_daily_summary,
            f"created_at::DATE, {AMOUNTS_SQL}",
            {"p95_amount": 0.95},
            0.02,
        ),
        (
            rollups.summary_top_institution_types,
            AMOUNTS_SQL,
            {"p95_amount": 0.95},
            0.02,
        ),
        (
            rollups.latency_sketch_rollup,
            LATENCIES_SQL,
            {"p95_latency_s": 0.95, "p99_latency_s": 0.99},
            0.01,
        ),
    ],
    ids=["daily", "busiest", "latency"],
)
def test_query_rank_error_is_within_tolerance_for_every_group(
    spark, data_root, query, groups, fractions, error
):
    data_dir = f"{data_root}/sf0.1"
    exact_rows = (
        connect_duckdb(data_dir).sql(f"SELECT {groups} GROUP BY ALL").fetchall()
    )
    values_by_key = {row[:-1]: sorted(row[-1]) for row in exact_rows}
    num_keys = len(exact_rows[0]) - 1
    for row in query(spark, data_dir).collect():
        group = values_by_key[row[:num_keys]]
        for name, quantile in fractions.items():
            min_rank = max(1, math.floor((quantile - error) * len(group)))
            max_rank = min(len(group), math.ceil((quantile + error) * len(group)))
            assert (
                group[min_rank - 1] - 1e-6
                <= float(row[name])
                <= group[max_rank - 1] + 1e-6
            )


def test_monthly_distinct_payer_estimates_are_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    count_sql = f"SELECT {MONTH_SQL}, source_institution, count(DISTINCT source_account_id) FROM payments"
    exact_counts = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(f"{count_sql} GROUP BY ALL").fetchall()
    }
    for row in rollups.active_payers_estimate(spark, data_dir).collect():
        assert row.payers == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)
