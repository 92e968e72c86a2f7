"""Build every platform layer from scratch and reconcile totals across layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from settlebook.errors import verify_equal
from settlebook.functions.exact import count_sum, money_sum
from settlebook.operators.combine import union_by_name
from settlebook.plans.rollups.definitions import ANALYTICS_ROLLUPS, FACT_ROLLUPS
from settlebook.plans.rollups.refresh import EXPIRED_BEFORE, rebuild_rollups
from settlebook.plans.sync.dead_letters import deduplicate_dead_letters, parse_payload
from settlebook.plans.sync.drain import sync_once
from settlebook.plans.sync.summaries import SOURCE_CHECKPOINT, rebuild_summaries
from settlebook.plans.versions.history import get_current_versions
from settlebook.session import run_concurrently
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import (
    TableSnapshot,
    TableSpec,
    Warehouse,
    TableWrite,
    commit,
)
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS, PAYMENTS, SYNC_WATERMARKS

LAYERS = (
    PAYMENTS,
    PAYMENT_VERSIONS,
    DEAD_LETTERS,
    *(rollup.spec for rollup in (*FACT_ROLLUPS, *ANALYTICS_ROLLUPS)),
)
# (layer, components) pairs: each layer's totals must equal the sum of its components' totals.
LAYER_RECONCILIATION_RULES = (
    ("fact", ("analytics", "dead_letters")),
    *((rollup.name, ("fact",)) for rollup in FACT_ROLLUPS),
    *((rollup.name, ("analytics",)) for rollup in ANALYTICS_ROLLUPS),
)


def build_platform(
    payments: DataFrame, warehouse: Warehouse, clock: datetime | None = None
) -> DataFrame:
    """Write the fact table, the analytics table and the rollups of both.

    Existing data in these tables is overwritten. Returns the totals per layer, and raises
    VerificationError if they do not reconcile.
    """
    table = warehouse[PAYMENTS]
    commit(TableWrite(table, payments, table.extent(), {EXPIRED_BEFORE: None}))
    fact_df = table.rows()

    def build_analytics() -> None:
        summary_specs = (rollup.spec for rollup in ANALYTICS_ROLLUPS)
        for spec in (*summary_specs, SYNC_WATERMARKS, PAYMENT_VERSIONS, DEAD_LETTERS):
            warehouse[spec].publish(
                TableSnapshot(warehouse[spec]),
                warehouse[spec].extent(),
                {SOURCE_CHECKPOINT: None},
            )
        sync_once(fact_df, warehouse, clock=clock)
        rebuild_summaries(warehouse)

    run_concurrently(
        warehouse.spark,
        lambda: rebuild_rollups(warehouse, FACT_ROLLUPS, fact_df),
        build_analytics,
    )
    return verify_layer_totals(compute_layer_totals(warehouse))


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, payment count and total amount of each stored layer."""

    def aggregate_layer(
        layer: str, spec: TableSpec, count: Column, amount: Column
    ) -> DataFrame:
        return (
            warehouse[spec]
            .rows()
            .agg(
                lit(layer).alias("layer"),
                F.count("*").alias("row_count"),
                count_sum(count).alias("tx_count"),
                money_sum(amount).alias("total_amount"),
            )
        )

    one = lit(1)
    layers = [
        aggregate_layer("fact", PAYMENTS, one, col("amount")),
        aggregate_layer("analytics", PAYMENT_VERSIONS, one, col("amount")),
        aggregate_layer("dead_letters", DEAD_LETTERS, one, parse_payload()["amount"]),
    ]
    for rollup in (*FACT_ROLLUPS, *ANALYTICS_ROLLUPS):
        layers.append(
            aggregate_layer(
                rollup.name, rollup.spec, col("tx_count"), col("total_amount")
            )
        )
    return union_by_name(layers)


def compute_daily_layer_totals(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return (day, tx_count, total_amount) for each layer, counting each payment once."""

    def aggregate_by_day(
        df: DataFrame, day: Column, count: Column, amount: Column
    ) -> DataFrame:
        aggregates = count_sum(count).alias("tx_count"), money_sum(amount).alias(
            "total_amount"
        )
        return df.groupBy(day.alias("day")).agg(*aggregates).filter(col("tx_count") > 0)

    day = PAYMENTS.day()
    one = lit(1)
    amount = col("amount")
    dead_letters = deduplicate_dead_letters(warehouse[DEAD_LETTERS].rows())
    layers = {
        "fact": aggregate_by_day(warehouse[PAYMENTS].rows(), day, one, amount),
        "analytics": aggregate_by_day(
            get_current_versions(warehouse[PAYMENT_VERSIONS].rows()), day, one, amount
        ),
        "dead_letters": aggregate_by_day(
            dead_letters, day, one, parse_payload()["amount"]
        ),
    }
    for rollup in (*FACT_ROLLUPS, *ANALYTICS_ROLLUPS):
        rollup_df = warehouse[rollup.spec].rows()
        measures = map(col, ("tx_count", "total_amount"))
        layers[rollup.name] = aggregate_by_day(rollup_df, rollup.spec.day(), *measures)
    return layers


def verify_layer_totals(totals: DataFrame) -> DataFrame:
    """Return the collected layer totals, or raise VerificationError if they do not reconcile."""
    layers = {row.layer: row for row in totals.collect()}
    for layer, components in LAYER_RECONCILIATION_RULES:
        for measure in ("tx_count", "total_amount"):
            expected = sum(layers[component][measure] for component in components)
            verify_equal(f"{measure} of {layer}", layers[layer][measure], expected)
    return create_literal_df(totals.sparkSession, layers.values(), totals.schema)
