"""Rollups that are updated incrementally with each micro-batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from settlebook.functions.times import time_bucket
from settlebook.instants import HOUR
from settlebook.model import (
    INSTANT,
    LONG,
    PAYMENT_KEY,
    SCHEMAS,
    TEXT,
    VERSION_ORDER,
    select_fields,
    build_schema,
)
from settlebook.operators.ranges import collect_time_spans
from settlebook.plans.reports.names import with_institution
from settlebook.plans.rollups.definitions import HOURLY_VOLUME, STATUS_FUNNEL
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import TableSpec, Warehouse, TableWrite
from settlebook.streaming.service import MicroBatch, StreamJob, make_column_selector

SUCCESS_KEY = ("source_institution", "bucket")
SUCCESS_COUNT_COLUMNS = ("tx_count", "settled_count", "pending_count")

SEEN_VERSIONS = TableSpec(
    "pix_success_versions",
    select_fields(
        SCHEMAS["payment_versions"],
        *PAYMENT_KEY,
        *VERSION_ORDER,
        "source_institution",
        "type",
        "status",
    ),
    "day",
    sort_by=("created_at",),
)
# Unlike the funnel of current rows, this one counts every inserted version.
FUNNEL_TREND = replace(STATUS_FUNNEL.spec, name="funnel_trend")
SUCCESS_CORRECTIONS = TableSpec(
    "pix_success",
    build_schema(
        source_institution=TEXT,
        bucket=INSTANT,
        **dict.fromkeys(SUCCESS_COUNT_COLUMNS, LONG),
    ),
    "month",
    "bucket",
    sort_by=("bucket",),
)


def add_to_hourly_volume(batch: MicroBatch) -> None:
    """Merge a batch of payments into the affected monthly partitions of the hourly rollup."""
    table = batch.warehouse[HOURLY_VOLUME.spec]
    batch_totals_df = materialize(HOURLY_VOLUME.aggregate(batch.rows), "added-hours")
    affected = table.extent(table.partitions_of(batch_totals_df))
    merged_df = (
        affected.rows()
        .unionByName(batch_totals_df)
        .groupBy(*HOURLY_VOLUME.key)
        .agg(*(F.sum(name).alias(name) for name in ("tx_count", "total_amount")))
    )
    batch.commit(TableWrite(table, merged_df, replacing=affected))


def add_to_funnel(batch: MicroBatch) -> None:
    """Append partial funnel aggregates for a batch of versions, counting every inserted row."""
    batch.commit(
        TableWrite(batch.warehouse[FUNNEL_TREND], STATUS_FUNNEL.aggregate(batch.rows))
    )


def correct_pix_success(batch: MicroBatch) -> None:
    """Append corrections to the Pix success counts for a batch of payment versions.

    Each payment's previous version is retracted (-1) and its current one added (+1). Both tables
    are append-only, and previous versions are looked up only around the batch's creation times.
    """
    seen_table = batch.warehouse[SEEN_VERSIONS]
    batch_df = batch.rows
    candidates_df = (
        seen_table.extent()
        .around(collect_time_spans(batch_df))
        .withColumn("known", lit(True))
    )
    existing_df = candidates_df.join(
        batch_df.select(*PAYMENT_KEY).distinct(), list(PAYMENT_KEY), "left_semi"
    )
    state = struct(*VERSION_ORDER, "source_institution", "type", "status")
    retraction = F.max(when(col("known"), state)).withField("sign", lit(-1))
    deltas_df = (
        existing_df.unionByName(batch_df, allowMissingColumns=True)
        .groupBy(*PAYMENT_KEY)
        .agg(array(retraction, F.max(state).withField("sign", lit(1))).alias("moves"))
        .select("created_at", inline("moves"))
    )
    sign, status = col("sign"), col("status")
    corrections_df = (
        deltas_df.filter(col("type") == "pix")
        .groupBy("source_institution", time_bucket("created_at", HOUR).alias("bucket"))
        .agg(
            F.sum(sign).alias("tx_count"),
            F.sum(sign * (status == "settled").cast("int")).alias("settled_count"),
            F.sum(sign * (status == "pending").cast("int")).alias("pending_count"),
        )
    )
    corrections_table = batch.warehouse[SUCCESS_CORRECTIONS]
    batch.commit(
        TableWrite(corrections_table, corrections_df),
        TableWrite(seen_table, get_current_versions(batch_df)),
    )


def pix_success(warehouse: Warehouse, institutions: DataFrame) -> DataFrame:
    """Return the current Pix success metrics per institution and hour."""
    hourly_df = (
        warehouse[SUCCESS_CORRECTIONS]
        .rows()
        .groupBy(*SUCCESS_KEY)
        .agg(*(F.sum(name).alias(name) for name in SUCCESS_COUNT_COLUMNS))
        .filter(col("tx_count") > 0)
    )
    return with_institution(
        hourly_df, institutions, "institution_name", default=""
    ).select(
        *SUCCESS_KEY,
        "institution_name",
        *SUCCESS_COUNT_COLUMNS,
        try_divide(col("settled_count") * 100, "tx_count").alias("success_pct"),
    )


LIVE_HOURLY_VOLUME = StreamJob(
    "hourly_volume",
    ("payments",),
    add_to_hourly_volume,
    make_column_selector("created_at", "type", "status", "amount"),
)
LIVE_FUNNEL = StreamJob(
    "funnel_trend",
    ("payment_versions",),
    add_to_funnel,
    make_column_selector("created_at", "settled_at", "type", "status", "amount"),
)
LIVE_PIX_SUCCESS = StreamJob(
    "pix_success",
    ("payment_versions",),
    correct_pix_success,
    make_column_selector(*SEEN_VERSIONS.schema.names),
)
