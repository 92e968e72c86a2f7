"""Expose warehouse tables as temporary views for ad hoc SQL."""

from __future__ import annotations

from settlebook.catalog import all_tables
from settlebook.plans.sync.institutions import INSTITUTION_LOOKUP
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming.rollups import SUCCESS_CORRECTIONS, pix_success
from settlebook.streaming.versions import UPSERT_CURRENT, current_payments
from settlebook.tables import PAYMENT_VERSIONS

TIME_BUCKET_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, t TIMESTAMP)
    RETURNS TIMESTAMP
    RETURN timestamp_seconds(
        unix_seconds(t) - pmod(unix_seconds(t), CAST(CAST(width AS INTERVAL SECOND) AS BIGINT)))
"""


def register_views(warehouse: Warehouse) -> None:
    """Register a temporary view over the current snapshot of each existing warehouse table.

    Also registers `latest_versions` (the current row per payment in the analytics table),
    `live_pix_success` and `current_payments` (the outputs of those streams), and a function
    that returns the start of a UTC bucket, e.g. `time_bucket(INTERVAL 5 MINUTES, t)`.
    """
    existing = warehouse.folder.names()
    views = {
        spec.name: warehouse[spec].read()
        for spec in all_tables()
        if spec.name in existing
    }
    if PAYMENT_VERSIONS.name in existing:
        views["latest_versions"] = get_current_versions(views[PAYMENT_VERSIONS.name])
    if SUCCESS_CORRECTIONS.name in existing:
        views["live_pix_success"] = pix_success(
            warehouse, warehouse[INSTITUTION_LOOKUP].rows()
        )
    if UPSERT_CURRENT.progress(warehouse).names():
        views[UPSERT_CURRENT.name] = current_payments(warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    warehouse.spark.sql(TIME_BUCKET_DDL)
