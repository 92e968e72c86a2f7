"""The institution lookup table in the analytical store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from settlebook.instants import now
from settlebook.model import INSTANT, INT, TEXT, build_schema
from settlebook.plans.sync.runlog import REF_SYNC, logged_run
from settlebook.sources.warehouse import TableSpec, Warehouse

INSTITUTION_LOOKUP = TableSpec(
    "institution_lookup",
    build_schema(
        institution_code=TEXT,
        institution_name=TEXT,
        short_name=TEXT,
        type=TEXT,
        settlement_window=TEXT,
        active=INT,
        synced_at=INSTANT,
    ),
)


def refresh_institutions(institutions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the institution lookup table and return the new snapshot.

    The new rows are immediately visible to reports that read the table, and to SQL queries in this
    session through the `institution_lookup` temp view.
    """
    with logged_run(warehouse, REF_SYNC) as run:
        table = warehouse[INSTITUTION_LOOKUP]
        snapshot = table.replace(
            institutions.withColumn("synced_at", lit(now()))
        ).rows()
        snapshot.createOrReplaceTempView(INSTITUTION_LOOKUP.name)
        run.rows_read = run.rows_written = snapshot.count()
    return snapshot
