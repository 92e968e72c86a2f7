"""Bulk load the analytics store and update its rollups incrementally with each batch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from settlebook.plans.rollups.definitions import ANALYTICS_ROLLUPS
from settlebook.plans.sync.summaries import SOURCE_CHECKPOINT
from settlebook.plans.versions.store import to_versions, build_versions_write
from settlebook.sources.warehouse import Warehouse, TableWrite, commit
from settlebook.tables import PAYMENT_VERSIONS


def append_batch(payments: DataFrame, warehouse: Warehouse) -> None:
    """Append payments without validation and add partial aggregates to the summary and funnel.

    Nothing is published unless all three writes succeed. The rollups do not deduplicate: a payment
    appended twice is counted twice until they are rebuilt from current rows.
    """
    commit(
        build_versions_write(warehouse[PAYMENT_VERSIONS], to_versions(payments)),
        *(
            TableWrite(
                warehouse[rollup.spec],
                rollup.aggregate(payments),
                notes={SOURCE_CHECKPOINT: None},
            )
            for rollup in ANALYTICS_ROLLUPS
        ),
    )


def reload_store(batches: Iterable[DataFrame], warehouse: Warehouse) -> None:
    """Truncate the analytics table and its rollups, then append the batches sequentially."""
    for spec in (PAYMENT_VERSIONS, *(rollup.spec for rollup in ANALYTICS_ROLLUPS)):
        warehouse[spec].drop()
    for payments in batches:
        append_batch(payments, warehouse)
