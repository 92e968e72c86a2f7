"""Back up a full warehouse and restore it so that the regular sync can catch up.

Once raw partitions expire, the rollups are the only copy of that history, so they are backed up
like any other table. Watermarks are included too: restoring them with the data makes the sync
reprocess the lost records.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from settlebook.instants import now
from settlebook.plans.maintenance.snapshots import (
    Snapshot,
    stage_restore,
    take_snapshot,
)
from settlebook.plans.monitoring.watchdog import LAST_TICK
from settlebook.plans.privacy.erasure import ERASURE_AUDIT
from settlebook.plans.privacy.register import ERASED_SUBJECTS
from settlebook.plans.rollups.definitions import ANALYTICS_ROLLUPS
from settlebook.plans.rollups.refresh import EXPIRED_BEFORE
from settlebook.plans.sync.drain import rewind_watermarks
from settlebook.plans.sync.summaries import (
    SOURCE_CHECKPOINT,
    update_summaries,
    rebuild_summaries,
)
from settlebook.plans.versions.store import LOADS
from settlebook.sources.folders import Folder
from settlebook.sources.warehouse import TableSpec, Warehouse
from settlebook.tables import PAYMENT_VERSIONS, SYNC_WATERMARKS

NOTES_FILE = "notes.json"
# Metadata keys that describe a table's rows and must be restored with them.
_BACKED_UP_NOTE_KEYS = (EXPIRED_BEFORE, SOURCE_CHECKPOINT, LAST_TICK, LOADS)
# A restore only inserts missing keys into these tables, so it never reverts an erasure.
_ERASURE_TABLE_KEYS = {
    ERASED_SUBJECTS.name: ["table_name", "subject_id"],
    ERASURE_AUDIT.name: ["account_id"],
}
# Sync state is read first and restored first so that it is never ahead of the data.
_SYNC_STATE_TABLES = (
    SYNC_WATERMARKS.name,
    *(rollup.name for rollup in ANALYTICS_ROLLUPS),
)


def back_up_warehouse(
    warehouse: Warehouse, specs: Sequence[TableSpec], backup_root: Folder
) -> Snapshot:
    """Take a verified snapshot of the existing tables in `specs`. Safe under concurrent writes."""
    existing_specs = sorted(
        (s for s in specs if s in warehouse),
        key=lambda s: s.name not in _SYNC_STATE_TABLES,
    )
    table_snapshots = {spec.name: warehouse[spec].extent() for spec in existing_specs}
    snapshot = take_snapshot(
        table_snapshots, lambda name: table_snapshots[name].rows(), backup_root
    )
    metadata = {
        name: {key: s.notes.get(key) for key in _BACKED_UP_NOTE_KEYS}
        for name, s in table_snapshots.items()
    }
    snapshot.folder.create_text(NOTES_FILE, json.dumps(metadata))
    return snapshot


def restore_warehouse(
    backup: Folder, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> None:
    """Restore tables from a snapshot of the whole warehouse or of a single store.

    Nothing changes unless every table backup matches the manifest. The restore is idempotent.
    """
    snapshot = Snapshot.open(backup)
    metadata = (
        json.loads(backup.read_text(NOTES_FILE)) if NOTES_FILE in backup.names() else {}
    )
    erasure_copies = [
        copy for copy in snapshot.copies if copy.table_name in _ERASURE_TABLE_KEYS
    ]
    for staged in stage_restore(Snapshot(backup, erasure_copies), warehouse, specs):
        table = staged.table
        table.append(
            staged.rows().join(
                table.rows(), _ERASURE_TABLE_KEYS[table.spec.name], "left_anti"
            )
        )

    other_copies = [copy for copy in snapshot.copies if copy not in erasure_copies]
    for staged in stage_restore(Snapshot(backup, other_copies), warehouse, specs):
        table = staged.table
        table.publish(
            staged,
            table.extent(),
            metadata.get(table.spec.name, dict.fromkeys(_BACKED_UP_NOTE_KEYS)),
        )
    restored_tables = {copy.table_name for copy in other_copies}
    if PAYMENT_VERSIONS.name in restored_tables and not restored_tables.issuperset(
        _SYNC_STATE_TABLES
    ):
        realign_sync_state(warehouse)
    update_summaries(warehouse)


def realign_sync_state(warehouse: Warehouse) -> None:
    """Rewind watermarks and rebuild summaries to match an analytics table restored without them."""
    rewind_watermarks(warehouse, now())
    rebuild_summaries(warehouse)
