"""Full backups: verified table copies in a timestamped folder, with a manifest."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from settlebook.errors import VerificationError, verify_equal
from settlebook.model import BOOLEAN, LONG, TEXT, build_schema
from settlebook.operators.compare import Fingerprint, fingerprint, has_same_schema
from settlebook.plans.privacy.register import apply_erasures
from settlebook.session import map_concurrently
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import TableSnapshot, TableSpec, Warehouse

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
MANIFEST_SCHEMA = build_schema(
    table_name=TEXT, row_count=LONG, verified=BOOLEAN, checksum=TEXT, size_bytes=LONG
)


class ManifestEntry(NamedTuple):
    """Backup metadata for one table."""

    table_name: str
    row_count: int | None
    verified: bool
    checksum: str | None
    size_bytes: int | None


@dataclass(frozen=True)
class Snapshot:
    """A stored backup and its manifest entries."""

    folder: Folder
    copies: Sequence[ManifestEntry]

    @classmethod
    def open(cls, folder: Folder) -> Snapshot:
        """Load a snapshot from the manifest in `folder`."""
        return cls(
            folder,
            [
                ManifestEntry(**entry)
                for entry in json.loads(folder.read_text(MANIFEST_FILE))
            ],
        )

    def manifest(self) -> DataFrame:
        """Return the manifest as a DataFrame with one row per table."""
        return create_literal_df(self.folder.spark, self.copies, MANIFEST_SCHEMA)

    def read(self, table_name: str) -> DataFrame:
        """Read one table from the backup."""
        return self.folder.spark.read.parquet((self.folder / table_name).path)

    def require_complete(self) -> Snapshot:
        """Raise VerificationError unless every table was copied and verified."""
        failed_tables = [
            entry.table_name for entry in self.copies if not entry.verified
        ]
        if failed_tables:
            raise VerificationError(
                f"{self.folder.path} has no good copy of {', '.join(failed_tables)}"
            )
        return self


def take_snapshot(
    table_names: Iterable[str],
    read_source: Callable[[str], DataFrame],
    backup_root: Folder,
) -> Snapshot:
    """Copy tables to a new folder under `backup_root` and verify each copy against its source.

    A failure to read or copy one table does not stop the others. The manifest is always written
    before the failure is raised.
    """
    folder = backup_root.new_child("snapshot")

    def back_up_table(name: str) -> ManifestEntry:
        try:
            return _copy_and_verify(name, read_source(name), folder / name)
        except Exception:
            log.exception("the backup of %s failed", name)
            return ManifestEntry(name, None, False, None, None)

    entries = map_concurrently(backup_root.spark, back_up_table, table_names)
    folder.create_text(
        MANIFEST_FILE, json.dumps([entry._asdict() for entry in entries], indent=2)
    )
    return Snapshot(folder, entries).require_complete()


def restore_snapshot(
    snapshot: Snapshot, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> None:
    """Overwrite tables from a backup. No table changes unless all copies match the manifest."""
    for staged in stage_restore(snapshot, warehouse, specs):
        staged.table.publish(staged, replacing=staged.table.extent())


def stage_restore(
    snapshot: Snapshot, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> list[TableSnapshot]:
    """Stage and verify the restored tables without publishing them.

    Data subject erasures made since the backup are reapplied. Each table is partitioned according
    to its entry in `specs`, or left unpartitioned if it has none.
    """
    specs_by_name = {spec.name: spec for spec in specs}

    def stage_table(entry: ManifestEntry) -> TableSnapshot:
        backup_df = snapshot.read(entry.table_name)
        spec = specs_by_name.get(entry.table_name) or TableSpec(
            entry.table_name, backup_df.schema
        )
        redacted_df = apply_erasures(backup_df, spec.name, warehouse)
        staged = warehouse[spec].draft(redacted_df)
        unredacted_df = (
            staged.read().select(backup_df.columns)
            if redacted_df is backup_df
            else backup_df
        )
        verify_equal(
            spec.name,
            fingerprint(unredacted_df),
            Fingerprint(entry.row_count, entry.checksum),
        )
        if redacted_df is not backup_df:
            verify_equal(f"rows of {spec.name}", staged.rows().count(), entry.row_count)
        return staged

    return map_concurrently(
        warehouse.spark, stage_table, snapshot.require_complete().copies
    )


def _copy_and_verify(name: str, source_df: DataFrame, folder: Folder) -> ManifestEntry:
    source_df.write.parquet(folder.path, compression="zstd")
    backup_df = folder.spark.read.parquet(folder.path)
    actual = fingerprint(backup_df)
    verified = has_same_schema(backup_df, source_df) and actual == fingerprint(
        source_df
    )
    return ManifestEntry(
        name, actual.row_count, verified, actual.checksum, folder.size_bytes()
    )
