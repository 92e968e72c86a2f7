"""Incremental backups and point-in-time restores of the append-only analytics table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from settlebook.instants import TICK
from settlebook.operators.ranges import filter_time_range
from settlebook.session import map_concurrently
from settlebook.sources.folders import Folder
from settlebook.sources.warehouse import Table


class BackupChain:
    """A full backup followed by incremental backups, each in its own folder.

    Each backup holds the rows loaded in (previous cutoff, cutoff], so every row belongs to exactly
    one. A backup is committed to the chain by a numbered manifest file written after its data.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def pieces(self) -> list[tuple[datetime, Folder]]:
        """Return the cutoff and folder of each backup, starting with the full backup."""
        names = [name for name in self.folder.names() if name.endswith(".json")]
        entries = [json.loads(self.folder.read_text(name)) for name in names]
        return [
            (datetime.fromisoformat(e["until"]), self.folder / e["folder"])
            for e in entries
        ]

    def extend(self, versions: DataFrame, cutoffs: Iterable[datetime]) -> None:
        """Add a backup for each cutoff later than the last one in the chain."""
        backups = self.pieces()
        last_cutoff = backups[-1][0] if backups else None
        intervals = list(
            pairwise(
                [
                    last_cutoff,
                    *sorted(
                        {c for c in cutoffs if last_cutoff is None or c > last_cutoff}
                    ),
                ]
            )
        )

        def write_backup(interval: tuple[datetime | None, datetime]) -> Folder:
            prev_cutoff, cutoff = interval
            backup = self.folder.new_child("increment" if prev_cutoff else "full")
            df = filter_time_range(
                versions, prev_cutoff and prev_cutoff + TICK, cutoff + TICK, "loaded_at"
            )
            df.write.parquet(backup.path, compression="zstd")
            return backup

        new_backups = map_concurrently(self.folder.spark, write_backup, intervals)
        for index, ((_, cutoff), backup) in enumerate(
            zip(intervals, new_backups), len(backups)
        ):
            entry = {"until": cutoff.isoformat(), "folder": backup.name}
            self.folder.create_text(f"{index:06d}.json", json.dumps(entry))

    def restore(self, target: Table, as_of: datetime) -> Table:
        """Overwrite `target` with rows loaded at or before `as_of`, skipping unneeded backups."""
        paths = []
        for cutoff, backup in self.pieces():
            paths.append(backup.path)
            if cutoff >= as_of:
                df = target.spark.read.schema(target.spec.schema).parquet(*paths)
                return target.replace(
                    filter_time_range(df, None, as_of + TICK, "loaded_at")
                )
        raise ValueError(
            f"the backups in {self.folder.path} do not reach {as_of.isoformat()}"
        )
