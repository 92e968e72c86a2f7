"""Compact small writes to limit the number of folders in tables with frequent appends."""

from __future__ import annotations

import re
from collections import defaultdict
from contextlib import suppress

from settlebook.errors import ConcurrentWriteError
from settlebook.sources.warehouse import READER_GRACE_PERIOD, TableSnapshot, Table

# Number of same-generation writes in a partition that triggers compaction into the next generation.
FAN_IN = 8

_GENERATION_PATTERN = re.compile(r"write=(?:rows|gathered(\d+))-[^/]*/(.*)")


def compact_small_writes(table: Table, fan_in: int | None = None) -> None:
    """Run any compaction needed after an append. This is usually a no-op.

    After n appends, a partition has fewer than `fan_in` folders in each of log(n) generations, and
    each row has been rewritten once per generation. Cost therefore scales with the rows appended,
    not the partition size. If another job compacts the same folders first, its result is kept.
    """
    with suppress(ConcurrentWriteError):
        while candidates := _find_compaction_candidates(table, fan_in or FAN_IN):
            generation = min(candidates)
            small_writes = TableSnapshot(table, candidates[generation])
            df = (
                small_writes.rows()
                if table.spec.period
                else small_writes.rows().hint("rebalance")
            )
            table.publish(
                table.draft(df, f"gathered{generation + 1}"), replacing=small_writes
            )
            table.reclaim(READER_GRACE_PERIOD)


def _find_compaction_candidates(table: Table, fan_in: int) -> dict[int, list[str]]:
    folder_groups = defaultdict(list)
    candidates = defaultdict(list)
    for folder in table.extent().folders:
        if match := _GENERATION_PATTERN.fullmatch(folder):
            folder_groups[int(match[1] or 0), match[2]].append(folder)
    for (generation, _), folders in folder_groups.items():
        if len(folders) >= fan_in:
            candidates[generation] += folders
    return candidates
