"""Tests for warehouse tables, scratch storage and input readers."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, raise_error

from settlebook.errors import ConcurrentWriteError
from settlebook.instants import DAY, HOUR, MINUTE
from settlebook.model import SCHEMAS
from settlebook.session import map_concurrently, run_concurrently, using
from settlebook.sources import warehouse as warehouse_module
from settlebook.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from settlebook.sources.inputs import read_table, read_text_lines
from settlebook.sources.warehouse import (
    SINGLE_WRITER_SETTING,
    TableSnapshot,
    Warehouse,
    TableWrite,
    commit,
)
from settlebook.tables import PAYMENTS
from tests.building import (
    NOON,
    columns,
    list_data_files,
    make_input_df,
    payment,
    values,
)

TODAY = NOON.date()
YESTERDAY = (NOON - DAY).date()


@pytest.fixture
def table(spark, warehouse):
    rows = [payment("late", NOON + HOUR), payment("early"), payment("old", NOON - DAY)]
    return warehouse[PAYMENTS].replace(make_input_df(spark, "payments", rows))


def test_table_is_empty_with_schema_before_first_write(warehouse):
    df = warehouse[PAYMENTS].rows()
    assert df.isEmpty()
    assert df.schema.simpleString() == SCHEMAS["payments"].simpleString()


def test_rows_are_partitioned_by_utc_day_and_sorted_by_time(table):
    assert table.partitions() == [YESTERDAY, TODAY]
    (path,) = list_data_files(table, TODAY)
    assert pq.ParquetFile(path).read()["id"].to_pylist() == ["early", "late"]
    assert table.newest() == NOON + HOUR


def test_replace_range_preserves_rows_outside_range(spark, table):
    yesterday_files = list_data_files(table, YESTERDAY)
    table.replace_range(
        make_input_df(spark, "payments", [payment("new")]), NOON, NOON + HOUR
    ).reclaim()
    assert values(table.rows(), "id") == ["late", "new", "old"]
    assert list_data_files(table, YESTERDAY) == yesterday_files
    assert values(table.between(NOON + MINUTE, NOON + DAY), "id") == ["late"]


def test_draft_is_not_visible_until_published(table):
    draft = table.draft(table.rows([YESTERDAY]))
    assert (table.rows().count(), draft.rows().count()) == (3, 1)
    table.publish(draft, notes={"reason": "test"})
    assert (table.rows().count(), table.note("reason")) == (4, "test")


def test_commit_publishes_nothing_if_any_write_fails(warehouse, table):
    failing_df = table.rows().withColumn(
        "id", raise_error("made to fail").cast("string")
    )
    other_table = warehouse[replace(PAYMENTS, name="other")]
    with pytest.raises(Exception, match="made to fail"):
        commit(TableWrite(table, table.rows()), TableWrite(other_table, failing_df))
    assert (table.rows().count(), other_table.rows().count()) == (3, 0)


def test_rewrite_preserves_concurrently_appended_rows(spark, table):
    snapshot = table.extent([TODAY])
    table.append(make_input_df(spark, "payments", [payment("meanwhile")]))
    snapshot.replace(snapshot.rows().filter(col("id") == "early"))
    assert values(table.rows(), "id") == ["early", "meanwhile", "old"]


def test_conflicting_rewrite_from_stale_snapshot_is_rejected(table):
    today_snapshot = table.extent([TODAY])
    full_snapshot = table.extent()
    today_snapshot.drop()
    with pytest.raises(ConcurrentWriteError):
        full_snapshot.replace(full_snapshot.rows())
    assert values(table.rows(), "id") == ["old"]


def test_reclaim_removes_only_folders_written_by_same_run(spark, warehouse, table):
    later_run = Warehouse(spark, warehouse.folder.path)
    later_run[PAYMENTS].drop([YESTERDAY])
    later_run.reclaim()
    (unreferenced_file,) = list_data_files(table, YESTERDAY)
    assert later_run.unused_folders() == [str(unreferenced_file.parent)]
    warehouse.reclaim()
    assert not unreferenced_file.exists()
    assert later_run.unused_folders() == []
    assert values(table.rows(), "id") == ["early", "late"]


def test_concurrent_writers_lose_no_acknowledged_commit(spark, warehouse):
    def publish_snapshots(writer_id: int) -> None:
        table = warehouse.reopened()[PAYMENTS]
        for commit_id in range(24):
            table.publish(
                TableSnapshot(table, [f"write={writer_id}-{commit_id}/day={TODAY}"])
            )

    map_concurrently(spark, publish_snapshots, range(4))
    assert len(set(warehouse[PAYMENTS].extent().folders)) == 96


def test_storage_without_exclusive_create_requires_single_writer_setting(
    spark, table, monkeypatch
):
    monkeypatch.setattr(Folder, "has_exclusive_create", lambda folder: False)
    with pytest.raises(ConcurrentWriteError, match=SINGLE_WRITER_SETTING):
        table.drop()
    with using(spark, {SINGLE_WRITER_SETTING: "true"}):
        table.drop()


def test_latest_timestamp_is_stored_in_metadata_and_reflects_drops(
    spark, table, monkeypatch
):
    far_future = NOON.replace(year=2099)
    table.append(make_input_df(spark, "payments", [payment("ahead", far_future)]))
    with monkeypatch.context() as patch:
        patch.delattr(warehouse_module, "newest")
        assert (table.newest(), table.newest(until=far_future - DAY)) == (
            far_future,
            NOON + HOUR,
        )
    assert table.newest(until=NOON + MINUTE) == NOON
    table.drop([TODAY, far_future.date()])
    assert table.newest() == NOON - DAY


def test_manifests_are_pruned_to_retention_limit(table, monkeypatch):
    monkeypatch.setattr(warehouse_module, "LISTS_KEPT", 2)
    for _ in range(5):
        table.drop([YESTERDAY])
    assert len(list(Path(table.folder.path).glob("_published/*.json"))) == 2
    assert table.partitions() == [TODAY]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_lists_names_with_special_characters(spark, tmp_path, scheme):
    names = ["a b", "c,d", "e}", "é%20"]
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    folder = Folder(spark, f"{scheme}{tmp_path}/x, y/")
    assert folder.names() == names
    assert (folder / "a b").names() == (folder / "absent").names() == []


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_folders(spark):
    long_lived_df = materialize(spark.range(1), "lasting")
    with short_lived_scratch(spark):
        (short_lived_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "brief")
        )
    assert long_lived_df.count() == 1
    assert not any(
        Path(urlparse(path).path).exists() for path in short_lived_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_text_lines_are_numbered_across_input_splits(spark, tmp_path):
    files = {
        "a b+c%.tsv": [f"línea {n}" if n % 7 else "" for n in range(500)],
        "z.tsv": ["x\ry"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 512)
    try:
        actual = values(read_text_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    load_calls = []

    def fake_load(reader, **options):
        load_calls.append(options)
        bounds_df = columns(spark, low=[5], high=[90])
        users_df = make_input_df(spark, "legacy_users", [])
        return bounds_df if "query" in options else users_df

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    df = read_table(spark, "jdbc:postgresql://example.invalid/legacy", "legacy_users")
    assert df.columns == SCHEMAS["legacy_users"].names
    partition_options = {"partitionColumn": "id", "lowerBound": "5", "upperBound": "90"}
    assert (
        load_calls[-1].items()
        >= {"dbtable": "legacy_users", **partition_options}.items()
    )
