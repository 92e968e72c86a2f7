"""Tests for shard assignment using hierarchical weighted hashing."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from settlebook.llm.numbering import add_shuffled_index
from settlebook.llm.sharding import (
    Shard,
    Topology,
    assign_shards,
    shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    make_edge_case_documents,
)

UNIFORM_TOPOLOGY = Topology.even(2, 3, 4)
NUM_KEYS = 120_000


def moves(spark, old_topology: Topology, new_topology: Topology) -> Counter:
    keys_df = spark.range(NUM_KEYS).toDF("doc_id")
    assigned_df = assign_shards(
        assign_shards(keys_df, old_topology), new_topology, output="after"
    )
    return Counter(
        {
            (old, new): n
            for old, new, n in assigned_df.groupBy("shard", "after").count().collect()
        }
    )


def test_row_distribution_matches_weights_in_unbalanced_topology(spark):
    shards = (
        Shard(7, "eu", "a", 1),
        Shard(3, "eu", "a", 3),
        Shard(5, "eu", "b", 2),
        Shard(0, "us", "a", 4),
    )
    transitions = moves(spark, Topology(shards), Topology(shards[::-1]))
    assert len(transitions) == 4
    for shard in shards:
        assert transitions[shard.number, shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 10, 0.03
        )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    for topology in (UNIFORM_TOPOLOGY, UNIFORM_TOPOLOGY.grown()):
        added_shard = len(topology.shards)
        reassignments = {
            pair: n
            for pair, n in moves(spark, topology, topology.grown()).items()
            if len({*pair}) > 1
        }
        assert {new_shard for _, new_shard in reassignments} == {added_shard}
        assert sum(reassignments.values()) == pytest.approx(
            NUM_KEYS / (added_shard + 1), 0.05
        )


def test_reweighting_within_rack_only_rebalances_that_rack(spark):
    transitions = moves(
        spark, UNIFORM_TOPOLOGY, UNIFORM_TOPOLOGY.reweighted({4: 0, 5: 2})
    )
    reassignments = [pair for pair in transitions if pair[0] != pair[1]]
    assert reassignments and all({*pair} <= {4, 5, 6, 7} for pair in reassignments)
    assert all(
        old_shard == 4 or new_shard == 5 for old_shard, new_shard in reassignments
    )
    assert all(new_shard != 4 for _, new_shard in transitions)


def test_manifest_has_sizes_and_contiguous_deterministic_slots_for_edge_cases(spark):
    manifest = shard_manifest(
        make_edge_case_documents(spark), Topology.even(1, 1, 2)
    ).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in payloads]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    for shard, count in Counter(row.shard for row in manifest).items():
        assert sorted(row.slot for row in manifest if row.shard == shard) == list(
            range(count)
        )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    rerun_df = shard_manifest(
        documents(spark, EDGE_CASE_ROWS[::-1], 5), Topology.even(1, 1, 2)
    )
    assert sort_rows(rerun_df) == sort_rows(manifest)


def test_shuffled_index_is_contiguous_for_skewed_and_null_groups(spark):
    df = spark.range(3_000).withColumn("group", when(col("id") % 3 > 0, "hot"))
    indexed_df = add_shuffled_index(df, ["group"], "n", cells=16).select("group", "n")
    assert sort_rows(indexed_df) == sort_rows(
        [("hot", n) for n in range(2_000)] + [(None, n) for n in range(1_000)]
    )


def test_assigns_shards_without_python_udfs_and_writes_all_rows(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    assigned_df = assign_shards(docs_df, UNIFORM_TOPOLOGY)
    assert "Python" not in assigned_df._jdf.queryExecution().executedPlan().toString()
    write_shards(docs_df, UNIFORM_TOPOLOGY, str(tmp_path / "shards"))
    assert sort_rows(spark.read.parquet(str(tmp_path / "shards"))) == sort_rows(
        assigned_df
    )


def test_handles_empty_input_and_rejects_empty_topology(spark):
    assert shard_manifest(documents(spark, []), UNIFORM_TOPOLOGY).count() == 0
    with pytest.raises(ValueError):
        Topology(())
