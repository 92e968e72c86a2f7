"""Tests for distributed row numbering."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from settlebook.llm.numbering import add_shuffled_index, add_ordered_index
from settlebook.session import using
from tests.llm.corpus import sort_rows


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    with using(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_shuffled_index_is_contiguous_and_distributed_under_skew(spark):
    df = spark.range(6_000).selectExpr(
        "if(id < 5500, 'a', null) AS kind", "greatest(id, 5000) n"
    )
    indexed_df = add_shuffled_index(df, ["kind"], "slot", run_rows=30)
    rows = indexed_df.withColumn("task", spark_partition_id()).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(df)
    for kind, count in (("a", 5_500), (None, 500)):
        assert sorted(row.slot for row in rows if row.kind == kind) == list(
            range(count)
        )
    assert max(Counter(row.task for row in rows).values()) < 1_500

    reindexed_df = add_shuffled_index(df.repartition(5), ["kind"], "slot", run_rows=30)
    assert sort_rows(reindexed_df) == sort_rows(row[:3] for row in rows)


def test_ordered_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id = 9, null, concat('é', id * 7919 % 500)) AS name"
    )
    rows = add_ordered_index(df, asc_nulls_last("name"), "turn").collect()
    expected = [*sorted(row.name for row in rows if row.name), None]
    assert {row.turn: row.name for row in rows} == dict(enumerate(expected))
    assert len(rows) == 500
