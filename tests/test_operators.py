"""Test generic operators against brute force, with low thresholds to exercise skew handling."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    timestamp_seconds,
    when,
)

from settlebook.instants import HOUR, MINUTE, SECOND, TICK
from settlebook.operators import ranges
from settlebook.operators.combine import outer_join_by_key
from settlebook.operators.compare import count_differing, fingerprint
from settlebook.operators.gapfill import gapfill
from settlebook.operators.graph import connected_components, earliest_arrivals
from settlebook.operators.neighbours import close_pairs, with_previous
from settlebook.operators.percentiles import exact_percentiles
from settlebook.operators.ranges import (
    split_by_arrival,
    filter_by_spans,
    newest,
    collect_time_spans,
    split_by_time,
    filter_trailing_window,
)
from settlebook.operators.skew import SALT, HotKeys, salted_join
from tests.building import NOON, columns, values


def table(spark, column_names: str, rows):
    return columns(spark, **dict(zip(column_names.split(), zip(*rows))))


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Rows of (key, at, id) with one hot key and many duplicate timestamps."""
    rng = Random(0)
    keys = ["hot"] * 12 + ["b", "c", "d", None]
    offsets = [0] * 40 + list(range(100))
    return [
        (rng.choice(keys), NOON + rng.choice(offsets) * MINUTE, n) for n in range(400)
    ]


def test_salting_distributes_hot_key_evenly(spark):
    df = spark.range(300_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    hot_keys = HotKeys.of(df, ["key"], rows_per_task=10_000)
    bucket_sizes = hot_keys.scatter(df, ["key"], by=["id"]).groupBy("key", SALT).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 10_000
    assert not HotKeys.of(df, ["id"], rows_per_task=10_000)


def test_salting_handles_many_hot_keys(spark):
    df = spark.range(1_500 * 100).withColumn("key", col("id") % 1_500)
    hot_keys = HotKeys.of(df, ["key"], rows_per_task=20)
    salt_counts = (
        hot_keys.scatter(df, ["key"], by=["id"])
        .groupBy("key")
        .agg(count_distinct(SALT).alias("n"))
    )
    assert salt_counts.filter("n > 4").count() == 1_500
    lookup_df = spark.range(2_000).toDF("key")
    assert (
        salted_join(df, lookup_df, ["key"], spread_by=["id"], hot=hot_keys).count()
        == df.count()
    )


@pytest.fixture
def files(spark, tmp_path):
    """A 90-row DataFrame read from three Parquet files; the middle one has the latest timestamp."""
    minutes = when(col("id") == 40, 1_000).otherwise(col("id") * 7)
    ts = timestamp_seconds(int(NOON.timestamp()) + 60 * minutes)
    spark.range(90, numPartitions=3).withColumn("at", ts).write.parquet(
        str(tmp_path / "files")
    )
    return spark.read.parquet(str(tmp_path / "files"))


def test_lower_bound_from_last_file_preserves_max_timestamp(files, monkeypatch):
    monkeypatch.setattr(ranges, "PLAIN_SCAN_BYTES", 0)
    assert values(ranges._filter_to_last_file(files), "id") == list(range(60, 90))
    assert (
        newest(files, "at") == newest(files.distinct(), "at") == NOON + 1_000 * MINUTE
    )
    assert newest(files.filter("id < 3"), "at") == NOON + 14 * MINUTE


def test_filter_by_spans_keeps_matching_rows_and_skips_gaps(files, monkeypatch):
    spans = collect_time_spans(files.filter("id IN (3, 4, 20, 70)"), "at")
    assert values(filter_by_spans(files, spans, "at"), "id") == [
        n for n in range(3, 71) if n != 40
    ]
    monkeypatch.setattr(ranges, "BYTES_PER_SPAN", 1)
    assert values(filter_by_spans(files, spans, "at"), "id") == [3, 4, 20, 70]


def test_split_by_arrival_follows_file_order(files):
    batches = [values(batch, "id") for batch in split_by_arrival(files, 2)]
    assert batches == [list(range(45)), list(range(45, 90))]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    left_df = table(spark, "key at id", skewed_rows)
    right_df = columns(spark, key=["hot", "hot", "b", "x", None], label=range(5))
    hot_keys = HotKeys.of(left_df, ["key"], rows_per_task=20)
    assert hot_keys
    joined_df = salted_join(
        left_df, right_df, ["key"], how, spread_by=["id"], hot=hot_keys
    )
    assert values(joined_df) == values(left_df.join(right_df, "key", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize("rows_per_task", [20, 100_000])
def test_with_previous_crosses_slice_boundaries_and_skips_duplicates(
    spark, skewed_rows, rows_per_task
):
    df = table(spark, "key at id", skewed_rows + skewed_rows[:50])
    result_df = with_previous(df, ["key"], ["at", "id"], rows_per_task=rows_per_task)
    expected = []
    for key in {row[0] for row in skewed_rows}:
        ids = [n for _, n in sorted(row[1:] for row in skewed_rows if row[0] == key)]
        expected += zip(ids, [None, *ids])
    assert values(result_df.select("id", col("previous.id").alias("before"))) == sorted(
        expected
    )


@pytest.mark.parametrize("rows_per_task", [10, 100_000])
@pytest.mark.parametrize("gap", [0 * SECOND, 5 * MINUTE])
def test_close_pairs_finds_each_pair_once(spark, skewed_rows, gap, rows_per_task):
    df = table(spark, "key at id", skewed_rows)
    result_df = close_pairs(df, ["key"], ["at", "id"], gap, rows_per_task)
    expected = [
        (a[2], b[2])
        for a, b in combinations(sorted(row for row in skewed_rows if row[0]), 2)
        if a[0] == b[0] and b[1] - a[1] <= gap
    ]
    assert values(result_df.selectExpr("first.id AS a", "second.id AS b")) == sorted(
        expected
    )


@pytest.mark.parametrize("cells_per_task", [8, 50_000])
def test_percentiles_are_exact(spark, cells_per_task):
    rng = Random(0)
    groups = {
        "narrow": [10**17 + rng.randrange(3_000) for _ in range(500)],
        "wide": [rng.randint(-(10**18), 10**18) // 10 ** (n % 19) for n in range(301)],
        "constant": [7] * 100,
        "single": [-3],
        "no values": [],
        None: [0, 1],
    }
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = table(
        spark, "key value", [(key, v) for key in groups for v in [*groups[key], None]]
    )
    rows = exact_percentiles(
        df, ["key"], col("value"), quantiles, cells_per_task
    ).collect()
    assert Counter(row.key for row in rows) == Counter(groups.keys())
    for row in rows:
        sorted_values = sorted(groups[row.key])
        assert (row.row_count, row.value_count) == (
            len(sorted_values) + 1,
            len(sorted_values),
        )
        assert row.total == (sum(sorted_values) if sorted_values else None)
        for name, quantile in quantiles.items():
            lower_index, weight = divmod(
                Fraction(str(quantile)) * (len(sorted_values) - 1), 1
            )
            bounds = sorted_values[lower_index : lower_index + 2]
            assert row[name] == (
                bounds[0] + (bounds[-1] - bounds[0]) * weight if sorted_values else None
            )


def test_gapfill_fills_per_key_without_extrapolating(spark):
    observed = [
        ("a", NOON + HOUR, 10),
        ("a", NOON + 3 * HOUR, 15),
        ("b", NOON + 4 * HOUR, 1),
    ]
    out_of_range = [("a", NOON - HOUR, 99), ("a", NOON + 5 * HOUR, 99)]
    series_df = table(spark, "key bucket n", observed + out_of_range)
    filled_df = gapfill(
        series_df, NOON, NOON + 5 * HOUR, HOUR, ["key"], ["n"], ["n"], ["n"]
    )
    assert [row[2:] for row in values(filled_df)] == [
        *[
            (0, None, None),
            (10, 10, 10.0),
            (0, 10, 12.5),
            (15, 15, 15.0),
            (0, 15, None),
        ],
        *[(0, None, None)] * 4,
        (1, 1, 1.0),
    ]


def test_gapfill_without_keys_handles_empty_input(spark):
    empty_df = table(spark, "bucket n", [(NOON, 1)]).limit(0)
    filled_df = gapfill(empty_df, NOON, NOON + 2 * HOUR, HOUR, zero=["n"], carry=["n"])
    assert values(filled_df) == [(NOON, 0, None), (NOON + HOUR, 0, None)]


def test_connected_components_labels_sorted_chain_star_and_cycle(spark):
    chain = range(300)
    star = range(1_000, 1_200)
    cycle = [2_000, 2_001, 2_002]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    nodes_by_component = defaultdict(list)
    labels = connected_components(
        table(spark, "node neighbour", edges), rows_per_task=20
    )
    for node, component in values(labels):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(chain), list(star), cycle]


def test_earliest_arrivals_follows_edges_in_time_order(spark):
    rng = Random(1)
    senders = [1] * 20 + list(range(40))
    edges = [
        (rng.choice(senders), rng.randrange(40), NOON + rng.randrange(12) * MINUTE)
        for _ in range(150)
    ] + [(0, 1, NOON + 4 * MINUTE)]
    arrival_times = {0: NOON - HOUR}
    for _ in edges:
        for sender, receiver, ts in edges:
            if sender in arrival_times and arrival_times[sender] <= ts:
                arrival_times[receiver] = min(ts, arrival_times.get(receiver, ts))
    edges_df = table(spark, "node neighbour at", edges)
    result_df = earliest_arrivals(edges_df, columns(spark, node=[0]), rows_per_task=20)
    assert values(result_df) == sorted(arrival_times.items())[1:]


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    df = columns(spark, a=[1, 2, 2, None], b=["x", "y", "y", None])
    assert fingerprint(df) == fingerprint(df.orderBy(desc("a")).repartition(3))
    assert fingerprint(df).checksum != fingerprint(df.distinct()).checksum
    assert count_differing(df, df.distinct().replace(1, 5)) == 3


def test_outer_join_by_key_fills_default_for_missing_keys(spark):
    left_df = columns(spark, k=[1, 2], a=[-1, -2])
    right_df = columns(spark, k=[2, 3], b=[5, 6])
    assert values(outer_join_by_key(["k"], left_df, right_df, absent=0)) == [
        (1, -1, 0),
        (2, -2, 5),
        (3, 0, 6),
    ]


def test_trailing_window_includes_end_and_optionally_start(spark):
    df = columns(spark, created_at=[NOON - HOUR - TICK, NOON - HOUR, NOON, NOON + TICK])
    assert values(filter_trailing_window(df, HOUR, NOON), "created_at") == [
        NOON - HOUR,
        NOON,
    ]
    assert values(
        filter_trailing_window(df, HOUR, NOON, include_start=False), "created_at"
    ) == [NOON]


def test_split_by_time_includes_each_row_exactly_once(spark):
    timestamps = [None, *(NOON + n // 3 * TICK for n in range(30))]
    batches = split_by_time(columns(spark, created_at=timestamps), 3)
    assert [ts for batch in batches for ts in values(batch, "created_at")] == timestamps
