"""Iterative graph operators. Each iteration is written to shared storage to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from settlebook.operators.skew import ROWS_PER_TASK, SALT, HotKeys, salted_join
from settlebook.sources.folders import materialize, create_scratch_folder


def connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return (node, component) for the undirected edges (node, neighbour), ignoring self-loops.

    Each component is labelled with one of its nodes. The first iteration merges each node into the
    minimum of itself and its neighbours, which resolves stars centred on their smallest node. Later
    iterations use the minimum hash instead. This roughly halves a chain regardless of its node IDs,
    so the iteration count is logarithmic in chain length and the graph shrinks each time.
    """
    edges = materialize(_symmetrize_edges(edges), "edges")
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while edge_count := edges.count():
        hot_keys = (
            HotKeys.of(edges, ["node"], rows_per_task)
            if edge_count > rows_per_task
            else HotKeys()
        )
        leaders = materialize(_choose_leaders(edges, step=len(iterations)), "leaders")
        iterations.append((leaders, hot_keys))
        edges = materialize(_contract_edges(edges, leaders, hot_keys), "edges")

    labels = edges.toDF("node", "component")
    for leaders, hot_keys in reversed(iterations):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = salted_join(
            leaders, leader_labels, ["leader"], "left", spread_by=["node"], hot=hot_keys
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("choice")
    )
    leader = min_by("choice", xxhash64("choice", lit(str(step))) if step else "choice")
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the edges between leaders. Each pass relabels one endpoint and swaps the endpoints."""
    for _ in range(2):
        joined = salted_join(
            edges, leaders, ["node"], spread_by=["neighbour"], hot=hot_keys
        )
        edges = joined.select(
            col("neighbour").alias("node"), col("leader").alias("neighbour")
        )
    return edges.filter(col("node") != col("neighbour")).distinct()


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return (node, reached_at) for each node reachable from an origin by a time-respecting path.

    `edges` is (node, neighbour, at) and `origins` is (node). An edge can be traversed from an
    origin at any time, and from any other node at or after its arrival time. Origins are excluded
    from the result.

    Each iteration traverses only the edges newly enabled by an earlier arrival, so no edge is
    traversed twice, and writes only the improved arrivals. Iteration stops when none improve. The
    edges are partitioned once, with hot source nodes salted, and are not shuffled again.
    """
    hot_keys = HotKeys.of(edges, ["node"], rows_per_task)
    join_key = ["node", SALT]
    edges = (
        hot_keys.scatter(edges, ["node"], ["neighbour", "at"])
        .repartition(*join_key)
        .persist()
    )
    min_time = lit(-(2**63))
    max_time = lit(2**63 - 1)
    edge_time = unix_micros("at")
    # `since` is a node's new earliest arrival time; `before` is its value before this iteration.
    updates = origins.select("node", min_time.alias("since"), max_time.alias("before"))
    arrivals_dir = create_scratch_folder(edges.sparkSession, "arrivals")
    reader = edges.sparkSession.read.schema(updates.schema)
    try:
        for step in count():
            updates.write.parquet((arrivals_dir / str(step)).path)
            frontier, visited = (
                reader.parquet((arrivals_dir / name).path) for name in (str(step), "*")
            )
            if frontier.isEmpty():
                break
            candidates = (
                edges.join(hot_keys.replicate(frontier, ["node"]), join_key)
                .filter((edge_time >= col("since")) & (edge_time < col("before")))
                .groupBy(col("neighbour").alias("node"))
                .agg(F.min(edge_time).alias("offer"))
            )
            updates = (
                candidates.join(visited, "node", "left")
                .groupBy("node")
                .agg(
                    F.min("offer").alias("since"),
                    least(F.min("since"), max_time).alias("before"),
                )
                .filter(col("since") < col("before"))
            )
    finally:
        edges.unpersist()
    arrivals = visited.groupBy("node").agg(F.min("since").alias("since"))
    arrivals = arrivals.filter(col("since") > min_time)
    return arrivals.select("node", timestamp_micros("since").alias("reached_at"))
