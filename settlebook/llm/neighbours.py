"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

Each vector is assigned to a leaf of a k-means tree. A query probes leaves in best-bin-first order
and computes exact distances to their vectors. The number of probes is increased until a sample of
the queries reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    try_element_at,
    xxhash64,
)

from settlebook.llm.kmeans_tree import KMeansTree
from settlebook.llm.runtime import Batches, map_batches, checkpoint_to_storage

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.95
# The tree is fitted on a hash-based sample of at most this many vector components (32 MB).
SAMPLE_COMPONENTS = 1 << 22
# Recall is calibrated on at most this many queries, by brute force against all rows.
CALIBRATION_QUERIES = 256
# Approximate limit on both the indexed rows and the queries that a task compares at once.
BLOCK_ROWS = 4_096
# Approximate limit on the number of distance matrix cells held in memory at once.
_MAX_MATRIX_CELLS = 1 << 21

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, leaf int"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the query sample."""

    visits: int
    recall: float


class VectorIndex:
    """A k-means tree index over (vec_id, embedding) rows, checkpointed to shared storage.

    Rows are dropped if the id or vector is null, or if the vector is empty, is all zeros, has a
    null or non-finite component, or does not have the most common dimension. Rows are deduplicated
    by vec_id, keeping the smallest vector. Other columns are ignored. An empty index returns no
    results.
    """

    def __init__(
        self, vectors: DataFrame, seed: int = 0, block_rows: int = BLOCK_ROWS
    ) -> None:
        self._seed, self._block_rows = seed, block_rows
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        self._width, row_count = dim_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = self._conformed(vectors)

        sample = _to_matrix(
            self._sample(valid_df, row_count, SAMPLE_COMPONENTS // self._width),
            self._width,
        )
        # A leaf size of about sqrt(n) balances the cost of selecting leaves against scanning them.
        leaf_size = max(16, math.ceil(2 * len(sample) / math.sqrt(row_count or 1)))
        tree = KMeansTree.fit(
            sample if len(sample) else np.ones((1, self._width)), leaf_size, seed
        )
        self._tree = broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)
        dim = self._width

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                leaves = broadcast_tree.value.leaves_of(_to_matrix(batch, dim))
                yield batch.append_column("leaf", pa.array(leaves))

        indexed_df = map_batches(
            valid_df, assign_leaves, "vec_id long, vector array<double>, leaf int"
        )
        self._rows = checkpoint_to_storage(indexed_df, "vector-index")
        # Safe to collect: the sample size bounds the number of leaves.
        self._leaf_sizes = dict(self._rows.groupBy("leaf").count().collect())

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Find up to `k` approximate nearest neighbours for each (vec_id, embedding) query.

        Returns (query_id, rank, vec_id, score, leaf_visits, calibrated_recall), excluding the row
        with the query's own id. `score` is the exact distance, with ties broken by the smaller
        vec_id. Queries are filtered and deduplicated in the same way as indexed rows.
        """
        queries = checkpoint_to_storage(self._conformed(queries), "queries")
        calibration = self._calibrate(queries, k, target_recall)
        probes = checkpoint_to_storage(
            self._probes(queries, calibration.visits, k), "probes"
        )
        probes = probes.select("vec_id", "vector", explode("leaves").alias("leaf"))
        probe_counts = dict(probes.groupBy("leaf").count().collect())

        def search_block(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            return _find_exact_neighbours(query_table, index_table, k)

        # Salt skewed leaves into blocks, pairing every row block with every query block.
        row_blocks = self._blocks(self._leaf_sizes)
        query_blocks = self._blocks(probe_counts)
        index_df = _replicate_across_blocks(
            self._rows, ("row_block", row_blocks), ("query_block", query_blocks)
        )
        query_df = _replicate_across_blocks(
            probes, ("query_block", query_blocks), ("row_block", row_blocks)
        )
        keys = "leaf", "row_block", "query_block"
        candidates = (
            query_df.groupBy(*keys)
            .cogroup(index_df.groupBy(*keys))
            .applyInArrow(search_block, _NEIGHBOUR_SCHEMA)
        )
        return _select_top_k(candidates, k).select(
            "query_id",
            "rank",
            "vec_id",
            "score",
            lit(calibration.visits).alias("leaf_visits"),
            lit(calibration.recall).alias("calibrated_recall"),
        )

    def _calibrate(
        self, queries: DataFrame, k: int, target_recall: float
    ) -> Calibration:
        """Increase the probe count until sample recall minus its standard error meets the target."""
        sample = self._sample(queries, queries.count(), CALIBRATION_QUERIES)
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def brute_force_search(batches: Batches) -> Batches:
            for batch in batches:
                yield from _find_exact_neighbours(
                    broadcast_sample.value, pa.table(batch), k
                ).to_batches()

        ground_truth = _select_top_k(
            map_batches(self._rows, brute_force_search, _NEIGHBOUR_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        if not true_leaves:
            return Calibration(1, 1.0)

        # For each query, the number of probes needed to reach each of its true neighbours.
        required_probes = []
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample, self._width)
        ):
            if leaves := true_leaves.get(query_id):
                leaf_ranks = {
                    leaf: n
                    for n, leaf in enumerate(self._tree.value.best_bins_first(vector))
                }
                required_probes.append(
                    np.array([leaf_ranks[leaf] + 1 for leaf in leaves])
                )
        num_probes = 1
        while True:
            recalls = np.array(
                [np.mean(required <= num_probes) for required in required_probes]
            )
            if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= min(
                target_recall, 1
            ):
                return Calibration(num_probes, float(recalls.mean()))
            num_probes = math.ceil(1.05 * num_probes)

    def _probes(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Add each query's leaves to probe: `num_probes`, or more if needed to exceed `k` rows."""
        tree = self._tree
        leaf_sizes = self._leaf_sizes
        dim = self._width

        def select_leaves(vector: np.ndarray) -> list[int]:
            ranked_leaves = tree.value.best_bins_first(vector)
            selected = list(islice(ranked_leaves, num_probes))
            while sum(leaf_sizes.get(leaf, 0) for leaf in selected) <= k:
                if (leaf := next(ranked_leaves, None)) is None:
                    break
                selected.append(leaf)
            return selected

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                selected = [select_leaves(vector) for vector in _to_matrix(batch, dim)]
                yield batch.append_column(
                    "leaves", pa.array(selected, pa.list_(pa.int32()))
                )

        return map_batches(
            queries,
            route_queries,
            "vec_id long, vector array<double>, leaves array<int>",
        )

    def _conformed(self, vectors: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(vectors).filter(size("vector") == self._width)
        return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _sample(self, df: DataFrame, row_count: int, max_rows: int) -> pa.Table:
        """Sample at most `max_rows` of `row_count` rows deterministically by hashing vec_id."""
        bucket = pmod(xxhash64("vec_id", lit(self._seed)), lit(max(row_count, 1)))
        return (
            df.filter(bucket < max_rows)
            .orderBy(bucket, "vec_id")
            .limit(max_rows)
            .toArrow()
        )

    def _blocks(self, leaf_counts: dict[int, int]) -> Column:
        """Return the number of blocks for each row's leaf, given the row count per leaf."""
        map_entries = [
            lit(value)
            for leaf, count in leaf_counts.items()
            if count > self._block_rows
            for value in (leaf, math.ceil(count / self._block_rows))
        ]
        if not map_entries:
            return lit(1)
        return coalesce(try_element_at(create_map(*map_entries), col("leaf")), lit(1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN sorts above infinity, and null below everything.
    min_value = get(sort_array("vector"), 0)
    max_value = array_max("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return df.filter(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _replicate_across_blocks(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> DataFrame:
    """Hash each row to a block on this side and replicate it for every block on the other side."""
    salted_df = df.withColumn(this_side[0], pmod(F.hash("vec_id"), this_side[1]))
    return salted_df.withColumn(
        other_side[0], explode(sequence(lit(0), other_side[1] - 1))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(batch: pa.Table | pa.RecordBatch, dim: int = -1) -> np.ndarray:
    vectors = pa.table(batch)["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(batch), dim)


def _find_exact_neighbours(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact `k` nearest neighbours in `rows`, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_indices = [np.empty(0, np.int64)]
    row_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(queries) and len(rows):
        query_matrix = _to_matrix(queries)
        row_matrix = _to_matrix(rows)
        for query_index, candidates in enumerate(
            _iter_candidates(query_matrix, row_matrix, k + 1)
        ):
            candidates = candidates[row_ids[candidates] != query_ids[query_index]]
            distances = np.sqrt(
                np.square(row_matrix[candidates] - query_matrix[query_index]).sum(
                    axis=1
                )
            )
            top_k = np.lexsort((row_ids[candidates], distances))[:k]
            query_indices.append(np.full(len(top_k), query_index))
            row_indices.append(candidates[top_k])
            scores.append(distances[top_k])
    query_indices = np.concatenate(query_indices)
    row_indices = np.concatenate(row_indices)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": row_ids[row_indices],
            "score": np.concatenate(scores),
            "leaf": rows["leaf"].take(row_indices),
        }
    )


def _iter_candidates(
    queries: np.ndarray, rows: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the row indices that may be in each query's top `k`, allowing for rounding error."""
    squared_norms = np.square(rows).sum(axis=1)
    kth = min(k, len(rows)) - 1
    batch_size = max(1, _MAX_MATRIX_CELLS // len(rows))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        distances = squared_norms - 2 * batch @ rows.T
        tolerance = 1e-11 * (squared_norms.max() + np.square(batch).sum(axis=1))
        thresholds = np.partition(distances, kth, axis=1)[:, kth] + tolerance
        yield from map(np.flatnonzero, ~(distances > thresholds[:, None]))
