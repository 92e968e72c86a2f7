"""Mix sources to target weights, meeting each source's token budget exactly where possible.

Each source is repeated for as many full epochs as its target allows. The remainder is a subset-sum
problem, solved on the source's document length histogram rather than on individual documents.
The solution gives a quota for each length, and a seeded shuffle selects the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from settlebook.llm.numbering import add_shuffled_index, add_ordered_index
from settlebook.llm.runtime import (
    prepare,
    checkpoint_to_storage,
    text_or_empty,
    row_as_struct,
)

# Per-source budget reserved for the knapsack solver; the rest is allocated proportionally.
KNAPSACK_TOKENS = 1 << 16
# Maximum number of buckets used to rank documents with the same source and length.
RANKING_CELLS = 1_024


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = add_ordered_index(sources, asc_nulls_last("source"), "turn")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select("source", weights[col("turn") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies, taken) for each row of `docs`.

    The budget is `budget_ratio` times the total corpus size, allocated by `weights`, which has one
    (source, weight) row per source. Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed. Documents are sampled whole, at most `max_epochs` times.
    `size` can be any token count expression and defaults to the word count of `text`.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0 and no copies. Duplicate rows and rows with duplicate or null doc_ids
    are counted separately and preserved. Other columns are ignored, and empty input returns an
    empty result. The output is deterministic for a given seed.
    """
    prepare(docs.sparkSession)
    doc_sizes = checkpoint_to_storage(
        docs.select(_document_key(size).alias("row")).select("row.*"), "sizes"
    )
    length_counts = checkpoint_to_storage(
        doc_sizes.groupBy("source", "size").count(), "lengths"
    )
    targets = _compute_source_targets(length_counts, weights, budget_ratio, max_epochs)

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        epochs, remainder = (
            divmod(round(target), source_size) if source_size else (0, 0)
        )
        extra = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
        )
        histogram = histogram.append_column(
            "epochs", pa.array(np.full(len(histogram), epochs))
        )
        return histogram.append_column("extra", pa.array(extra))

    histograms = _null_safe_join(length_counts, targets, "source")
    schema = histograms.selectExpr("*", "0L AS epochs", "0L AS extra").schema
    quotas = checkpoint_to_storage(
        histograms.groupBy("source").applyInArrow(compute_quotas, schema), "quotas"
    )

    ranked = add_shuffled_index(
        doc_sizes, ["source", "size"], "rank", seed, RANKING_CELLS
    )
    copies = col("epochs") + (col("rank") < col("extra")).cast("long")
    copies = when(col("size") > 0, copies).otherwise(0)
    return _null_safe_join(ranked, quotas, "source", "size").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns.

    The plan cannot distinguish rows with the same (doc_id, source, size) key, so their copies are
    split evenly. Only keys with a remainder are ranked, to assign the extra copies.
    """
    plan = plan_mix(docs, weights, budget_ratio, max_epochs, seed)
    copy_counts = plan.groupBy(
        struct("doc_id", "source", "size").alias("identity")
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("alike"))
    copy_counts = checkpoint_to_storage(copy_counts.filter(col("copies") > 0), "shares")
    rows = docs.select(
        _document_key(None).alias("identity"), row_as_struct(docs).alias("row")
    )
    rows = rows.join(copy_counts, "identity")
    base_copies = expr("copies div alike")
    remainder = col("copies") % col("alike")
    sampled = rows.filter(remainder == 0).select("row", base_copies.alias("copies"))
    if not copy_counts.filter(remainder > 0).isEmpty():
        remainder_rows = checkpoint_to_storage(rows.filter(remainder > 0), "alike-rows")
        ranked = add_shuffled_index(
            remainder_rows, ["identity"], "turn", seed, RANKING_CELLS
        )
        sampled = sampled.union(
            ranked.select("row", base_copies + (col("turn") < remainder).cast("long"))
        )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return sampled.select("row", repeats).select("row.*")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the document quota for each length, longest first, that best fits the budget.

    All but `KNAPSACK_TOKENS` of the budget is allocated proportionally to preserve the source's
    length distribution. Unused budget carries over to the next length.
    """
    quotas = np.zeros(len(lengths), np.int64)
    total_tokens = int(lengths @ counts)
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    cumulative = allocated = 0
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        cumulative += length * count
        if length:
            quotas[index] = min(
                count,
                (cumulative * proportional_budget // total_tokens - allocated)
                // length,
            )
            allocated += int(quotas[index]) * length
    return quotas + _bounded_knapsack(
        lengths, counts - quotas, budget - allocated, seed
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose token total is closest to the budget, preferring the lower on ties.

    Each total stores a backpointer to the bundle that first reached it, so memory depends only on
    the budget. Bundles are processed in seeded random order to avoid length bias, stopping early
    once the exact budget is reachable.
    """
    bundles = list(_split_into_bundles(lengths, counts, 2 * budget))
    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(len(reachable), np.int32)
    reachable[0] = True
    for bundle_index in np.random.default_rng(abs(seed)).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, n_docs = bundles[bundle_index]
        n_tokens = n_docs * lengths[index]
        new_totals = (
            np.flatnonzero(reachable[:-n_tokens] & ~reachable[n_tokens:]) + n_tokens
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    quotas = np.zeros(len(lengths), np.int64)
    while total:
        index, n_docs = bundles[backpointers[total]]
        quotas[index] += n_docs
        total -= n_docs * lengths[index]
    return quotas


def _split_into_bundles(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split each length's documents into bundles of 1, 2, 4, ... so any count is a subset sum."""
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        remaining = min(count, limit // length) if length else 0
        bundle_size = 1
        while remaining > 0:
            yield index, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Return (source, source_size, target), redistributing capped sources' excess by weight."""
    source_size = F.sum(col("size") * col("count")).alias("source_size")
    weights = weights.select(col("source").cast("string"), col("weight").cast("double"))
    sources = _null_safe_join(
        length_counts.groupBy("source").agg(source_size), weights, "source", how="left"
    )
    sources = checkpoint_to_storage(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * scale >= cap)
        budget = F.sum("source_size") * budget_ratio - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(col("weight") * scale, cap.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _document_key(size: Column | None) -> Column:
    size = greatest(word_count() if size is None else size, lit(0))
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        size.cast("long").alias("size"),
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality by wrapping the join keys in a struct."""
    key_struct = struct(*join_keys)
    right = right.withColumn("_key", key_struct).drop(*join_keys)
    return left.withColumn("_key", key_struct).join(right, "_key", how).drop("_key")
