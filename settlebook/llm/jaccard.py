"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Two sufficiently similar sets share at least one of their rarest shingles. If each prefix is
extended by `m - 1` shingles, they share at least `m`. Each document chooses `m` by estimated cost
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Candidate pairs are generated from
one shared prefix shingle and must pass the prefix overlap filter before the full sets are joined.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from settlebook.llm.runtime import (
    checkpoint_to_storage,
    select_doc_texts,
    row_as_struct,
)
from settlebook.llm.shingles import HOME_PARTITION_BYTES, profiles
from settlebook.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
# Documents sharing a shingle are paired in slices of roughly this size to limit skew.
DOCS_PER_SLICE = 1_000


class JaccardJoin:
    """Find pairs of (doc_id, text) documents whose shingle sets meet a similarity threshold.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by 64-bit hash.
    Documents with identical sets form an equivalence class, represented by its minimum doc_id.

    Null or blank text has an empty set and matches nothing. Text shorter than a shingle counts as
    one shingle, and long texts are not truncated. Rows sharing a doc_id are deduplicated to the
    lexicographically greatest text. Rows with a null doc_id are excluded, other columns are
    ignored, and empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        home_bytes: int = HOME_PARTITION_BYTES,
        holders_per_slice: int = DOCS_PER_SLICE,
    ) -> None:
        ratio = Fraction(threshold).limit_denominator(10**6)
        if not 0 < ratio <= 1 or shingle_words < 1:
            raise ValueError(
                "the similarity must lie in (0, 1] and a shingle must have a word"
            )
        # A pair matches if overlap / (sum of both sizes) is at least `_part / _whole`.
        self._part = ratio.numerator
        self._whole = ratio.numerator + ratio.denominator
        self._holders_per_slice = holders_per_slice

        texts = select_doc_texts(docs).filter(col("doc_id").isNotNull())
        id_counts = texts.groupBy("doc_id").count()
        self._repeated = checkpoint_to_storage(
            id_counts.filter(col("count") > 1).drop("count"), "repeated-ids"
        )
        texts = _deduplicate_by_id(texts, self._repeated, desc("text"))
        self._profiles = checkpoint_to_storage(
            profiles(texts, shingle_words, ratio, home_bytes), "shingle-sets"
        )
        self._linkable = self._profiles.filter(
            col("fingerprint").isNotNull()
        ).withColumnsRenamed({"doc_id": "node", "n_shingles": "size"})
        classes = self._linkable.groupBy("fingerprint").agg(F.min("node").alias("node"))
        self._classes = checkpoint_to_storage(classes, "classes")

    def classes(self) -> DataFrame:
        """Return (doc_id, n_shingles, class_id) for each document."""
        return self._per_document(self._classes, "class_id")

    def links(self) -> DataFrame:
        """Return (class_id, other_class_id, similarity) per matching class pair, smaller id first.

        The output is quadratic in the size of a near-duplicate group. Use `components` to avoid
        enumerating every pair.
        """
        singletons = self._classes.select("node", col("node").alias("group"))
        return self._verified(self._pairs_across(self._entries(singletons))).select(
            least("node", "other_node").alias("class_id"),
            greatest("node", "other_node").alias("other_class_id"),
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), labelling components by their minimum doc_id.

        The first pass compares each document with one leader per prefix shingle, which clusters a
        near-duplicate group in linear time. The second pass verifies all cross-group candidates,
        so no edge that could merge two groups is missed.
        """
        groups = self._classes.withColumn("group", col("node"))
        for generate_pairs in (self._pairs_with_leaders, self._pairs_across):
            verified_pairs = self._verified(generate_pairs(self._entries(groups)))
            edges = verified_pairs.select("group", "other_group").toDF(
                "node", "neighbour"
            )
            merged = groups.join(
                connected_components(edges).toDF("group", "into"), "group", "left"
            )
            group = coalesce("into", "group").alias("group")
            groups = checkpoint_to_storage(
                merged.select("fingerprint", "node", group), "groups"
            )
        min_ids = checkpoint_to_storage(
            groups.groupBy("group").agg(F.min("node").alias("least")), "group-names"
        )
        labels = groups.join(min_ids, "group").select("fingerprint", "least")
        return self._per_document(labels, "component_id")

    def repeated_ids(self) -> DataFrame:
        """Return the doc_ids that appear in more than one row."""
        return self._repeated

    def _per_document(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Join class (fingerprint, label) rows to documents. Empty documents use their doc_id."""
        sizes = self._profiles.select("doc_id", "n_shingles", "fingerprint")
        empty_docs = sizes.filter(col("fingerprint").isNull()).withColumn(
            label_col, col("doc_id")
        )
        members = sizes.join(labels.toDF("fingerprint", label_col), "fingerprint")
        return members.unionByName(empty_docs).select("doc_id", "n_shingles", label_col)

    def _entries(self, groups: DataFrame) -> DataFrame:
        """Build an inverted index with one row per shingle in each class's shortest prefix.

        Shingles before a pair's first shared shingle cannot contribute to its overlap. `reach` is
        the largest size of the other set for which the remaining shingles can meet the threshold.
        """
        min_prefix = F.slice("prefix", 1, size("prefix") - col("matches") + 1)
        entries = self._linkable.join(groups.select("node", "group"), "node").select(
            "node",
            "group",
            "size",
            "n_own",
            posexplode(min_prefix).alias("index", "shingle"),
        )
        max_overlap = col("size") - col("n_own") - col("index")
        max_other_size = floor(max_overlap * self._whole / self._part) - col("size")
        return entries.select(
            "shingle", "node", "group", "size", max_other_size.alias("reach")
        )

    def _pairs_with_leaders(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its shingle's leader, the entry with the highest reach / size."""
        rank = struct(-col("reach") / col("size"), "node")
        leaders = (
            entries.groupBy("shingle")
            .agg(
                min_by(struct(*_ENTRY_COLUMNS), rank).alias("leader"),
                count("*").alias("holders"),
            )
            .filter(col("holders") > 1)
            .select("shingle", "leader.*")
        )
        return _get_candidate_pairs(
            entries.join(
                _add_other_prefix(
                    checkpoint_to_storage(leaders, "leaders"), *_ENTRY_COLUMNS
                ),
                "shingle",
            )
        )

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Generate all candidate pairs that share a shingle and belong to different groups.

        At least one side of each pair is outside the shingle's largest group, so that group is
        never self-joined. Hot shingles are salted into slices, and entries outside the largest
        group are replicated to every slice.
        """
        shared_shingles = (
            entries.groupBy("shingle", "group")
            .agg(count("*").alias("holders"), F.min("size").alias("smallest"))
            .groupBy("shingle")
            .agg(
                count("*").alias("groups"),
                max_by("group", struct("holders", "group")).alias("largest"),
                F.min("smallest").alias("smallest"),
                ceil(F.sum("holders") / self._holders_per_slice).alias("slices"),
            )
            .filter(col("groups") > 1)
        )
        postings = entries.join(
            checkpoint_to_storage(shared_shingles, "contested"), "shingle"
        )
        postings = checkpoint_to_storage(
            postings.filter(col("reach") >= col("smallest")), "holders"
        )
        replicated = postings.filter(col("group") != col("largest")).withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        salted = postings.select(
            "shingle",
            pmod(xxhash64("node"), col("slices")).alias("slice"),
            *_ENTRY_COLUMNS,
        )
        is_canonical = (col("other_group") == col("largest")) | (
            col("node") < col("other_node")
        )
        return _get_candidate_pairs(
            replicated.join(
                _add_other_prefix(salted, *_ENTRY_COLUMNS), ["shingle", "slice"]
            ).filter(is_canonical)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by prefix overlap, then verify them against the full sets."""
        total_size = col("size") + col("other_size")
        min_overlap = ceil(total_size * self._part / self._whole)
        min_matches = least("matches", "other_matches")

        def get_prefix(side: str) -> Column:
            length = (
                col(f"{side}size") - col(f"{side}n_own") - min_overlap + min_matches
            )
            return F.slice(f"{side}prefix", 1, greatest(length, lit(0)).cast("int"))

        candidates = (
            self._with_both(pairs, "size", "n_own", "prefix", "matches")
            .filter(
                size(array_intersect(get_prefix(""), get_prefix("other_")))
                >= min_matches
            )
            .select(*pairs.columns, "size", "other_size")
        )
        overlap = size(array_intersect("shingles", "other_shingles"))
        verified = self._with_both(candidates, "shingles").filter(
            overlap >= min_overlap
        )
        return verified.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("similarity")
        )

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join `columns` onto both sides. Leaders are joined last to avoid reshuffling their sets."""
        lookup = self._linkable.select("node", *columns)
        return pairs.join(lookup, "node").join(
            _add_other_prefix(lookup, *lookup.columns), "other_node"
        )


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the minimum doc_id in each near-duplicate group, preserving all columns.

    Rows sharing a doc_id are deduplicated to one with the lexicographically greatest text. Rows
    with a null doc_id or no words match nothing, so they are kept.
    """
    jaccard_join = JaccardJoin(docs, threshold, shingle_words)
    ids_to_drop = (
        jaccard_join.components()
        .filter(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("long"), row_as_struct(docs).alias("row"))
    rows = rows.join(
        checkpoint_to_storage(ids_to_drop, "copies"), "doc_id", "left_anti"
    )
    order_by = col("row.text").cast("string").desc(), xxhash64(
        col("row").cast("string")
    )
    return _deduplicate_by_id(rows, jaccard_join.repeated_ids(), *order_by).select(
        "row.*"
    )


def _deduplicate_by_id(
    df: DataFrame, duplicate_ids: DataFrame, *order_by: Column
) -> DataFrame:
    """Keep the first row by `order_by` for each duplicate id, passing other rows through.

    Each task ranks its rows before the shuffle, so it sends only one row per hot key.
    """
    if duplicate_ids.isEmpty():
        return df
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    ranked = df.join(duplicate_ids, "doc_id", "left_semi").withColumn("rank", rank)
    first_rows = checkpoint_to_storage(
        ranked.filter(col("rank") == 1).drop("rank"), "first-rows"
    )
    return df.join(duplicate_ids, "doc_id", "left_anti").unionByName(first_rows)


_ENTRY_COLUMNS = ("node", "group", "size", "reach")


def _add_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _get_candidate_pairs(joined_entries: DataFrame) -> DataFrame:
    """Return the distinct cross-group pairs from a shingle join that pass the size filter."""
    sizes_compatible = (col("size") <= col("other_reach")) & (
        col("other_size") <= col("reach")
    )
    candidates = joined_entries.filter(
        sizes_compatible & (col("group") != col("other_group"))
    )
    return candidates.select("node", "group", "other_node", "other_group").distinct()
