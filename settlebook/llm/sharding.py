"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key, with a
rate equal to its weight, and the lowest score is selected (Weil et al., "CRUSH", 2006). A child's
score is independent of its siblings, so when weights change, rows move only into subtrees that
gained weight or out of subtrees that lost weight. Assignment uses only column expressions, with no
lookup table, shuffle or Python UDF.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    least,
    length,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from settlebook.llm.numbering import add_shuffled_index
from settlebook.llm.runtime import (
    column,
    checkpoint_to_storage,
    text_or_empty,
    row_as_struct,
)

# Bytes needed to store a record's id, in addition to its text.
RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. `expansion` identifies the scale-out step that added it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple[str, str, str]:
        """The node names used for hashing at the region, rack and shard levels.

        Weight added to a region by an expansion is scored as a separate node. Rows assigned to that
        node go only to the new shards, so no rows move between existing shards.
        """
        return f"{self.region}+{self.expansion}", self.rack, str(self.number)


@dataclass(frozen=True)
class Topology:
    """The shard hierarchy. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if not (sum(weights) > 0 and min(weights) >= 0):
            raise ValueError("weights must not be negative, and one must be positive")

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> Topology:
        """Create a topology of equally weighted shards, numbered from 0."""
        racks = [
            (region, rack)
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        locations = [location for location in racks for _ in range(shards_per_rack)]
        return cls(
            tuple(
                Shard(n, f"region{region}", f"rack{rack}")
                for n, (region, rack) in enumerate(locations)
            )
        )

    def grown(self, weight: float = 1.0) -> Topology:
        """Return a copy with a new shard in the lowest-weight rack. Rows move only to that shard."""
        rack_weights = Counter()
        for shard in self.shards:
            rack_weights[shard.region, shard.rack] += shard.weight
        number = max(shard.number for shard in self.shards) + 1
        expansion = max(shard.expansion for shard in self.shards) + 1
        new_shard = Shard(
            number, *min(sorted(rack_weights), key=rack_weights.get), weight, expansion
        )
        return Topology((*self.shards, new_shard))

    def reweighted(self, weights: dict[int, float]) -> Topology:
        """Return a copy with the given shard weights updated. A weight of 0 drains a shard."""
        shards = (
            replace(s, weight=weights.get(s.number, s.weight)) for s in self.shards
        )
        return Topology(tuple(shards))


def assign_shards(
    docs: DataFrame, topology: Topology, key: str = "doc_id", output: str = "shard"
) -> DataFrame:
    """Add each row's shard number as the column `output`, replacing it if it exists.

    Assignment depends only on the key and the topology. Rows with equal keys share a shard, as do
    all rows with a null key. Other columns pass through. Empty input produces empty output.
    """
    df = docs.select(
        row_as_struct(docs).alias("row"),
        xxhash64(column(key)).alias("key"),
        lit(0).alias("node"),
    )
    for children_by_parent in _iter_levels(topology):
        df = df.withColumn("node", _select_child(children_by_parent))
    return df.select(col("row").withField(output, col("node")).alias("row")).select(
        "row.*"
    )


def shard_manifest(docs: DataFrame, topology: Topology) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for each (doc_id, text) row.

    `slot` is a zero-based index within the shard, in deterministic pseudorandom order. `size` is
    the text's UTF-8 byte length plus 8, with null text treated as empty. Duplicate rows each get
    their own slot.
    """
    text_bytes = text_or_empty().cast("binary")
    records = docs.select(
        col("doc_id").cast("long"),
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return add_shuffled_index(
        checkpoint_to_storage(assign_shards(records, topology), "placements"),
        ["shard"],
        "slot",
    )


def write_shards(docs: DataFrame, topology: Topology, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory. A shard may span multiple files."""
    sharded_df = assign_shards(docs, topology).hint("rebalance", "shard")
    sharded_df.write.parquet(path, partitionBy="shard")


@dataclass(frozen=True)
class _ChildNode:
    node: int
    seed: int
    weight: float


def _iter_levels(topology: Topology) -> Iterator[list[list[_ChildNode]]]:
    """Yield each level's nodes, grouped by parent. A leaf's node id is its shard number."""
    shards = [shard for shard in topology.shards if shard.weight > 0]
    parents = [()]
    for depth in (1, 2, 3):
        weights, children = Counter(), defaultdict(list)
        for shard in shards:
            weights[shard.path[:depth]] += shard.weight
        for index, (path, weight) in enumerate(weights.items()):
            node = int(path[-1]) if depth == 3 else index
            seed = xxhash.xxh64_intdigest("\0".join(path).encode()) >> 1
            children[path[:-1]].append(_ChildNode(node, seed, float(weight)))
        yield [children[parent] for parent in parents]
        parents = list(weights)


def _select_child(children_by_parent: list[list[_ChildNode]]) -> Column:
    """Select the current node's lowest-scoring child, padding short lists with their last child."""
    scores = []
    for index in range(max(map(len, children_by_parent))):
        children = [
            siblings[min(index, len(siblings) - 1)] for siblings in children_by_parent
        ]
        node, seed, weight = (
            array(*(lit(getattr(child, name)).cast(dtype) for child in children))[
                col("node")
            ]
            for name, dtype in (("node", "int"), ("seed", "long"), ("weight", "double"))
        )
        uniform = (shiftrightunsigned(xxhash64("key", seed), 11) + 1) / float(1 << 53)
        scores.append(struct((-ln(uniform) / weight).alias("lot"), node.alias("node")))
    return (least(*scores) if len(scores) > 1 else scores[0])["node"]
