"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``-ln(u) / weight``, where ``u`` is a hash of the row's key
and the child's path, and the lowest score is selected (Weil et al., 2006; Schindelhauer and
Schomaker, 2005). A child is selected in proportion to its weight, and its score is independent of
its siblings. When weights change, rows therefore move only into or out of the changed subtrees,
never between two unchanged ones. Uses only DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    elt,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from moodwire.operators.joins import materialize_lookup_table

# Rows are numbered within 2^12 hash ranges per shard, so no task has to sort an entire shard.
RANGE_BITS = 12


@dataclass(frozen=True)
class ShardNode:
    """A region, rack or shard. Shards are leaf nodes whose ``name`` is the shard number.

    A branch's weight is the sum of its children's unless ``weight`` overrides it. Adding a shard
    moves no rows between existing shards if it is in a new region, or if its ancestors' weights
    stay the same.
    """

    name: int | str
    children: tuple[ShardNode, ...] = ()
    weight: float | None = None

    def __post_init__(self):
        if self.weight is not None and self.weight < 0:
            raise ValueError(f"{self.name} has a negative weight")
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"two children of {self.name} have the same name")

    @property
    def capacity(self) -> float:
        """The effective weight, or zero for a branch with no shard that accepts rows."""
        default_weight = (
            sum(child.capacity for child in self.children) if self.children else 1.0
        )
        return (
            default_weight if self.weight is None or not default_weight else self.weight
        )


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> ShardNode:
    """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
    level = [ShardNode(shard) for shard in range(n_shards)]
    if not level:
        raise ValueError("there must be at least one shard")
    for kind, size in (("rack", shards_per_rack), ("region", racks_per_region)):
        starts = range(0, len(level), size)
        level = [
            ShardNode(f"{kind}-{i // size}", tuple(level[i : i + size])) for i in starts
        ]
    return ShardNode("all", tuple(level))


def select_shard(key: Column, tree: ShardNode, path: str = "") -> Column:
    """Return the shard for ``key`` (null is a valid key). Only the selected branch is evaluated."""
    if not tree.children:
        return lit(tree.name).cast("int")
    active_children = {
        f"{path}/{child.name}": child for child in tree.children if child.capacity
    }
    if not active_children:
        raise ValueError("no shard has a weight")
    scores = array(
        *(
            _rendezvous_score(key, child_path, child.capacity)
            for child_path, child in active_children.items()
        )
    )
    child_shards = [
        select_shard(key, child, child_path).cast("string")
        for child_path, child in active_children.items()
    ]
    return elt(
        array_position(scores, array_min(scores)).cast("int"), *child_shards
    ).cast("int")


def _rendezvous_score(key: Column, path: str, weight: float) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(path), key), 12) + 0.5) / 2.0**52
    return -log(uniform) / weight


def assign_shards(
    df: DataFrame, tree: ShardNode, key_col: str = "doc_id", then_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``key_col`` and ``then_by``, giving a deterministic pseudo-random
    order. Each hash range is numbered independently, then offset by the row count of the preceding
    ranges. ``df`` is scanned twice; the first scan reads only the hashed columns.

    Rows with the same key, including null, share a shard and get distinct slots. Existing ``shard``
    and ``slot`` columns are replaced; all others pass through. Empty input returns an empty result.
    """
    sort_hash = xxhash64(key_col, *then_by)
    sharded = df.select(
        struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
        select_shard(col(key_col), tree).alias("shard"),
        shiftright(sort_hash, 64 - RANGE_BITS).alias("range"),
        struct(sort_hash, key_col, *then_by).alias("order"),
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    first_slot = (F.sum("count").over(shard_window) - col("count")).alias("first_slot")
    range_offsets = (
        sharded.groupBy("shard", "range").count().select("shard", "range", first_slot)
    )
    rank = row_number().over(Window.partitionBy("shard", "range").orderBy("order"))
    return (
        sharded.withColumn("rank", rank)
        .join(materialize_lookup_table(range_offsets), ["shard", "range"])
        .select("row.*", "shard", (col("first_slot") + col("rank") - 1).alias("slot"))
    )


def write_shards(
    df: DataFrame, tree: ShardNode, output_dir: str, key_col: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet partitioned by ``shard``. ``output_dir`` must not already exist."""
    sharded = assign_shards(df, tree, key_col).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)
