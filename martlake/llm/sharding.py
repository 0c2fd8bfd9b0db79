"""Stable placement of rows in a tree of regions, racks and shards.

At every level each child draws ``ln(u) / weight`` with ``u`` hashed from the
row's key and the child's name, and the greatest draw wins. A child wins in
proportion to its weight, and when one weight changes only rows that this
child wins or loses move: everything outside the subtrees whose weights
changed stays where it was. A shard added as a region of its own therefore
takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.numbering import number_within

_UNIT = float(1 << 53)


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Leaves carry a shard number; inner nodes weigh what their children weigh."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    leaf_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.leaf_weight


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Node:
    """``shards`` equal shards, filled rack by rack and region by region.

    With whole regions in use, one more shard opens a region of its own.
    """
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = [
        Node(f"rack-{i // shards_per_rack}", tuple(leaves[i : i + shards_per_rack]))
        for i in range(0, shards, shards_per_rack)
    ]
    regions = [
        Node(f"region-{i // racks_per_region}", tuple(racks[i : i + racks_per_region]))
        for i in range(0, len(racks), racks_per_region)
    ]
    return Node("root", tuple(regions))


def _draw(key: Column, node: Node) -> Column:
    """ln(u) / weight, u in (0, 1] from 53 bits of a hash of the key and the node's name."""
    bits = F.xxhash64(key, F.lit(node.name)).bitwiseAND(F.lit((1 << 53) - 1))
    return F.log((bits + F.lit(1)) / F.lit(_UNIT)) / F.lit(float(node.weight))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` gets; a NULL key is placed like any other value."""
    if not tree.children:
        return F.lit(tree.shard)
    below = [c for c in tree.children if c.weight > 0]
    if not below:
        raise ValueError(f"no child of {tree.name} has a weight")
    if len(below) == 1:
        return shard_of(key, below[0])
    draws = [F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(below)]
    winner = F.array_max(F.array(*draws))["child"]
    if not any(c.children for c in below):
        return F.element_at(F.array(*[F.lit(c.shard) for c in below]), winner + 1)
    choice = F.when(winner == 0, shard_of(key, below[0]))
    for i, child in enumerate(below[1:], 1):
        choice = choice.when(winner == i, shard_of(key, child))
    return choice


def place_rows(docs: DataFrame, tree: Node, grown: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's shard, its slot there, and its shard once the tree has grown.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8 for its id),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... in each shard, by key) and
    ``grown_shard``. A NULL text counts as empty. Repeated rows are placed
    together and get slots of their own. An empty table gives an empty one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).cast("int").alias("shard"),
        shard_of(F.col(key), grown).cast("int").alias("grown_shard"),
    )
    return number_within(rows, "shard", [key, "text_crc32", "size"], "slot", "shards")
