"""Groups of vectors that point in nearly the same direction.

Equal vectors are merged first. The others meet in the cells of lattice
tables, where they are compared in double precision. A pair that shares
several cells is counted in one of them only. Cells with many vectors are cut
into blocks, and each pair of blocks is compared by a task of its own, so no
cell has a limit and none fills a task. Tasks return how many links each
vector has and a forest of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm import lattice
from martlake.llm.vector_codes import usable
from martlake.operators.graph import connected_components
from martlake.session import stored

#: Vectors of one cell that a task holds in a block; a pair of blocks is compared at a time.
BLOCK_ROWS = 1000
_PAIRS_AT_A_TIME = 1 << 16


def unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one in double precision, padded with zeros, and how many components each has."""
    sizes = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(vectors), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    rows /= np.abs(rows).max(1, initial=0, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True)), sizes


def _cells(vector: Column, tables: lattice.Tables) -> Column:
    @F.arrow_udf("array<long>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.array([], pa.list_(pa.int64()))]
            for start in range(0, len(column), 1024):
                found = lattice.cells(unit_vectors(column[start : start + 1024])[0], tables)
                rows = found.reshape(len(found), -1)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                parts.append(pa.ListArray.from_arrays(offsets, rows.ravel()))
            yield pa.concat_arrays(parts)

    return find(vector)


def _pairs(tile: np.ndarray, block: np.ndarray, crossed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows to compare: those of one tile, and of different blocks where the tile crosses two."""
    size = np.diff(np.flatnonzero(np.append(np.diff(tile, prepend=tile[:1] - 1) != 0, True)))
    last = np.repeat(np.cumsum(size), size)
    firsts, seconds, waiting = [], [], 0
    for apart in range(1, size.max(initial=0)):
        first = np.flatnonzero(np.arange(len(tile)) + apart < last)
        second = first + apart
        wanted = ~crossed[first] | (block[first] != block[second])
        firsts.append(first[wanted])
        seconds.append(second[wanted])
        waiting += len(firsts[-1])
        if waiting > _PAIRS_AT_A_TIME:
            yield np.concatenate(firsts), np.concatenate(seconds)
            firsts, seconds, waiting = [], [], 0
    if waiting:
        yield np.concatenate(firsts), np.concatenate(seconds)


def _least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows of cells (row, table, 2), the least cell that both have."""
    none = np.iinfo(np.int64).max
    least = np.full(len(a), none)
    for table in range(a.shape[1]):
        for i in range(2):
            for j in range(2):
                cell = a[:, table, i]
                np.minimum(least, np.where(cell == b[:, table, j], cell, none), out=least)
    return least


def _join_groups(rows: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each row, the least row that the pairs connect it with."""
    least = np.arange(rows)
    while True:
        before = least.copy()
        lower = np.minimum(least[first], least[second])
        np.minimum.at(least, first, lower)
        np.minimum.at(least, second, lower)
        least = least[least]
        if (least == before).all():
            return least


def _links(tables: lattice.Tables, cosine: float):
    """Compares the vectors of each tile; the rows of a tile come one after the other."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile, cell, block, crossed, node, copies = (rows.column(i).to_numpy() for i in range(6))
        vectors, sizes = unit_vectors(rows.column(6).combine_chunks())
        links = np.zeros(len(tile), np.int64)
        kept = []
        for first, second in _pairs(tile, block, crossed):
            near = np.einsum("ij,ij->i", vectors[first], vectors[second]) >= cosine
            near &= sizes[first] == sizes[second]
            first, second = first[near], second[near]
            if not len(first):
                continue
            linked, place = np.unique(np.concatenate([first, second]), return_inverse=True)
            cells = lattice.cells(vectors[linked], tables)
            here = _least_shared(cells[place[: len(first)]], cells[place[len(first) :]]) == cell[first]
            first, second = first[here], second[here]
            np.add.at(links, first, copies[second])
            np.add.at(links, second, copies[first])
            kept.append((first, second))
        first, second = (np.concatenate(side) for side in zip(*kept, strict=True)) if kept else (tile[:0], tile[:0])
        least = _join_groups(len(tile), first, second)
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_pydict({"node": node[found], "root": node[least[found]], "links": links[found]})

    def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            tile = rows.column(0).to_numpy()
            done = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            if done:
                yield compare(rows.slice(0, done))
            rest = rows.slice(done)
        if rest is not None and len(rest):
            yield compare(rest)

    return whole_tiles


def _links_in_cells(nodes: DataFrame, tables: lattice.Tables, cosine: float) -> DataFrame:
    """``node``, ``root``, ``links``: links found, in parts to be added up, and edges that connect what they connect."""
    entries = nodes.select("node", F.explode(_cells(F.col("vector"), tables)).alias("cell"))
    shared = stored(entries.groupBy("cell").count().filter("count > 1"), "shared-cells")
    members = entries.join(shared, "cell").select(
        "node", "cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = placed.select("*", other).select(
        F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        "cell",
        "block",
        (F.col("block") != F.col("other")).alias("crossed"),
        "node",
    )
    # A row meets its own block once and every other block once; only pairs of the two blocks count there.
    return (
        tiles.join(nodes, "node")
        .select("tile", "cell", "block", "crossed", "node", "copies", "vector")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_links(tables, cosine), "node long, root long, links long")
    )


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (vectors linked with it) and ``component_id``, the least key connected to it.

    Vectors are linked when their cosine is ``cosine`` or more. None below it
    is linked; of pairs exactly at it, 5 % are missed, and more similar ones
    more rarely (see ``lattice.tables_for``).

    Vectors that are NULL, empty, zero, or have NULL or non-finite components
    are linked with nothing, nor are vectors of different lengths. Rows that
    repeat a key are vectors of their own. A row without a key may be linked,
    but names no group unless nobody in it has a key. An empty table gives an
    empty one.
    """
    kind = vectors.schema[vector].dataType
    numbers = F.col(vector)
    if not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.FloatType, T.DoubleType))):
        numbers = numbers.cast("array<double>")
    comparable = usable(numbers) & F.exists(numbers, lambda x: x != 0)
    rows = stored(
        vectors.select(
            F.col(key).alias("key"),
            F.when(comparable, numbers).alias("vector"),
            F.monotonically_increasing_id().alias("row"),
        ).select("*", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(i), "vector")).alias(f"hash{i}") for i in (1, 2)]),
        "vectors",
    )
    equal = ["hash1", "hash2"]
    # Few vectors have copies, so the join below is cheap, and a vector that fills a third of the rows is one row here.
    copied = stored(
        rows.filter("hash1 is not null")
        .groupBy(*equal)
        .agg(F.min("row").alias("node"), F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1"),
        "copied-vectors",
    )
    merged = rows.join(copied, equal, "left").select(
        "row",
        "key",
        "vector",
        F.coalesce("node", "row").alias("node"),
        F.coalesce("least", "key").alias("least"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    nodes = merged.filter("vector is not null and row = node").select("node", "copies", "vector")
    tables = lattice.tables_for(rows.count(), cosine)
    links = stored(_links_in_cells(nodes, tables, cosine), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    linked = links.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    linked = linked.select("node", "links", F.coalesce("component", "node").alias("component"))
    named = merged.select("node", "least").distinct().join(linked, "node")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(named.join(least, "component").select("node", "links", "component_id"), "linked-vectors")
    return merged.join(found, "node", "left").select(
        F.col("key").alias(key),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"),
    )
