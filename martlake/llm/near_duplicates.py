"""Groups of near-duplicate documents.

Documents are near duplicates when their sets of word shingles overlap by a
given percentage. Equal sets are merged first. Min-max signatures, cut into
bands, then put similar sets into common buckets; sets that are connected
through buckets form a candidate group. Within each group every pair of sets
is compared in full, block by block, and only a forest of the links found
leaves a task. Copies are thus never expanded into pairs, and no bucket has a
limit.

With 5 values to a band and 24 bands, two sets with 85 % in common miss each
other in all buckets with a probability under one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.shingles import WordHashes, band_keys, mix, shingle_set
from martlake.operators.graph import connected_components
from martlake.session import stored

#: Sets compared with each other at a time; larger groups are cut into blocks of half as many.
TILE_ROWS = 800
_COLUMNS = 4096


def bands_for(percent: int, rows: int, missed: float = 1e-6) -> int:
    """Bands needed so that two sets with ``percent`` in common share no bucket with a probability of ``missed`` at most."""
    return ceil(log(missed) / log(1 - (percent / 100) ** rows))


def _signature(text: Column, shingle_words: int, bands: int, rows: int) -> Column:
    kind = pa.struct(
        [("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("bands", pa.list_(pa.int64()))]
    )

    @F.arrow_udf("n: long, a: long, b: long, bands: array<long>")
    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for column in columns:
            parts = []
            for start in range(0, len(column), 256):
                sets = [shingle_set(t, shingle_words, hashes) for t in column[start : start + 256].to_pylist()]
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(full, bands, rows).view(np.int64).tolist())
                parts.append(
                    pa.array(
                        [
                            {
                                "n": len(s),
                                "a": int(s.sum(dtype=np.uint64).view(np.int64)),
                                "b": int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                                "bands": next(keys) if len(s) else [],
                            }
                            for s in sets
                        ],
                        kind,
                    )
                )
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return sign(text.cast("binary"))


def _shingles(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("binary")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for column in columns:
            yield pa.array([shingle_set(t, shingle_words, hashes).tobytes() for t in column.to_pylist()], pa.binary())

    return sets(text.cast("binary"))


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have at least ``percent`` of their union in common."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - first)), np.float32)
        holds[owner[lo:hi], column[lo:hi] - first] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (member, root) that connect what ``linked`` connects."""
    waiting = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not waiting[root]:
            continue
        waiting[root] = False
        front = [root]
        while front:
            reached = np.flatnonzero(linked[front].any(0) & waiting)
            waiting[reached] = False
            yield from ((int(i), root) for i in reached)
            front = reached.tolist()


def _links(percent: int, number: pa.DataType):
    """Compares the sets of each tile; its rows come one after the other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, sets = None, [], []

        def found() -> pa.RecordBatch:
            pairs = list(_forest(overlaps(sets, percent))) if len(sets) > 1 else []
            src, dst = [nodes[i] for i, _ in pairs], [nodes[j] for _, j in pairs]
            return pa.RecordBatch.from_pydict({"src": pa.array(src, number), "dst": pa.array(dst, number)})

        for batch in batches:
            for key, node, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key != tile:
                    if len(sets) > 1:
                        yield found()
                    tile, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(data, np.uint64))
        if len(sets) > 1:
            yield found()

    return compare


def _verified_links(docs: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the sets of each candidate group, from comparing all of them in full.

    A group with more than half a tile of members is dealt into blocks by
    hash, and each pair of blocks is a tile of its own.
    """
    half = TILE_ROWS // 2
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # The members grow with the documents, so they are joined in the same way, by a shuffle, at every size.
    texts = docs.join(members.hint("merge"), F.col("_key") == F.col("node")).select(
        "node", "component", "blocks", "block", _shingles(F.col("_text"), shingle_words).alias("set")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = texts.select("*", other).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("tile"), "node", "set"
    )
    kind = docs.schema["_key"].dataType.simpleString()
    number = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_links(percent, number), f"src {kind}, dst {kind}")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    band_rows: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the least key connected to it.

    ``key`` is a number or a string. A text without words, or NULL, has no
    shingles and is alone; so is a row whose key is NULL, with a NULL
    component. Rows that repeat a key get a row each. An empty table gives an
    empty one.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    signed = _signature(F.col("_text"), shingle_words, bands_for(percent, band_rows), band_rows)
    signed_docs = stored(rows.select("_key", signed.alias("s")).select("_key", "s.*"), "signatures")
    filled = signed_docs.filter("n > 0 and _key is not null")
    first = filled.groupBy("n", "a", "b").agg(F.min("_key").alias("node"))
    nodes = filled.join(first.select("node").distinct(), F.col("_key") == F.col("node"), "left_semi")
    buckets = nodes.select(F.explode("bands").alias("bucket"), F.col("_key").alias("src"))
    centres = buckets.groupBy("bucket").agg(F.min("src").alias("dst"), F.max("src").alias("_max")).filter("dst < _max")
    candidates = connected_components(buckets.join(centres, "bucket").select("src", "dst"))
    groups = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    found = connected_components(_verified_links(rows, groups, shingle_words, percent))
    named = first.join(found, "node", "left").select(
        "n", "a", "b", F.coalesce("component", "node").alias("component_id")
    )
    return signed_docs.join(named, ["n", "a", "b"], "left").select(
        F.col("_key").alias(key),
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("_key").isNotNull(), F.col("component_id")).otherwise(F.col("_key")).alias("component_id"),
    )
