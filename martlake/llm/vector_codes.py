"""Compression of vectors to a few bytes, by codebooks for their parts.

Components are small integers, so each dimension has a short dictionary of
the values that occur. The squared differences of these values to all
codebook entries are tabulated once; the distance of a part is then a lookup
for each of its dimensions and their sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components are held at this value, so that distances fit in 64 bits.
LARGEST = 1 << 26
_ROWS_AT_A_TIME = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def integers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """floor(1024 * x) of all components, a row for each vector; missing ones at the end are 0."""
    sizes = np.asarray(vectors.value_lengths())
    values = np.asarray(vectors.flatten()).astype(np.float64) * SCALE
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(values), -LARGEST, LARGEST)
    return out


def _parts(rows: np.ndarray) -> np.ndarray:
    """Rows cut into equal parts: part, row, position."""
    return rows.reshape(len(rows), PARTS, rows.shape[1] // PARTS).transpose(1, 0, 2)


def nearest_entries(rows: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest codebook entry to each row, the lower one of equals, and its squared distance."""
    total = np.zeros((len(rows), len(codebook)), np.int64)
    narrow = rows.shape[1] * int(max(np.abs(rows).max(initial=0), np.abs(codebook).max(initial=0)) * 2) ** 2 < 1 << 31
    if narrow:
        total = total.astype(np.int32)
    for column, entries in zip(rows.T, codebook.T, strict=True):
        dictionary, code = np.unique(column, return_inverse=True)
        squares = ((dictionary[:, None] - entries) ** 2).astype(total.dtype)
        total += squares[code]
    best = total.argmin(1)
    return best, total[np.arange(len(rows)), best].astype(np.int64)


def _blocks(vectors: pa.ListArray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where each block of rows starts, and its parts."""
    for start in range(0, len(vectors), _ROWS_AT_A_TIME):
        rows = integers(vectors[start : start + _ROWS_AT_A_TIME], width)
        yield start, _parts(rows)


def _sums(codebooks: np.ndarray):
    """Adds up the parts assigned to each entry, and counts them in a last position; one set of sums for each task."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, block in _blocks(batch.column(0), parts * width):
                for total, rows, codebook in zip(sums, block, codebooks, strict=True):
                    best, _ = nearest_entries(rows, codebook)
                    order = np.argsort(best, kind="stable")
                    used, first = np.unique(best[order], return_index=True)
                    total[used, :width] += np.add.reduceat(rows[order], first, axis=0)
                    total[used, width] += np.diff(first, append=len(best))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": sums.ravel()[cells]})

    return add


def improve(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape
    cells = vectors.mapInArrow(_sums(codebooks), "cell long, value long").groupBy("cell").agg(F.sum("value"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in cells.collect():  # at most one row for each number in the codebooks
        sums[cell] = value
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), codebooks)


def encode(vector: Column, codebooks: np.ndarray) -> Column:
    """struct<code, error>: two hex digits for each part, and the squared distance to what they stand for."""
    parts, _, width = codebooks.shape
    kind = pa.struct([("code", pa.string()), ("error", pa.int64())])

    @F.arrow_udf("code string, error long")
    def codes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            code, error = np.zeros((len(column), parts), np.uint8), np.zeros(len(column), np.int64)
            for start, block in _blocks(column, parts * width):
                for part, (rows, codebook) in enumerate(zip(block, codebooks, strict=True)):
                    best, distance = nearest_entries(rows, codebook)
                    code[start : start + len(best), part] = best
                    error[start : start + len(best)] += distance
            text = code.tobytes().hex()
            step = 2 * parts
            yield pa.StructArray.from_arrays(
                [pa.array([text[i : i + step] for i in range(0, len(text), step)], pa.string()), pa.array(error)],
                fields=list(kind),
            )

    return codes(vector)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Code and error of every vector: ``key``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    Components become floor(1024 * x). A vector is cut into four equal parts,
    and each part is coded as the nearest of 256 codebook entries. Codebooks
    start as the parts of the vectors with the least keys and are improved
    four times over all vectors. ``label_error`` is the sum of errors over
    the vectors with the same label, those without one together.

    Rows whose vector is NULL or has a NULL or non-finite component are left
    out. Vectors shorter than the longest one, or than a multiple of four,
    count as ending in zeros. Components beyond 65,536 count as that. Fewer
    than 256 vectors make smaller codebooks. Repeated rows are coded as often
    as they occur; rows without a key come last when codebooks start. An
    empty table gives an empty one.
    """
    kind = vectors.schema[vector].dataType
    numbers = F.col(vector)
    if not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.FloatType, T.DoubleType))):
        numbers = numbers.cast("array<double>")
    kept = vectors.select(F.col(key).alias("key"), numbers.alias("vector"), F.col(label).alias("label")).filter(
        usable(F.col("vector"))
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    codebooks = _parts(np.concatenate([integers(v, width) for v in first.column(0).chunks] or [np.zeros((0, width), np.int64)]))
    if codebooks.size:
        for _ in range(ROUNDS):
            codebooks = improve(kept.select("vector"), codebooks)
    coded = stored(kept.select("key", "label", encode(F.col("vector"), codebooks).alias("c")).select("key", "label", "c.*"), "codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        F.col("key").alias(key),
        "code",
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
