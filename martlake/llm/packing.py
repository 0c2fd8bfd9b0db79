"""Packing of tokenized documents into training sequences of a fixed length.

How pieces are packed depends only on how many there are of each length, at
most one number for each length up to the capacity. From these counts the
packing is planned once: pieces above a third of the capacity go together in
pairs, each with the longest partner that fits, and shorter pieces then fill
the tightest gap that holds them. The plan says which pieces of a length, by
their number within it, go where; a join applies it to the rows.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.numbering import number_within
from martlake.session import stored

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = b"\0\0\0\0"
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a token, in base 64, and its id on each line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def _segment_ids(text: str, tokenizer: tiktoken.Encoding) -> list[int]:
    """The ids of a text without markers.

    The splitting expression steps back once for each character of a run of
    white space, and fails on very long ones. All of such a run but the
    character before the next word is one piece, so it is merged directly.
    """
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start : run.start()])
        ids += tokenizer._encode_single_piece(text[run.start() : end])
        start = end
    return ids + tokenizer.encode_ordinary(text[start:])


def token_ids(text: str, tokenizer: tiktoken.Encoding) -> bytes:
    """The ids as little-endian 32-bit numbers. The end-of-text marker inside a text is one token."""
    if not _LONG_SPACE.search(text):
        return np.array(tokenizer.encode(text, allowed_special="all"), "<u4").tobytes()
    first, *others = (_segment_ids(segment, tokenizer) for segment in text.split(END_OF_TEXT))
    for ids in others:
        first += [tokenizer.eot_token, *ids]
    return np.array(first, "<u4").tobytes()


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """piece, start, length and CRC-32 of the pieces of a document; only the first may be shorter than ``capacity``."""
    total = len(ids) // 4
    start, end = 0, total % capacity or capacity
    if total <= capacity:
        end = total
    piece = 0
    while start < total:
        yield piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])
        piece, start, end = piece + 1, end, end + capacity


def _pieces(text: Column, ranks: bytes, capacity: int) -> Column:
    names = ("piece", "start", "length", "ids_crc32")
    kind = pa.list_(pa.struct([(n, pa.int32() if n == "piece" else pa.int64()) for n in names]))

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(ranks)
        for column in columns:
            rows = []
            for text in column.to_pylist():
                ids = token_ids(text or "", tokenizer) + SEPARATOR
                rows.append([dict(zip(names, p, strict=True)) for p in cut(ids, capacity)])
            yield pa.array(rows, kind)

    return pieces(text)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Each entry (length, first, last, each, sequence, offset) places the
    pieces numbered ``first`` to ``last`` of that length, ``each`` of them in
    a sequence, one after the other from ``offset``, in as many sequences as
    it takes from ``sequence`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    done: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    placed: list[tuple[int, int, int, int, int, int]] = []
    opened = 0

    def put(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        placed.append((length, done[length], done[length] + number - 1, each, sequence, offset))
        done[length] += number
        left[length] -= number

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            fits = (n for n in large if n <= min(length, capacity - length) and left[n] > (n == length))
            partner = next(fits, None)
            if partner is None:
                bins, filled = left[length], length
                put(length, bins, 1, opened, 0)
            elif partner == length:
                bins, filled = left[length] // 2, 2 * length
                put(length, 2 * bins, 2, opened, 0)
            else:
                bins, filled = min(left[length], left[partner]), length + partner
                put(length, bins, 1, opened, 0)
                put(partner, bins, 1, opened, length)
            gaps[capacity - filled].append((opened, bins))
            opened += bins

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, where in gaps.items() if g >= length and where), default=None)
            if gap is None:
                gap, bins = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((opened, bins))
                opened += bins
            sequence, bins = gaps[gap].pop()
            each = min(gap // length, left[length])
            used = min(bins, left[length] // each)
            put(length, used * each, each, sequence, capacity - gap)
            gaps[gap - each * length].append((sequence, used))
            if used < bins:
                gaps[gap].append((sequence + used, bins - used))
    return placed


def pack_documents(
    docs: DataFrame, ranks: bytes, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most ``capacity`` tokens.

    ``ranks`` is the content of a byte-level BPE rank file. A document is its
    token ids and a closing 0. Only documents longer than ``capacity`` are
    cut. A NULL text counts as empty and packs its closing 0. Repeated rows
    are packed as often as they occur. Sequences are filled from 0 without
    gaps. Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; nothing for an empty table.
    """
    cut_docs = docs.select(F.col(key).alias("_key"), F.explode(_pieces(F.col(text), ranks, capacity)).alias("p"))
    pieces = stored(cut_docs.select("_key", "p.*"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    spark = docs.sparkSession
    places = spark.createDataFrame(
        plan(counts, capacity), "length long, _first long, _last long, _each long, _sequence long, _offset long"
    )
    numbered = number_within(pieces, "length", ["_key", "piece", "start", "ids_crc32"], "_number", "numbered-pieces")
    within = F.col("_number") - F.col("_first")
    return (
        numbered.join(F.broadcast(places), "length")
        .filter(F.col("_number").between(F.col("_first"), F.col("_last")))
        .select(
            F.col("_key").alias(key),
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + within % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
