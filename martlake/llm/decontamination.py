"""Passages of benchmark items inside documents.

Every run of ``window`` words of an item is hashed; documents are scanned for
windows with the same hashes, and a hit is confirmed word by word. The hashed
windows of one block of items are sent to every task. A block has a fixed
size, so a larger benchmark means more blocks, not more memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A-Z to a-z; digits, a-z and all bytes of other scripts stay; the rest separates words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Bytes of item texts in one block.
BLOCK_BYTES = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPAN = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word numbers."""
    n = len(ids) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _FACTOR + ids[i : i + n] + np.uint64(1)
    return out ^ (out >> np.uint64(31))


class Windows:
    """The windows of a block of items, by hash of their word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words(text)]
            for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
                found[tuple(ids[start : start + window])].add(name)
        self.items = {ids: sorted(names) for ids, names in found.items()}
        by_size: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for ids in self.items:
            by_size[len(ids)].append(ids)
        self.hashes = {
            size: np.sort(np.concatenate([_rolling(np.array(ids, np.uint64), size) for ids in some]))
            for size, some in by_size.items()
        }

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of words (first, end) inside a window that occurs, and the items of these windows."""
        number = self.numbers.get
        ids = np.fromiter((number(w, -1) for w in found), np.int64, len(found))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else []
            if not len(starts):
                continue
            rolled = _rolling(ids.astype(np.uint64), size)[starts]
            near = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for start in starts[hashes[near] == rolled].tolist():
                names = self.items.get(tuple(ids[start : start + size].tolist()))
                if names:
                    items.update(names)
                    spans.append((start, start + size))
        merged: list[tuple[int, int]] = []
        for first, end in sorted(spans):
            if merged and first <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((first, end))
        return merged, items


def item_blocks(
    benchmark: DataFrame, window: int = 10, item: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> list[Windows]:
    """The benchmark's windows, in blocks of about ``block_bytes`` of text. Items without an id or words are left out."""
    rows = benchmark.select(F.col(item).cast("string").alias("i"), F.col(text).cast("binary").alias("t")).dropna()
    blocks: list[Windows] = []
    some: list[tuple[str, bytes]] = []
    size = 0
    for row in rows.toLocalIterator():
        some.append((row.i, bytes(row.t)))
        size += len(row.t)
        if size >= block_bytes:
            blocks.append(Windows(some, window))
            some, size = [], 0
    return [*blocks, Windows(some, window)] if some or not blocks else blocks


def _scan(text: Column, windows: Windows) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("n_words: long, spans: array<struct<first_word: int, end_word: int>>, items: array<string>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for one in column.to_pylist():
                found = words(one)
                spans, items = windows.find(found)
                named = [{"first_word": a, "end_word": b} for a, b in spans]
                rows.append({"n_words": len(found), "spans": named, "items": sorted(items)})
            yield pa.array(rows, kind)

    return scan(text.cast("binary"))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word")
        )
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    empty = F.array().cast("array<struct<first_word: int, end_word: int>>")
    return F.aggregate(F.array_sort(spans), empty, add)


def find_overlaps(text: Column, blocks: list[Windows]) -> Column:
    """A struct: ``n_words``, ``spans`` of words inside occurring windows, and the sorted ``items`` they are from.

    NULL and empty texts have no words. Items that share a window all count.
    """
    found = [_scan(text, windows) for windows in blocks]
    if len(found) == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        _merged(F.flatten(F.array(*[f["spans"] for f in found]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found])))).alias("items"),
    )


def overlap_digest(items: Column) -> Column:
    """SHA-256, in lower-case hex, of the item ids, sorted as text and joined by commas."""
    return F.sha2(F.concat_ws(",", items).cast("binary"), 256)


def items_sha256(names: list[str]) -> str:
    """What ``overlap_digest`` gives for ``names``."""
    return hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
