"""What each of five text filters removes, in every order that they can be applied in.

A document is described by which filters it fails, so a part of the corpus is
32 counts, whatever its size. Shaped as a tensor with one axis of length two
for each filter (0: passes, 1: fails), every question about an order is a
contraction: along each axis it takes the documents that pass, those that
fail, or all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import stored

#: Too short; repetitive; shouting; symbols; a copy of another document.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_ROWS_AT_A_TIME = 256


def text_failures(text: bytes) -> int:
    """The filters that depend on the text alone and that it fails, one bit for each, A the lowest."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def _failures(text: Column) -> Column:
    @F.arrow_udf("int")
    def fails(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out: list[int] = []
            for start in range(0, len(column), _ROWS_AT_A_TIME):
                out += map(text_failures, column[start : start + _ROWS_AT_A_TIME].to_pylist())
            yield pa.array(out, pa.int32())

    return fails(text.cast("binary"))


def failure_counts(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Documents by ``part`` and failed filters: ``part``, ``fails`` (one bit for each filter), ``n``, ``good``, ``toxic``."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            _failures(content).alias("fails"),
            F.sha2(content, 256).alias("digest"),
        ),
        "filter-failures",
    )
    # Only texts that occur more than once are joined back, so a text that fills a third of the rows is one row here.
    first = rows.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last")
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.coalesce(F.col("key") > F.col("first"), F.lit(False)).cast("int")
    return (
        rows.join(stored(first.drop("last"), "repeated-texts"), "digest", "left")
        .select("key", "part", (F.col("fails") + copy * 16).alias("fails"))
        .join(marks, "key", "left")
        .groupBy("part", "fails")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def audit_orders(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Every measure for every order and step.

    ``counts`` has the axes part, measure (all, good and toxic documents) and
    one for each filter. The results have the axes part, order and step.
    """
    n = len(FILTERS)
    orders = list(permutations(range(n)))

    def take(selectors: list[list[tuple[int, int]]]) -> np.ndarray:
        """The counts that each list of selectors, one for each filter, picks: part, measure, order, step."""
        axes = np.array(selectors, np.int64).reshape(len(orders), n, n, 2).transpose(2, 0, 1, 3)
        return np.einsum("pmabcde,xya,xyb,xyc,xyd,xye->pmxy", counts, *axes, optimize="greedy")

    def at_each_step(before: tuple[int, int], here: tuple[int, int], after: tuple[int, int]) -> np.ndarray:
        return take(
            [
                [here if f == order[step] else before if f in order[:step] else after for f in range(n)]
                for order in orders
                for step in range(n)
            ]
        )

    removed = at_each_step(_PASS, _FAIL, _ALL)
    failing = at_each_step(_ALL, _FAIL, _ALL)[:, 0]
    filter_at = np.array(orders)
    by_filter = np.stack([removed[:, 0][:, filter_at == f].sum(1) for f in range(n)], 1)
    return {
        "kept": at_each_step(_PASS, _PASS, _ALL)[:, 0],
        "removed": removed[:, 0],
        "redundant": failing - removed[:, 0],
        "unique_fails": at_each_step(_PASS, _FAIL, _PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": by_filter[:, filter_at],
    }


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["".join(order) for order in permutations(FILTERS)]
    steps = len(FILTERS)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_A_TIME):
            parts, cells = (c.to_pylist() for c in batch.slice(start, _ROWS_AT_A_TIME).columns)
            counts = np.zeros((len(parts), 3, 1 << steps), np.int64)
            for tensor, cell in zip(counts, cells, strict=True):
                for c in cell:
                    tensor[:, c["fails"]] = c["n"], c["good"], c["toxic"]
            # The highest bit comes first in the shape, and the first filter is the lowest bit.
            tensors = counts.reshape(len(parts), 3, *[2] * steps).transpose(0, 1, *range(steps + 1, 1, -1))
            found = audit_orders(tensors)
            rows = len(names) * steps
            columns = {
                "part": np.repeat(np.array(parts, object), rows),
                "filter_order": np.tile(np.repeat(np.array(names, object), steps), len(parts)),
                "step": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(parts) * len(names)),
            }
            yield pa.RecordBatch.from_pydict(columns | {m: found[m].ravel() for m in _MEASURES})


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """One row for each part of the corpus, order of the filters and step, with what that step does.

    ``kept`` documents remain after the step. It ``removed`` so many; others
    fail its filter too but went earlier (``redundant``); ``unique_fails``
    fail no other filter. ``good_lost`` and ``toxic_lost`` are removed
    documents that ``labels`` marks with ``quality`` or ``toxic`` 1.
    ``shapley`` sums, over all orders, what the step's filter removes.

    Filters: A, fewer than 50 words; B, under 65 % of the words distinct; C,
    over 5 % capital letters; D, any of ``#$%&*|``; E, the text of a document
    with a smaller key, removed or not. A NULL text is empty; a NULL part
    counts as an empty one. Rows that repeat a key are documents of their
    own, but no copies of each other; a row without a key is no copy. A key
    that has several labels has all their marks. An empty table gives no rows.
    """
    cells = failure_counts(docs, labels, key, text, part)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    measures = ", ".join(f"{m} long" for m in _MEASURES)
    return parts.mapInArrow(_audit, f"part string, filter_order string, step int, {measures}")
