"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features describe how it is written (letters,
capitals, digits, symbols, repeated words, length) and how its neighbours
are. The chain's forward-backward marginals give each line's probability of
being good, and their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.sequences import Steps, marginals

#: Kinds of bytes that are counted in each line.
_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "stop": b".,;:?'()-",
    "bang": b"!",
    "bar": b"|",
    "symbol": b"\"#$%&*+/<=>@[\\]^_`{}~",
}
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[np.frombuffer(_bytes, np.uint8)] = _i
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 40, 256)
OWN_FEATURES = len(_KINDS) + 4
FEATURES = 3 * OWN_FEATURES + 1
#: Bytes handled at a time; bounds a worker's memory.
CHUNK_BYTES = 4_000_000


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for a good line, label changes, and the scaling of features and scores."""

    weights: np.ndarray
    transitions: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, bytes of every line, and lines of every text. An empty text is one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines_of = np.diff(np.concatenate([[0], np.searchsorted(ends, text_ends) + 1]))
    length = (ends - starts).astype(np.float64)
    kind = _KIND_OF[data]
    size = length + 16  # short lines say little
    columns = [np.add.reduceat((kind == i).astype(np.int32), starts) / size for i in range(len(_KINDS))]
    gap = (kind == 3) | (data == 10)
    word_starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    words = np.zeros(len(ends))
    repeats = np.zeros(len(ends))
    capitals = np.zeros(len(ends))
    marked = np.zeros(len(ends))
    if len(word_starts):
        line = np.searchsorted(ends, word_starts)
        words = np.bincount(line, minlength=len(ends)).astype(float)
        value = np.add.reduceat(np.where(gap, 0, _BYTE_VALUES[data]), word_starts)
        same = (value[1:] == value[:-1]) & (line[1:] == line[:-1])
        repeats = np.bincount(line[1:][same], minlength=len(ends)) / (words + 8)
        capitals = np.bincount(line[kind[word_starts] == 1], minlength=len(ends)) / (words + 8)
        word_ends = np.flatnonzero(gap[1:] & ~gap[:-1])
        odd = np.isin(kind[word_ends], (5, 6, 7))
        marked = np.bincount(line[odd], minlength=len(ends)) / (words + 8)
    columns += [repeats, capitals, marked, (length == 0).astype(float)]
    own = np.stack(columns, 1)
    first = np.zeros(len(ends), bool)
    first[np.cumsum(lines_of) - lines_of] = True
    last = np.concatenate([first[1:], [True]])
    before = np.where(first[:, None], own, np.concatenate([own[:1], own[:-1]]))
    after = np.where(last[:, None], own, np.concatenate([own[1:], own[-1:]]))
    return np.concatenate([own, before, after, np.ones((len(own), 1))], 1).astype(np.float32), length, lines_of


def _scaled(features: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / spread, -8, 8)


def _emissions(features: np.ndarray, model: LineModel) -> np.ndarray:
    good = _scaled(features, model.mean, model.spread) @ model.weights
    return np.stack([np.zeros_like(good), good], 1)


def fit_lines(
    features: np.ndarray, lines_of: np.ndarray, good: np.ndarray, rounds: int = 300, decay: float = 1e-3
) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of the lines' labels, each line labelled as its text is."""
    mean, spread = features.mean(0), features.std(0) + 0.02
    mean[-1], spread[-1] = 0, 1
    steps = Steps(lines_of)
    laid = _scaled(features, mean, spread)[steps.order].astype(np.float64)
    label = np.repeat(good.astype(np.int64), lines_of)[steps.order]
    pair_counts = np.zeros((2, 2))
    np.add.at(pair_counts, (good.astype(int), good.astype(int)), lines_of - 1)
    share = 1 / np.repeat(lines_of, lines_of)[steps.order]
    weights, transitions = np.zeros(features.shape[1]), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros((2, 2))]
    scale = [np.zeros_like(weights), np.zeros((2, 2))]
    for i in range(1, rounds + 1):
        score = laid @ weights
        each, pairs = marginals(np.stack([np.zeros_like(score), score], 1), transitions, steps)
        slopes = [
            ((label - each[:, 1]) * share) @ laid / len(good) - decay * weights,
            (pair_counts - pairs) / max(lines_of.sum(), 1) - decay * transitions,
        ]
        for value, slope, m, s in zip((weights, transitions), slopes, momentum, scale, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            value += 0.05 * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-9)
    return LineModel(weights, transitions, mean, spread)


def score_texts(texts: list[bytes], model: LineModel) -> np.ndarray:
    """The length-weighted share of good lines of each text; an empty text is judged as one empty line."""
    features, length, lines_of = line_features(texts)
    steps = Steps(lines_of)
    each, _ = marginals(_emissions(features, model)[steps.order], model.transitions, steps)
    good = np.empty(len(each))
    good[steps.order] = each[:, 1]
    starts = np.cumsum(lines_of) - lines_of
    weight = length + 1
    return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 4000
) -> LineModel:
    """Fit the field on ``sample_rows`` labelled texts, drawn by a hash of ``key``.

    Only the lines' features of the sample reach the driver. Without any
    labelled text every document scores one half.
    """
    known = labels.select(F.col(key).alias("_k"), F.col(label).alias("_y")).filter("_k is not null and _y is not null")
    rows = docs.select(F.col(key).alias("_k"), F.col(text).alias("_t"))
    chosen = rows.select("_k").join(known, "_k").orderBy(F.xxhash64("_k"), "_k").limit(sample_rows)
    sample = rows.join(F.broadcast(chosen), "_k").select("_y", F.coalesce("_t", F.lit("")).cast("binary").alias("_t"))

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([line_features([t])[0].tobytes() for t in column.to_pylist()], pa.binary())

    found = sample.select("_y", features("_t").alias("_f")).toArrow()
    if not found.num_rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(FEATURES), np.ones(FEATURES))
    lines = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in found.column("_f").to_pylist()]
    good = np.array(found.column("_y").to_pylist()) == 1
    return fit_lines(np.concatenate(lines), np.array([len(x) for x in lines]), good)


def quality_of(text: Column, model: LineModel) -> Column:
    """The probability, 0 to 1, that a text is good. NULL counts as an empty text, which is one empty line."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [score_texts(chunk, model) for chunk in _chunks(column.to_pylist())]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.coalesce(text, F.lit("")).cast("binary"))
