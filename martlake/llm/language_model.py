"""A word bigram model of a corpus, and the probability it gives to each text.

Documents are dealt into blocks. Each block sends every word and word pair it
has, once, to the shard that adds up its counts over all blocks, and gets the
totals back. From them it builds the part of the model that its own texts can
ask for: a trie with a level of words and a level of their successors. Lists
of successors are sorted and stored in Elias-Fano form behind monotone
pointers; probabilities are smoothed and quantised. So the model never has to
fit anywhere as a whole, however large the corpus is.

A pair's probability is ``(c(uw) + m(u) p(w)) / (c(u) + m(u))`` where ``p`` is
the word's own smoothed probability and ``m(u) = BACKOFF * c(u) ** GROWTH``
grows as the number of different successors of a word does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.elias_fano import EliasFano, Levels
from martlake.llm.shingles import LOWER, WordHashes, mix

#: Text in a block; a worker needs about twenty times as much memory.
BLOCK_BYTES = 8 << 20
BACKOFF = 3.0
GROWTH = 0.9
#: Added to every count of a word.
ADDED = 0.1
#: Steps of the quantised logarithms per power of ten.
STEPS = 4096
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


class _Texts:
    """Words of a block's texts as numbers; number 0 ends a text, and stands for its start as a context."""

    def __init__(self, texts: list[bytes | None]):
        numbers: dict[bytes, int] = {}
        parts = []
        for text in texts:
            words = (text or b"").translate(LOWER).split()
            parts.append(
                np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
            )
        self.lengths = np.array([len(p) + 1 for p in parts], np.int64)
        ends = np.cumsum(self.lengths) - 1
        self.words = np.zeros(int(self.lengths.sum()), np.int64)
        filled = np.ones(len(self.words), bool)
        filled[ends] = False
        self.words[filled] = np.concatenate(parts) if parts else 0
        self.contexts = np.concatenate([[0], self.words[:-1]])
        self.size = len(numbers) + 1
        self.pairs, self.pair_of = np.unique(self.contexts * self.size + self.words, return_inverse=True)
        hashes = np.concatenate([[_END], WordHashes().of(list(numbers))]).astype(np.uint64)
        before = hashes.copy()
        before[0] = _START
        pair_hashes = mix(before[self.pairs // self.size] * np.uint64(3) + hashes[self.pairs % self.size])
        #: One key for each word and pair; the last bit tells them apart.
        self.keys = np.concatenate([mix(hashes) & ~np.uint64(1), pair_hashes | np.uint64(1)])
        self.order = np.argsort(self.keys, kind="stable")


def _counted(shards: int):
    """What a block has: for each shard its sorted keys, and their counts in training texts."""

    def count(table: pa.Table) -> pa.Table:
        texts = _Texts(table.column("_text").to_pylist())
        training = np.repeat(np.array(table.column("_training").to_pylist(), bool), texts.lengths)
        words = np.bincount(texts.words[training], minlength=texts.size)
        pairs = np.bincount(texts.pair_of[training], minlength=len(texts.pairs))
        keys = texts.keys[texts.order]
        counts = np.concatenate([words, pairs])[texts.order].astype("<u4")
        bounds = _bounds(keys, shards)
        return pa.table(
            {
                "shard": pa.array(range(shards), pa.int32()),
                "_block": pa.array([table.column("_block")[0].as_py()] * shards, pa.int32()),
                "keys": pa.array([keys[a:b].tobytes() for a, b in bounds], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary()),
            }
        )

    return count


def _bounds(keys: np.ndarray, shards: int) -> list[tuple[int, int]]:
    """Where the keys of each shard lie: shards share the range of keys evenly."""
    firsts = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, firsts).tolist(), len(keys)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _totals(table: pa.Table) -> pa.Table:
    """The counts of a shard's keys over all blocks, for each block in the order of its keys."""
    keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in table.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype("<u8")
    words = total[(distinct & np.uint64(1)) == 0]
    ends = np.cumsum([len(k) for k in keys])
    n = table.num_rows
    return pa.table(
        {
            "_block": table.column("_block").combine_chunks(),
            "shard": table.column("shard").combine_chunks(),
            "totals": pa.array([total[place[e - len(k) : e]].tobytes() for e, k in zip(ends, keys, strict=True)], pa.binary()),
            "tokens": pa.array([int(words.sum())] * n, pa.int64()),
            "words": pa.array([int((words > 0).sum())] * n, pa.int64()),
        }
    )


def _quantised(logarithms: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-logarithms * STEPS), 65535).astype(np.uint16)


class Trie:
    """Words with their probabilities, and behind each word its successors with theirs."""

    def __init__(self, word_logs: np.ndarray, backoff_logs: np.ndarray, pairs: np.ndarray, pair_logs: np.ndarray):
        levels = Levels()
        self._size = len(word_logs)
        self._words = levels.keep(_quantised(word_logs))
        self._backoff = levels.keep(_quantised(backoff_logs))
        self._pair_logs = levels.keep(_quantised(pair_logs))
        firsts = np.searchsorted(pairs, np.arange(self._size + 1) * self._size)
        self._pointers = EliasFano(firsts, len(pairs) + 1, levels)
        self._successors = EliasFano(pairs, self._size**2, levels)

    def log10(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word after its context."""
        pointers = self._pointers.values().astype(np.int64)
        wanted = contexts * self._size + words
        place, known = self._successors.find(wanted, pointers[contexts], pointers[contexts + 1])
        steps = self._backoff[contexts].astype(np.int64) + self._words[words]
        steps[known] = self._pair_logs[place[known]]
        return -steps / STEPS


def _scored(kind: pa.DataType):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Texts(table.column("_text").to_pylist())
        answers = answers.sort_by("shard")
        total = np.empty(len(texts.keys), np.int64)
        total[texts.order] = np.concatenate([np.frombuffer(t, "<u8") for t in answers.column("totals").to_pylist()])
        tokens, words = (int(np.sum(answers.column(c).to_numpy())) for c in ("tokens", "words"))
        counts, pair_counts = total[: texts.size], total[texts.size :]
        own = (counts + ADDED) / (tokens + ADDED * (words + 1))
        backoff = BACKOFF * np.maximum(counts, 1) ** GROWTH
        seen = pair_counts > 0
        pairs = texts.pairs[seen]
        context, word = pairs // texts.size, pairs % texts.size
        joint = (pair_counts[seen] + backoff[context] * own[word]) / (counts[context] + backoff[context])
        trie = Trie(np.log10(own), np.log10(backoff / (counts + backoff)), pairs, np.log10(joint))
        pair_scores = trie.log10(texts.pairs // texts.size, texts.pairs % texts.size)
        text = np.repeat(np.arange(table.num_rows), texts.lengths)
        sums = [np.bincount(text, v, table.num_rows) for v in (np.log10(own)[texts.words], pair_scores[texts.pair_of])]
        known = np.bincount(text, counts[texts.words] > 0, table.num_rows).astype(np.int64)
        return pa.table(
            {
                "_key": table.column("_key").cast(kind),
                "n_tokens": pa.array(texts.lengths, pa.int64()),
                "n_known": pa.array(known, pa.int64()),
                "train_tokens": pa.array([tokens] * table.num_rows, pa.int64()),
                "base_score": pa.array(sums[0], pa.float64()),
                "score": pa.array(sums[1], pa.float64()),
            }
        )

    return score


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 of the probability of every text under a model of the ``training`` rows.

    Words are what white space separates, with A-Z in lower case; every text
    ends with one more token. Returns ``key``, ``n_tokens``, ``n_known`` (how
    many occur in training texts), ``train_tokens`` (how many there are in
    all), ``base_score`` (from the words alone) and ``score``. NULL and empty
    texts are one ending token. ``key`` is a number or a string and may repeat
    or be NULL; each row is scored for itself. Without training rows all words
    are equally likely.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(content).cast("long")), F.lit(0))).first()[0]
    blocks = int(size) // BLOCK_BYTES + 1
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(key), F.octet_length(content)), F.lit(blocks)).cast("int").alias("_block"),
        F.col(key).alias("_key"),
        F.coalesce(training, F.lit(False)).alias("_training"),
        content.cast("binary").alias("_text"),
    )
    counted = rows.groupBy("_block").applyInArrow(_counted(blocks), "shard int, _block int, keys binary, counts binary")
    answers = counted.groupBy("shard").applyInArrow(
        _totals, "_block int, shard int, totals binary, tokens long, words long"
    )
    kind = rows.schema["_key"].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    columns = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = rows.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(_scored(arrow), f"_key {kind}, {columns}")
    return scored.withColumnRenamed("_key", key)
