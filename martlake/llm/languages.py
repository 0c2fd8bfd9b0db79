"""Language identification that follows changes of language inside a text.

Every word is scored under each language by its letter trigrams. Languages
that are not written in the word's script are ruled out first. The best path
through the words, with a penalty for each change of language, then labels
spans of one language. The text's language is the one whose spans hold most
letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.sequences import best_path

#: First code point of each run of scripts, and the script there. 0 is shared by all scripts.
SCRIPT_STARTS = (
    (0x0000, 0),
    (0x0041, 1),
    (0x005B, 0),
    (0x0061, 1),
    (0x007B, 0),
    (0x00AA, 1),
    (0x00AB, 0),
    (0x00C0, 1),
    (0x0250, 1),
    (0x02B0, 0),
    (0x0370, 2),
    (0x0400, 3),
    (0x0530, 4),
    (0x0590, 5),
    (0x0600, 6),
    (0x0900, 7),
    (0x0E00, 8),
    (0x10A0, 9),
    (0x1100, 10),
    (0x1E00, 1),
    (0x1F00, 2),
    (0x2000, 0),
    (0x3040, 11),
    (0x3100, 12),
    (0xAC00, 10),
    (0xD7B0, 0),
    (0xF900, 12),
    (0xFB00, 0),
    (0x20000, 12),
    (0xE0000, 0),
)
_STARTS = np.array([s for s, _ in SCRIPT_STARTS])
_SCRIPTS = np.array([s for _, s in SCRIPT_STARTS], np.uint8)
_PLANE = np.repeat(_SCRIPTS, np.diff(np.append(_STARTS, 0x110000)))

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 16
#: Characters that are labelled at a time; they bound a worker's memory.
LABELLED_CHARS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """For each language the log-probability of each hashed trigram; for each script the languages that use it."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    scripts: np.ndarray


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, each text led by a space, and where each text starts."""
    lowered = [" " + t.lower() for t in texts]
    starts = np.cumsum([0] + [len(t) for t in lowered])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, starts


def _trigrams(points: np.ndarray, script: np.ndarray) -> np.ndarray:
    """Bucket of the trigram centred on each code point; anything but letters counts as a space."""
    c = np.where(script > 0, points, 32).astype(np.uint32)
    left = np.concatenate([[np.uint32(32)], c[:-1]])
    right = np.concatenate([c[1:], [np.uint32(32)]])
    mixed = left * np.uint32(0x9E3779B1) + c * np.uint32(0x85EBCA6B) + right * np.uint32(0xC2B2AE35)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def learn_languages(labelled: DataFrame, text: str, lang: str, key: str, sample_rows: int = 4000) -> LanguageModel:
    """Learn from ``sample_rows`` of the rows that have both a text and a language.

    The sample is drawn by a hash of ``key``, so it is the same every time.
    Only trigram counts reach the driver: one vector per language and task.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    chosen = rows.select(F.col(key).alias("_k")).orderBy(F.xxhash64("_k"), "_k").limit(sample_rows)
    sample = rows.select(F.col(key).alias("_k"), F.col(text).alias("_t"), F.col(lang).cast("string").alias("_l"))
    sample = sample.join(F.broadcast(chosen), "_k", "left_semi").select("_l", "_t").coalesce(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                points, _ = _letters([one])
                script = _PLANE[points]
                found = np.bincount(_trigrams(points, script)[script > 0], minlength=TRIGRAM_BUCKETS)
                used = np.bincount(script[script > 0], minlength=256)
                total = seen.setdefault(name, np.zeros(TRIGRAM_BUCKETS + 256, np.int64))
                total += np.concatenate([found, used])
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(seen), pa.string()), "counts": pa.array([c.tobytes() for c in seen.values()], pa.binary())}
        )

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    names = tuple(sorted(totals))
    if not names:
        return LanguageModel((), np.zeros((0, TRIGRAM_BUCKETS), np.float32), np.zeros((256, 0), bool))
    counts = np.stack([totals[n] for n in names], 1)
    trigrams, scripts = counts[:TRIGRAM_BUCKETS] + 0.1, counts[TRIGRAM_BUCKETS:]
    in_use = scripts > 0.01 * scripts.sum(0)
    in_use[0] = True
    return LanguageModel(names, np.ascontiguousarray(np.log(trigrams / trigrams.sum(0)).T, np.float32), in_use)


def _word_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of every word under every language, letters of every word, and words of every text."""
    points, starts = _letters(texts)
    script = _PLANE[points]
    letter = script > 0
    word_starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    words = np.diff(np.searchsorted(word_starts, starts))
    if not len(word_starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64), words
    buckets = _trigrams(points, script)
    scores = np.stack([np.add.reduceat(np.where(letter, one[buckets], 0), word_starts) for one in model.trigrams], 1)
    written = model.scripts[script[word_starts]]
    written |= ~written.any(1, keepdims=True)
    scores[~written] -= 1e4
    return scores, np.add.reduceat(letter, word_starts, dtype=np.int64), words


def label_spans(texts: list[str], model: LanguageModel, switching_penalty: float) -> list[list[tuple[int, int, int, float]]]:
    """For each text its spans: language number, first word, number of letters, log-probability. Texts without letters have none.

    Texts of about the same length are labelled together, because that takes
    as many steps as the longest of them has words.
    """
    by_length = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    spans: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    done = 0
    for chunk in chunks([texts[i] for i in by_length], LABELLED_CHARS):
        for i, found in enumerate(_chunk_spans(chunk, model, switching_penalty), done):
            spans[by_length[i]] = found
        done += len(chunk)
    return spans


def _chunk_spans(texts: list[str], model: LanguageModel, switching_penalty: float) -> list[list[tuple[int, int, int, float]]]:
    scores, letters, words = _word_scores(texts, model)
    spans: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    if not len(scores):
        return spans
    labels = best_path(scores, words, switching_penalty)
    bounds = np.concatenate([[0], np.cumsum(words)])
    new_span = np.concatenate([[True], labels[1:] != labels[:-1]])
    new_span[bounds[bounds < len(labels)]] = True
    span_starts = np.flatnonzero(new_span)
    span_letters = np.add.reduceat(letters, span_starts)
    span_scores = np.add.reduceat(scores[np.arange(len(labels)), labels], span_starts, dtype=np.float64)
    of_text = np.searchsorted(bounds, span_starts, side="right") - 1
    first_words = span_starts - bounds[of_text]
    for i, *span in zip(
        of_text.tolist(),
        labels[span_starts].tolist(),
        first_words.tolist(),
        span_letters.tolist(),
        span_scores.tolist(),
        strict=True,
    ):
        spans[i].append(tuple(span))
    return spans


def chunks(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters together, or of one longer text."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > most:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def language_of(text: Column, model: LanguageModel, switching_penalty: float = 12.0) -> Column:
    """A struct: ``lang``, ``score`` (its share of the letters), ``spans`` (lang, first_word, letters) and ``fit``.

    ``fit`` is the log-probability of a letter, on average, when each span is
    read in its own language; so texts in several learned languages fit too,
    and letters of a script that no learned language uses fit worst. It is
    NULL for texts without spans.

    A text that is NULL, empty or without a letter is ``und`` with score 0
    and no spans; so is every text when no language was learned. A text whose
    letters all lie outside the known scripts gets the first language, with
    score 0. Ties go to the language first in the alphabet.
    """
    names = model.languages
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("letters", pa.int32())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span)), ("fit", pa.float64())])

    @F.arrow_udf("lang: string, score: double, spans: array<struct<lang: string, first_word: int, letters: int>>, fit: double")
    def identify(column: pa.Array) -> pa.Array:
        found = []
        texts = [t or "" for t in column.to_pylist()]
        if not names:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts], kind)
        for one, spans in zip(texts, label_spans(texts, model, switching_penalty), strict=True):
            if not any(map(str.isalpha, one)):
                found.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
                continue
            if not spans:
                found.append({"lang": names[0], "score": 0.0, "spans": []})
                continue
            totals = np.bincount([s[0] for s in spans], [s[2] for s in spans], len(names))
            best = int(totals.argmax())
            found.append(
                {
                    "lang": names[best],
                    "score": float(totals[best] / totals.sum()),
                    "spans": [{"lang": names[n], "first_word": w, "letters": size} for n, w, size, _ in spans],
                    "fit": sum(s[3] for s in spans) / float(totals.sum()),
                }
            )
        return pa.array(found, kind)

    return identify(text)
