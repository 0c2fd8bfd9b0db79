"""Hashed word shingles and min-max signatures, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

#: A-Z to a-z, every other byte as it is.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_VOCABULARY_ROWS = 1_000_000
_BLOCK = 1 << 15
_MASK = (1 << 64) - 1


class WordHashes(dict):
    """64-bit hash of each word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _VOCABULARY_ROWS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a text.

    Words are what white space separates, with A-Z in lower case. A text with
    fewer words is one shingle; one without words has none.
    """
    words = hashes.of((text or b"").translate(LOWER).split())
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    out = np.full(n, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        out = mix(out + words[i : i + n])
    return np.unique(out)


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20).integers(0, _MASK, (2, count), np.uint64, endpoint=True)
    return drawn[0] | np.uint64(1), drawn[1]


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """``bands`` keys for each set; two sets share one with the probability of ``rows`` equal signature values.

    Every permutation gives two signature values, the least and the greatest
    hash, which both are equal with a probability of the sets' similarity.
    Even bands hold least values, odd bands greatest ones. Sets may not be
    empty.
    """
    groups = (bands + 1) // 2
    factors, shifts = _permutations(groups * rows)
    keys = np.zeros((len(sets), groups * 2), np.uint64)
    for lo, hi in _blocks([len(s) for s in sets]):
        values = np.concatenate(sets[lo:hi])
        sizes = np.array([len(s) for s in sets[lo:hi]])
        starts = np.cumsum(sizes) - sizes
        for i in range(groups * rows):
            permuted = values * factors[i] + shifts[i]
            group = 2 * (i // rows)
            for band, extreme in ((group, np.minimum), (group + 1, np.maximum)):
                keys[lo:hi, band] = mix(keys[lo:hi, band] + extreme.reduceat(permuted, starts))
    return mix(keys + np.arange(groups * 2, dtype=np.uint64))[:, :bands]


def _blocks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > _BLOCK:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
