"""Dynamic programming over many sequences at once.

Sequences of different lengths are laid out step by step: first the first
item of every sequence, then every second item, and so on, longest sequence
first. Step ``t`` is then one contiguous block, so the recurrences below run
once per step for all sequences instead of once per item.
"""

from __future__ import annotations

import numpy as np


class Steps:
    """The step-by-step layout of sequences with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        by_length = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        #: How many sequences have an item at each step.
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
        self.bounds = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)
        rank = np.arange(int(lengths.sum())) - np.repeat(self.bounds[:-1], self.active)
        step = np.repeat(np.arange(longest), self.active)
        #: Where the items of the layout lie in the flat order of the sequences.
        self.order = starts[by_length][rank] + step

    def blocks(self) -> list[tuple[int, int]]:
        return list(zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True))


def best_path(scores: np.ndarray, lengths: np.ndarray, switching_penalty: float) -> np.ndarray:
    """The best label of each item, when changing the label between items costs ``switching_penalty``.

    ``scores`` has one row per item and one column per label.
    """
    steps = Steps(lengths)
    blocks = steps.blocks()
    laid = scores[steps.order]
    value = np.empty_like(laid)
    for t, (lo, hi) in enumerate(blocks):
        if t == 0:
            value[lo:hi] = laid[lo:hi]
        else:
            start = blocks[t - 1][0]
            before = value[start : start + hi - lo]
            np.maximum(before, before.max(1, keepdims=True) - switching_penalty, out=value[lo:hi])
            value[lo:hi] += laid[lo:hi]
    best = value.argmax(1).astype(np.int16)
    change = value.max(1) - switching_penalty
    labels = best.copy()
    rows = np.arange(len(laid))
    for t in range(len(blocks) - 1, 0, -1):
        (lo, hi), start = blocks[t], blocks[t - 1][0]
        end = start + hi - lo
        after = labels[lo:hi]
        labels[start:end] = np.where(change[start:end] > value[rows[start:end], after], best[start:end], after)
    flat = np.empty(len(laid), np.int16)
    flat[steps.order] = labels
    return flat


def marginals(scores: np.ndarray, transitions: np.ndarray, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over the layout ``steps``, with ``scores`` in its order.

    Returns the probability of each label at each item, and the expected
    number of times each label follows each other one.
    """
    k = scores.shape[1]
    blocks = steps.blocks()
    weights = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    move = np.exp(transitions)
    forward = np.empty_like(weights)
    backward = np.ones_like(weights)
    for t, (lo, hi) in enumerate(blocks):
        before = forward[blocks[t - 1][0] : blocks[t - 1][0] + hi - lo] @ move if t else 1.0
        reached = before * weights[lo:hi]
        forward[lo:hi] = reached / reached.sum(1, keepdims=True)
    pairs = np.zeros((k, k))
    for t in range(len(blocks) - 1, 0, -1):
        (lo, hi), start = blocks[t], blocks[t - 1][0]
        ahead = weights[lo:hi] * backward[lo:hi]
        seen = ahead @ move.T
        backward[start : start + hi - lo] = seen / seen.sum(1, keepdims=True)
        joint = forward[start : start + hi - lo, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    each = forward * backward
    return each / each.sum(1, keepdims=True), pairs
