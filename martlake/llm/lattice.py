"""Hashing of vectors to cells of the E8 lattice.

The E8 lattice is the densest packing of balls in eight dimensions, so its
cells are as round as cells can be: near points share one more often than
with a grid. Vectors are projected at random to eight dimensions at a time
and rounded to the nearest lattice point. Several points together make a
cell, and several independent tables of cells make it likely that two similar
vectors share at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from math import ceil, log

import numpy as np

from martlake.llm.shingles import mix

#: Standard deviation of the projections of unit vectors, in lattice units, is one over this.
CELL_WIDTH = 2.5
_SAMPLES = 20_000


@dataclass(frozen=True)
class Tables:
    """``tables`` independent tables whose cells are made of ``points`` lattice points each."""

    tables: int
    points: int


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of eight numbers: the nearest lattice point, a neighbour next to it, and how much further that is.

    The lattice is the points with an even sum of whole coordinates, and the
    same shifted by a half in every direction. The neighbour is the nearest
    point of the other half.
    """
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    further = ((x - half) ** 2).sum(1) - ((x - whole) ** 2).sum(1)
    first = (further >= 0)[:, None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(further)


@cache
def _drawn(size: int, tables: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = tables.tables * tables.points * 8
    # Rows are drawn one after the other, so vectors of any length share the first ones.
    projection = np.random.default_rng(8).standard_normal((size, numbers))
    rest = np.random.default_rng(9)
    shifts = rest.uniform(0, 2, numbers)
    factors = rest.integers(0, 1 << 63, (tables.tables, tables.points * 8), np.int64).astype(np.uint64) | np.uint64(1)
    return projection / CELL_WIDTH, shifts, factors


def cells(vectors: np.ndarray, tables: Tables) -> np.ndarray:
    """Two cells of each table for every unit vector: its own, and its nearest neighbour (row, table, 2).

    The neighbour differs in the lattice point that was the closest call.
    """
    projection, shifts, factors = _drawn(vectors.shape[1], tables)
    n, shape = len(vectors), (len(vectors), tables.tables, tables.points)
    near, next_to, further = lattice_points((vectors @ projection + shifts).reshape(-1, 8))
    near, next_to = near.reshape(*shape, 8), next_to.reshape(*shape, 8)
    closest = (np.arange(tables.points) == further.reshape(shape).argmin(2)[..., None])[..., None]
    both = np.stack([near, np.where(closest, next_to, near)], 2)
    # Coordinates are whole or half numbers.
    numbers = (2 * both).astype(np.int64).astype(np.uint64).reshape(n, tables.tables, 2, -1)
    table = np.arange(tables.tables, dtype=np.uint64)[:, None]
    return mix(mix((numbers * factors[:, None]).sum(3, dtype=np.uint64)) + table).view(np.int64)


def shared_cell_rate(cosine: float, points: int) -> float:
    """How often two unit vectors with this cosine share a cell of one table, measured on drawn vectors."""
    # Only the plane that two vectors span matters, so two dimensions stand for any number.
    pair = np.array([[1.0, 0.0], [cosine, (1 - cosine**2) ** 0.5]])
    a, b = cells(pair, Tables(_SAMPLES // points, points))
    return float((a[:, :, None] == b[:, None, :]).any((1, 2)).mean())


def tables_for(rows: int, cosine: float, missed: float = 0.05) -> Tables:
    """Tables that miss two vectors with this cosine with a probability of ``missed``, and more similar ones more rarely.

    Cells get as many lattice points as it takes for a vector to meet less
    than one unrelated vector in two tables, so the work grows little faster
    than the rows.
    """
    apart = max(shared_cell_rate(0.0, 1), 1e-3)
    points = max(ceil(log(2 * max(rows, 2)) / -log(apart)), 1)
    return Tables(ceil(log(missed) / log(1 - shared_cell_rate(cosine, points))), points)
