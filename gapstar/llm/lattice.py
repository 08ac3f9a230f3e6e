"""Cells of the E8 lattice around randomly projected vectors."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

from gapstar.llm.hashing import mix


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the lattice: steps to the neighbouring cells."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((-1, 1), repeat=2)]
    steps = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(steps, pairs):
        row[i], row[j] = a, b
    halves = np.array([signs for signs in product((-0.5, 0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0])
    return np.concatenate([steps, halves])


STEPS = _shortest()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    whole = np.rint(points)
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    gap = points[odd] - whole[odd]
    worst = np.abs(gap).argmax(axis=1)
    whole[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return whole


def nearest(points: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of eight numbers."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


class LatticeHash:
    """Several tables; in each, a vector falls into one cell and is looked up in some beside it.

    A table projects a unit vector to ``blocks`` times eight numbers and takes the lattice point
    nearest to each eight.  ``probes`` neighbouring cells are those that the vector is closest to.
    A larger ``cell`` catches vectors further apart and more unrelated ones.
    """

    def __init__(self, dimensions: int, tables: int, blocks: int, probes: int, cell: float, seed: int = 11):
        self.tables, self.blocks, self.probes = tables, blocks, probes
        random = np.random.default_rng(seed)
        self.planes = random.normal(0, 1 / cell, (dimensions, tables * blocks * 8))
        self.factors = mix(np.arange(1, blocks * 8 + 1, dtype="uint64")) | np.uint64(1)

    def _keys(self, points: np.ndarray, table: np.ndarray) -> np.ndarray:
        twice = np.rint(2 * points).astype("int64").view("uint64")
        return mix((twice * self.factors).sum(axis=-1, dtype="uint64") + table.astype("uint64"))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Keys of the cells of each unit vector: ``tables * (1 + probes)`` a row."""
        count, size = len(vectors), self.blocks * 8
        projected = (vectors @ self.planes).reshape(-1, 8)
        cells = nearest(projected)
        near = (projected - cells) @ STEPS.T
        near = near.reshape(count * self.tables, self.blocks * len(STEPS))
        best = np.argpartition(-near, self.probes, axis=1)[:, :self.probes] if self.probes else near[:, :0].astype(int)
        cells = cells.reshape(count * self.tables, 1, self.blocks, 8)
        points = np.repeat(cells, 1 + self.probes, axis=1)
        rows, places = np.arange(len(points))[:, None], np.arange(1, 1 + self.probes)[None]
        points[rows, places, best // len(STEPS)] += STEPS[best % len(STEPS)]
        table = np.arange(self.tables).repeat(1 + self.probes)
        return self._keys(points.reshape(count, len(table), size), table[None])
