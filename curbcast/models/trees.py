"""Decision trees over binned inputs, and how they grow under Poisson loss.

A cell is one bin of one input, and a leaf is the set of cells that it allows. Tasks use this module
to sum their rows into histograms over the cells; only those sums decide how a tree grows.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
from pyspark import cloudpickle

# The tasks get these functions with their closure, so executors need only numpy installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LEAVES = 64
# A split must leave this many expected pickups on either side.
MIN_EXPECTED = 5.0
ZONE_RANKS = 63
NEUTRAL_RANK = ZONE_RANKS // 2
# In a prediction, one lookup per input serves this many trees.
_LOOKUP_TREES = 8


@dataclass(frozen=True, eq=False)
class Bins:
    """For each numeric input, the values at which a new bin begins. The outer bins are open.

    The cells are numbered through: first the zone ranks, then the bins of each input.
    """

    edges: list[np.ndarray]

    @property
    def widths(self) -> list[int]:
        """The number of cells of the zone rank and of each input."""
        return [ZONE_RANKS, *(len(edges) + 1 for edges in self.edges)]

    def cells(self, values: np.ndarray) -> np.ndarray:
        """The cells ``[row, input]`` of values that are given row by row."""
        columns = values.reshape(-1, len(self.edges)).T
        bins = [
            np.searchsorted(edges, column) for edges, column in zip(self.edges, columns)
        ]
        return (np.stack(bins, axis=1) + np.cumsum(self.widths[:-1])).astype(np.uint16)


@dataclass(frozen=True, eq=False)
class Tree:
    """Per cell the leaves that allow it, as bits; the leaves' values; and which of the successive
    zone rankings the tree was grown on."""

    masks: np.ndarray
    values: np.ndarray
    ranking: int

    def find_leaves(self, cells: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The leaves of rows with ``[input, row]`` cells and ``[ranking, row]`` zone ranks, by one
        bitwise AND per input (Lucchese, 2015)."""
        return _find_leaves(self.masks, cells, ranks[self.ranking]).astype(np.intp)


def predict_multipliers(
    trees: Sequence[Tree], cells: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """The factor by which the trees scale each row's expected count."""
    logs = np.zeros(cells.shape[1])
    cells = cells.astype(np.intp)
    for ranking, alike in groupby(trees, lambda tree: tree.ranking):
        for own in batched(alike, _LOOKUP_TREES):
            masks = np.stack([tree.masks for tree in own], axis=1)
            masks = masks.astype(np.min_scalar_type(masks.max()))
            for tree, leaves in zip(own, _find_leaves(masks, cells, ranks[ranking]).T):
                logs += tree.values.take(leaves)
    return np.exp(logs)


def _find_leaves(masks: np.ndarray, cells: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Leaves ``[row]`` from masks ``[cell]``, or ``[row, tree]`` from masks ``[cell, tree]``."""
    remaining = masks.take(ranks, axis=0)
    for column in cells:
        remaining &= masks.take(column, axis=0)
    return np.bitwise_count(remaining - 1)


def rank_zones(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Rank zones by the ratio of their summed counts. The scale holds every ratio from 0 to
    infinity, is finest around 1, and needs no look at other zones."""
    excess = (actual - expected) / (actual + expected + MIN_EXPECTED)
    return np.rint(
        NEUTRAL_RANK * (1 + np.sign(excess) * np.sqrt(np.abs(excess)))
    ).astype(np.uint8)


def build_histograms(
    leaves: np.ndarray, cells: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """The sums ``[weight, leaf, cell]`` of ``[weight, row]`` weights."""
    places = (leaves * shape[1] + cells).ravel()
    flat = [
        np.bincount(places, np.tile(each, len(cells)), shape[0] * shape[1])
        for each in weights
    ]
    return np.reshape(flat, (len(weights), *shape))


def find_best_splits(
    sums: np.ndarray, widths: Sequence[int], categorical: Sequence[bool], l2: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each leaf's greatest gain, the cells ``[leaf, side, cell]`` that the two sides allow, and
    their sums ``[leaf, side, weight]``.

    ``sums`` holds histograms of residuals and expected counts, which are the Poisson loss's
    negative gradient and its curvature. Categories are cut in the order of their residual ratio,
    which finds the best subset (Fisher, 1958).
    """

    def score(residual: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return residual**2 / (np.maximum(expected, MIN_EXPECTED) + l2)

    best = np.zeros(sums.shape[1])
    sides = np.ones((len(best), 2, sum(widths)), bool)
    totals = np.zeros((len(best), 2, 2))
    for width, end, is_category in zip(widths, np.cumsum(widths), categorical):
        own = sums[:, :, end - width : end]
        order = np.broadcast_to(np.arange(width), own[0].shape)
        if is_category:
            order = np.argsort(
                own[0] / (own[1] + MIN_EXPECTED + l2), axis=1, kind="stable"
            )
        left = np.take_along_axis(own, order[None], axis=2).cumsum(axis=2)
        right = left[:, :, -1:] - left
        gains = score(*left) + score(*right) - score(*left[:, :, -1:])
        gains[np.minimum(left[1], right[1]) < MIN_EXPECTED] = 0
        # Two inputs may describe the same split; rounding must not choose between them.
        better = np.flatnonzero(gains.max(axis=1) > best * (1 + 1e-9))
        cut = gains[better].argmax(axis=1)
        goes_left = order[better].argsort(axis=1) <= cut[:, None]
        best[better], sides[better] = gains[better, cut], True
        sides[better, :, end - width : end] = np.stack([goes_left, ~goes_left], axis=1)
        totals[better] = np.stack(
            [left[:, better, cut].T, right[:, better, cut].T], axis=1
        )
    return best, sides, totals


@dataclass(eq=False)
class Node:
    """A leaf of a growing tree. Its gain is unknown until its rows have been measured."""

    cells: np.ndarray
    sums: np.ndarray
    gain: float | None = None
    children: Sequence["Node"] = ()


class GrowingTree:
    """A tree that grows best-first, limited by nothing but its number of leaves.

    ``leaves`` is always the best-first tree among the splits known so far, with its unmeasured
    leaves in front. A deeper split that proves better displaces a weaker one elsewhere. Once no
    leaf is unmeasured, this is the tree that splitting one leaf at a time would have given.
    """

    def __init__(self, cell_count: int, max_leaves: int, ranking: int) -> None:
        self.root = Node(np.ones(cell_count, bool), np.zeros(2))
        self.leaves = [self.root]
        self.max_leaves = max_leaves
        self.ranking = ranking

    @property
    def unmeasured(self) -> int:
        """How many leaves still need histograms."""
        return sum(leaf.gain is None for leaf in self.leaves)

    def extend(self, gains: np.ndarray, sides: np.ndarray, totals: np.ndarray) -> None:
        """Take in the best splits of the unmeasured leaves."""
        for leaf, gain, allowed, sums in zip(self.leaves, gains, sides, totals):
            leaf.gain, leaf.children = gain, list(map(Node, leaf.cells & allowed, sums))
        leaves = [self.root]
        while len(leaves) < self.max_leaves:
            best = max(leaves, key=lambda leaf: leaf.gain or 0)
            if not best.gain:
                break
            leaves.remove(best)
            leaves += best.children
        self.leaves = sorted(leaves, key=lambda leaf: leaf.gain is not None)

    def with_values(self, values: np.ndarray) -> Tree:
        """The present leaves as a tree."""
        bits = np.uint64(1) << np.arange(len(self.leaves), dtype=np.uint64)
        return Tree(
            bits @ np.stack([leaf.cells for leaf in self.leaves]), values, self.ranking
        )
