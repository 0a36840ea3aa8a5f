"""Block-packed training rows and per-task gradient histogram aggregation.

Adjacent features are bundled into a single code, so each row costs one lookup and one addition per
bundle. Per-feature histograms are derived from the per-code histograms once per task.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from curbcast.models.trees import NEUTRAL_RANK, Tree

# Pickle this module by value so its functions ship with the task closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS = "zone_ids array<bigint>, ranks array<binary>, sizes binary, codes binary, counts binary"
# Trees are evaluated in batches whose leaf bitmasks fit in this many bytes.
_LOOKUP_BYTES = 32
# Rows per chunk, sized so their bitmasks stay in the CPU cache between lookups.
_LOOKUP_ROWS = 8192
# Maximum number of leaf combinations for consecutive trees to share a joint histogram.
_JOINT_LEAVES = 64
# Filtering rows only pays off when the selected fraction is below this threshold.
_PICKED_SHARE = 0.75
# Maximum leaf combinations for CommonLeafAggregator, and how many of the most frequent it tracks.
_YOUNG_LEAVES, _COMMON_LEAVES = 32_768, 1024


def pick(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather rows of ``table`` by index, skipping bounds checks. ``places`` must be in range."""
    return table.take(places, axis=0, mode="wrap")


class FeatureBundles:
    """Groups of adjacent features whose bins combine into at most ``max_codes`` codes.

    The zone rank is the first feature.
    """

    def __init__(self, bin_counts: Sequence[int], max_codes: int) -> None:
        self.cell_count = sum(bin_counts)
        self.shapes = [[bin_counts[0]]]
        for num_bins in bin_counts[1:]:
            if math.prod(self.shapes[-1]) * num_bins > max_codes:
                self.shapes.append([])
            self.shapes[-1].append(num_bins)
        self._cuts = np.cumsum([len(shape) for shape in self.shapes[:-1]], dtype=int)
        self.first_cells = np.split(np.cumsum([0, *bin_counts[:-1]]), self._cuts)
        *self.first_codes, self.code_count = accumulate(
            map(math.prod, self.shapes), initial=0
        )

    def codes(self, cells: np.ndarray) -> np.ndarray:
        """Encode ``[feature, row]`` cells as ``[bundle, row]`` codes, with zone rank set to 0."""
        bundle_cells = np.split(np.vstack([np.zeros_like(cells[0]), cells]), self._cuts)
        codes = [
            np.ravel_multi_index(bundle - offsets[:, None], shape)
            for bundle, offsets, shape in zip(
                bundle_cells, self.first_cells, self.shapes
            )
        ]
        return np.array(codes, np.uint16)

    def ranked(self, codes: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
        """Return each bundle's codes, with the rows' zone ranks encoded in the first bundle."""
        return [codes[0] + ranks * np.intp(math.prod(self.shapes[0][1:])), *codes[1:]]

    def bins(self, codes: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Decode bundle codes into per-feature bin indices."""
        feature_bins = []
        for remainder, shape in zip(codes, self.shapes):
            for axis in range(1, len(shape)):
                stride = math.prod(shape[axis:])
                feature_bins.append(remainder // stride)
                remainder = remainder - feature_bins[-1] * stride
            feature_bins.append(remainder)
        return feature_bins

    def add(
        self,
        sums: np.ndarray,
        group_ids: np.ndarray,
        codes: Sequence[np.ndarray],
        actual: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate residuals and expected counts into flat complex sums ``[group, code]``."""
        group_offsets = group_ids * np.intp(self.code_count)
        weights = np.empty(len(group_offsets), complex)
        weights.real, weights.imag = actual - expected, expected
        for offset, bundle_codes in zip(self.first_codes, codes):
            np.add.at(sums[offset:], group_offsets + bundle_codes, weights)

    def by_cell(self, code_sums: np.ndarray) -> np.ndarray:
        """Marginalise ``[leaf, code]`` histograms into per-feature ``[leaf, cell]`` histograms."""
        feature_sums = []
        for offset, shape in zip(self.first_codes, self.shapes):
            bundle_sums = code_sums[:, offset : offset + math.prod(shape)]
            for num_bins in shape:
                bundle_sums = bundle_sums.reshape(
                    len(bundle_sums), num_bins, bundle_sums.shape[1] // num_bins
                )
                feature_sums.append(bundle_sums.sum(axis=2))
                bundle_sums = bundle_sums.sum(axis=1)
        return np.hstack(feature_sums)


@dataclass(frozen=True, eq=False)
class Block:
    """All rows for a group of zones: training rows ordered by zone, then held-out rows.

    ``sizes`` holds the row counts as ``[split, zone]``. ``ranks`` is ``[zone, ranking]``, ``codes``
    is ``[bundle, row]``, and ``counts`` holds the actual counts followed by the expected counts.
    """

    zone_ids: list[int | None]
    ranks: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_zones(
        cls,
        zone_ids: list[int | None],
        zone_sizes: np.ndarray,
        codes: np.ndarray,
        counts: np.ndarray,
    ) -> "Block":
        """Build a block from rows grouped by zone. ``counts[2]`` flags the held-out rows."""
        zone_count = len(zone_ids)
        sort_keys = np.arange(zone_count).repeat(zone_sizes) + zone_count * (
            counts[2] != 0
        )
        order = np.argsort(sort_keys, kind="stable")
        sizes = (
            np.bincount(sort_keys, minlength=2 * zone_count)
            .reshape(2, -1)
            .astype(np.int64)
        )
        ranks = np.full((zone_count, 1), NEUTRAL_RANK, np.uint8)
        return cls(zone_ids, ranks, sizes, codes[:, order], counts[:2, order])

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Deserialize blocks from batches with the ``BLOCKS`` schema, without copying row data."""
        for batch in batches:
            for zone_ids, ranks, sizes, codes, counts in zip(*batch.columns):
                counts = np.frombuffer(counts.as_buffer()).reshape(2, -1)
                yield cls(
                    zone_ids.as_py(),
                    np.frombuffer(b"".join(ranks.as_py()), np.uint8).reshape(
                        len(ranks), -1
                    ),
                    np.frombuffer(sizes.as_buffer(), np.int64).reshape(2, -1),
                    np.frombuffer(codes.as_buffer(), np.uint16).reshape(
                        -1, counts.shape[1]
                    ),
                    counts,
                )

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the block as a single-row batch with the ``BLOCKS`` schema."""
        zone_cols = {
            "zone_ids": pa.array([self.zone_ids], pa.list_(pa.int64())),
            "ranks": [[zone_ranks.tobytes() for zone_ranks in self.ranks]],
        }
        binary_cols = {
            name: [getattr(self, name).tobytes()]
            for name in ("sizes", "codes", "counts")
        }
        return pa.record_batch(zone_cols | binary_cols)

    def zones(self) -> np.ndarray:
        """Return each row's zone index within the block."""
        return np.tile(np.arange(len(self.zone_ids)), 2).repeat(self.sizes.ravel())


class Forest:
    """Leaf bitmask tables indexed by code, so one lookup per bundle evaluates several trees."""

    def __init__(self, trees: Sequence[Tree], bundles: FeatureBundles) -> None:
        mask_dtype = np.min_scalar_type(max(tree.masks.max() for tree in trees))
        batch_size = _LOOKUP_BYTES // mask_dtype.itemsize
        self._lookups = []
        for start in range(0, len(trees), batch_size):
            tree_batch = trees[start : start + batch_size]
            padded_size = 1 << (len(tree_batch) - 1).bit_length()
            masks = np.zeros((bundles.cell_count, padded_size), mask_dtype)
            masks[:, : len(tree_batch)] = np.stack(
                [tree.masks for tree in tree_batch], axis=1
            )
            # Trees can use different rankings, so look up the rank by zone rather than by code.
            rank_masks = masks[: bundles.shapes[0][0]].copy()
            masks[: len(rank_masks)] = np.iinfo(mask_dtype).max
            code_masks = []
            for offsets, shape in zip(bundles.first_cells, bundles.shapes):
                table = masks[:1]
                for offset, num_bins in zip(offsets, shape):
                    table = (
                        table[:, None] & masks[offset : offset + num_bins]
                    ).reshape(-1, padded_size)
                code_masks.append(table)
            rankings = np.resize([tree.ranking for tree in tree_batch], padded_size)
            self._lookups.append((len(tree_batch), rankings, rank_masks, code_masks))

    def find_leaves(
        self, codes: np.ndarray, zones: np.ndarray, ranks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the leaf indices of a block's rows, as one uint8 array per tree."""
        for tree_count, rankings, rank_masks, code_masks in self._lookups:
            zone_masks = np.take_along_axis(rank_masks, ranks[:, rankings], axis=0)
            leaf_ids = np.empty((tree_count, len(zones)), np.uint8)
            for start in range(0, len(zones), _LOOKUP_ROWS):
                chunk = slice(start, start + _LOOKUP_ROWS)
                leaf_masks = pick(zone_masks, zones[chunk])
                for table, bundle_codes in zip(code_masks, codes):
                    leaf_masks &= pick(table, bundle_codes[chunk])
                leaf_masks -= 1
                np.bitwise_count(
                    leaf_masks.T[:tree_count], out=leaf_ids[:, chunk], order="C"
                )
            yield from leaf_ids


class Tally:
    """Per-code histogram accumulator for the unmeasured leaves of consecutive trees.

    ``unmeasured_counts`` gives the number of leading leaves in each tree that need a histogram.
    Rows with the same leaf combination get the same multiplier, so they are aggregated once by
    combination and each tree's histograms are derived from the result.

    Residual and expected count are packed into one complex number so a single addition updates both.
    """

    def __init__(
        self,
        bundles: FeatureBundles,
        trees: Sequence[Tree],
        unmeasured_counts: Sequence[int],
    ) -> None:
        self._bundles = bundles
        self.trees = trees
        self._unmeasured = unmeasured_counts
        self._factors = reduce(
            np.multiply.outer, [np.exp(tree.values) for tree in trees]
        ).ravel()
        self._wanted = len(self._factors) if len(trees) > 1 else unmeasured_counts[0]
        # A trailing discard bucket collects unneeded rows when too few to be worth filtering out.
        self._sums = np.zeros((self._wanted + 1) * bundles.code_count, complex)

    @classmethod
    def for_trees(
        cls,
        bundles: FeatureBundles,
        trees: Sequence[Tree],
        unmeasured_counts: Sequence[int],
    ) -> list["Tally"]:
        """Group consecutive trees into a few accumulators, preserving their order.

        Grouping starts from the last trees, which have the fewest leaves.
        """
        accumulators, end = [], len(trees)
        for start in reversed(range(len(trees))):
            if (
                start == 0
                or trees[start - 1].ranking != trees[start].ranking
                or math.prod(len(tree.values) for tree in trees[start - 1 : end])
                > _JOINT_LEAVES
            ):
                accumulators.insert(
                    0, cls(bundles, trees[start:end], unmeasured_counts[start:end])
                )
                end = start
        return accumulators

    def add(
        self,
        leaves: Sequence[np.ndarray],
        codes: Sequence[np.ndarray],
        actual: np.ndarray,
        expected: np.ndarray,
    ) -> np.ndarray:
        """Accumulate rows by leaf and return their expected counts after applying the trees."""
        joint_ids = leaves[0]
        for tree, leaf_ids in zip(self.trees[1:], leaves[1:]):
            joint_ids = joint_ids * len(tree.values) + leaf_ids
        updated_expected = expected * pick(self._factors, joint_ids)
        if not self._wanted:
            return updated_expected
        is_selected = joint_ids < self._wanted
        if np.count_nonzero(is_selected) < _PICKED_SHARE * len(is_selected):
            row_indices = np.flatnonzero(is_selected)
            joint_ids, actual, expected, *codes = (
                pick(array, row_indices)
                for array in (joint_ids, actual, expected, *codes)
            )
        self._bundles.add(
            self._sums, np.minimum(joint_ids, self._wanted), codes, actual, expected
        )
        return updated_expected

    def by_cell(self) -> Iterator[np.ndarray]:
        """Yield each tree's per-feature histograms, shaped ``[weight, leaf, cell]``."""
        complex_sums = self._bundles.by_cell(
            self._sums.reshape(self._wanted + 1, -1)[:-1]
        )
        sums = np.stack([complex_sums.real, complex_sums.imag])
        for tree, leaf_count in zip(self.trees[:-1], self._unmeasured):
            sums = sums.reshape(2, len(tree.values), -1, self._bundles.cell_count)
            yield sums[:, :leaf_count].sum(axis=2)
            delta = sums[1] * np.expm1(tree.values)[:, None, None]
            sums = (sums + [-delta, delta]).sum(axis=1)
        yield sums[:, : self._unmeasured[-1]]


class CommonLeafAggregator:
    """Fast path that replaces the newest trees' accumulators with one aggregation for most rows.

    These trees have too many leaf combinations to keep a histogram for each, but most rows fall
    into a few. The most frequent are selected from the first batch of rows, and other rows fall
    back to the accumulators. The selection affects only performance, not the resulting sums.

    Histograms are stored per feature because per-code histograms would not fit in the CPU cache.
    """

    def __init__(self, bundles: FeatureBundles, accumulators: Sequence[Tally]) -> None:
        self._bundles = bundles
        self.tallies = []
        self.trees = []
        self._inputs = FeatureBundles(
            [num_bins for shape in bundles.shapes for num_bins in shape], 0
        )
        for start in reversed(range(len(accumulators) - 1)):
            trees = [tree for acc in accumulators[start:] for tree in acc.trees]
            within_limit = (
                math.prod(len(tree.values) for tree in trees) <= _YOUNG_LEAVES
            )
            if within_limit and len({tree.ranking for tree in trees}) == 1:
                self.tallies = accumulators[start:]
                self.trees = trees
        self._shape = [len(tree.values) for tree in self.trees]
        self._choose(np.zeros(0, np.uint16))

    def add(
        self,
        leaves: Sequence[np.ndarray],
        codes: Sequence[np.ndarray],
        actual: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate rows, given their leaf indices in each tree."""
        joint_ids = leaves[0].astype(np.uint16)
        for leaf_count, leaf_ids in zip(self._shape[1:], leaves[1:]):
            joint_ids = joint_ids * leaf_count + leaf_ids
        if not len(self._common):
            self._choose(joint_ids)
        group_ids = pick(self._lines, joint_ids)
        self._inputs.add(
            self._sums, group_ids, self._bundles.bins(codes), actual, expected
        )

        rare_rows = np.flatnonzero(group_ids == len(self._common))
        actual, expected, *codes = (
            pick(array, rare_rows) for array in (actual, expected, *codes)
        )
        rare_leaves = (pick(leaf_ids, rare_rows) for leaf_ids in leaves)
        for acc in self.tallies:
            expected = acc.add(
                [next(rare_leaves) for _ in acc.trees], codes, actual, expected
            )

    def by_cell(self) -> Iterator[np.ndarray]:
        """Yield each tree's ``[weight, leaf, cell]`` histograms, merging common and rare rows."""
        if not self.trees:
            return
        complex_sums = self._sums.reshape(len(self._common) + 1, -1)[:-1]
        sums = np.stack([complex_sums.real, complex_sums.imag])
        rare_histograms = (
            histogram for acc in self.tallies for histogram in acc.by_cell()
        )
        common_leaves = np.unravel_index(self._common, self._shape)
        for tree, rare_sums, leaf_ids in zip(
            self.trees, rare_histograms, common_leaves
        ):
            yield rare_sums + (
                np.arange(rare_sums.shape[1])[:, None] == leaf_ids
            ) @ sums
            delta = sums[1] * np.expm1(tree.values)[leaf_ids, None]
            sums += [-delta, delta]

    def _choose(self, joint_ids: np.ndarray) -> None:
        unique_ids, counts = np.unique(joint_ids, return_counts=True)
        self._common = unique_ids[np.argsort(-counts, kind="stable")[:_COMMON_LEAVES]]
        self._lines = np.full(math.prod(self._shape), len(self._common))
        self._lines[self._common] = np.arange(len(self._common))
        self._sums = np.zeros(
            (len(self._common) + 1) * self._bundles.cell_count, complex
        )
