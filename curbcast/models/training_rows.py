"""Training data cached on the cluster, and the histogram aggregation passes used to grow trees."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from curbcast.models.blocks import (
    BLOCKS,
    Block,
    FeatureBundles,
    CommonLeafAggregator,
    Forest,
    Tally,
    pick,
)
from curbcast.models.inputs import CATEGORICAL
from curbcast.models.trees import Bins, Tree, find_best_splits, rank_zones
from curbcast.operators.features import TARGET
from curbcast.session import materialize

# Pickle this module by value so its functions ship with the task closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hold out one row in ten from training; the loss on those rows drives early stopping.
HELD_OUT_ONE_IN = 10
MIN_TASKS = 2
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
# A pass does no sorting and is cheap per row, so each task handles up to this many sort partitions.
SHARES_PER_PASS_TASK = 4
# Maximum number of partial aggregates merged by one task.
MERGE_FAN_IN = 32
# Rows a task processes at a time, regardless of partition size.
BLOCK_ROWS = 65_536
# Each block is a single Spark row, so cap the batch size or Spark sends dozens to Python at once.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
# Per-code histograms only pay off when a task has many more rows than a feature bundle has codes.
MAX_CODES, MIN_ROWS_PER_CODE = 4096, 32
# Each checkpoint copies all rows. In between, trees added since the last checkpoint are replayed.
RANKINGS_PER_CHECKPOINT = 7

_PARTIAL = StructType().add("places", "binary").add("sums", "binary")


def is_held_out(seed: int) -> Column:
    """Flag held-out rows by hashing the row key, so the split is deterministic across retries."""
    return pmod(xxhash64(lit(seed), "zone_id", "hour_start"), HELD_OUT_ONE_IN) == 0


@dataclass(frozen=True)
class PassResult:
    """Result of one pass: the held-out deviance, the ``[weight, leaf]`` sums of residuals and
    expected counts for the oldest growing tree, and ``find_best_splits`` for unmeasured leaves.
    """

    held_out_deviance: float
    by_leaf_of_first_tree: np.ndarray
    splits: tuple[np.ndarray, np.ndarray, np.ndarray]


class TrainingRows:
    """Training rows packed into blocks of whole zones, with each zone's rank in every ranking.

    A zone's row count is bounded by the date range, regardless of trip volume. Blocks are
    checkpointed to shared storage, so the lineage stays one step long and losing an executor only
    requires recomputing that step.
    """

    def __init__(
        self, inputs: DataFrame, bins: Bins, row_count: int, seed: int
    ) -> None:
        slots = inputs.sparkSession.sparkContext.defaultParallelism
        self._tasks, partitions_per_task = pass_layout(row_count, slots)
        max_codes = min(MAX_CODES, row_count // self._tasks // MIN_ROWS_PER_CODE)
        self._bundles = bundles = FeatureBundles(bins.widths, max_codes)
        self._widths = bins.widths
        counts = F.array(TARGET, "level", is_held_out(seed).cast("double")).alias(
            "counts"
        )
        sorted_df = (
            inputs.select("zone_id", "hour_start", "steps", counts)
            .repartition(self._tasks * partitions_per_task, "zone_id")
            .sortWithinPartitions("zone_id", "hour_start", "steps", "counts")
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for zones in group_batches_by_zone(batches):
                yield from (
                    block.to_batch()
                    for block in split_into_blocks(zones, bins, bundles)
                )

        blocks_df = materialize(
            sorted_df.drop("hour_start").mapInArrow(pack_partition, BLOCKS)
        )
        self._stored = blocks_df.coalesce(self._tasks)
        self._unstored = []
        self._blocks = self._stored.persist()
        self.ranking = 0

    def __enter__(self) -> "TrainingRows":
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def ranks(self) -> DataFrame:
        """Return each ``zone_id`` with its ``ranks``, one byte per ranking computed so far."""
        zones = inline(arrays_zip("zone_ids", "ranks"))
        return self._blocks.select(zones).toDF("zone_id", "ranks")

    def absorb(self, pending_trees: Sequence[Tree]) -> None:
        """Apply finished trees to the cached expected counts so later passes can skip them, then
        re-rank every zone by its updated gradient sums."""
        self._unstored = [*self._unstored, pending_trees]
        bundles = self._bundles
        broadcast_trees = self._stored.sparkSession.sparkContext.broadcast(
            _serialize_trees(self._unstored)
        )

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree_groups = [
                [Tree(*fields) for fields in trees] for trees in broadcast_trees.value
            ]
            forests = [Forest(trees, bundles) for trees in tree_groups]
            for block in Block.read(batches):
                for trees, forest in zip(tree_groups, forests):
                    block = _update_block(block, trees, forest)
                yield block.to_batch()

        updated_df = self._stored.mapInArrow(update_partition, BLOCKS)
        if len(self._unstored) == RANKINGS_PER_CHECKPOINT:
            updated_df = materialize(updated_df)
            self._stored, self._unstored = updated_df, []
        self._blocks.unpersist()
        self._blocks, self.ranking = updated_df.persist(), self.ranking + 1

    def measure(
        self,
        pending_trees: Sequence[Tree],
        growing: Sequence[Tree],
        unmeasured_counts: Sequence[int],
        l2: float,
    ) -> PassResult:
        """Run one pass over all rows, first applying the finished but unapplied ``pending_trees``.

        Builds histograms of all features for each growing tree's first ``unmeasured_counts[i]``
        leaves, using the expected counts after all preceding trees. The histograms stay on the
        cluster; only each leaf's best split is collected to the driver.
        """
        bundles, bin_counts = self._bundles, self._widths
        shapes = [
            (1,),
            (2, len(growing[0].values)),
            (2, sum(unmeasured_counts), bundles.cell_count),
        ]
        size = sum(map(math.prod, shapes))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = aggregate_blocks(
                Block.read(batches), bundles, pending_trees, growing, unmeasured_counts
            )
            yield pa.record_batch(_encode_sparse(np.concatenate(sums, axis=None)))

        def finalize(partials: Iterable[tuple[bytes, bytes]]) -> list[bytes]:
            deviance, leaf_sums, histograms = _split_into_views(
                _sum_sparse(partials, size), shapes
            )
            gains, sides, totals = find_best_splits(
                histograms, bin_counts, CATEGORICAL, l2
            )
            return [
                array.tobytes()
                for array in (deviance, leaf_sums, gains, totals, np.packbits(sides))
            ]

        partials_df = self._blocks.mapInArrow(aggregate_partition, _PARTIAL)
        *float_buffers, packed_sides = _tree_reduce(
            partials_df, self._tasks, size, finalize
        )
        deviance, leaf_sums, gains, totals = map(np.frombuffer, float_buffers)
        shape = (len(gains), 2, bundles.cell_count)
        sides = np.unpackbits(
            np.frombuffer(packed_sides, np.uint8), count=math.prod(shape)
        ).view(bool)
        splits = gains, sides.reshape(shape), totals.reshape(-1, 2, 2)
        return PassResult(float(deviance[0]), leaf_sums.reshape(2, -1), splits)


def task_count(row_count: int, slots: int) -> int:
    """Return the number of sort tasks.

    Large inputs are rounded up to full task waves, since a stage waits for its last task.
    """
    required_tasks = math.ceil(row_count / MAX_ROWS_PER_TASK)
    if required_tasks > slots:
        return math.ceil(required_tasks / slots) * slots
    return max(MIN_TASKS, required_tasks, min(slots, row_count // MIN_ROWS_PER_TASK))


def pass_layout(row_count: int, slots: int) -> tuple[int, int]:
    """Return the number of tasks per pass and the number of sort partitions per task."""
    sort_tasks = task_count(row_count, slots)
    pass_tasks = min(
        sort_tasks, math.ceil(sort_tasks / slots / SHARES_PER_PASS_TASK) * slots
    )
    return pass_tasks, math.ceil(sort_tasks / pass_tasks)


def group_batches_by_zone(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group zone-sorted rows into one row per zone, with flattened ``steps`` and ``counts``.

    Zones are flushed as soon as they fill a block, so a task never buffers its whole partition.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > BLOCK_ROWS:
            rows = pa.Table.from_batches(buffer)
            starts = _zone_starts(rows)
            if (flush_index := np.searchsorted(starts, BLOCK_ROWS)) < len(starts):
                yield _pack_zone_rows(rows, starts[: flush_index + 1])
                buffer = rows.slice(starts[flush_index]).to_batches()
    if any(map(len, buffer)):
        rows = pa.Table.from_batches(buffer)
        yield _pack_zone_rows(rows, np.append(_zone_starts(rows), len(rows)))


def _zone_starts(rows: pa.Table) -> np.ndarray:
    zone_indices = (
        rows["zone_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    return np.flatnonzero(np.diff(zone_indices, prepend=-1))


def _pack_zone_rows(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    columns = {"zone_id": rows["zone_id"].combine_chunks().take(bounds[:-1])}
    for name in ("steps", "counts"):
        list_array = rows[name].combine_chunks()
        columns[name] = pa.ListArray.from_arrays(
            list_array.offsets.take(bounds), list_array.values
        )
    return pa.record_batch(columns)


def split_into_blocks(
    zones: pa.RecordBatch, bins: Bins, bundles: FeatureBundles
) -> Iterator[Block]:
    """Yield blocks of about ``BLOCK_ROWS`` rows from per-zone flattened ``steps`` and ``counts``."""
    zone_sizes = zones["counts"].value_lengths().to_numpy() // 3
    _, starts = np.unique(
        (zone_sizes.cumsum() - zone_sizes) // BLOCK_ROWS, return_index=True
    )
    for start, end in pairwise([*starts, len(zones)]):
        block_zones = zones.slice(start, end - start)
        codes = bundles.codes(bins.cells(block_zones["steps"].flatten().to_numpy()).T)
        counts = block_zones["counts"].flatten().to_numpy().reshape(-1, 3).T
        yield Block.of_zones(
            block_zones["zone_id"].cast(pa.int64()).to_pylist(),
            zone_sizes[start:end],
            codes,
            counts,
        )


def aggregate_blocks(
    blocks: Iterable[Block],
    bundles: FeatureBundles,
    pending_trees: Sequence[Tree],
    growing: Sequence[Tree],
    unmeasured_counts: Sequence[int],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute one task's partial aggregates: the held-out deviance, the ``[weight, leaf]`` sums of
    the first growing tree, and the ``[weight, leaf, cell]`` histograms of all unmeasured leaves.
    """
    forest = Forest([*pending_trees, *growing], bundles)
    accumulators = Tally.for_trees(bundles, growing, unmeasured_counts)
    common_agg = CommonLeafAggregator(bundles, accumulators[1:])
    accumulators = [acc for acc in accumulators if acc not in common_agg.tallies]
    deviance, leaf_sums = 0.0, np.zeros((2, len(growing[0].values)))
    for block in blocks:
        codes, zones, num_train = block.codes, block.zones(), block.sizes[0].sum()
        leaf_iter = forest.find_leaves(codes, zones, block.ranks)
        actual = block.counts[0]
        expected = _apply_trees(block.counts[1], pending_trees, leaf_iter)
        deviance += _poisson_deviance(actual[num_train:], expected[num_train:])
        actual = actual[:num_train]
        expected = expected[:num_train]
        codes_by_ranking = {
            ranking: bundles.ranked(
                codes[:, :num_train], block.ranks[:, ranking][zones[:num_train]]
            )
            for ranking in {tree.ranking for tree in growing}
        }
        for acc in accumulators:
            leaves = [next(leaf_iter)[:num_train] for _ in acc.trees]
            if acc is accumulators[0]:
                weights = (actual - expected, expected)
                leaf_sums += [
                    np.bincount(leaves[0], w, leaf_sums.shape[1]) for w in weights
                ]
            expected = acc.add(
                leaves, codes_by_ranking[acc.trees[0].ranking], actual, expected
            )
        if common_agg.trees:
            leaves = [leaf_ids[:num_train] for leaf_ids in leaf_iter]
            common_agg.add(
                leaves, codes_by_ranking[common_agg.trees[0].ranking], actual, expected
            )
    histograms = [sums for acc in (*accumulators, common_agg) for sums in acc.by_cell()]
    return deviance, leaf_sums, np.concatenate(histograms, axis=1)


def _apply_trees(
    expected: np.ndarray, trees: Sequence[Tree], leaf_iter: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the expected counts after applying the trees, consuming one leaf array per tree.
    Trees are processed in pairs, so one lookup returns the summed values of both."""
    log_multipliers = np.zeros(len(expected))
    for first, *rest in batched(trees, 2):
        values, joint_ids = first.values, next(leaf_iter)
        for tree in rest:
            values = np.add.outer(values, tree.values).ravel()
            joint_ids = joint_ids * np.uint16(len(tree.values)) + next(leaf_iter)
        log_multipliers += pick(values, joint_ids)
    return expected * np.exp(log_multipliers)


def _update_block(block: Block, trees: Sequence[Tree], forest: Forest) -> Block:
    """Return a copy of the block with the trees applied and a new zone ranking appended."""
    zones = block.zones()
    counts = block.counts.copy()
    num_train = block.sizes[0].sum()
    leaf_iter = forest.find_leaves(block.codes, zones, block.ranks)
    counts[1] = _apply_trees(counts[1], trees, leaf_iter)
    totals = (
        np.bincount(zones[:num_train], values[:num_train], len(block.ranks))
        for values in counts
    )
    return replace(
        block, counts=counts, ranks=np.column_stack([block.ranks, rank_zones(*totals)])
    )


def _serialize_trees(steps: list[Sequence[Tree]]) -> list[list[tuple]]:
    """Convert trees to plain tuples for broadcasting.

    A broadcast would pickle ``Tree`` by reference, and executors may not be able to import it.
    """
    return [[astuple(tree) for tree in trees] for trees in steps]


def _poisson_deviance(actual: np.ndarray, expected: np.ndarray) -> float:
    ratio = np.where(actual > 0, actual / expected, 1.0)
    return 2 * np.sum(actual * np.log(ratio) - actual + expected)


def _split_into_views(vector: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    """Split a flat vector into consecutive views with the given shapes."""
    chunks = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes]))
    return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]


def _encode_sparse(vector: np.ndarray) -> dict[str, list[bytes]]:
    """Encode a vector's non-zero entries as a single row with the ``_PARTIAL`` schema."""
    indices = np.flatnonzero(vector != 0).astype(np.int32)
    return {"places": [indices.tobytes()], "sums": [vector[indices].tobytes()]}


def _sum_sparse(partials: Iterable[tuple[bytes, bytes]], size: int) -> np.ndarray:
    # Sort so that floating-point rounding does not depend on task completion order.
    indices, sums = map(b"".join, zip(*sorted(partials)))
    return np.bincount(np.frombuffer(indices, np.int32), np.frombuffer(sums), size)


def _iter_partials(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
    return zip(rows["places"].to_pylist(), rows["sums"].to_pylist())


def _tree_reduce(
    partials_df: DataFrame, count: int, size: int, finalize: Callable
) -> list[bytes]:
    """Merge per-task vectors in stages until at most ``MERGE_FAN_IN`` remain, then apply
    ``finalize``. It always runs on an executor, so only its result is collected to the driver.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(_encode_sparse(_sum_sparse(_iter_partials(group), size)))

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"arrays": [finalize(chain.from_iterable(map(_iter_partials, batches)))]}
        )

    while count > MERGE_FAN_IN:
        count = math.ceil(count / MERGE_FAN_IN)
        bucketed_df = partials_df.withColumn("lane", pmod(xxhash64("sums"), lit(count)))
        partials_df = bucketed_df.groupBy("lane").applyInArrow(merge_group, _PARTIAL)
    return (
        partials_df.repartition(1)
        .mapInArrow(finalize_partition, "arrays array<binary>")
        .collect()[0]
        .arrays
    )
