"""Test the correctness and resource usage of passes over the training data."""

import pickle
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from curbcast.models import blocks, boosting, training_rows, trees
from curbcast.models.inputs import CATEGORICAL
from tests.support import create_seasonal_features

BIN_COUNTS = [trees.ZONE_RANKS, 60, 50, 24, 7, 2, 1, *[58] * 7]
BINS = trees.Bins([np.arange(num_bins - 1) + 0.5 for num_bins in BIN_COUNTS[1:]])


def generate_random_zones(zone_sizes):
    """Return a record batch of random zones with the given row counts, plus its cells and counts."""
    rng = np.random.default_rng(5)
    offsets = np.cumsum([0, *zone_sizes])
    bin_indices = rng.integers(0, BIN_COUNTS[1:], (offsets[-1], len(BINS.edges)))
    actual = rng.poisson(1 + bin_indices.sum(axis=1) % 7)
    counts = np.stack(
        [actual, 1 + bin_indices[:, 0] / 9, rng.random(len(actual)) < 0.1], axis=1
    )
    columns = {
        name: pa.ListArray.from_arrays(offsets * values.shape[1], values.ravel())
        for name, values in (("steps", bin_indices), ("counts", counts))
    }
    zones = pa.record_batch({"zone_id": [None, *range(1, len(zone_sizes))], **columns})
    return zones, BINS.cells(bin_indices).T, counts.T


def compute_reference_histograms(
    cells, ranks, counts, recent_trees, growing_trees, pending_counts
):
    """Compute the histograms for one pass naively, one tree and one feature at a time."""
    actual, predicted, is_holdout = counts
    predicted = predicted * trees.predict_multipliers(recent_trees, cells, ranks)
    histograms = []
    for tree, count in zip(growing_trees, pending_counts):
        leaves = tree.find_leaves(cells, ranks)
        inputs = np.vstack([ranks[tree.ranking], cells])
        weights = np.stack([actual - predicted, predicted]) * (1 - is_holdout)
        histograms.append(
            trees.build_histograms(leaves, inputs, weights, (64, sum(BIN_COUNTS)))[
                :, :count
            ]
        )
        predicted = predicted * np.exp(tree.values[leaves])
    return np.concatenate(histograms, axis=1)


@pytest.mark.parametrize(
    "max_codes, max_leaves", [(0, 7), (500, 15), (4096, 31), (4096, 64)]
)
def test_bundled_histograms_match_per_feature_histograms(
    max_codes, max_leaves, monkeypatch
):
    monkeypatch.setattr(training_rows, "BLOCK_ROWS", 1000)
    zone_sizes = [1, 700, 5000, 2, 300]
    rng = np.random.default_rng(6)
    zones, cells, counts = generate_random_zones(zone_sizes)
    bundles = blocks.FeatureBundles(BIN_COUNTS, max_codes)
    ranks = rng.integers(0, trees.ZONE_RANKS, (len(zone_sizes), 3), np.uint8)
    packed_blocks = [
        blocks.Block(
            b.zone_ids, ranks[[z or 0 for z in b.zone_ids]], b.sizes, b.codes, b.counts
        )
        for b in training_rows.split_into_blocks(zones, BINS, bundles)
    ]
    growing_trees = []
    for pass_index in range(10):
        growing_trees.append(
            trees.GrowingTree(sum(BIN_COUNTS), max_leaves, pass_index % 3)
        )
        partial_trees = [
            tree.with_values(rng.normal(0, 0.1, len(tree.leaves)))
            for tree in growing_trees
        ]
        pending_counts = [tree.unmeasured for tree in growing_trees]
        pass_args = partial_trees[:3], partial_trees, pending_counts
        decoded_blocks = blocks.Block.read(block.to_batch() for block in packed_blocks)
        *_, actual = training_rows.aggregate_blocks(decoded_blocks, bundles, *pass_args)
        expected = compute_reference_histograms(
            cells, ranks.repeat(zone_sizes, axis=0).T, counts, *pass_args
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-9)

        splits = trees.find_best_splits(actual, BIN_COUNTS, CATEGORICAL, 0.1)
        for tree, *tree_splits in zip(
            growing_trees,
            *(np.split(array, np.cumsum(pending_counts)) for array in splits),
        ):
            tree.extend(*tree_splits)


def test_packed_row_uses_thirty_bytes():
    bundles = blocks.FeatureBundles(BIN_COUNTS, training_rows.MAX_CODES)
    (block,) = training_rows.split_into_blocks(
        generate_random_zones([2000] * 5)[0], BINS, bundles
    )
    assert block.to_batch().nbytes < 31 * 10_000


def test_task_count_is_multiple_of_parallelism_for_large_inputs():
    task_counts = [
        training_rows.task_count(num_rows, 12)
        for num_rows in (10, 100_000, 5_000_000, 30_000_000)
    ]
    assert task_counts == [2, 4, 12, 36]


def test_bytes_collected_to_driver_are_independent_of_task_count(spark, monkeypatch):
    features_df = create_seasonal_features(spark)
    collected_bytes = []
    original_collect = type(features_df).collect

    def collect_and_record_size(df):
        rows = original_collect(df)
        collected_bytes[-1] += len(pickle.dumps(rows))
        return rows

    monkeypatch.setattr(type(features_df), "collect", collect_and_record_size)
    for rows_per_task in (1100, 200):
        collected_bytes.append(0)
        monkeypatch.setattr(training_rows, "MAX_ROWS_PER_TASK", rows_per_task)
        boosting.fit(features_df, boosting.BoostingParams(max_iter=2, max_leaf_nodes=4))
    assert collected_bytes[0] == collected_bytes[1] < 30_000


def test_peak_task_memory_does_not_grow_with_row_count(monkeypatch):
    monkeypatch.setattr(training_rows, "BLOCK_ROWS", 4000)
    bundles = blocks.FeatureBundles(BIN_COUNTS, 500)
    peak_bytes = []
    root = trees.GrowingTree(sum(BIN_COUNTS), 2, 0).with_values(np.zeros(1))
    for zone_count in (20, 200):
        zones, *_ = generate_random_zones([1000] * zone_count)
        tracemalloc.start()
        packed_blocks = training_rows.split_into_blocks(zones, BINS, bundles)
        training_rows.aggregate_blocks(packed_blocks, bundles, [root], [root], [1])
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_checkpoint_interval_does_not_change_trees(spark, monkeypatch):
    features_df = create_seasonal_features(spark)
    checkpoint_counts = []
    leaf_values = []
    original_materialize = training_rows.materialize

    def materialize_spy(df):
        checkpoint_counts[-1] += 1
        return original_materialize(df)

    monkeypatch.setattr(training_rows, "materialize", materialize_spy)
    monkeypatch.setattr(boosting, "_ABSORB_AFTER_TREES", 1)
    for interval in (1, 3):
        checkpoint_counts.append(0)
        monkeypatch.setattr(training_rows, "RANKINGS_PER_CHECKPOINT", interval)
        model = boosting.fit(
            features_df, boosting.BoostingParams(max_iter=8, max_leaf_nodes=3)
        )
        leaf_values.append([tree.values.tolist() for tree in model.trees])
    assert checkpoint_counts == [9, 3]
    assert leaf_values[0] == leaf_values[1]


def build_staggered_trees(cells, ranks, counts, rankings, max_leaves=15):
    """Start one tree per pass; return the partial trees and their counts of leaves needing histograms."""
    rng, growing_trees = np.random.default_rng(7), []
    for ranking in rankings:
        growing_trees.append(trees.GrowingTree(sum(BIN_COUNTS), max_leaves, ranking))
        partial_trees = [
            tree.with_values(rng.normal(0, 0.1, len(tree.leaves)))
            for tree in growing_trees
        ]
        pending_counts = [tree.unmeasured for tree in growing_trees]
        histograms = compute_reference_histograms(
            cells, ranks, counts, [], partial_trees, pending_counts
        )
        splits = trees.find_best_splits(histograms, BIN_COUNTS, CATEGORICAL, 0.1)
        for tree, *tree_splits in zip(
            growing_trees,
            *(np.split(array, np.cumsum(pending_counts)) for array in splits),
        ):
            tree.extend(*tree_splits)
    return partial_trees, pending_counts


@pytest.mark.parametrize(
    "tree_count, max_leaves, sums", [(4, 15, 1), (5, 15, 2), (7, 2, 1)]
)
def test_small_trees_share_one_aggregation(tree_count, max_leaves, sums, monkeypatch):
    (zones, cells, counts), ranks = generate_random_zones([3000]), np.full(
        (1, 3000), trees.NEUTRAL_RANK
    )
    pass_args = build_staggered_trees(
        cells, ranks, counts, [0] * tree_count, max_leaves
    )
    bundles = blocks.FeatureBundles(BIN_COUNTS, 4096)
    original_add = blocks.Tally.add
    calls = []
    monkeypatch.setattr(
        blocks.Tally, "add", lambda *args: calls.append(1) or original_add(*args)
    )
    packed_blocks = training_rows.split_into_blocks(zones, BINS, bundles)
    *_, actual = training_rows.aggregate_blocks(packed_blocks, bundles, [], *pass_args)
    expected = compute_reference_histograms(cells, ranks, counts, [], *pass_args)
    np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-9)
    assert not actual[:, expected[1] == 0].any()
    assert len(calls) == sums


def test_prediction_batches_leaf_lookups_across_trees(monkeypatch):
    _, cells, counts = generate_random_zones([3000])
    ranks = np.random.default_rng(8).integers(0, trees.ZONE_RANKS, (2, 3000), np.uint8)
    ensemble, _ = build_staggered_trees(
        cells, ranks, counts, [0] * 10 + [1] * 3, max_leaves=64
    )
    expected = np.exp(
        sum(tree.values[tree.find_leaves(cells, ranks)] for tree in ensemble)
    )
    original_find_leaves = trees._find_leaves
    calls = []
    monkeypatch.setattr(
        trees,
        "_find_leaves",
        lambda *args: calls.append(1) or original_find_leaves(*args),
    )
    assert np.array_equal(trees.predict_multipliers(ensemble, cells, ranks), expected)
    assert len(calls) == 3


def test_leaf_indices_use_one_byte_per_row_per_tree():
    (zones, cells, counts), ranks = generate_random_zones([5000]), np.full(
        (1, 5000), trees.NEUTRAL_RANK
    )
    ensemble, _ = build_staggered_trees(cells, ranks, counts, [0] * 11, max_leaves=31)
    bundles = blocks.FeatureBundles(BIN_COUNTS, 4096)
    (block,) = training_rows.split_into_blocks(zones, BINS, bundles)
    leaves_by_tree = blocks.Forest(ensemble, bundles).find_leaves(
        block.codes, block.zones(), block.ranks
    )
    train_first_order = np.argsort(counts[2], kind="stable")
    for tree, leaves in zip(ensemble, leaves_by_tree, strict=True):
        assert np.array_equal(leaves, tree.find_leaves(cells, ranks)[train_first_order])
        assert leaves.nbytes == 5000


def test_training_pass_uses_fewer_tasks_than_sort_for_large_inputs():
    row_counts = (10, 100_000, 5_000_000, 30_000_000, 180_000_000)
    layouts = [training_rows.pass_layout(num_rows, 12) for num_rows in row_counts]
    assert layouts == [(2, 1), (4, 1), (12, 1), (12, 3), (48, 4)]


def test_group_batches_by_zone_yields_complete_zones_lazily(monkeypatch):
    monkeypatch.setattr(training_rows, "BLOCK_ROWS", 100)
    zone_sizes = {None: 130, 1: 1, 2**60: 250, 2**60 + 1: 70} | dict.fromkeys(
        range(2, 40), 35
    )
    zone_ids = [zone for zone, size in zone_sizes.items() for _ in range(size)]
    bin_indices = [[i, -i] for i in range(len(zone_ids))]
    table = pa.table(
        {
            "zone_id": zone_ids,
            "steps": bin_indices,
            "counts": [[*row, 0.0] for row in bin_indices],
        }
    )
    consumed_sizes, grouped_zones = [], []
    batches = (
        consumed_sizes.append(len(batch)) or batch for batch in table.to_batches(30)
    )
    for zones in training_rows.group_batches_by_zone(batches):
        grouped_zones += zones.to_pylist()
        assert (
            sum(consumed_sizes) - sum(len(zone["steps"]) // 2 for zone in grouped_zones)
            <= 30
        )
    assert [(zone["zone_id"], len(zone["counts"]) // 3) for zone in grouped_zones] == [
        *zone_sizes.items()
    ]
    for name in ("steps", "counts"):
        values = [value for zone in grouped_zones for value in zone[name]]
        assert values == table[name].combine_chunks().flatten().to_pylist()
    assert not list(training_rows.group_batches_by_zone([]))


@pytest.mark.parametrize("common, most_sums", [(1024, 2.5), (3, 5)])
def test_rows_with_common_leaves_are_aggregated_once_across_shallow_trees(
    common, most_sums, monkeypatch
):
    monkeypatch.setattr(training_rows, "BLOCK_ROWS", 3000)
    monkeypatch.setattr(blocks, "_COMMON_LEAVES", common)
    (zones, cells, counts), ranks = generate_random_zones([3000] * 3), np.full(
        (1, 9000), trees.NEUTRAL_RANK
    )
    # Trees that split on the same feature group most rows alike, as consecutive trees in a real model do.
    smooth_counts = np.stack([(cells[0] - trees.ZONE_RANKS) ** 2.0, *counts[1:]])
    pass_args = build_staggered_trees(
        cells, ranks, smooth_counts, [0] * 7, max_leaves=31
    )
    bundles = blocks.FeatureBundles(BIN_COUNTS, 4096)
    original_add = blocks.FeatureBundles.add
    rows_per_call = []
    monkeypatch.setattr(
        blocks.FeatureBundles,
        "add",
        lambda *args: rows_per_call.append(len(args[2])) or original_add(*args),
    )
    packed_blocks = training_rows.split_into_blocks(zones, BINS, bundles)
    *_, actual = training_rows.aggregate_blocks(packed_blocks, bundles, [], *pass_args)
    expected = compute_reference_histograms(cells, ranks, counts, [], *pass_args)
    np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-9)
    assert not actual[:, expected[1] == 0].any()
    assert sum(rows_per_call) < most_sums * 9000

    *_, empty_histograms = training_rows.aggregate_blocks([], bundles, [], *pass_args)
    assert empty_histograms.shape == expected.shape and not empty_histograms.any()


def test_training_does_not_broadcast_per_zone_data(spark, monkeypatch, capsys):
    features_df = create_seasonal_features(spark)
    plans = []

    def run_and_capture_plan(func, df):
        result = func(df)
        df.explain()
        plans.append(capsys.readouterr().out)
        return result

    for module, name in ((boosting.inputs, "fit_bins"), (boosting, "materialize")):
        monkeypatch.setattr(
            module, name, partial(run_and_capture_plan, getattr(module, name))
        )
    monkeypatch.setattr(training_rows, "materialize", boosting.materialize)
    boosting.fit(features_df, boosting.BoostingParams(max_iter=1, max_leaf_nodes=2))
    assert len(plans) == 3
    assert all("ShuffledHashJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_finished_trees_are_applied_in_pairs(monkeypatch):
    rng = np.random.default_rng(9)
    ensemble = [
        trees.Tree(np.zeros(0), rng.normal(0, 0.1, size), 0)
        for size in (64, 64, 1, 31, 7)
    ]
    leaves_by_tree = [
        rng.integers(0, len(tree.values), 5000, np.uint8) for tree in ensemble
    ]
    expected = 3 * np.exp(
        sum(tree.values[leaves] for tree, leaves in zip(ensemble, leaves_by_tree))
    )
    calls = []
    monkeypatch.setattr(
        training_rows, "pick", lambda *args: calls.append(1) or blocks.pick(*args)
    )
    actual = training_rows._apply_trees(
        np.full(5000, 3.0), ensemble, iter(leaves_by_tree)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-14)
    assert len(calls) == 3
