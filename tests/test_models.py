"""Model tests using brute-force references, synthetic data and save/load round trips."""

import itertools
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from curbcast import errors
from curbcast.models import boosting, inputs, poisson_regression, training_rows, trees
from curbcast.models.boosting import BoostedModel, BoostingParams
from curbcast.operators import validation
from curbcast.operators.features import (
    HISTORY_FEATURES,
    TARGET,
    build_training_features,
)
from curbcast.session import materialize
from tests.support import create_df, create_seasonal_features, collect_sorted_rows, time

FAST_PARAMS = BoostingParams(learning_rate=0.1, max_iter=27, max_leaf_nodes=7)


@pytest.fixture(scope="module")
def split(spark):
    return validation.split_by_time(create_seasonal_features(spark))


@pytest.fixture(scope="module")
def model(split):
    return boosting.fit(split.train.rows, FAST_PARAMS)


def collect_predictions(model, df):
    sorted_rows = collect_sorted_rows(
        model.transform(df), "zone_id", "hour_start", "prediction"
    )
    return np.array([prediction for *_, prediction in sorted_rows])


def test_find_best_splits_matches_brute_force():
    rng, widths = np.random.default_rng(1), (5, 6)
    for effects in ([3, 1, 3, 1, 2], [1, 1, 1, 1, 1]):
        bins = np.stack([rng.integers(0, width, 2000) for width in widths])
        predicted = np.full(2000, 3.0)
        residual = (
            rng.poisson(np.take(effects, bins[0]) * (1 + 0.3 * (bins[1] > 3)))
            - predicted
        )

        cells = bins + [[0], [widths[0]]]
        weights = np.stack([residual, predicted])
        histograms = trees.build_histograms(
            np.zeros(2000, int), cells, weights, (1, sum(widths))
        )
        gains, bin_masks, totals = trees.find_best_splits(
            histograms, widths, (True, False), l2=0.0
        )
        best_split = bin_masks[0, 0][cells].all(axis=0)
        assert totals[0, 0] == pytest.approx(weights[:, best_split].sum(axis=1))

        subsets = (c for size in (1, 2) for c in itertools.combinations(range(5), size))
        candidates = [np.isin(bins[0], c) for c in subsets] + [
            bins[1] <= cut for cut in range(5)
        ]
        scores = [
            sum(
                residual[mask].sum() ** 2 / predicted[mask].sum()
                for mask in (left, ~left)
            )
            for left in (best_split, *candidates)
        ]
        assert scores[0] == pytest.approx(max(scores))
        assert gains[0] == pytest.approx(
            scores[0] - residual.sum() ** 2 / predicted.sum()
        )


@pytest.mark.parametrize("leaf_count", [1, 32, 33, 64])
def test_find_leaves_returns_leaf_index_for_each_row(leaf_count):
    tree = trees.Tree(
        np.uint64(1) << np.arange(leaf_count, dtype=np.uint64), np.zeros(0), 0
    )
    cells = np.arange(leaf_count)[None]
    assert tree.find_leaves(cells, cells).tolist() == list(range(leaf_count))


def test_tree_grows_leaf_wise_by_highest_gain():
    # Each bin's residual is four times that of the previous bin, so the optimal eight-leaf tree is
    # fully unbalanced.
    cells = np.arange(12)[None]
    weights = np.stack([4.0 ** np.arange(12), np.full(12, 10.0)])
    builder = trees.GrowingTree(12, max_leaves=8, ranking=0)
    while builder.unmeasured:
        leaves = builder.with_values(np.zeros(0)).find_leaves(cells, cells)
        histograms = trees.build_histograms(leaves, cells, weights, (8, 12))[
            :, : builder.unmeasured
        ]
        builder.extend(*trees.find_best_splits(histograms, [12], [False], l2=0.0))
    bins_by_leaf = sorted(
        np.flatnonzero(leaf.cells).tolist() for leaf in builder.leaves
    )
    assert bins_by_leaf == [[0, 1, 2, 3, 4], [5], [6], [7], [8], [9], [10], [11]]


def create_features(spark, zones, days, demand):
    """Build training features from ``demand``, a SQL expression over ``zone_id`` and ``day``."""
    hours_df = spark.range(zones * days * 24).selectExpr(
        f"id % {zones} AS zone_id",
        f"id div {zones * 24} AS day",
        f"timestampadd(HOUR, id div {zones}, TIMESTAMP_NTZ '2025-01-01') AS hour_start",
    )
    return materialize(
        build_training_features(hours_df.withColumn("trip_count", expr(demand)))
    )


def test_boosting_distinguishes_surge_magnitudes(spark):
    surge_sql = "CASE day WHEN 8 + zone_id % 9 THEN 60 WHEN 18 + zone_id % 10 THEN 200 ELSE 2 END"
    df = create_features(spark, zones=40, days=60, demand=surge_sql)
    scored_df = (
        boosting.fit(df, BoostingParams(0.2, 40)).transform(df).where("hour >= 14")
    )
    means = dict(scored_df.groupBy(TARGET).avg("prediction").collect())
    assert means == pytest.approx({2: 2, 60: 60, 200: 200}, rel=0.15)


def test_boosting_learns_opposite_seasonality_in_equal_volume_zones(split):
    fitted = boosting.fit(split.train.rows, BoostingParams(0.1, 100, 15, 1.0))
    scored_df = fitted.transform(split.validation.rows)
    model_metrics, baseline_metrics = (
        validation.compute_error_metrics(
            validation.build_error_report(scored_df, column)
        )
        for column in ("prediction", validation.BASELINE_COLUMN)
    )
    assert model_metrics["mae"] < 0.85 * baseline_metrics["mae"]
    predicted, actual = scored_df.agg(F.sum("prediction"), F.sum(TARGET)).first()
    assert predicted == pytest.approx(actual, rel=0.05)


def test_leaf_values_match_sequential_boosting(model, split):
    train_df = split.train.rows.where(~training_rows.is_held_out(FAST_PARAMS.seed))
    df = inputs.with_model_inputs(train_df, model.zone_profiles).toPandas()
    cells = model.bins.cells(np.stack(df.steps)).T
    ranks = np.array([*map(list, df.ranks)]).T
    actual = df[TARGET].to_numpy()
    predicted = df.level.to_numpy().copy()
    for tree in model.trees:
        for leaf, value in enumerate(tree.values):
            leaf_mask = tree.find_leaves(cells, ranks) == leaf
            hessian = predicted[leaf_mask].sum() + FAST_PARAMS.l2_regularization
            step = min(
                (actual - predicted)[leaf_mask].sum() / hessian, boosting.MAX_LOG_STEP
            )
            assert value == pytest.approx(FAST_PARAMS.learning_rate * step, abs=1e-9)
            predicted[leaf_mask] *= np.exp(value)
    assert model.trees[-1].ranking == 1


def test_boosting_respects_max_iter_and_max_leaf_nodes(model):
    assert len(model.trees) == FAST_PARAMS.max_iter
    assert max(len(tree.values) for tree in model.trees) == FAST_PARAMS.max_leaf_nodes


def test_boosting_stops_early_on_random_targets(split):
    noise = split.train.rows.withColumn(
        TARGET, pmod(F.hash("zone_id", "hour_start"), lit(20))
    )
    assert len(boosting.fit(noise, BoostingParams()).trees) < 30


def test_loaded_model_matches_original_regardless_of_column_order(model, split, folder):
    df = split.validation.rows
    model.save(folder / "model")
    loaded = BoostedModel.load(folder / "model")
    reordered_df = df.select(*reversed(df.columns))
    assert np.array_equal(
        collect_predictions(loaded, reordered_df), collect_predictions(model, df)
    )

    saved = json.loads(Path(folder.path, "model", "model.json").read_text())
    (folder / "other" / "model.json").write_text(
        json.dumps(saved | {"features": ["hour"]})
    )
    with pytest.raises(errors.CorruptRecordError, match="other inputs"):
        BoostedModel.load(folder / "other")


def test_model_handles_unseen_zones_and_outlier_features(model, split):
    df = split.validation.rows
    unseen = collect_predictions(model, df.withColumn("zone_id", col("zone_id") + 1000))
    assert unseen.sum() == pytest.approx(collect_predictions(model, df).sum(), rel=0.2)
    for outlier in (-5.0, 1e15):
        outlier_df = df.withColumns({name: lit(outlier) for name in HISTORY_FEATURES})
        values = collect_predictions(
            model, outlier_df.withColumn("zone_id", col("zone_id") + 2)
        )
        assert np.isfinite(values).all() and (values >= 0).all()


def test_training_is_unaffected_by_partitioning_and_cache_eviction(
    model, split, monkeypatch
):
    original_measure = training_rows.TrainingRows.measure

    def clear_cache_and_measure(*args):
        split.train.rows.sparkSession.catalog.clearCache()
        return original_measure(*args)

    monkeypatch.setattr(training_rows.TrainingRows, "measure", clear_cache_and_measure)
    monkeypatch.setattr(training_rows, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(training_rows, "MERGE_FAN_IN", 3)
    refitted = boosting.fit(split.train.rows.repartition(5), FAST_PARAMS)
    df = split.train.rows
    assert collect_predictions(refitted, df) == pytest.approx(
        collect_predictions(model, df), rel=1e-4
    )


@pytest.mark.parametrize("zones", [16, 2000])
def test_boosting_fits_per_zone_level_and_rank_at_any_cardinality(
    spark, zones, monkeypatch
):
    monkeypatch.setattr(boosting, "_ABSORB_AFTER_TREES", 2)
    df = create_features(spark, zones, days=8, demand="1 + zone_id")
    fitted = boosting.fit(df, BoostingParams(max_iter=2, max_leaf_nodes=2))
    assert fitted.zone_profiles.where("length(ranks) = 2").count() == zones
    high_error_df = fitted.transform(df).where(f"abs(prediction / {TARGET} - 1) > 0.05")
    assert high_error_df.isEmpty()


def test_zone_ranks_follow_actual_to_expected_demand_ratio():
    ranks = trees.rank_zones(
        np.array([0, 900, 1000, 1010, 5000, 1e12]), np.full(6, 1000.0)
    )
    assert ranks.tolist() == [0, 24, trees.NEUTRAL_RANK, 33, 56, trees.ZONE_RANKS - 1]


@pytest.mark.parametrize("bad", [None, -1.0, float("inf"), float("nan")])
def test_fit_rejects_single_invalid_target(split, bad):
    invalid_df = split.train.rows.limit(1).withColumn(TARGET, lit(bad).cast("double"))
    for fit in (poisson_regression.fit, lambda df: boosting.fit(df, FAST_PARAMS)):
        with pytest.raises(errors.InvalidTarget, match="1 training targets"):
            fit(split.train.rows.unionByName(invalid_df))


@pytest.mark.parametrize(
    "change",
    [
        {"learning_rate": 0},
        {"max_iter": 0},
        {"max_leaf_nodes": 65},
        {"l2_regularization": -1},
    ],
)
def test_invalid_hyperparameters_are_rejected(change):
    with pytest.raises(ValueError):
        replace(FAST_PARAMS, **change)


def test_poisson_regression_matches_reference_newton_solver(split, folder):
    def build_design_matrix(df):
        pandas_df = df.orderBy("zone_id", "hour_start").toPandas()
        log_features = np.log1p(pandas_df[[*HISTORY_FEATURES]].to_numpy())
        return (
            np.column_stack([np.ones(len(pandas_df)), log_features]),
            pandas_df[TARGET].to_numpy(),
        )

    x, y = build_design_matrix(split.train.rows)
    weights = np.linalg.lstsq(x, np.log1p(y))[0]
    for _ in range(50):
        predicted = np.exp(x @ weights)
        weights += np.linalg.solve(
            x.T @ (x * predicted[:, None]), x.T @ (y - predicted)
        )

    poisson_regression.fit(split.train.rows).save(folder / "weights.json")
    loaded = poisson_regression.PoissonRegression.load(folder / "weights.json")
    expected = np.exp(build_design_matrix(split.validation.rows)[0] @ weights)
    assert collect_predictions(loaded, split.validation.rows) == pytest.approx(
        expected, rel=1e-8
    )


def test_both_models_handle_zero_demand(split):
    zeros = split.train.rows.withColumns(
        dict.fromkeys((*HISTORY_FEATURES, TARGET), lit(0.0))
    )
    for fitted in (boosting.fit(zeros, FAST_PARAMS), poisson_regression.fit(zeros)):
        assert 0 <= collect_predictions(fitted, zeros).max() < 0.01


def test_fit_rejects_empty_training_set(split):
    for fit in (poisson_regression.fit, lambda df: boosting.fit(df, FAST_PARAMS)):
        with pytest.raises(errors.EmptySplit, match="no training rows"):
            fit(split.train.rows.limit(0))


def test_split_by_time_holds_out_last_calendar_days_even_if_partial(spark):
    hours = ["2025-01-21 23:00", "2025-01-22 00:00", "2025-01-26 03:00"]
    df = create_df(spark, "hour_start timestamp_ntz", [(time(hour),) for hour in hours])
    five_day = validation.split_by_time(df)
    one_day = validation.split_by_time(df, 1)
    assert collect_sorted_rows(five_day.train.rows) == [(time(hours[0]),)]
    assert (five_day.validation.start_hour, five_day.validation.row_count) == (
        time(hours[1]),
        2,
    )
    assert collect_sorted_rows(one_day.validation.rows) == [(time(hours[2]),)]
    for insufficient_df in (df.limit(0), df):
        with pytest.raises(errors.EmptySplit):
            validation.split_by_time(insufficient_df, 6)
    with pytest.raises(ValueError, match="at least one day"):
        validation.split_by_time(df, 0)
