"""Tests for the model training queries, checked against holdout data computed with reference SQL."""

from datetime import date
from hashlib import sha256
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from curbcast.errors import InvalidTarget
from curbcast.queries import demand, history, monitoring, streams, training
from tests.support import data_dir, run_duckdb_query, time


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def sql_to_pandas(tables, sql):
    columns, rows = run_duckdb_query(tables, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


@pytest.fixture(scope="module")
def features(tables):
    return sql_to_pandas(tables, demand.BUILD_FEATURE_DATASET_SQL)


def split_train_validation(df, cutoff):
    """Split into a training set and a five-day validation set ending on the cutoff date."""
    age_days = (pd.Timestamp(cutoff) - df.hour_start.dt.normalize()).dt.days
    return df[age_days >= 5], df[age_days.between(0, 4)]


def mae(df, prediction_col="lag_24h", actual_col="target_trip_count"):
    return (df[actual_col] - df[prediction_col]).abs().mean()


def assert_beats_baseline(result, features, cutoff):
    train, validation = split_train_validation(features, cutoff)
    assert (result.train_rows, result.validation_rows) == (len(train), len(validation))
    assert result.baseline_mae == pytest.approx(mae(validation))
    assert result.model_mae <= 0.9 * result.baseline_mae
    assert result.model_rmse < result.baseline_rmse and result.model_beats_baseline


def test_train_initial_model(spark, tables, features):
    (result,) = training.train_initial_model(spark, tables).collect()
    assert_beats_baseline(result, features, "2025-01-26")
    assert result.registration == "registered"


def test_rolling_backtest(spark, tables, features):
    results = training.rolling_backtest(spark, tables).collect()
    assert tuple(result.cutoff_date for result in results) == training.BACKTEST_CUTOFFS
    for result in results:
        assert_beats_baseline(result, features, result.cutoff_date)


def test_hyperparameter_search(spark, tables, features):
    baseline, *models = training.hyperparameter_search(spark, tables).collect()
    assert baseline[:5] == ("baseline", None, None, None, None)
    assert baseline.mae == pytest.approx(
        mae(split_train_validation(features, "2025-01-26")[1])
    )
    assert (baseline.improvement_pct, baseline.fit_seconds, baseline.selected) == (
        0,
        None,
        False,
    )
    assert [run.config_name for run in models] == [
        "compact",
        "balanced",
        "slow-learning",
    ]
    assert all(run.improvement_pct >= 10 and run.fit_seconds > 0 for run in models)
    assert [run.mae for run in models if run.selected] == [
        min(run.mae for run in models)
    ]


def test_experiment_lineage(spark, tables):
    runs = training.experiment_lineage(spark, tables)
    baseline, model, failed = runs.orderBy("started_at").collect()
    assert (failed.run_status, failed.dataset_sha256) == (
        "FAILED",
        model.dataset_sha256,
    )
    assert failed.error.startswith("EmptySplit") and failed.validation_days == 28
    for column in (
        "comparison_id",
        "dataset_sha256",
        "code_revision",
        "train_end",
        "run_status",
    ):
        assert model[column] == baseline[column] is not None
    assert (model.run_status, model.validation_start) == (
        "FINISHED",
        time("2025-01-22"),
    )
    assert (model.learning_rate, model.seed) == (0.05, 42)
    assert model.total_seconds > model.fit_seconds > 0
    assert '"training_cutoff": "2025-01-26"' in model.parameters
    assert model.parameters_sha256 == sha256(model.parameters.encode()).hexdigest()
    assert "model" in model.artifacts and "error_by_zone.csv" in baseline.artifacts


def test_experiment_lineage_propagates_unexpected_errors(spark, tables):
    failing_fit = mock.patch("curbcast.models.boosting.fit", side_effect=InvalidTarget)
    with failing_fit, pytest.raises(InvalidTarget):
        training.experiment_lineage(spark, tables)


@pytest.mark.parametrize(
    "query", [training.boosted_validation_predictions, training.poisson_regression_fit]
)
def test_late_march_predictions_beat_baseline(spark, tables, features, query):
    validation = split_train_validation(features, "2025-03-31")[1]
    result = query(spark, tables).toPandas()
    joined_df = validation.merge(
        result, on=["hour_start", "zone_id", "target_trip_count"]
    )
    assert len(joined_df) == len(validation) == len(result)
    assert mae(joined_df, "prediction") <= 0.9 * mae(joined_df)
    assert joined_df.prediction.sum() == pytest.approx(
        joined_df.target_trip_count.sum(), rel=0.15
    )


def test_forecast_lifecycle(spark, tables, features):
    (result,) = training.forecast_lifecycle(spark, tables).collect()
    forecast_day_df = features[features.hour_start.dt.date == date(2025, 1, 27)]
    recent_df = forecast_day_df.nlargest(500, ["hour_start", "zone_id"])
    assert result.snapshot_rows == sum(
        map(len, split_train_validation(features, "2025-01-26"))
    )
    assert (result.model_version, result.prediction_count) == (
        "1",
        len(forecast_day_df),
    )
    assert result.evaluation_count == len(recent_df)
    assert result.actual_sum == recent_df.target_trip_count.sum()
    assert result.threshold_mae == 1.25 * result.reference_mae
    assert result.recent_mae < result.threshold_mae
    assert result.evaluation_status == "within_threshold"


def test_monitor_and_retrain(spark, tables):
    (result,) = monitoring.monitor_and_retrain(spark, tables).collect()
    champion = sql_to_pandas(tables, monitoring.EVALUATE_CHAMPION_SQL).iloc[0]
    assert champion.retrain_recommended and result.status == "retrained"
    assert result.cutoff_date == champion.latest_target_datetime.date()
    train, validation = split_train_validation(
        sql_to_pandas(tables, history.STORED_FEATURES_SQL), result.cutoff_date
    )
    assert result.snapshot_rows == len(train) + len(validation)
    assert result.baseline_mae == pytest.approx(mae(validation))
    assert result.candidate_mae <= 0.8 * result.baseline_mae
    assert result.registration == "registered"


def test_model_evaluation_report(spark, tables, features):
    report = dict(
        list(
            training.model_evaluation_report(spark, tables)
            .toPandas()
            .groupby("section")
        )
    )
    validation = split_train_validation(features, "2025-01-26")[1]
    df = report["row"].merge(validation)
    assert len(df) == len(validation) and df.actual_total.eq(df.target_trip_count).all()
    assert df.mae.mean() <= 0.9 * mae(df)
    for section, key in (("zone", "zone_id"), ("hour", "hour_start")):
        expected = df.groupby(key).agg(
            {"row_count": "sum", "predicted_total": "sum", "mae": "mean"}
        )
        assert np.allclose(report[section].sort_values(key)[expected.columns], expected)
    counts, edges = np.histogram(df.actual_total - df.predicted_total, 30)
    bins = report["bin"].sort_values("bin_no")[
        ["residual_count", "bin_low", "bin_high"]
    ]
    assert np.allclose(bins.T, [counts, edges[:-1], edges[1:]])


def test_review_challenger(spark, tables):
    stored_features = sql_to_pandas(tables, history.STORED_FEATURES_SQL)
    holdout = stored_features[stored_features.hour_start >= "2025-05-10"]
    zones = training.review_challenger(spark, tables).toPandas().sort_values("zone_id")
    assert list(zones.actual_sum) == list(
        holdout.groupby("zone_id").target_trip_count.sum()
    )
    zone_maes = zones[["baseline_mae", "champion_mae", "challenger_mae"]]
    baseline_mae, *model_maes = np.average(zone_maes, axis=0, weights=zones.row_count)
    assert (
        baseline_mae == pytest.approx(mae(holdout))
        and max(model_maes) <= 0.8 * baseline_mae
    )
    assert zones.challenger_better.eq(zones.challenger_mae < zones.champion_mae).all()
