"""Queries that train models and evaluate them and the naive baseline on held-out days."""

import logging
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.errors import EmptySnapshotError, EmptySplit, InvalidTarget
from curbcast.functions import clock
from curbcast.models import boosting, poisson_regression
from curbcast.operators import validation
from curbcast.operators.features import TARGET, build_training_features, with_features
from curbcast.operators.history import known_demand
from curbcast.operators.performance import recent_evaluations
from curbcast.operators.validation import BASELINE_COLUMN, VALIDATION_DAYS
from curbcast.plans import lifecycle, review, snapshots, training
from curbcast.plans.project import Project
from curbcast.queries import common
from curbcast.queries.common import FEATURES_CTE, FIRST_DAY, LAST_DAY, TRAINING_CUTOFF
from curbcast.session import run_concurrently
from curbcast.sources.formats import scratch_table, create_report_df
from curbcast.sources.tables import InputTables

BACKTEST_CUTOFFS = (date(2025, 1, 26), date(2025, 2, 23), date(2025, 3, 23))
REVIEWED_CUTOFFS = (date(2025, 5, 2), date(2025, 5, 9))

_LOG = logging.getLogger(__name__)
_REVIEW = """
    zone_id bigint, row_count bigint, actual_sum bigint, baseline_mae double, baseline_rmse double,
    champion_mae double, champion_rmse double, challenger_mae double, challenger_rmse double,
    challenger_better boolean"""


def _materialize_features(spark: SparkSession, data_dir: str, end: date) -> DataFrame:
    demand = common.compute_hourly_demand(InputTables(spark, data_dir), FIRST_DAY, end)
    return scratch_table(build_training_features(demand.drop("zone_name")))


def _build_baseline_report(
    spark: SparkSession, data_dir: str, last_cutoff: date
) -> DataFrame:
    """Compute baseline errors starting from the training snapshot's first validation day."""
    last_train_day = TRAINING_CUTOFF - timedelta(days=VALIDATION_DAYS)
    demand = common.compute_hourly_demand(
        InputTables(spark, data_dir), last_train_day, last_cutoff
    )
    features = with_features(demand).filter(
        ~clock.on_or_before("hour_start", last_train_day)
    )
    return validation.build_error_report(features, BASELINE_COLUMN)


def train_initial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the initial model and report its errors, baseline errors and registration outcome."""
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), TRAINING_CUTOFF
    )
    outcome = training.train_challenger(project, snapshots.reproduce_snapshot(project))
    return create_report_df(
        spark, [outcome], f"{training.OUTCOME_SCHEMA}, registration string"
    )


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial model's stored validation errors by row, zone, hour and residual bin."""
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), TRAINING_CUTOFF
    )
    try:
        snapshot = snapshots.reproduce_snapshot(project)
    except EmptySnapshotError:
        empty_report = validation.build_error_report(
            project.features.read(), BASELINE_COLUMN
        )
        return validation.combine_report_sections(
            empty_report, validation.build_residual_histogram(empty_report)
        )
    comparison = training.compare_models(project, snapshot, "initial-validation")
    return training.load_evaluation_report(project, comparison.best["run_id"])


def review_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a champion by zone with a challenger trained a week later, after both cutoffs.

    If either run rejects its training data, log the reason and return an empty DataFrame.
    """
    project = Project.scratch(spark)
    stored_demand = InputTables(spark, data_dir).read("stored_demand")
    features = scratch_table(build_training_features(known_demand(stored_demand)))

    def train(cutoff: date) -> str:
        snapshot = snapshots.create_snapshot(project, features, cutoff)
        return training.compare_models(project, snapshot, "retraining-validation").best[
            "run_id"
        ]

    try:
        champion_run, challenger_run = run_concurrently(spark, train, REVIEWED_CUTOFFS)
    except (EmptySnapshotError, EmptySplit, InvalidTarget) as error:
        _LOG.warning("training was refused, so there is nothing to review: %s", error)
        return create_report_df(spark, [], _REVIEW)
    project.registry.register_champion(champion_run)
    project.registry.register(challenger_run)
    by_zone, _ = review.review_challenger(
        project, features, max(REVIEWED_CUTOFFS) + timedelta(days=1)
    )
    return by_zone.drop("champion_version", "challenger_version")


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three model configurations and the baseline on one snapshot and select the best."""
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), TRAINING_CUTOFF
    )
    return training.search(project, snapshots.reproduce_snapshot(project)).drop(
        "run_id"
    )


def experiment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run metadata for two experiments: settings, data, split, code, timings and artifacts.

    The second experiment holds out four weeks, which leaves the training split empty, so it is
    recorded as a failed run along with the error.
    """
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), TRAINING_CUTOFF
    )
    snapshot = snapshots.reproduce_snapshot(project)
    training.compare_models(project, snapshot, "initial-validation")
    with suppress(EmptySplit):
        training.compare_models(
            project, snapshot, "long-validation", validation_days=28
        )
    return project.runs.read().selectExpr(
        "* EXCEPT (params, features, artifacts)",
        "params.*",
        "array_join(features, ', ') AS features",
        "array_join(artifacts, ', ') AS artifacts",
    )


def boosted_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the boosted model, then predict the last five days of March."""
    split = validation.split_by_time(_materialize_features(spark, data_dir, LAST_DAY))
    model_path = Project.scratch(spark).root / "model"
    boosting.fit(split.train.rows, boosting.BoostingParams()).save(model_path)
    predictions = boosting.BoostedModel.load(model_path).transform(
        split.validation.rows
    )
    return validation.build_error_report(predictions, "prediction").drop(
        "absolute_error"
    )


def poisson_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the log-linear Poisson model and predict the last five days of March."""
    split = validation.split_by_time(_materialize_features(spark, data_dir, LAST_DAY))
    model_path = Project.scratch(spark).root / "poisson_weights.json"
    poisson_regression.fit(split.train.rows).save(model_path)
    predictions = poisson_regression.PoissonRegression.load(model_path).transform(
        split.validation.rows
    )
    return predictions.select("hour_start", "zone_id", TARGET, "prediction")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the compact model against the baseline at three cutoffs four weeks apart."""
    features = _materialize_features(spark, data_dir, max(BACKTEST_CUTOFFS))
    return training.backtest(
        features, BACKTEST_CUTOFFS, training.CONFIGURATIONS["compact"]
    )


def forecast_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw trips to evaluating a replayed day of forecasts."""
    tables = InputTables(spark, data_dir)
    project = common.create_scratch_project(tables)
    metrics = lifecycle.run_lifecycle(
        project, tables.read("taxi_trips"), tables.read("zone_lookup")
    )
    recent = recent_evaluations(project.evaluations.read(), metrics["recent_limit"])
    metrics["actual_sum"] = recent.agg(F.sum("actual_trip_count")).first()[0]
    schema = """
        model_version string, snapshot_rows bigint, baseline_mae double, prediction_count bigint,
        evaluation_count bigint, actual_sum bigint, latest_target_datetime timestamp_ntz,
        reference_mae double, threshold_mae double, recent_mae double, evaluation_status string"""
    return create_report_df(spark, [metrics], schema)


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline errors over the five validation days of every possible cutoff."""
    report = _build_baseline_report(spark, data_dir, LAST_DAY)
    return validation.compute_errors_by_cutoff(report, TRAINING_CUTOFF, LAST_DAY)


NAIVE_BASELINE_METRICS_SQL = f"""
WITH {FEATURES_CTE}
SELECT cutoff_date, count(*) AS validation_rows, avg(abs(target_trip_count - lag_24h)) AS mae,
       sqrt(avg(pow(target_trip_count - lag_24h, 2))) AS rmse
FROM (SELECT DATE '2025-01-26' + range::INT AS cutoff_date FROM range(65))
JOIN features ON hour_start::DATE BETWEEN cutoff_date - 4 AND cutoff_date GROUP BY cutoff_date"""

_VALIDATION_CTE = f"""{FEATURES_CTE},
validation AS (
    SELECT *, target_trip_count - lag_24h AS residual FROM features
    WHERE hour_start::DATE BETWEEN '2025-01-22' AND '2025-01-26')"""


def validation_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline's validation reports, and return its error by zone."""
    report = _build_baseline_report(spark, data_dir, TRAINING_CUTOFF)
    stored_report = training.write_error_reports(
        report, Project.scratch(spark).root / "reports"
    )
    return validation.compute_errors_by_zone(stored_report)


VALIDATION_ERROR_BY_ZONE_SQL = f"""
WITH {_VALIDATION_CTE}
SELECT zone_id, count(*) AS row_count, avg(abs(residual)) AS mae FROM validation GROUP BY zone_id"""


def validation_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual and baseline demand across zones for each validation hour."""
    return validation.compute_hourly_totals(
        _build_baseline_report(spark, data_dir, TRAINING_CUTOFF)
    )


VALIDATION_HOURLY_TOTALS_SQL = f"""
WITH {_VALIDATION_CTE}
SELECT hour_start, sum(target_trip_count)::BIGINT AS actual_total, sum(lag_24h) AS predicted_total
FROM validation GROUP BY hour_start"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the baseline's validation residuals into 30 equal-width bins."""
    report = _build_baseline_report(spark, data_dir, TRAINING_CUTOFF)
    return validation.build_residual_histogram(scratch_table(report.select("residual")))


RESIDUAL_HISTOGRAM_SQL = f"""
WITH {_VALIDATION_CTE},
bins AS (
    SELECT unnest(range(30))::INT AS bin_no,
           min(residual) - if(min(residual) = max(residual), 0.5, 0) AS range_low,
           max(residual) + if(min(residual) = max(residual), 0.5, 0) AS range_high
    FROM validation HAVING count(*) > 0)
SELECT bins.*, count(residual) AS row_count
FROM bins LEFT JOIN validation
    ON bin_no = least(floor(30 * (residual - range_low) / (range_high - range_low)), 29)
GROUP BY ALL"""


def select_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate run in each comparison and flag whether it beats the baseline."""
    return validation.best_runs(InputTables(spark, data_dir).read("model_runs"))


SELECT_BEST_RUNS_SQL = """
WITH winners AS (
    SELECT *, count(*) OVER rivals AS candidate_count FROM model_runs
    WHERE run_status = 'FINISHED' AND mae IS NOT NULL
    WINDOW rivals AS (PARTITION BY comparison_id, config_name = 'baseline')
    QUALIFY row_number() OVER (
        rivals ORDER BY mae, rmse NULLS LAST, fit_seconds NULLS LAST, started_at, run_id) = 1)
SELECT best.comparison_id, best.candidate_count, best.run_id AS best_run_id,
       best.config_name AS best_config, best.mae AS best_mae, best.rmse AS best_rmse,
       base.mae AS baseline_mae,
       100 * (base.mae - best.mae) / nullif(base.mae, 0) AS improvement_pct,
       coalesce(best.mae < base.mae, false) AS model_beats_baseline
FROM winners best
LEFT JOIN winners base ON base.comparison_id = best.comparison_id AND base.config_name = 'baseline'
WHERE best.config_name != 'baseline'"""
