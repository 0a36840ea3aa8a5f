"""Tests for run tracking, the registry, registration and retraining criteria, and monitoring."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from curbcast import errors
from curbcast.models.boosting import BoostingParams
from curbcast.operators import performance, summaries
from curbcast.operators.features import TARGET
from curbcast.operators.performance import RetrainRule
from curbcast.plans import monitoring, scoring, snapshots, training
from tests.support import create_df, create_seasonal_features, collect_sorted_rows, time

TINY_CANDIDATE_PARAMS = {
    "tiny": BoostingParams(0.5, 2, 2),
    "small": BoostingParams(0.5, 4, 4),
}
CUTOFF = date(2025, 1, 26)


def create_finished_run(project):
    with project.runs.start() as run:
        (project.runs.model(run["run_id"]) / "model.json").write_text("{}")
    return run["run_id"]


def test_versions_increment_and_only_promotion_changes_champion(project):
    registry = project.registry
    run_id = create_finished_run(project)
    assert registry.register(run_id, after_version=8).model_version == "9"
    with pytest.raises(errors.UnknownModelError, match="no champion"):
        scoring.Forecaster.load(project)
    registry.promote("9")
    assert [registry.register(run_id).model_version for _ in range(2)] == ["10", "11"]
    assert registry.resolve().model_version == "9"
    assert registry.resolve("challenger").model_version == "11"
    assert performance.current_champion(registry.read()).first().model_version == "9"
    for invalid_call in (
        lambda: registry.promote("12"),
        lambda: registry.register("no-such-run"),
    ):
        with pytest.raises(errors.UnknownModelError):
            invalid_call()
    assert registry.read().count() == 4


def test_run_is_recorded_on_start(project):
    assert project.runs.read().count() == 0
    with project.runs.start(stage="trial"):
        assert collect_sorted_rows(project.runs.read(), "stage", "run_status") == [
            ("trial", "RUNNING")
        ]
    assert collect_sorted_rows(project.runs.read(), "stage", "run_status") == [
        ("trial", "FINISHED")
    ]


def test_failed_run_records_error_and_lineage(spark, project):
    negative_target_df = create_seasonal_features(spark).withColumn(
        TARGET, col(TARGET) - 1
    )
    snapshot = snapshots.create_snapshot(project, negative_target_df, CUTOFF)
    with pytest.raises(errors.InvalidTarget):
        training.compare_models(project, snapshot, "trial")
    (run,) = project.runs.read().filter("run_status = 'FAILED'").collect()
    assert run.error.startswith("InvalidTarget") and run.mae is None
    assert (run.dataset_sha256, run.params.max_iter) == (snapshot.fingerprint, 200)
    assert (run.train_end, run.validation_start) == (
        time("2025-01-21 23:00"),
        time("2025-01-22"),
    )


def test_training_rejects_modified_snapshot(spark, project):
    snapshot = snapshots.create_snapshot(
        project, create_seasonal_features(spark), CUTOFF
    )
    snapshot.dataset.publish(snapshot.dataset.read().filter("zone_id > 1"))
    with pytest.raises(errors.SnapshotChangedError):
        training.compare_models(project, snapshot, "trial")
    assert collect_sorted_rows(project.runs.read(), "config_name", "run_status") == [
        ("baseline", "FAILED")
    ]


def test_search_records_runs_and_reports_without_updating_aliases(spark, project):
    snapshot = snapshots.create_snapshot(
        project, create_seasonal_features(spark), CUTOFF
    )
    results_df = training.search(project, snapshot, TINY_CANDIDATE_PARAMS)
    assert collect_sorted_rows(results_df.filter("selected"), "config_name") == [
        ("small",)
    ]
    (comparison_id,) = project.comparisons.names()
    reports_dir = project.comparisons / comparison_id
    assert reports_dir.names() == ["results.csv", "selection.json"]
    assert spark.read.csv((reports_dir / "results.csv").path, header=True).count() == 3
    runs = project.runs.read().collect()
    assert [run.comparison_id for run in runs] == [comparison_id] * 3
    assert sum(project.runs.model(run.run_id).exists() for run in runs) == 2
    assert project.registry.read().count() == 0


def test_holdout_rows_do_not_leak_into_training(spark, project):
    features_df = create_seasonal_features(spark)
    is_holdout = col("hour_start") >= expr("TIMESTAMP_NTZ '2025-01-22'")
    serialized_models = []
    for df in (
        features_df,
        features_df.withColumn(TARGET, when(is_holdout, 999).otherwise(col(TARGET))),
    ):
        snapshot = snapshots.create_snapshot(project, df, CUTOFF)
        run = training.compare_models(
            project, snapshot, "trial", {"tiny": TINY_CANDIDATE_PARAMS["tiny"]}
        ).best
        serialized_models.append(
            (project.runs.model(run["run_id"]) / "model.json").read_text()
        )
    assert serialized_models[0] == serialized_models[1]


def test_candidate_is_registered_only_if_it_beats_baseline(project):
    run = {
        "run_id": create_finished_run(project),
        "mae": 2.0,
        "rmse": 1.0,
        "fit_seconds": 1.0,
    }
    tied, improved = (
        training.ModelComparison({"mae": baseline_mae}, [run])
        for baseline_mae in (2.0, 2.1)
    )
    assert training.register_if_better(project, tied) == "not_registered"
    assert training.register_if_better(project, improved) == "registered"
    assert collect_sorted_rows(
        project.registry.read(), "model_alias", "model_version"
    ) == [("challenger", "1")]


def test_retrain_rule_checks_sample_count_and_mae_threshold(spark):
    cases = {
        (0, 0.0): "not_evaluated",
        (99, 15.0): "insufficient_samples",
        (100, 12.5): "within_threshold",
        (100, 15.0): "retrain_recommended",
        (600, 0.0): "within_threshold",
    }
    # Rows older than the latest 500 have very large errors and must be excluded from the MAE.
    rows = [
        (
            str((count, error)),
            time("2025-02-01", -age),
            1,
            error if age < 500 else 1e9,
            error**2,
        )
        for count, error in cases
        for age in range(count)
    ]
    columns = "target_datetime timestamp_ntz, zone_id int, absolute_error double"
    evaluations_df = create_df(
        spark, f"model_version string, {columns}, squared_error double", rows
    )
    reference_rows = [(str(case), 10.0) for case in cases]
    models_df = create_df(
        spark, "model_version string, reference_mae double", reference_rows
    )
    summary_df = performance.summarize(evaluations_df, models_df)
    summary_by_version = {row.model_version: row for row in summary_df.collect()}
    for (count, error), status in cases.items():
        row = summary_by_version[str((count, error))]
        assert (row.evaluation_status, row.evaluation_count) == (
            status,
            min(count, 500),
        )
        assert (row.recent_mae, row.threshold_mae) == (error if count else None, 12.5)


@pytest.mark.parametrize(
    "settings", [(0.99, 1, 1), (math.inf, 1, 1), (math.nan, 1, 1), (1, 0, 1), (1, 1, 0)]
)
def test_invalid_retrain_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        RetrainRule(*settings)


def test_monitoring_reports_missing_mae_until_actuals_arrive(spark, project):
    hour = time("2025-01-28 18:00")
    log_df = create_df(
        spark,
        "prediction_log",
        [(1, hour, 161, hour, 112.0, "m", "2", "champion", "r")],
    )
    aliases_df = create_df(
        spark, "model_aliases", [(1, hour, "m", "champion", "2", "r")]
    )
    runs_df = create_df(spark, "run_id string, mae double", [("r", 10.0)])
    actuals_df = create_df(spark, "stored_demand", [(1, hour, hour, 161, 100)])

    def collect_gauges():
        gauges_df = summaries.gauges(monitoring.read_published_summaries(project))
        return dict(
            collect_sorted_rows(
                monitoring.publish_gauges(project, gauges_df), "metric", "value"
            )
        )

    assert (
        monitoring.evaluate_champion(
            project, log_df, actuals_df, aliases_df.limit(0), runs_df
        )
        is None
    )
    assert collect_gauges()["evaluation_status"] == 0

    summary = monitoring.evaluate_champion(
        project, log_df, actuals_df.limit(0), aliases_df, runs_df
    )
    published = project.summaries.latest()
    assert (published["recent_mae"], published["recent_limit"]) == (None, 500)
    assert datetime.fromisoformat(published["evaluated_at"]).utcoffset() == timedelta(0)
    assert math.isnan(collect_gauges()["recent_mae"])
    retrain_result = monitoring.retrain_if_recommended(
        project, summary, actuals_df, aliases_df
    )
    assert retrain_result["status"] == "not_needed" and project.runs.read().count() == 0

    monitoring.evaluate_champion(
        project, log_df, actuals_df, aliases_df, runs_df, RetrainRule(1.1, 1, 5)
    )
    gauges = collect_gauges()
    assert (gauges["recent_mae"], gauges["evaluation_status"]) == (12, 3)
    assert gauges["latest_target_timestamp_seconds"] == 1738105200


def test_failed_log_files_are_reported(spark, folder):
    # Synthetic log lines: one blank file and one with malformed JSON.
    lines_df = create_df(
        spark, "prediction_json_lines", [(1, 1, " "), (2, 4, ""), (2, 5, "{")]
    )
    assert monitoring.load_log_lines(lines_df, folder).count() == 0
    report_df = spark.read.json((folder / "failed_files").path)
    assert collect_sorted_rows(report_df, "file_id", "first_bad_line") == [(2, 5)]
