"""Train candidate models and compare them with the naive baseline on one snapshot and split."""

import hashlib
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.errors import UnknownModelError
from curbcast.functions import clock, statistics
from curbcast.models import boosting
from curbcast.models.boosting import BoostingParams
from curbcast.models.inputs import MODEL_INPUTS
from curbcast.operators import validation
from curbcast.operators.validation import (
    BASELINE_COLUMN,
    BASELINE_CONFIG,
    VALIDATION_DAYS,
    TrainValidationSplit,
)
from curbcast.plans import snapshots
from curbcast.plans.project import Project
from curbcast.plans.tracking import ModelIdentity
from curbcast.session import run_concurrently
from curbcast.sources import formats
from curbcast.sources.files import Location
from curbcast.sources.journal import to_json

# Hyperparameter search candidates: learning rate, number of trees, leaves per tree and L2 penalty.
CONFIGURATIONS = {
    "compact": BoostingParams(0.1, 100, 15, 1.0),
    "balanced": BoostingParams(0.05, 200, 31, 0.1),
    "slow-learning": BoostingParams(0.03, 300, 31, 1.0),
}
DEFAULT_CANDIDATE = {"balanced": CONFIGURATIONS["balanced"]}

_PREDICTIONS_ARTIFACT = "validation_predictions"
_HISTOGRAM_SCHEMA = "bin_no int, range_low double, range_high double, row_count bigint"
_RUN_METRICS_SCHEMA = """
    config_name string, learning_rate double, max_iter int, max_leaf_nodes int,
    l2_regularization double, validation_rows bigint, baseline_mae double, mae double, rmse double,
    fit_seconds double, selected boolean, run_id string"""
OUTCOME_SCHEMA = """
    train_rows bigint, validation_rows bigint, baseline_mae double, baseline_rmse double,
    model_mae double, model_rmse double, model_beats_baseline boolean"""


@dataclass(frozen=True)
class ModelComparison:
    """Run records for a baseline and candidate models evaluated on the same validation set."""

    baseline: dict
    candidates: list[dict]

    @property
    def best(self) -> dict:
        """The candidate with the lowest MAE, with ties broken by RMSE and then fit time."""
        return min(
            self.candidates,
            key=lambda run: (run["mae"], run["rmse"], run["fit_seconds"]),
        )

    @property
    def beats_baseline(self) -> bool:
        """Whether the best candidate's MAE is strictly below the baseline's."""
        return self.best["mae"] < self.baseline["mae"]

    def outcome(self) -> dict:
        """Return metrics for the best candidate and the baseline, matching ``OUTCOME_SCHEMA``."""
        return {
            "train_rows": self.baseline["train_rows"],
            "validation_rows": self.baseline["validation_rows"],
            "baseline_mae": self.baseline["mae"],
            "baseline_rmse": self.baseline["rmse"],
            "model_mae": self.best["mae"],
            "model_rmse": self.best["rmse"],
            "model_beats_baseline": self.beats_baseline,
        }


def compare_models(
    project: Project,
    snapshot: snapshots.Snapshot,
    stage: str,
    configurations: Mapping[str, BoostingParams] = DEFAULT_CANDIDATE,
    validation_days: int = VALIDATION_DAYS,
) -> ModelComparison:
    """Record a baseline run and one run per configuration, each with its validation reports.

    The snapshot is verified and split inside the baseline run, so any error is recorded as a failed
    run. Candidates are trained concurrently and their models saved. Model aliases are not changed.
    """
    run_metadata = {
        "comparison_id": uuid.uuid4().hex,
        "stage": stage,
        "snapshot_name": snapshot.name,
        "dataset_sha256": snapshot.fingerprint,
        "validation_days": validation_days,
        **_read_parameter_file(project),
    }
    with project.runs.start(
        config_name=BASELINE_CONFIG, features=[BASELINE_COLUMN], **run_metadata
    ) as baseline_run:
        split = validation.split_by_time(snapshot.verified_rows(), validation_days)
        run_metadata |= _get_split_bounds(split)
        baseline_run |= run_metadata
        _evaluate_run(
            project,
            baseline_run,
            validation.build_error_report(split.validation.rows, BASELINE_COLUMN),
        )

    def train_candidate(config_name: str) -> dict:
        params = configurations[config_name]
        with project.runs.start(
            config_name=config_name, **_build_run_settings(params), **run_metadata
        ) as run:
            model = _fit_and_save(project, run, split.train.rows, params)
            predictions_df = model.transform(split.validation.rows)
            report_df = _evaluate_run(
                project,
                run,
                validation.build_error_report(predictions_df, "prediction"),
            )
            artifacts_dir = project.runs.artifacts(run["run_id"])
            formats.write_atomic(
                report_df, artifacts_dir / f"{_PREDICTIONS_ARTIFACT}.csv", "csv"
            )
            _write_charts(report_df, artifacts_dir)
        return run

    return ModelComparison(
        baseline_run,
        run_concurrently(project.spark, train_candidate, list(configurations)),
    )


def register_if_better(
    project: Project, comparison: ModelComparison, after_version: int = 0
) -> str:
    """Register the best candidate as the challenger (never champion) if it beats the baseline."""
    if not comparison.beats_baseline:
        return "not_registered"
    project.registry.register(comparison.best["run_id"], after_version)
    return "registered"


def train_challenger(
    project: Project,
    snapshot: snapshots.Snapshot,
    configurations: Mapping[str, BoostingParams] = DEFAULT_CANDIDATE,
    validation_days: int = VALIDATION_DAYS,
) -> dict:
    """Train on a snapshot and register the best model only if it beats the baseline."""
    comparison = compare_models(
        project, snapshot, "initial-validation", configurations, validation_days
    )
    outcome = comparison.outcome() | {"run_id": comparison.best["run_id"]}
    return outcome | {"registration": register_if_better(project, comparison)}


def train_champion(
    project: Project, features_df: DataFrame, params: BoostingParams
) -> ModelIdentity:
    """Train on all stored feature rows without validation and promote the model to champion."""
    with project.runs.start(
        comparison_id=uuid.uuid4().hex,
        stage="full-fit",
        config_name="custom",
        dataset_sha256=snapshots.fingerprint(features_df),
        **_build_run_settings(params),
    ) as run:
        _fit_and_save(project, run, features_df, params)
    return project.registry.register_champion(run["run_id"])


def search(
    project: Project,
    snapshot: snapshots.Snapshot,
    configurations: Mapping[str, BoostingParams] = CONFIGURATIONS,
    validation_days: int = VALIDATION_DAYS,
) -> DataFrame:
    """Run a hyperparameter search and select the best candidate, even if the baseline is better.

    Returns the results table, and writes it as CSV and the selection as JSON. The selected run
    must be registered manually.
    """
    comparison = compare_models(
        project, snapshot, "hyperparameter-search", configurations, validation_days
    )
    best_run = comparison.best
    baseline_run = comparison.baseline
    rows = [
        run
        | run.get("params", {})
        | {"baseline_mae": baseline_run["mae"], "selected": run is best_run}
        for run in (baseline_run, *comparison.candidates)
    ]
    metrics_df = formats.create_report_df(project.spark, rows, _RUN_METRICS_SCHEMA)
    improvement_col = statistics.improvement_pct(col("baseline_mae"), col("mae")).alias(
        "improvement_pct"
    )
    results_df = metrics_df.select(
        *metrics_df.drop("selected", "run_id").columns,
        improvement_col,
        "selected",
        "run_id",
    )

    folder = project.comparisons / best_run["comparison_id"]
    formats.write_atomic(results_df.coalesce(1), folder / "results.csv", "csv")
    (folder / "selection.json").write_text(
        to_json(comparison.outcome() | {"best_run": best_run})
    )
    return results_df


def backtest(
    features_df: DataFrame,
    cutoffs: Sequence[date],
    params: BoostingParams,
    validation_days: int = VALIDATION_DAYS,
) -> DataFrame:
    """Train and evaluate a new model per cutoff, using only stored features through that cutoff."""

    def evaluate_cutoff(cutoff: date) -> dict:
        available_df = features_df.filter(clock.on_or_before("hour_start", cutoff))
        split = validation.split_by_time(available_df, validation_days)
        predictions_df = boosting.fit(split.train.rows, params).transform(
            split.validation.rows
        )
        baseline_metrics, model_metrics = (
            validation.compute_error_metrics(
                validation.build_error_report(predictions_df, prediction_col)
            )
            for prediction_col in (BASELINE_COLUMN, "prediction")
        )
        comparison = ModelComparison(
            baseline_metrics | _get_split_bounds(split),
            [model_metrics | {"fit_seconds": None}],
        )
        return {"cutoff_date": cutoff} | comparison.outcome()

    rows = run_concurrently(features_df.sparkSession, evaluate_cutoff, cutoffs)
    return formats.create_report_df(
        features_df.sparkSession, rows, f"cutoff_date date, {OUTCOME_SCHEMA}"
    )


def write_error_reports(report_df: DataFrame, folder: Location) -> DataFrame:
    """Write a row-level error report and a CSV of per-zone errors, and return the stored rows."""
    stored_df = formats.write_and_read_back(report_df, folder / _PREDICTIONS_ARTIFACT)
    formats.write_atomic(
        validation.compute_errors_by_zone(stored_df),
        folder / "error_by_zone.csv",
        "csv",
    )
    return stored_df


def write_chart_data(project: Project, run_id: str, folder: Location) -> None:
    """Write a finished run's hourly validation totals and its residual histogram as CSV."""
    predictions_dir = project.runs.artifacts(run_id) / _PREDICTIONS_ARTIFACT
    if not predictions_dir.exists():
        raise UnknownModelError(f"run {run_id} has no validation predictions")
    _write_charts(project.spark.read.parquet(predictions_dir.path), folder)


def load_evaluation_report(project: Project, run_id: str) -> DataFrame:
    """Load a model run's errors by row, zone, hour and residual bin as a single DataFrame."""
    artifacts_dir = project.runs.artifacts(run_id)
    if not (artifacts_dir / "residuals.csv").exists():
        raise UnknownModelError(f"run {run_id} has no evaluation report")
    report_df = project.spark.read.parquet((artifacts_dir / _PREDICTIONS_ARTIFACT).path)
    histogram_df = formats.read_folders(
        project.spark, [artifacts_dir / "residuals.csv"], _HISTOGRAM_SCHEMA, "csv"
    )
    return validation.combine_report_sections(report_df, histogram_df)


def _write_charts(report_df: DataFrame, folder: Location) -> None:
    formats.write_atomic(
        validation.compute_hourly_totals(report_df), folder / "hourly_totals.csv", "csv"
    )
    formats.write_atomic(
        validation.build_residual_histogram(report_df), folder / "residuals.csv", "csv"
    )


def _read_parameter_file(project: Project) -> dict:
    if not project.parameters.exists():
        return {}
    content = project.parameters.read_text()
    return {
        "parameters": content,
        "parameters_sha256": hashlib.sha256(content.encode()).hexdigest(),
    }


def _get_split_bounds(split: TrainValidationSplit) -> dict:
    bounds = {}
    for name, subset in (("train", split.train), ("validation", split.validation)):
        bounds[f"{name}_rows"] = subset.row_count
        bounds[f"{name}_start"] = subset.start_hour
        bounds[f"{name}_end"] = subset.end_hour
    return bounds


def _build_run_settings(params: BoostingParams) -> dict:
    return {"params": asdict(params), "seed": params.seed, "features": MODEL_INPUTS}


def _fit_and_save(
    project: Project, run: dict, train_df: DataFrame, params: BoostingParams
) -> boosting.BoostedModel:
    start_time = time.perf_counter()
    model = boosting.fit(train_df, params)
    run |= {
        "fit_seconds": time.perf_counter() - start_time,
        "fitted_trees": len(model.trees),
    }
    model.save(project.runs.model(run["run_id"]))
    return model


def _evaluate_run(project: Project, run: dict, report_df: DataFrame) -> DataFrame:
    start_time = time.perf_counter()
    stored_df = write_error_reports(report_df, project.runs.artifacts(run["run_id"]))
    run |= validation.compute_error_metrics(stored_df)
    run["evaluation_seconds"] = time.perf_counter() - start_time
    return stored_df
