"""End-to-end pipeline: ingest trips, train a champion model, then forecast and evaluate one day."""

from datetime import timedelta

from pyspark.sql import DataFrame

from curbcast.functions.dates import date_range
from curbcast.operators.zones import DEFAULT_BOROUGH, get_borough_zones
from curbcast.plans import (
    daily,
    demand,
    ingestion,
    monitoring,
    scoring,
    snapshots,
    training,
)
from curbcast.plans.project import Project


def run_lifecycle(
    project: Project,
    source_df: DataFrame,
    lookup_df: DataFrame,
    borough: str = DEFAULT_BOROUGH,
) -> dict:
    """Train on the configured period, then replay and evaluate the following day.

    Each stage reads the previous stage's stored output, and a restart reuses completed data stages.
    As the only model, it becomes champion whether or not it beats the baseline. Returns the
    monitoring summary together with key metrics from the earlier stages.
    """
    period = snapshots.TrainingPeriod.load(project.parameters)
    *history_days, forecast_day = days = date_range(
        period.history_start, period.training_cutoff + timedelta(days=1)
    )
    zones_df = get_borough_zones(lookup_df, borough)

    months = {f"{day:%Y-%m}" for day in days}
    ingestion.prepare_replay_source(
        project, source_df, lookup_df, months, borough=borough
    )
    demand.publish_demand(
        project,
        ingestion.read_replay_pickups(project, history_days),
        zones_df,
        history_days,
    )
    snapshot = snapshots.reproduce_snapshot(project)

    comparison = training.compare_models(project, snapshot, "initial-validation")
    project.registry.register_champion(comparison.best["run_id"])

    if forecast_day not in project.demand.dates():
        daily.ingest_day(project, zones_df, forecast_day)
    scoring.replay_predictions(project, forecast_day)

    log_df = project.prediction_log.read()
    actuals_df = monitoring.demand_to_history(project.demand.read([forecast_day]))
    summary = monitoring.evaluate_champion(
        project, log_df, actuals_df, project.registry.read(), project.runs.read()
    )
    return summary | {
        "snapshot_rows": snapshot.row_count,
        "baseline_mae": comparison.baseline["mae"],
        "prediction_count": log_df.filter(
            log_df.model_version == summary["model_version"]
        ).count(),
    }
