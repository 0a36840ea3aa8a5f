"""The daily job: release a day's trips, validate them, aggregate demand, update the features."""

from datetime import date

from pyspark.sql import DataFrame

from curbcast.errors import InvalidBatchError
from curbcast.operators.demand import daily_summary
from curbcast.plans import demand, features, ingestion
from curbcast.plans.project import Project

HISTORY_START = date(2025, 1, 1)


def ingest_day(
    project: Project, zones_df: DataFrame, day: date, force: bool = False
) -> dict:
    """Release and validate a date's raw batch, publish its demand, and return statistics for both.

    Raises before modifying demand if the date has no pickups or the batch is invalid. ``force``
    re-releases the batch, which is required after late-arriving trips reach the replay source.
    """
    if ingestion.release_batches(project, [day], force)[day] == "no_trips":
        raise InvalidBatchError(
            f"the raw batch of {day} is missing: the replay source has no pickups"
        )
    batch_stats = ingestion.validate_stored_batches(project, [day]).first()
    if batch_stats.status != "valid":
        raise InvalidBatchError(
            f"the raw batch of {day} cannot be used: {batch_stats.status}"
        )
    demand.publish_demand(
        project, project.raw_batches.read([day]), zones_df, [day], force=True
    )
    demand_stats = daily_summary(project.demand.read([day])).first()
    return {
        "replay_date": day,
        "batch_rows": batch_stats.row_count,
        "batch_zones": batch_stats.zone_count,
        "demand_rows": demand_stats.row_count if demand_stats else 0,
        "demand_total": demand_stats.pickups if demand_stats else 0,
    }


def refresh_features(
    project: Project, day: date, history_start: date = HISTORY_START
) -> dict:
    """Update features through the latest demand date after a date's demand has been published.

    Only missing or stale partitions are built, so reprocessing an older day never drops newer data.
    Returns the summary of the full feature table.
    """
    latest_date = max([day, *project.demand.dates()])
    features.catch_up(project.demand, project.features, history_start, latest_date)
    return features.read_feature_summary(project.features)


def replay_day(
    project: Project,
    zones_df: DataFrame,
    day: date,
    force: bool = False,
    history_start: date = HISTORY_START,
) -> dict:
    """Run the daily job for a new or past date. Safe to retry after an interruption at any step."""
    ingest_stats = ingest_day(project, zones_df, day, force)
    feature_summary = refresh_features(project, day, history_start)
    return ingest_stats | {
        "feature_rows": feature_summary["row_count"],
        "feature_end": feature_summary["end_hour"],
    }
