"""Publish hourly demand partitioned by date, and apply corrections to it."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from curbcast.functions.dates import date_range, distinct_months, format_date_preview
from curbcast.operators import demand, history, trip_csv, trips
from curbcast.plans.project import Project
from curbcast.session import materialize
from curbcast.sources.formats import scratch_table, create_report_df

_LOG = logging.getLogger(__name__)
_FINGERPRINT_SCHEMA = "demand_date date, row_count bigint, fingerprint string"


def publish_demand(
    project: Project,
    pickups_df: DataFrame,
    zones_df: DataFrame,
    days: Sequence[date],
    force: bool = False,
) -> dict[date, str]:
    """Publish complete demand for the dates. Each is ``prepared``, or ``skipped`` if it exists.

    Existing dates are determined from the stored output, so rerunning an interrupted job resumes it.
    """
    existing_days = set() if force else set(project.demand.dates())
    if pending_days := [day for day in days if day not in existing_days]:
        project.demand.publish(
            demand.hourly_demand(pickups_df, zones_df, pending_days), pending_days
        )
    _LOG.info(
        "demand: %d dates prepared, %d skipped",
        len(pending_days),
        len(days) - len(pending_days),
    )
    return {day: "skipped" if day in existing_days else "prepared" for day in days}


def backfill(
    project: Project,
    source_df: DataFrame,
    zones_df: DataFrame,
    start: date,
    end: date,
    force: bool = False,
) -> dict[date, str]:
    """Backfill demand for a date range directly from source trips.

    Bad timestamps give every file a wide min/max time range, so files are pruned by source month.
    """
    days = date_range(start, end)
    trips_df = source_df.filter(col("source_month").isin(distinct_months(days)))
    return publish_demand(
        project, trips.extract_valid_pickups(trips_df), zones_df, days, force
    )


def publish_csv_demand(
    project: Project,
    lines_df: DataFrame,
    zones_df: DataFrame,
    days: Sequence[date] | None = None,
    force: bool = False,
) -> dict[date, str]:
    """Publish demand from the delivered CSV batches for the given dates (all by default).

    Records that are invalid or fall outside their batch date are dropped. A date is rejected as
    ``missing_columns`` if any of its files lacks a column, or as ``missing`` if it has no files.
    """
    if days is not None:
        lines_df = lines_df.filter(col("batch_date").isin(list(days)))
    headers_df = materialize(trip_csv.file_headers(lines_df))
    delivered_batches = dict(trip_csv.summarize_delivered_batches(headers_df).collect())
    records_df = trip_csv.parse_records(lines_df, headers_df)
    accepted_days = [
        day
        for day, has_required_columns in delivered_batches.items()
        if has_required_columns
    ]
    if rejected_days := delivered_batches.keys() - accepted_days:
        _LOG.warning(
            "%d CSV batches lack required columns: %s",
            len(rejected_days),
            format_date_preview(rejected_days),
        )
    same_day_df = records_df.filter(to_date("pickup_time") == col("batch_date"))
    statuses = dict.fromkeys(days or (), "missing") | dict.fromkeys(
        delivered_batches, "missing_columns"
    )
    statuses |= publish_demand(project, same_day_df, zones_df, accepted_days, force)
    return dict(sorted(statuses.items()))


def merge_late_pickups(project: Project, pickups_df: DataFrame) -> DataFrame:
    """Merge late-arriving pickups into the published counts and return the corrections.

    Trips have no ID, so incrementing the counts could double-count them. Instead, ``pickups_df``
    must contain all pickups received so far, and zone-hours with late arrivals are recounted. The
    merge is therefore idempotent. Counts only increase, and unpublished dates and zones are ignored.
    """
    dataset = project.demand
    join_keys = ["hour_start", "zone_id"]
    recounted_df = scratch_table(demand.recount_late_hours(pickups_df))
    corrections_df = scratch_table(
        dataset.read(dataset.parts_of(recounted_df))
        .withColumnRenamed("trip_count", "published_count")
        .join(recounted_df, join_keys)
        .filter("trip_count > published_count")
    )
    if affected_days := dataset.parts_of(corrections_df):
        unchanged_df = dataset.read(affected_days).join(
            corrections_df, join_keys, "left_anti"
        )
        dataset.publish(
            unchanged_df.unionByName(corrections_df.select(*dataset.columns))
        )
    merged_df = dataset.read(affected_days).join(
        corrections_df.drop("trip_count"), join_keys
    )
    late_count_expr = "trip_count - published_count AS late_count"
    return merged_df.selectExpr(
        *join_keys, "published_count", late_count_expr, "trip_count", "last_received_at"
    )


def upsert_history(project: Project, writes_df: DataFrame) -> list[str]:
    """Upsert writes into the current history and return the rewritten date partitions.

    The highest ``line_no`` wins regardless of arrival order, so merges can be repeated or reordered.
    """
    return project.history.merge(writes_df, history.current_demand)


def record_history_fingerprints(project: Project, writes_df: DataFrame) -> DataFrame:
    """Record a fingerprint for each date in the history and compare them with the previous set."""
    previous_entries = (project.history_fingerprints.latest() or {}).get("dates", [])
    previous_rows = [
        entry | {"demand_date": date.fromisoformat(entry["demand_date"])}
        for entry in previous_entries
    ]
    current_rows = [
        row.asDict() for row in sorted(history.daily_fingerprints(writes_df).collect())
    ]
    project.history_fingerprints.append({"dates": current_rows})
    return history.compare_daily_fingerprints(
        *(
            create_report_df(project.spark, rows, _FINGERPRINT_SCHEMA)
            for rows in (previous_rows, current_rows)
        )
    )
