"""Build hourly demand directly from a folder of source CSV files::

    zones.csv
    monthly/2025-01.csv
    daily/2025-01-27/...

A CSV dataset may be a single file or a folder of files. The two feeds contain different trips, so
each is published to its own project and their counts are never combined.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.errors import MissingDataError
from curbcast.functions.dates import date_range, distinct_months
from curbcast.operators import trip_csv
from curbcast.operators.zones import DEFAULT_BOROUGH, get_borough_zones
from curbcast.plans import demand
from curbcast.plans.project import Project
from curbcast.session import materialize
from curbcast.sources.files import Location
from curbcast.sources.lines import read_daily_csv_lines
from curbcast.sources.tables import read_monthly_trip_csv, read_zone_csv

FEEDS = ("monthly", "daily")

_LOG = logging.getLogger(__name__)


def get_feed_project(output: Location, feed: str) -> Project:
    """Return the project that stores a feed's demand."""
    return Project(output.spark, (output / feed).path)


def publish_feeds(
    source: Location,
    output: Location,
    start: date,
    end: date,
    force: bool = False,
    borough: str = DEFAULT_BOROUGH,
) -> dict[str, dict[date, str]]:
    """Publish both feeds' demand for a date range and return each date's status by feed.

    The zone lookup and every monthly file in the range must exist. Invalid daily batches are
    skipped, with the reason as their status. Existing dates are overwritten only with ``force``.
    """
    days = date_range(start, end)
    monthly_files = {
        month: source / "monthly" / f"{month}.csv" for month in distinct_months(days)
    }
    zones_file = source / "zones.csv"
    if missing_paths := [
        file.path for file in (zones_file, *monthly_files.values()) if not file.exists()
    ]:
        raise MissingDataError(f"the source folder lacks {', '.join(missing_paths)}")
    zones_df = materialize(
        get_borough_zones(read_zone_csv(source.spark, zones_file.path), borough)
    )
    trips_df = read_monthly_trip_csv(monthly_files)
    monthly_project, daily_project = (get_feed_project(output, feed) for feed in FEEDS)
    return {
        "monthly": demand.backfill(
            monthly_project, trips_df, zones_df, start, end, force
        ),
        "daily": _publish_valid_batches(
            daily_project, source / "daily", zones_df, days, force
        ),
    }


def _publish_valid_batches(
    project: Project,
    folder: Location,
    zones_df: DataFrame,
    days: Sequence[date],
    force: bool,
) -> dict[date, str]:
    default_statuses = dict.fromkeys(days, "missing")
    if not folder.names():
        return default_statuses
    lines_df = read_daily_csv_lines(folder.spark, folder.path, days)
    # Parse each line only once: the first line of a file as its header, and the rest into three
    # narrow columns reused by both validation and aggregation.
    headers_df = materialize(
        trip_csv.file_headers(lines_df.filter("line_no = 1")).drop("record_count")
    )
    records_df = trip_csv.parse_records(lines_df, headers_df).select(
        "batch_date", "pickup_time", "zone_id"
    )
    records_df.persist()
    try:
        batch_statuses = _get_batch_statuses(records_df, headers_df)
        valid_days = [
            day for day, status in batch_statuses.items() if status == "valid"
        ]
        pickups_df = records_df.filter(col("batch_date").isin(valid_days))
        return (
            default_statuses
            | batch_statuses
            | demand.publish_demand(project, pickups_df, zones_df, valid_days, force)
        )
    finally:
        records_df.unpersist()


def _get_batch_statuses(
    records_df: DataFrame, headers_df: DataFrame
) -> dict[date, str]:
    validated_df = trip_csv.validate_batches(
        records_df, trip_csv.summarize_delivered_batches(headers_df)
    )
    batch_statuses = dict(sorted(validated_df.select("batch_date", "status").collect()))
    if rejected := [
        f"{day} ({status})"
        for day, status in batch_statuses.items()
        if status != "valid"
    ]:
        _LOG.warning("refused daily batches: %s", ", ".join(rejected))
    return batch_statuses
