"""Query the forecast service's demand history, in which an hour may be written many times.

A zone-hour's demand comes from its latest write, the one with the highest ``line_no``. It is
unknown if that count is null or there is no write. Zero and negative counts are considered known.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    isnull,
    lead,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from curbcast.functions import clock, dates
from curbcast.functions.fingerprints import content_fingerprint
from curbcast.operators.features import (
    preceding_hours_window,
    build_training_features,
    zone_time_window,
)

ZONE_HOUR_KEY = ("zone_id", "hour_start")


def current_demand(writes: DataFrame) -> DataFrame:
    """Return the latest write per zone-hour. Rows are deduplicated map-side before the shuffle."""
    value_cols = [c for c in writes.columns if c not in ZONE_HOUR_KEY]
    return writes.groupBy(*ZONE_HOUR_KEY).agg(
        *[max_by(c, "line_no").alias(c) for c in value_cols]
    )


def known_demand(writes: DataFrame) -> DataFrame:
    """Return the current ``trip_count`` of every zone-hour where it is not null."""
    return (
        current_demand(writes)
        .filter("trip_count IS NOT NULL")
        .select(*ZONE_HOUR_KEY, "trip_count")
    )


def features_as_of(writes: DataFrame, cutoff: date) -> DataFrame:
    """Build training features through ``cutoff``. Spark cannot push a time predicate below the
    feature windows, so later hours are filtered out first."""
    return build_training_features(
        known_demand(writes.filter(clock.on_or_before("hour_start", cutoff)))
    )


def stored_dates(writes: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct dates that have a write for any zone, as ``output_col``."""
    return writes.select(to_date("hour_start").alias(output_col)).distinct()


def check_grid_completeness(writes: DataFrame) -> DataFrame:
    """Count missing, duplicated, null and negative zone-hours per stored date.

    Every zone in the table is expected in all 24 hours. A date whose only issue is duplicate
    writes is not dense but is still usable.
    """
    zone_hours = writes.groupBy(*ZONE_HOUR_KEY).agg(
        count("*").alias("writes"), max_by("trip_count", "line_no").alias("trip_count")
    )
    daily_counts = zone_hours.groupBy(to_date("hour_start").alias("demand_date")).agg(
        F.sum("writes").alias("row_count"),
        count("*").alias("cells"),
        count_if(col("writes") > 1).alias("repeated_cells"),
        count_if(isnull("trip_count")).alias("null_cells"),
        count_if(col("trip_count") < 0).alias("negative_cells"),
    )
    expected_cells = writes.agg(24 * count_distinct("zone_id")).scalar()
    return daily_counts.withColumn("expected_cells", expected_cells).selectExpr(
        "demand_date",
        "row_count",
        "expected_cells",
        "expected_cells - cells AS missing_cells",
        "repeated_cells",
        "null_cells",
        "negative_cells",
        "cells = expected_cells AND repeated_cells = 0 AS is_dense",
        "cells = expected_cells AND null_cells + negative_cells = 0 AS is_usable",
    )


def find_missing_dates(writes: DataFrame, start: date, end: date) -> DataFrame:
    """Return the dates in the range with no writes, numbered, with a preview of the first few."""
    day_count = len(dates.date_range(start, end))
    expected = writes.sparkSession.range(day_count, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("missing_date")
    )
    present = stored_dates(
        writes.filter(clock.in_date_range("hour_start", start, end)), "missing_date"
    )
    # The size of the collected list is bounded by the requested range.
    missing = expected.join(present, "missing_date", "left_anti").agg(
        sort_array(collect_list("missing_date")).alias("days")
    )
    preview = array_join(
        F.slice("days", 1, dates.PREVIEW_LENGTH).cast("array<string>"), ", "
    )
    suffix = when(size("days") > dates.PREVIEW_LENGTH, "...")
    return missing.select(
        posexplode("days").alias("index", "missing_date"),
        concat_ws("", preview, suffix).alias("preview"),
    ).select("missing_date", (col("index") + 1).alias("missing_no"), "preview")


def find_gap_ranges(writes: DataFrame) -> DataFrame:
    """Return each zone's contiguous ranges of unknown hours within the whole table's time span."""
    span = writes.agg(
        struct(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    ).scalar()
    known_hour = when(col("trip_count").isNotNull(), col("hour_start"))
    zone_hours = current_demand(writes).select(
        "zone_id",
        known_hour.alias("known"),
        F.max(known_hour).over(preceding_hours_window()).alias("known_before"),
        lead("hour_start").over(zone_time_window()).isNull().alias("is_last"),
    )
    # A gap lies between two known hours; a null bound means it extends to that end of the span.
    gap_bounds = zone_hours.selectExpr(
        "zone_id",
        """inline(array_compact(array(
            if(known IS NULL, NULL, named_struct('after', known_before, 'before', known)),
            if(is_last, named_struct('after', coalesce(known, known_before), 'before', NULL), NULL)
        )))""",
    ).withColumn("span", span)
    gaps = gap_bounds.select(
        "zone_id",
        coalesce(clock.add_hours("after", 1), "span.first").alias("gap_start"),
        coalesce(clock.add_hours("before", -1), "span.last").alias("gap_end"),
    )
    gap_hours = clock.hour_number("gap_end") - clock.hour_number("gap_start") + 1
    return gaps.filter("gap_start <= gap_end").withColumn("missing_hours", gap_hours)


def daily_fingerprints(writes: DataFrame) -> DataFrame:
    """Return the number of zone-hours and a fingerprint of their current counts, per date."""
    return (
        current_demand(writes)
        .groupBy(to_date("hour_start").alias("demand_date"))
        .agg(
            count("*").alias("row_count"),
            content_fingerprint([*ZONE_HOUR_KEY, "trip_count"]).alias("fingerprint"),
        )
    )


def compare_daily_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare daily fingerprints and label each date in ``new`` as new, unchanged or changed."""
    status = """CASE WHEN old.fingerprint IS NULL THEN 'new'
                     WHEN old.fingerprint = new.fingerprint THEN 'unchanged' ELSE 'changed' END"""
    return (
        new.alias("new")
        .join(old.alias("old"), "demand_date", "left")
        .selectExpr(
            "demand_date",
            "coalesce(old.row_count, 0) AS old_rows",
            "new.row_count AS new_rows",
            f"{status} AS status",
            "old.fingerprint AS old_fingerprint",
            "new.fingerprint AS new_fingerprint",
        )
    )
