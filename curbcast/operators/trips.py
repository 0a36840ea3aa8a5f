"""Extract pickups from source trips and profile the source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnan,
    isnull,
    lit,
    row_number,
    substring,
    to_date,
    trunc,
    when,
)

from curbcast import schemas
from curbcast.functions import clock
from curbcast.operators.joins import join_lookup
from curbcast.operators.zones import DEFAULT_BOROUGH, in_borough

_TIME = "tpep_pickup_datetime"


def _is_in_source_month() -> Column:
    return trunc(to_date(_TIME), "month") == col("source_month").try_cast("date")


def extract_valid_pickups(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``pickup_time``, ``zone_id`` and ``extra_cols`` from valid trips.

    Trips with a null time or zone, or a timestamp outside their source month, are dropped. Zones in
    all boroughs are kept, because it is cheaper to aggregate first and filter by zone afterwards.
    """
    schemas.require_columns(
        trips, (*schemas.REQUIRED_COLUMNS["taxi_trips"], *extra_cols), "the trips"
    )
    return trips.filter(_is_in_source_month() & col("pulocationid").isNotNull()).select(
        col(_TIME).alias("pickup_time"),
        col("pulocationid").cast("bigint").alias("zone_id"),
        *extra_cols,
    )


def filter_by_zones(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter pickups to the given zones, preserving duplicates."""
    return join_lookup(
        pickups, zones.select("zone_id"), ["zone_id"], "left_semi", "pickup_time"
    )


def filter_by_dates(pickups: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter pickups to the given dates, each a half-open range from midnight to midnight."""
    return pickups.filter(clock.in_dates("pickup_time", days))


def is_late_arrival() -> Column:
    """Return whether a record was received after its pickup date ended."""
    return coalesce(to_date("received_at") > to_date("pickup_time"), lit(False))


def summarize_pickups(pickups: DataFrame, key: Column) -> DataFrame:
    """Compute the row count, distinct zone count, and first and last pickup time per ``key``."""
    return pickups.groupBy(key).agg(
        F.count("*").alias("row_count"),
        count_distinct("zone_id").alias("zone_count"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
    )


def rank_busiest_zones(
    pickups: DataFrame, zones: DataFrame, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` zones by pickup count, breaking ties by lowest zone ID."""
    sort_order = (desc("pickup_count"), asc("zone_id"))
    pickup_counts = pickups.groupBy("zone_id").agg(F.count("*").alias("pickup_count"))
    top_zones = pickup_counts.join(zones, "zone_id").orderBy(*sort_order).limit(count)
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_zones.select(
        rank.alias("zone_rank"), "zone_id", "zone_name", "pickup_count"
    )


def profile_nulls(frame: DataFrame, group_col: str) -> DataFrame:
    """Count null or NaN values per group for every other column in a single pass."""
    null_checks = {
        name: (
            isnull(name) | isnan(name) if dtype in ("double", "float") else isnull(name)
        )
        for name, dtype in frame.dtypes
        if name != group_col
    }
    counts = frame.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *[count_if(condition).alias(name) for name, condition in null_checks.items()],
    )
    unpivoted = counts.unpivot(
        [group_col, "row_count"], list(null_checks), "column_name", "null_count"
    )
    return unpivoted.withColumn("null_share", col("null_count") / col("row_count"))


def profile_source(trips: DataFrame) -> DataFrame:
    """Profile unfiltered trips per source month: row count, distinct rows and zones, time range."""
    duplicate_counts = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    # Two distinct counts make Spark replicate every row, so pre-aggregate trips to zone-days.
    zone_days = duplicate_counts.groupBy(
        "source_month", "pulocationid", to_date(_TIME).alias("day")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min(_TIME).alias("first_pickup"),
        F.max(_TIME).alias("last_pickup"),
    )
    return zone_days.groupBy("source_month").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count_distinct("pulocationid").alias("zone_count"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        count_distinct("day").alias("pickup_days"),
    )


def reconcile_trip_counts(
    trips: DataFrame,
    lookup: DataFrame,
    demand: DataFrame,
    borough: str = DEFAULT_BOROUGH,
) -> DataFrame:
    """Count trips by first drop reason per source month and reconcile the rest against demand."""
    trip_counts = trips.groupBy(
        "source_month",
        col("pulocationid").alias("locationid"),
        col(_TIME).isNotNull().alias("has_time"),
        _is_in_source_month().eqNullSafe(True).alias("in_month"),
    ).agg(F.count("*").alias("trips"))
    known_zones = lookup.groupBy("locationid").agg(
        bool_or(in_borough(borough).eqNullSafe(True)).alias("in_borough")
    )
    outcome_rules = {
        "null_time": ~col("has_time"),
        "outside_month": ~col("in_month"),
        "null_zone": isnull("locationid"),
        "unlisted_zone": isnull("in_borough"),
        "other_borough": ~col("in_borough"),
        "pickups": lit(True),
    }
    outcome_counts = (
        trip_counts.join(known_zones, "locationid", "left")
        .withColumn(
            "fate",
            coalesce(
                *[
                    when(condition, outcome)
                    for outcome, condition in outcome_rules.items()
                ]
            ),
        )
        .groupBy("source_month")
        .agg(
            F.sum("trips").alias("source_rows"),
            *[
                expr(f"sum(if(fate = '{outcome}', trips, 0))").alias(outcome)
                for outcome in outcome_rules
            ],
        )
    )
    monthly_demand = (
        demand.groupBy(trunc(to_date("hour_start"), "month").alias("source_month"))
        .agg(
            F.count("*").alias("demand_rows"), F.sum("trip_count").alias("demand_total")
        )
        .withColumn("source_month", substring(col("source_month").cast("string"), 1, 7))
    )
    return (
        outcome_counts.join(monthly_demand, "source_month", "left")
        .fillna(0, ["demand_rows", "demand_total"])
        .withColumn("balanced", col("demand_total") == col("pickups"))
    )
