"""Aggregate pickups into demand: one count per zone and clock hour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    first,
    get,
    greatest,
    lead,
    lit,
    sequence,
    split,
    to_date,
    when,
)

from curbcast import schemas
from curbcast.functions import clock
from curbcast.operators.trips import is_late_arrival, filter_by_dates


def hourly_counts(pickups: DataFrame) -> DataFrame:
    """Count pickups per hour and zone. Hours without pickups produce no row."""
    schemas.require_columns(pickups, ("pickup_time", "zone_id"), "the pickups")
    hour = clock.floor_hour("pickup_time").alias("hour_start")
    return pickups.groupBy(hour, "zone_id").agg(count("*").alias("trip_count"))


def recount_late_hours(pickups: DataFrame) -> DataFrame:
    """Return the full count and ``last_received_at`` of each zone-hour with late-arriving data."""
    counts = pickups.groupBy(
        clock.floor_hour("pickup_time").alias("hour_start"), "zone_id"
    ).agg(
        count("*").alias("trip_count"),
        F.max(when(is_late_arrival(), col("received_at"))).alias("last_received_at"),
    )
    return counts.filter("last_received_at IS NOT NULL")


def hourly_demand(
    pickups: DataFrame, zones: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count pickups for every zone and all 24 hours of the given dates, filling gaps with 0.

    Pickups are aggregated before any shuffle, so even the busiest zone contributes at most 24
    rows per day downstream.
    """
    return fill_missing_hours(
        hourly_counts(filter_by_dates(pickups, days)), zones, days
    )


def fill_missing_hours(
    counts: DataFrame, zones: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Zero-fill the dates' sparse counts, unique by ``hour_start`` and ``zone_id``, to a full grid.

    Each hour in the grid has a slot index. Each zone gets a header row at slot -1, and every row
    is then exploded into zero rows up to the zone's next row. Only the sparse rows are shuffled,
    and the result stays partitioned by zone, as the feature windows require.
    """
    value_cols = [
        name for name in counts.columns if name not in ("hour_start", "zone_id")
    ]
    days = sorted(set(days))
    calendar = split(lit(",".join(map(str, days))), ",").cast("array<date>")
    if (days[-1] - days[0]).days < len(days):
        day_index = datediff(to_date("hour_start"), lit(days[0]))
    else:
        day_index = array_position(calendar, to_date("hour_start")) - 1
    slot = day_index * 24 + F.hour("hour_start")
    sparse = counts.select("zone_id", slot.cast("int").alias("slot"), *value_cols)
    headers = zones.select("zone_id", "zone_name", lit(-1).alias("slot"))

    # Pin the partition count: AQE would size partitions from the rows before the explode.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sparse.unionByName(
        headers.withColumn("header", lit(True)), allowMissingColumns=True
    )
    zone_window = Window.partitionBy("zone_id").orderBy(desc("header"), "slot")
    slot_ranges = rows.repartition(num_partitions, "zone_id").withColumns(
        {
            "listed": first("header").over(zone_window),
            "zone_name": first("zone_name").over(zone_window),
            "first_slot": greatest("slot", lit(0)),
            "last_slot": lead("slot", 1, 24 * len(days)).over(zone_window) - 1,
        }
    )
    grid = slot_ranges.filter("listed AND first_slot <= last_slot").withColumn(
        "cell", explode(sequence("first_slot", "last_slot"))
    )
    day = get(calendar, expr("int(cell div 24)"))
    return grid.select(
        clock.add_hours(day.cast("timestamp_ntz"), col("cell") % 24).alias(
            "hour_start"
        ),
        "zone_id",
        "zone_name",
        *[expr(f"if(cell = slot, {name}, 0)").alias(name) for name in value_cols],
    )


def daily_summary(demand: DataFrame) -> DataFrame:
    """Count rows, distinct zones and pickups per date."""
    return demand.groupBy(to_date("hour_start").alias("demand_date")).agg(
        count("*").alias("row_count"),
        count_distinct("zone_id").alias("zone_count"),
        F.sum("trip_count").alias("pickups"),
    )
