"""Calendar, lag and rolling features that exclude the current hour's demand to avoid leakage.

Training and serving share one definition. A zone's window holds one row per hour, so its size
depends on the time range and not on the zone's trip volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from curbcast import schemas
from curbcast.functions import clock

# Lag offsets and rolling mean window sizes, in hours.
LAG_HOURS = (1, 2, 3, 24, 168)
ROLLING_HOURS = (3, 6, 24)

HISTORY_HOURS = max(LAG_HOURS)
HISTORY_DAYS = HISTORY_HOURS // 24

CALENDAR_FEATURES = ("hour", "day_of_week", "is_weekend")
HISTORY_FEATURES = (
    *(f"lag_{hours}h" for hours in LAG_HOURS),
    *(f"rolling_mean_{hours}h" for hours in ROLLING_HOURS),
)
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)
TARGET = "target_trip_count"


def zone_time_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by hour."""
    return Window.partitionBy("zone_id").orderBy("hour_start")


def preceding_hours_window() -> WindowSpec:
    """Return a window over all of a zone's rows before the current one."""
    return zone_time_window().rowsBetween(Window.unboundedPreceding, -1)


def with_features(demand: DataFrame) -> DataFrame:
    """Add the features and ``is_complete`` to demand that has at most one row per zone and hour.

    A missing or null hour is unknown. A feature with an N-hour lookback is null unless all N
    hours are known, so gaps are never treated as zero or skipped.
    """
    schemas.require_columns(
        demand, ("hour_start", "zone_id", "trip_count"), "the demand"
    )
    zone_window = zone_time_window()
    preceding = preceding_hours_window()
    running_totals = demand.withColumns(
        {
            "_total": F.sum(coalesce("trip_count", lit(0))).over(preceding),
            "_unknown": clock.hour_number("hour_start")
            - count("trip_count").over(preceding),
        }
    ).fillna(0, ["_total"])

    def lag(col_name: str, hours: int) -> Column:
        return F.lag(col_name, hours).over(zone_window)

    def gap_free(hours: int) -> Column:
        return col("_unknown") == lag("_unknown", hours)

    columns = clock.calendar_columns("hour_start")
    for hours in LAG_HOURS:
        columns[f"lag_{hours}h"] = when(
            gap_free(hours), lag("trip_count", hours).cast("double")
        )
    for hours in ROLLING_HOURS:
        mean = (col("_total") - lag("_total", hours)) / hours
        columns[f"rolling_mean_{hours}h"] = when(gap_free(hours), mean)
    columns[TARGET] = col("trip_count")
    columns["is_complete"] = gap_free(HISTORY_HOURS).eqNullSafe(True)
    return running_totals.withColumns(columns).drop("trip_count", "_total", "_unknown")


def build_training_features(demand: DataFrame) -> DataFrame:
    """Return feature rows that have a non-null target and a complete week of history."""
    is_trainable = col("is_complete") & col(TARGET).isNotNull()
    return with_features(demand).filter(is_trainable).drop("is_complete")


def feature_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, zone count, time range and target sum."""
    return [
        count("*").alias("row_count"),
        count_distinct("zone_id").alias("zone_count"),
        F.min("hour_start").alias("start_hour"),
        F.max("hour_start").alias("end_hour"),
        F.sum(TARGET).alias("target_sum"),
    ]


def lag_skew(known_demand: DataFrame) -> DataFrame:
    """Count mismatches between row-based and time-based lags, per zone and lag.

    The two agree on gap-free history. Mismatches indicate training-serving skew: a model trained
    on row-based lags would learn from values it never receives at serving time.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("hour_number")
    lag_cols, metrics = {}, []
    for hours in LAG_HOURS:
        row_lag = f"by_row_{hours}"
        time_lag = f"by_clock_{hours}"
        lag_cols[row_lag] = F.lag("trip_count", hours).over(zone_window)
        lag_cols[time_lag] = F.max("trip_count").over(
            zone_window.rangeBetween(-hours, -hours)
        )
        difference = F.abs(col(row_lag) - col(time_lag))
        metrics.append(
            struct(
                lit(hours).alias("lag_hours"),
                count(row_lag).alias("compared_rows"),
                (count(row_lag) - count(difference)).alias("unservable_rows"),
                count_if(difference > 0).alias("differing_rows"),
                F.max(difference).alias("max_difference"),
            )
        )
    return (
        known_demand.withColumn("hour_number", clock.hour_number("hour_start"))
        .withColumns(lag_cols)
        .groupBy("zone_id")
        .agg(array(*metrics).alias("lags"))
        .select("zone_id", inline("lags"))
    )
