"""Evaluate logged predictions against the actual demand observed later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, to_date

from curbcast.functions import clock
from curbcast.operators.history import known_demand, stored_dates
from curbcast.operators.predictions import latest_predictions
from curbcast.operators.requests import TARGET_KEY, target_dates

# Errors within this tolerance of each other count as a tie.
WIN_MARGIN = 0.000001


def actuals(writes: DataFrame) -> DataFrame:
    """Return known demand, renamed to match the predictions; one row per zone and target."""
    renames = {"hour_start": "target_datetime", "trip_count": "actual_trip_count"}
    return known_demand(writes).withColumnsRenamed(renames)


def with_actuals(
    predictions: DataFrame, writes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions to actuals and add errors. A missing actual is never treated as zero."""
    error = col("predicted_trip_count") - col("actual_trip_count")
    return predictions.join(actuals(writes), [*TARGET_KEY], how).withColumns(
        {"absolute_error": F.abs(error), "squared_error": error * error}
    )


def filter_writes_to_target_dates(log: DataFrame, writes: DataFrame) -> DataFrame:
    """Filter writes to the log's target dates, so that other dates are not read."""
    return writes.filter(clock.in_dates("hour_start", target_dates(log)))


def evaluate(
    log: DataFrame, writes: DataFrame, model_version: str | None = None
) -> DataFrame:
    """Compute errors for the latest prediction per zone, target and version with a known actual.

    Both sides are deduplicated by key before the join, so neither repeated requests nor
    overwritten demand cause fan-out or skew. If ``model_version`` is given, only the demand for
    that version's target dates is read.
    """
    if model_version is not None:
        log = log.filter(col("model_version") == str(model_version))
        writes = filter_writes_to_target_dates(log, writes)
    return with_actuals(latest_predictions(log), writes)


def coverage(log: DataFrame, writes: DataFrame) -> DataFrame:
    """Count evaluated targets, and unevaluated ones by reason, per version and target date."""
    daily_counts = (
        with_actuals(latest_predictions(log), writes, "left")
        .groupBy("model_version", to_date("target_datetime").alias("target_date"))
        .agg(
            F.sum("logged_count").alias("logged_count"),
            count("*").alias("target_count"),
            count("actual_trip_count").alias("evaluated_count"),
        )
    )
    loaded_dates = stored_dates(writes, "target_date").withColumn("arrived", lit(True))
    return daily_counts.join(loaded_dates, "target_date", "left").selectExpr(
        *daily_counts.columns,
        "if(arrived, 0, target_count - evaluated_count) AS awaiting_day_count",
        "if(arrived, target_count - evaluated_count, 0) AS missing_hour_count",
    )


def compare_model_versions(evaluations: DataFrame) -> DataFrame:
    """Compute MAE and win counts for each pair of versions on the zone-hours both predicted.

    Evaluations have one row per zone-hour and version regardless of request volume, so the join's
    fan-out is the number of concurrently live versions and does not grow with traffic.
    """

    def select_side(suffix: str) -> DataFrame:
        return evaluations.selectExpr(
            *TARGET_KEY,
            f"model_version AS version_{suffix}",
            f"absolute_error AS error_{suffix}",
        )

    error_diff = col("error_b") - col("error_a")
    pairs = (
        select_side("a")
        .join(select_side("b"), [*TARGET_KEY])
        .filter("version_a < version_b")
    )
    return pairs.groupBy("version_a", "version_b").agg(
        count("*").alias("shared_count"),
        avg("error_a").alias("mae_a"),
        avg("error_b").alias("mae_b"),
        count_if(error_diff > WIN_MARGIN).alias("wins_a"),
        count_if(-error_diff > WIN_MARGIN).alias("wins_b"),
    )


def compare_to_baseline_by_zone(evaluations: DataFrame, writes: DataFrame) -> DataFrame:
    """Compare model MAE with a previous-day baseline per zone, on hours where both exist."""
    baseline = actuals(writes).select(
        "zone_id",
        clock.add_hours("target_datetime", 24).alias("target_datetime"),
        col("actual_trip_count").alias("baseline"),
    )
    return (
        evaluations.join(baseline, [*TARGET_KEY])
        .groupBy("zone_id")
        .agg(
            count("*").alias("sample_count"),
            avg("absolute_error").alias("model_mae"),
            avg(F.abs(col("baseline") - col("actual_trip_count"))).alias(
                "baseline_mae"
            ),
        )
        .withColumn("beats_baseline", col("model_mae") < col("baseline_mae"))
    )


def errors_by_time_of_day(evaluations: DataFrame) -> DataFrame:
    """Compute errors and over/under-prediction counts per version, local hour and weekend flag."""
    error = col("predicted_trip_count") - col("actual_trip_count")
    return (
        evaluations.withColumns(clock.calendar_columns("target_datetime"))
        .groupBy("model_version", "hour", "is_weekend")
        .agg(
            count("*").alias("evaluation_count"),
            avg("absolute_error").alias("mae"),
            sqrt(avg("squared_error")).alias("rmse"),
            count_if(error > 0).alias("over_count"),
            count_if(error < 0).alias("under_count"),
        )
    )
