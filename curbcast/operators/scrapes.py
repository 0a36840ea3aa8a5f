"""Aggregate cumulative counters scraped from many short-lived instances."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from curbcast.functions import clock, text
from curbcast.operators.traffic import (
    PREDICT_PATH,
    group_by_sliding_window,
    latency_quantile_columns,
)

SERIES_KEYS = ("instance_name", "metric_name", "label_text")
COUNTER_METRICS = ("api_requests_total", "predictions_total")
LATENCY_BUCKET_METRIC = "api_request_duration_seconds_bucket"
SCRAPE_INTERVAL_SECONDS = 5


def _counter_delta_columns(value: Column, previous: Column) -> dict[str, Column]:
    """Return a sample's delta and reset flag. After a reset, the delta is the full value."""
    delta = when(value < previous, value).otherwise(value - coalesce(previous, value))
    return {"step": delta, "reset": (value < previous).eqNullSafe(True).cast("int")}


def aggregate_series_by_minute(samples: DataFrame) -> DataFrame:
    """Compute ``increase`` and ``reset_count`` for each series and minute that has samples.

    Samples are sorted only within each minute, so a long series is split across many tasks. Deltas
    across minute boundaries are then added to the per-minute aggregates. Nothing is extrapolated.
    """
    minute_keys = (*SERIES_KEYS, "minute_start")
    previous_value = lag("sample_value").over(
        Window.partitionBy(*minute_keys).orderBy("scraped_at")
    )
    minute_stats = (
        samples.withColumn("minute_start", clock.floor_to_interval("scraped_at", 60))
        .withColumn("previous", previous_value)
        .withColumns(_counter_delta_columns(col("sample_value"), col("previous")))
        .groupBy(*minute_keys)
        .agg(
            F.sum("step").alias("increase"),
            F.sum("reset").alias("reset_count"),
            min_by("sample_value", "scraped_at").alias("opening"),
            max_by("sample_value", "scraped_at").alias("closing"),
        )
    )
    previous_closing = lag("closing").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("minute_start")
    )
    return (
        minute_stats.withColumn("previous", previous_closing)
        .withColumns(_counter_delta_columns(col("opening"), col("previous")))
        .selectExpr(
            *minute_keys,
            "increase + step AS increase",
            "reset_count + reset AS reset_count"
        )
    )


def compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Compute the increase and rate per counter, label set and minute across all instances."""
    return (
        aggregate_series_by_minute(
            samples.filter(col("metric_name").isin(*COUNTER_METRICS))
        )
        .groupBy("metric_name", "label_text", "minute_start")
        .agg(
            F.sum("increase").alias("increase"),
            (F.sum("increase") / 60).alias("per_second"),
            F.sum("reset_count").alias("reset_count"),
            count("*").alias("instance_count"),
        )
    )


def estimate_latency_quantiles(
    samples: DataFrame, path: str = PREDICT_PATH
) -> DataFrame:
    """Estimate a path's p50 and p95 latency per sliding window across all instances."""
    le_label = text.extract_label_value("label_text", "le")
    upper_bound = when(le_label == "+Inf", math.inf).otherwise(
        text.parse_number(le_label)
    )
    matches_path = text.has_label("label_text", "path", path)
    minute_counts = (
        aggregate_series_by_minute(
            samples.filter((col("metric_name") == LATENCY_BUCKET_METRIC) & matches_path)
        )
        .groupBy("minute_start", upper_bound.alias("bound"))
        .agg(F.sum("increase").alias("total"))
    )
    # Each window's collected array has only one element per configured bucket bound.
    bucket = when(isnotnull("bound"), struct("bound", "total"))
    inf_bucket_count = when(col("bound") == math.inf, col("total"))
    return (
        group_by_sliding_window(minute_counts, "bound")
        .agg(F.sum("total").alias("total"))
        .groupBy("window_start")
        .agg(
            sort_array(collect_list(bucket)).alias("buckets"),
            F.sum(inf_bucket_count).cast("bigint").alias("request_count"),
        )
        .filter("request_count > 0")
        .select("window_start", "request_count", *latency_quantile_columns(50, 95))
    )


def find_scrape_gaps(
    samples: DataFrame, interval: int = SCRAPE_INTERVAL_SECONDS
) -> DataFrame:
    """Find each instance's scrape gaps, flagging a restart if a counter decreased across the gap.

    Scrapes are first aggregated into time slots too short to contain a gap, so the row count per
    instance is bounded by elapsed time. Only the samples at either end of a gap are then compared.
    """
    slots = samples.groupBy(
        "instance_name", clock.floor_to_interval("scraped_at", 2 * interval)
    ).agg(
        F.min("scraped_at").alias("gap_end"), F.max("scraped_at").alias("last_scrape")
    )
    instance_window = Window.partitionBy("instance_name").orderBy("gap_end")
    missed_scrapes = (
        floor(clock.seconds_between(col("gap_start"), col("gap_end")) / interval) - 1
    )
    gaps = (
        slots.withColumn("gap_start", lag("last_scrape").over(instance_window))
        .withColumn("missed_scrapes", missed_scrapes.cast("bigint"))
        .filter("missed_scrapes > 0")
        .select("instance_name", "gap_start", "gap_end", "missed_scrapes")
    )

    def get_value_at(boundary_col: str) -> Column:
        return F.max(when(col("scraped_at") == col(boundary_col), col("sample_value")))

    return (
        gaps.withColumn("scraped_at", explode(array("gap_start", "gap_end")))
        .join(samples, ["instance_name", "scraped_at"])
        .groupBy(*gaps.columns, "metric_name", "label_text")
        .agg((get_value_at("gap_end") < get_value_at("gap_start")).alias("fell"))
        .groupBy(*gaps.columns)
        .agg((count_if("fell") > 0).alias("restarted"))
    )
