"""Counters, rates, error ratios and latencies from the forecast service's request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    max_by,
    struct,
    to_date,
    when,
)

from curbcast.functions import clock, statistics
from curbcast.operators import quantiles, summaries
from curbcast.operators.ordering import forward_fill, time_slots
from curbcast.session import materialize

PREDICT_PATH = "/predict"
# The service's routes. Any other path is counted as "other" to limit label cardinality.
KNOWN_PATHS = (
    "/health",
    "/model-info",
    PREDICT_PATH,
    "/metrics",
    "/docs",
    "/openapi.json",
)
# Histogram bucket upper bounds as label values, in seconds and predicted pickups respectively.
LATENCY_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)
PREDICTION_BOUNDS = "0 10 25 50 100 200 400 800 1600 +Inf".split()

WINDOW_SECONDS = 300

_IS_PREDICTION = "model_version IS NOT NULL AND predicted_trip_count IS NOT NULL"


def normalize_path() -> Column:
    """Return the request's ``path`` if it exactly matches a known route, otherwise ``other``."""
    path = col("request_path")
    return when(path.isin(*KNOWN_PATHS), path).otherwise("other").alias("path")


def _deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests. Duplicates are identical, so only the selected columns are shuffled."""
    return requests.select("request_id", *columns).distinct()


def _filter_predict_requests(requests: DataFrame, *columns: str) -> DataFrame:
    return _deduplicate_requests(
        requests.filter(col("request_path") == PREDICT_PATH), "requested_at", *columns
    )


def group_by_minute(requests: DataFrame, *keys: str) -> GroupedData:
    """Group requests by ``minute_start`` and the given keys."""
    return requests.groupBy(
        clock.floor_to_interval("requested_at", 60).alias("minute_start"), *keys
    )


def group_by_sliding_window(minute_stats: DataFrame, *keys: str) -> GroupedData:
    """Group per-minute metrics by ``window_start`` into five-minute windows sliding each minute.

    Windowing pre-aggregated rows avoids replicating the large request table five times.
    """
    window = F.window("minute_start", f"{WINDOW_SECONDS} seconds", "1 minute")
    return minute_stats.groupBy(window["start"].alias("window_start"), *keys)


def _sum_by_sliding_window(minute_stats: DataFrame, *keys: str) -> DataFrame:
    metric_cols = [
        name for name in minute_stats.columns if name not in ("minute_start", *keys)
    ]
    return group_by_sliding_window(minute_stats, *keys).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def status_count_columns() -> list[Column]:
    """Return aggregates counting all requests, 4xx responses and 5xx responses."""
    return [
        count("*").alias("request_count"),
        count_if(col("status_code").between(400, 499)).alias("count_4xx"),
        count_if(col("status_code").between(500, 599)).alias("count_5xx"),
    ]


def status_ratio_columns() -> list[Column]:
    """Return the 4xx and 5xx error ratios, computed from :func:`status_count_columns`."""
    return [
        expr(f"count_{status_class} / request_count AS ratio_{status_class}")
        for status_class in ("4xx", "5xx")
    ]


def _bucket_count_columns(value_col: str, bounds: Sequence[str]) -> list[Column]:
    return [
        expr(f"count_if({value_col} <= double('{bound}')) AS bucket_{index}")
        for index, bound in enumerate(bounds)
    ]


def _build_bucket_array(bounds: Sequence[str]) -> Column:
    """Combine :func:`_bucket_count_columns` into an ascending array of ``(le, bound, total)``."""
    buckets = (
        f"struct('{bound}' AS le, double('{bound}') AS bound, bucket_{index} AS total)"
        for index, bound in enumerate(bounds)
    )
    return expr(f"array({', '.join(buckets)})")


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bounds: Sequence[str]
) -> DataFrame:
    """Count the values less than or equal to each upper bound ``le``, per key."""
    bucket_counts = df.groupBy(*keys).agg(*_bucket_count_columns(value_col, bounds))
    buckets = bucket_counts.select(*keys, inline(_build_bucket_array(bounds)))
    return buckets.select(*keys, "le", col("total").alias("cumulative_count"))


def compute_request_counters(requests: DataFrame) -> DataFrame:
    """Count requests by method, normalized path and status code."""
    return (
        _deduplicate_requests(requests, "http_method", normalize_path(), "status_code")
        .groupBy("http_method", "path", "status_code")
        .agg(count("*").alias("request_count"))
    )


def compute_prediction_counters(requests: DataFrame) -> DataFrame:
    """Compute the count, sum, and first and last timestamps of predictions per model version."""
    columns = ("model_version", "predicted_trip_count", "requested_at")
    return (
        _deduplicate_requests(requests.filter(_IS_PREDICTION), *columns)
        .groupBy("model_version")
        .agg(
            count("*").alias("prediction_count"),
            F.sum("predicted_trip_count").alias("predicted_total"),
            F.min("requested_at").alias("first_answer"),
            F.max("requested_at").alias("last_answer"),
        )
    )


def build_prediction_histogram(
    requests: DataFrame, bounds: Sequence[str] = PREDICTION_BOUNDS
) -> DataFrame:
    """Build a cumulative histogram of predicted pickups per model version."""
    predictions = _deduplicate_requests(
        requests.filter(_IS_PREDICTION), "model_version", "predicted_trip_count"
    )
    return build_cumulative_histogram(
        predictions, ["model_version"], "predicted_trip_count", bounds
    )


def build_latency_histogram(
    requests: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative histogram of request durations per method and normalized path."""
    durations = _deduplicate_requests(
        requests, "http_method", normalize_path(), "duration_seconds"
    )
    return build_cumulative_histogram(
        durations, ["http_method", "path"], "duration_seconds", bounds
    )


def compute_request_rate(requests: DataFrame) -> DataFrame:
    """Compute each minute's prediction request count and per-second rate, filling gaps with 0."""
    minute_counts = group_by_minute(_filter_predict_requests(requests)).agg(
        count("*").alias("request_count")
    )
    return (
        _build_predict_time_slots(requests, 60, "minute_start")
        .join(minute_counts, "minute_start", "left")
        .fillna(0, ["request_count"])
        .withColumn("per_second", col("request_count") / 60)
    )


def _get_predict_time_range(requests: DataFrame, interval_seconds: int) -> DataFrame:
    return requests.filter(col("request_path") == PREDICT_PATH).agg(
        clock.floor_to_interval(F.min("requested_at"), interval_seconds).alias("first"),
        clock.floor_to_interval(F.max("requested_at"), interval_seconds).alias("last"),
    )


def _build_predict_time_slots(
    requests: DataFrame, interval_seconds: int, slot_col: str
) -> DataFrame:
    return time_slots(
        _get_predict_time_range(requests, interval_seconds), interval_seconds, slot_col
    )


def compute_error_ratios(requests: DataFrame) -> DataFrame:
    """Compute the 4xx and 5xx ratios of prediction requests per non-empty sliding window."""
    minute_counts = group_by_minute(
        _filter_predict_requests(requests, "status_code")
    ).agg(*status_count_columns())
    return _sum_by_sliding_window(minute_counts).select(
        "window_start", "request_count", *status_ratio_columns()
    )


def compute_version_shares(requests: DataFrame) -> DataFrame:
    """Compute each model version's prediction count and share per sliding window."""
    predictions = _deduplicate_requests(
        requests.filter(_IS_PREDICTION), "requested_at", "model_version"
    )
    minute_counts = group_by_minute(predictions, "model_version").agg(
        count("*").alias("prediction_count")
    )
    window_total = F.sum("prediction_count").over(Window.partitionBy("window_start"))
    window_counts = _sum_by_sliding_window(minute_counts, "model_version")
    return window_counts.withColumn(
        "version_share", col("prediction_count") / window_total
    )


def bucket_latencies(requests: DataFrame) -> DataFrame:
    """Estimate p50 and p95 prediction latency per sliding window from histogram buckets."""
    minute_counts = group_by_minute(
        _filter_predict_requests(requests, "duration_seconds")
    ).agg(
        count("*").alias("request_count"),
        *_bucket_count_columns("duration_seconds", LATENCY_BOUNDS),
    )
    histograms = _sum_by_sliding_window(minute_counts).withColumn(
        "buckets", _build_bucket_array(LATENCY_BOUNDS)
    )
    return histograms.select(
        "window_start", "request_count", *latency_quantile_columns(50, 95)
    )


def latency_quantile_columns(*percentiles: int) -> list[Column]:
    """Build columns such as ``p95_seconds`` from cumulative ``buckets`` and ``request_count``."""
    return [
        statistics.bucket_quantile("buckets", "request_count", p / 100).alias(
            f"p{p}_seconds"
        )
        for p in percentiles
    ]


def compute_exact_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and maximum latency per normalized path and hour."""
    hour = clock.floor_hour("requested_at").alias("hour_start")
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}
    durations = _deduplicate_requests(
        requests, normalize_path(), hour, "duration_seconds"
    )
    latency_quantiles = quantiles.exact_quantiles(
        durations, ["path", "hour_start"], "duration_seconds", probabilities
    )
    return latency_quantiles.withColumnRenamed("row_count", "request_count")


def compute_approx_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per normalized path and UTC date."""
    day = to_date("requested_at").alias("request_date")
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        _deduplicate_requests(requests, normalize_path(), day, "duration_seconds")
        .groupBy("path", "request_date")
        .agg(
            count("*").alias("request_count"),
            *quantiles.approximate_quantiles("duration_seconds", probabilities),
        )
    )


def build_dashboard(requests: DataFrame, summary_gauges: DataFrame) -> DataFrame:
    """Join prediction traffic and model quality per five-minute slot, including empty slots.

    The serving version and evaluation status are forward-filled until their next update.
    """
    first_slot, last_slot = map(
        clock.at, _get_predict_time_range(requests, WINDOW_SECONDS).first()
    )
    time_range = requests.sparkSession.range(1, numPartitions=1).select(
        first_slot.alias("first"), last_slot.alias("last")
    )
    columns = (
        "status_code",
        "duration_seconds",
        "model_version",
        "predicted_trip_count",
    )
    prediction_order = when(expr(_IS_PREDICTION), struct("requested_at", "request_id"))
    last_minute = clock.add_seconds("window_start", WINDOW_SECONDS - 60)
    traffic = (
        _filter_predict_requests(requests, *columns)
        .withColumn(
            "window_start", clock.floor_to_interval("requested_at", WINDOW_SECONDS)
        )
        .groupBy("window_start")
        .agg(
            *status_count_columns(),
            *_bucket_count_columns("duration_seconds", LATENCY_BOUNDS),
            (count_if(col("requested_at") >= last_minute) / 60).alias("request_rate"),
            count(prediction_order).alias("prediction_count"),
            max_by("model_version", prediction_order).alias("serving_version"),
        )
        .withColumn("buckets", _build_bucket_array(LATENCY_BOUNDS))
        .select(
            "window_start",
            "request_rate",
            "prediction_count",
            *status_ratio_columns(),
            *latency_quantile_columns(95),
            "serving_version",
        )
    )
    effective_from = greatest(
        clock.floor_to_interval("written_at", WINDOW_SECONDS), first_slot
    )
    model_quality = summary_gauges.groupBy(effective_from.alias("window_start")).agg(
        summaries.latest_by_write_order("status_code", "model_version").alias("summary")
    )
    slots = (
        time_slots(time_range, WINDOW_SECONDS, "window_start")
        .join(traffic, "window_start", "left")
        .join(model_quality, "window_start", "left")
        .withColumn("block", to_date("window_start"))
    )
    fill_cols = {name: col(name) for name in ("serving_version", "summary")}
    return (
        forward_fill(materialize(slots), ["window_start"], fill_cols)
        .select(
            *traffic.columns,
            "summary.status_code",
            col("summary.model_version").alias("evaluated_version"),
        )
        .fillna(0, ["request_rate", "prediction_count", "status_code"])
    )
