"""Schemas for the input tables and the datasets that jobs publish.

All timestamps are timezone-naive. Pickup, demand and target times are local; log times are UTC.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from curbcast.errors import MissingColumnsError

INPUT_SCHEMAS = {
    "taxi_trips": """
        source_month string, received_at timestamp_ntz, vendorid bigint,
        tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count int, trip_distance double, store_and_fwd_flag string,
        pulocationid bigint, dolocationid bigint, payment_type int,
        fare_amount double, tip_amount double, total_amount double""",
    "zone_lookup": """
        line_no bigint, locationid bigint, borough string, zone_name string, service_zone string""",
    "trip_csv_lines": "file_id bigint, batch_date date, line_no bigint, line_text string",
    "stored_demand": """
        line_no bigint, written_at timestamp_ntz, hour_start timestamp_ntz, zone_id bigint,
        trip_count bigint""",
    "forecast_requests": """
        request_id bigint, received_at timestamp_ntz, zone_id bigint, target_text string""",
    "prediction_log": """
        line_no bigint, logged_at timestamp_ntz, zone_id bigint, target_datetime timestamp_ntz,
        predicted_trip_count double, model_name string, model_version string, model_alias string,
        run_id string""",
    "prediction_json_lines": "file_id bigint, line_no bigint, line_text string",
    "api_requests": """
        request_id bigint, requested_at timestamp_ntz, http_method string, request_path string,
        status_code int, duration_seconds double, model_version string,
        predicted_trip_count double""",
    "metric_samples": """
        instance_name string, scraped_at timestamp_ntz, metric_name string, label_text string,
        sample_value double""",
    "performance_summaries": "summary_id bigint, written_at timestamp_ntz, body_text string",
    "model_aliases": """
        change_id bigint, changed_at timestamp_ntz, model_name string, model_alias string,
        model_version string, run_id string""",
    "model_runs": """
        run_id string, comparison_id string, started_at timestamp_ntz, stage string,
        config_name string, run_status string, dataset_sha256 string,
        params struct<learning_rate: double, max_iter: int, max_leaf_nodes: int,
                      l2_regularization: double>,
        mae double, rmse double, fit_seconds double""",
}

# Inputs that require only a subset of their columns. All other inputs require every column.
REQUIRED_COLUMNS = {
    "taxi_trips": ("source_month", "tpep_pickup_datetime", "pulocationid"),
    "zone_lookup": ("line_no", "locationid", "borough", "zone_name"),
}

PICKUPS = "pickup_time timestamp_ntz, zone_id bigint"

DEMAND = "hour_start timestamp_ntz, zone_id bigint, zone_name string, trip_count bigint"

CURRENT_DEMAND = """
    zone_id bigint, hour_start timestamp_ntz, trip_count bigint, line_no bigint,
    written_at timestamp_ntz"""

FEATURE_VALUES = """
    hour int, day_of_week int, is_weekend int,
    lag_1h double, lag_2h double, lag_3h double, lag_24h double, lag_168h double,
    rolling_mean_3h double, rolling_mean_6h double, rolling_mean_24h double"""

FEATURES = f"""
    hour_start timestamp_ntz, zone_id bigint, zone_name string, {FEATURE_VALUES},
    target_trip_count bigint"""

EVALUATIONS = """
    logged_at timestamp_ntz, target_datetime timestamp_ntz, zone_id bigint, model_name string,
    model_version string, run_id string, predicted_trip_count double, actual_trip_count bigint,
    absolute_error double, squared_error double"""

GAUGES = """
    metric string, model_name string, model_version string, model_alias string, run_id string,
    value double"""


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise an error listing all missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = sorted(name for name in required if name.lower() not in present)
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns: {', '.join(missing)}"
        )
