"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.project import Project
from curbcast.queries import common
from curbcast.queries.common import (
    DEMAND_CTE,
    EVALUATIONS_CTE,
    KNOWN_DEMAND_CTE,
    PICKUPS_CTE,
    RECENT_ERRORS_CTE,
)
from curbcast.queries.dashboard import REQUESTS_CTE
from curbcast.queries.serving import SCORED_REQUESTS, project_in_service
from curbcast.sources.files import Location
from curbcast.sources.formats import create_report_df
from curbcast.sources.tables import InputTables
from curbcast.streaming.batches import run_available_now
from curbcast.streaming.demand import ClosedHours, DenseDemand, HourlyCounts
from curbcast.streaming.features import StreamingFeatures
from curbcast.streaming.predictions import (
    LatestPredictions,
    RecentError,
    GroundTruthJoin,
)
from curbcast.streaming.scoring import RequestScorer
from curbcast.streaming.traffic import RequestWindows


def _create_stream_folder(spark: SparkSession) -> Location:
    return Project.scratch(spark).streams


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and hour incrementally as trips arrive."""
    tables = InputTables(spark, data_dir)
    job = HourlyCounts(_create_stream_folder(spark))
    run_available_now(
        job.follow(tables.stream("taxi_trips"), common.get_forecast_zones(tables))
    )
    return job.counts.read()


STREAM_HOURLY_COUNTS_SQL = f"""
WITH {PICKUPS_CTE} SELECT hour_start, zone_id, count(*) AS trip_count FROM pickups GROUP BY ALL"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each zone-hour's pickup count once, counting trips received before its window closed."""
    tables = InputTables(spark, data_dir)
    job = ClosedHours(_create_stream_folder(spark))
    job.catch_up(
        tables.stream("taxi_trips"), common.get_forecast_zones(tables), has_ended=True
    )
    return job.emitted.read()


STREAM_CLOSED_HOURS_SQL = f"""
WITH {PICKUPS_CTE}
SELECT hour_start, zone_id, count(*) AS trip_count FROM pickups
WHERE received_at < hour_start + INTERVAL 3 HOUR GROUP BY ALL"""


def stream_dense_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish zero-filled demand as hourly windows close, counting late arrivals separately."""
    tables = InputTables(spark, data_dir)
    zones = common.get_forecast_zones(tables)
    job = DenseDemand(
        _create_stream_folder(spark), zones, common.FIRST_DAY, common.LAST_DAY
    )
    run_available_now(job.follow(tables.stream("taxi_trips")))
    job.close_all()
    return job.read()


STREAM_DENSE_DEMAND_SQL = f"""
WITH {DEMAND_CTE}
SELECT hour_start, zone_id,
       count(*) FILTER (received_at < hour_start + INTERVAL 3 HOUR) AS trip_count,
       count(*) FILTER (received_at >= hour_start + INTERVAL 3 HOUR) AS late_count
FROM grid LEFT JOIN pickups USING (zone_id, hour_start) GROUP BY hour_start, zone_id"""


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update serving features as hourly demand and its corrections arrive."""
    job = StreamingFeatures(_create_stream_folder(spark))
    run_available_now(job.follow(InputTables(spark, data_dir).stream("stored_demand")))
    return job.read()


STREAM_FEATURES_SQL = f"""
WITH {KNOWN_DEMAND_CTE},
weeks AS (
    SELECT hour_start + INTERVAL 1 HOUR AS target_datetime, zone_id,
           list(trip_count::DOUBLE) OVER (
               PARTITION BY zone_id ORDER BY hour_start DESC
               RANGE BETWEEN CURRENT ROW AND INTERVAL 167 HOUR FOLLOWING) AS back
    FROM known)
SELECT target_datetime, zone_id, hour(target_datetime)::INT AS hour,
       (isodow(target_datetime) - 1)::INT AS day_of_week,
       (isodow(target_datetime) >= 6)::INT AS is_weekend,
       back[1] AS lag_1h, back[2] AS lag_2h, back[3] AS lag_3h, back[24] AS lag_24h,
       back[168] AS lag_168h, list_avg(back[:3]) AS rolling_mean_3h,
       list_avg(back[:6]) AS rolling_mean_6h, list_avg(back[:24]) AS rolling_mean_24h
FROM weeks WHERE len(back) = 168"""


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest prediction per zone, target hour and version as the log grows."""
    job = LatestPredictions(_create_stream_folder(spark))
    run_available_now(job.follow(InputTables(spark, data_dir).stream("prediction_log")))
    return job.latest.read()


STREAM_LATEST_PREDICTIONS_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT zone_id, target_datetime, model_version, line_no, logged_at, predicted_trip_count,
       logged_count
FROM latest"""


def stream_truth_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction stream to the stream of actuals; unmatched predictions stay pending."""
    tables = InputTables(spark, data_dir)
    job = GroundTruthJoin(_create_stream_folder(spark))
    run_available_now(
        job.follow(tables.stream("prediction_log"), tables.stream("stored_demand"))
    )
    return job.read()


STREAM_TRUTH_JOIN_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT zone_id, target_datetime, model_version, predicted_trip_count,
       if(actual_trip_count IS NULL, 'pending', 'evaluated') AS status, actual_trip_count,
       absolute_error
FROM matched"""


def stream_recent_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each version's error over its 500 latest evaluated predictions as the log grows."""
    tables = InputTables(spark, data_dir)
    job = RecentError(_create_stream_folder(spark), tables.read("stored_demand"))
    run_available_now(job.follow(tables.stream("prediction_log")))
    return job.figures.read()


STREAM_RECENT_ERROR_SQL = f"""
WITH {RECENT_ERRORS_CTE} SELECT *, evaluation_count >= 100 AS enough_samples FROM recent_errors"""


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, error and latency metrics per path over a five-minute sliding window."""
    job = RequestWindows(_create_stream_folder(spark))
    run_available_now(job.follow(InputTables(spark, data_dir).stream("api_requests")))
    return job.read()


STREAM_REQUEST_WINDOWS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT window_start, path, count(*) AS request_count, count(*) / 300 AS per_second,
       avg(is_4xx) AS ratio_4xx, avg(is_5xx) AS ratio_5xx, avg(duration_seconds) AS mean_seconds,
       max(duration_seconds) AS max_seconds
FROM windowed GROUP BY ALL"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a request stream with a newly trained champion and return the prediction log."""
    tables = InputTables(spark, data_dir)
    project = project_in_service(spark, data_dir)
    columns = (
        "request_id",
        "zone_id",
        "target_datetime",
        "model_version",
        "predicted_trip_count",
    )
    if project is None:
        return create_report_df(spark, [], SCORED_REQUESTS).select(*columns)
    job = RequestScorer(project, lambda: tables.read("stored_demand"))
    run_available_now(job.follow(tables.stream("forecast_requests")))
    return project.prediction_log.read().select(*columns)
