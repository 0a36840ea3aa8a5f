"""Operations dashboard queries over request logs, scraped counters and evaluation summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import scrapes, summaries, traffic
from curbcast.plans import monitoring
from curbcast.plans.project import Project
from curbcast.sources.tables import InputTables

AGE_SERIES_HOURS = (datetime(2025, 2, 1), datetime(2025, 5, 15))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("api_requests")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("metric_samples")


def _read_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.gauges(
        InputTables(spark, data_dir).read_to_parse("performance_summaries")
    )


REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT *,
           if(request_path IN ('/health', '/model-info', '/predict', '/metrics', '/docs',
                               '/openapi.json'), request_path, 'other') AS path,
           model_version IS NOT NULL AND predicted_trip_count IS NOT NULL AS is_prediction,
           (status_code BETWEEN 400 AND 499)::INT AS is_4xx,
           (status_code BETWEEN 500 AND 599)::INT AS is_5xx
    FROM api_requests),
windowed AS (
    SELECT *, date_trunc('minute', requested_at) - to_minutes(unnest(range(5))) AS window_start
    FROM requests)"""


def _bucket_estimates_sql(bucket_totals_sql: str) -> str:
    """Build SQL to estimate latency quantiles per window from (window_start, bound, total) rows."""
    quantile_exprs = ", ".join(
        f"""first(if(isinf(bound), low, coalesce(low, 0) + (bound - coalesce(low, 0))
                     * ({percentile / 100}::DOUBLE * everything - below) / (total - below))
                  ORDER BY bound)
            FILTER (total >= {percentile / 100}::DOUBLE * everything) AS p{percentile}_seconds"""
        for percentile in (50, 95)
    )
    return f"""
    SELECT window_start, everything::BIGINT AS request_count, {quantile_exprs}
    FROM (SELECT *, lag(bound) OVER (own ORDER BY bound) AS low,
                 lag(total, 1, 0) OVER (own ORDER BY bound) AS below,
                 max(total) FILTER (isinf(bound)) OVER own AS everything
          FROM ({bucket_totals_sql}) WINDOW own AS (PARTITION BY window_start))
    WHERE everything > 0 GROUP BY window_start, everything"""


def _latency_totals_sql(requests_table: str) -> str:
    return f"""
    SELECT window_start, bound, count(*) FILTER (duration_seconds <= bound) AS total
    FROM (SELECT *, unnest({traffic.LATENCY_BOUNDS})::DOUBLE AS bound FROM {requests_table})
    WHERE path = '/predict' GROUP BY ALL"""


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by HTTP method, normalized path and status code."""
    return traffic.compute_request_counters(_read_requests(spark, data_dir))


REQUEST_COUNTERS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT http_method, path, status_code, count(*) AS request_count FROM requests GROUP BY ALL"""


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and time range of successful predictions per model version."""
    return traffic.compute_prediction_counters(_read_requests(spark, data_dir))


PREDICTION_COUNTERS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT model_version, count(*) AS prediction_count, sum(predicted_trip_count) AS predicted_total,
       min(requested_at) AS first_answer, max(requested_at) AS last_answer
FROM requests WHERE is_prediction GROUP BY ALL"""


def prediction_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of predicted pickups for each model version."""
    return traffic.build_prediction_histogram(_read_requests(spark, data_dir))


PREDICTION_VALUE_HISTOGRAM_SQL = f"""
WITH {REQUESTS_CTE}
SELECT model_version, le, count(*) FILTER (predicted_trip_count <= le::DOUBLE) AS cumulative_count
FROM (SELECT *, unnest({traffic.PREDICTION_BOUNDS}) AS le FROM requests WHERE is_prediction)
GROUP BY model_version, le"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram for each HTTP method and normalized path."""
    return traffic.build_latency_histogram(_read_requests(spark, data_dir))


LATENCY_HISTOGRAM_SQL = f"""
WITH {REQUESTS_CTE}
SELECT http_method, path, le, count(*) FILTER (duration_seconds <= le::DOUBLE) AS cumulative_count
FROM (SELECT *, unnest({traffic.LATENCY_BOUNDS}) AS le FROM requests)
GROUP BY http_method, path, le"""


def predict_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction requests per second for each minute."""
    return traffic.compute_request_rate(_read_requests(spark, data_dir))


PREDICT_REQUEST_RATE_SQL = f"""
WITH {REQUESTS_CTE},
asked AS (
    SELECT request_id, date_trunc('minute', requested_at) AS minute_start
    FROM requests WHERE path = '/predict'),
minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
               AS minute_start
    FROM asked)
SELECT minute_start, count(request_id) AS request_count, request_count / 60 AS per_second
FROM minutes LEFT JOIN asked USING (minute_start) GROUP BY minute_start"""


def predict_error_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 4xx and 5xx ratios for prediction requests over a five-minute sliding window."""
    return traffic.compute_error_ratios(_read_requests(spark, data_dir))


PREDICT_ERROR_RATIOS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT window_start, count(*) AS request_count, avg(is_4xx) AS ratio_4xx, avg(is_5xx) AS ratio_5xx
FROM windowed WHERE path = '/predict' GROUP BY window_start"""


def predictions_by_version_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per model version over a five-minute sliding window to track rollouts."""
    return traffic.compute_version_shares(_read_requests(spark, data_dir))


PREDICTIONS_BY_VERSION_WINDOW_SQL = f"""
WITH {REQUESTS_CTE}
SELECT window_start, model_version, count(*) AS prediction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS version_share
FROM windowed WHERE is_prediction GROUP BY window_start, model_version"""


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 prediction latency from buckets over a five-minute sliding window."""
    return traffic.bucket_latencies(_read_requests(spark, data_dir))


LATENCY_BUCKET_QUANTILES_SQL = f"""
WITH {REQUESTS_CTE} {_bucket_estimates_sql(_latency_totals_sql("windowed"))}"""


def latency_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles for each normalized path."""
    return traffic.compute_exact_latency_quantiles(_read_requests(spark, data_dir))


LATENCY_EXACT_QUANTILES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT path, date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
       quantile_cont(duration_seconds, 0.5) AS p50_seconds,
       quantile_cont(duration_seconds, 0.95) AS p95_seconds, max(duration_seconds) AS max_seconds
FROM requests GROUP BY ALL"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency quantiles per path (small rank error) for logs too large to sort."""
    return traffic.compute_approx_latency_quantiles(_read_requests(spark, data_dir))


_STEPS_CTE = """
steps AS (
    SELECT *, date_trunc('minute', scraped_at) AS minute_start,
           lag(sample_value) OVER (
               PARTITION BY instance_name, metric_name, label_text ORDER BY scraped_at) AS previous,
           CASE WHEN previous IS NULL THEN 0 WHEN sample_value < previous THEN sample_value
                ELSE sample_value - previous END AS step
    FROM metric_samples)"""


def scraped_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute counter increases and rates across instances, handling counter resets."""
    return scrapes.compute_counter_increases(_read_metric_samples(spark, data_dir))


SCRAPED_COUNTER_INCREASE_SQL = f"""
WITH {_STEPS_CTE}
SELECT metric_name, label_text, minute_start, sum(step) AS increase, sum(step) / 60 AS per_second,
       count(*) FILTER (sample_value < previous) AS reset_count,
       count(DISTINCT instance_name) AS instance_count
FROM steps WHERE metric_name IN ('api_requests_total', 'predictions_total') GROUP BY ALL"""


def scraped_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 prediction latency from histogram buckets scraped from all instances."""
    return scrapes.estimate_latency_quantiles(_read_metric_samples(spark, data_dir))


_SCRAPED_TOTALS = r"""
SELECT window_start, le::DOUBLE AS bound, sum(step) AS total
FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start,
             regexp_extract(',' || label_text, ',le="([^"]*)"', 1) AS le
      FROM steps)
WHERE metric_name = 'api_request_duration_seconds_bucket'
  AND contains(',' || label_text, ',path="/predict"')
  AND (le = '+Inf' OR isfinite(try_cast(le AS DOUBLE)))
GROUP BY ALL"""

SCRAPED_LATENCY_QUANTILES_SQL = (
    f"WITH {_STEPS_CTE} {_bucket_estimates_sql(_SCRAPED_TOTALS)}"
)


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instance's scrape gaps and flag those during which it restarted."""
    return scrapes.find_scrape_gaps(_read_metric_samples(spark, data_dir))


SCRAPE_GAPS_SQL = """
WITH pairs AS (
    SELECT instance_name, scraped_at AS gap_start,
           lead(scraped_at) OVER (PARTITION BY instance_name ORDER BY scraped_at) AS gap_end,
           epoch_us(gap_end - gap_start) // 5000000 - 1 AS missed_scrapes
    FROM (SELECT DISTINCT instance_name, scraped_at FROM metric_samples))
SELECT *, EXISTS (
           FROM metric_samples a
           JOIN metric_samples b USING (instance_name, metric_name, label_text)
           WHERE a.instance_name = pairs.instance_name AND a.scraped_at = gap_start
             AND b.scraped_at = gap_end AND b.sample_value < a.sample_value) AS restarted
FROM pairs WHERE missed_scrapes > 0"""


_GAUGES_CTE = """
bodies AS (SELECT *, try_cast(body_text AS JSON) AS body FROM performance_summaries),
sound AS (
    SELECT summary_id, written_at, if(
        json_type(body) = 'OBJECT'
        AND list_bool_and([value IS NULL OR try_cast(value AS DOUBLE) IS NOT NULL FOR value IN
            json_extract_string(body, ['evaluation_count', 'min_samples', 'recent_mae',
                                       'reference_mae', 'threshold_mae'])])
        AND list_bool_and([value IS NULL OR try_cast(value AS TIMESTAMP) IS NOT NULL FOR value IN
            json_extract_string(body, ['evaluated_at', 'latest_target_datetime'])]),
        body, NULL) AS body
    FROM bodies),
figures AS (
    SELECT summary_id, written_at, body ->> 'retrain_recommended' AS retrain,
           coalesce((body ->> 'evaluation_count')::BIGINT, 0) AS evaluation_count,
           if(body IS NULL, NULL, coalesce((body ->> 'min_samples')::BIGINT, 100)) AS min_samples,
           if(evaluation_count = 0, NULL, (body ->> 'recent_mae')::DOUBLE) AS recent_mae,
           (body ->> 'reference_mae')::DOUBLE AS reference_mae,
           (body ->> 'threshold_mae')::DOUBLE AS threshold_mae,
           if((body ->> 'model_name') != '', nullif(body ->> 'model_version', ''), NULL)
               AS model_version,
           if(model_version IS NULL, NULL, body ->> 'model_name') AS model_name,
           if(model_version IS NULL, NULL, body ->> 'run_id') AS run_id,
           CASE WHEN (body ->> 'evaluated_at') SIMILAR TO '.{19,}[Z+-].*'
                THEN epoch_us((body ->> 'evaluated_at')::TIMESTAMPTZ)
                WHEN body IS NOT NULL
                THEN epoch_us(coalesce((body ->> 'evaluated_at')::TIMESTAMP, written_at))
           END // 1000 AS evaluated_epoch_ms,
           (body ->> 'latest_target_datetime')::TIMESTAMP AS target
    FROM sound),
gauges AS (
    SELECT summary_id,
           CASE WHEN recent_mae IS NULL THEN 0 WHEN evaluation_count < min_samples THEN 1
                WHEN retrain = 'true' THEN 3 ELSE 2 END AS status_code,
           * EXCLUDE (summary_id, retrain, target),
           epoch_us(target + to_hours(
               if(target >= '2025-03-09 03:00:00' AND target < '2025-11-02 02:00:00', 4, 5)
           )) // 1000 AS latest_target_epoch_ms
    FROM figures)"""


def performance_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard gauges for every evaluation summary and publish the latest gauges."""
    gauges_df = _read_gauges(spark, data_dir)
    monitoring.publish_gauges(Project.scratch(spark), gauges_df)
    return gauges_df.drop("written_at", "model_name", "run_id")


PERFORMANCE_GAUGES_SQL = f"""
WITH {_GAUGES_CTE} SELECT * EXCLUDE (written_at, model_name, run_id) FROM gauges"""


def current_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest summary's gauges and serving model info, one row per metric."""
    log_df = InputTables(spark, data_dir).read("prediction_log")
    return monitoring.publish_gauges(
        Project.scratch(spark), _read_gauges(spark, data_dir), log_df
    )


CURRENT_GAUGES_SQL = f"""
WITH {_GAUGES_CTE},
newest AS (SELECT unnest(last(gauges ORDER BY written_at, summary_id)) FROM gauges),
named AS (
    SELECT model_name, model_version, run_id, coalesce(status_code, 0) AS evaluation_status,
           (evaluation_status = 3)::INT AS retrain_recommended,
           coalesce(evaluation_count, 0) AS evaluated_predictions,
           min_samples AS min_evaluation_samples, recent_mae, reference_mae, threshold_mae,
           evaluated_epoch_ms / 1000 AS last_evaluation_timestamp_seconds,
           latest_target_epoch_ms / 1000 AS latest_target_timestamp_seconds
    FROM newest)
SELECT metric, model_name, model_version, NULL::VARCHAR AS model_alias, run_id,
       coalesce(value, 'NaN')::DOUBLE AS value
FROM named UNPIVOT INCLUDE NULLS (
    value FOR metric IN (COLUMNS(* EXCLUDE (model_name, model_version, run_id))))
UNION ALL (
    SELECT 'serving_model_info', model_name, model_version, model_alias, run_id, 1
    FROM prediction_log ORDER BY logged_at DESC, line_no DESC LIMIT 1)"""


def evaluation_age_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series of model status, error metrics and time since the last evaluation."""
    return summaries.build_summary_age_series(
        _read_gauges(spark, data_dir), *AGE_SERIES_HOURS
    )


EVALUATION_AGE_SERIES_SQL = f"""
WITH {_GAUGES_CTE}
SELECT as_of, summary_id, coalesce(status_code, 0) AS status_code, recent_mae, reference_mae,
       threshold_mae,
       greatest(epoch_ms(as_of), evaluated_epoch_ms) - evaluated_epoch_ms AS age_ms
FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-05-15', INTERVAL 1 HOUR) hours (as_of)
LEFT JOIN gauges ON written_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY written_at DESC, summary_id DESC) = 1"""


def retrain_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive retraining recommendations into alert episodes."""
    return summaries.find_alert_episodes(_read_gauges(spark, data_dir))


RETRAIN_ALERT_EPISODES_SQL = f"""
WITH {_GAUGES_CTE},
placed AS (
    SELECT *, row_number() OVER (ORDER BY written_at, summary_id) AS place,
           lead(written_at) OVER (ORDER BY written_at, summary_id) AS next_written_at,
           place - row_number() OVER (
               PARTITION BY status_code, model_version ORDER BY written_at, summary_id) AS run
    FROM gauges)
SELECT first(summary_id ORDER BY place) AS first_summary_id, model_version,
       min(written_at) AS started_at, max(written_at) AS last_seen_at, count(*) AS summary_count,
       max(recent_mae) AS peak_mae, last(next_written_at ORDER BY place) AS ended_at
FROM placed WHERE status_code = 3 GROUP BY model_version, run"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's main traffic and model quality metrics per five-minute window."""
    return traffic.build_dashboard(
        _read_requests(spark, data_dir), _read_gauges(spark, data_dir)
    )


DASHBOARD_OVERVIEW_SQL = f"""
WITH {REQUESTS_CTE}, {_GAUGES_CTE},
slotted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start
    FROM requests WHERE path = '/predict'),
slots AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE))
               AS window_start
    FROM slotted),
traffic AS (
    SELECT window_start,
           count(*) FILTER (requested_at >= window_start + INTERVAL 4 MINUTE) / 60 AS request_rate,
           count(*) FILTER (is_prediction) AS prediction_count, avg(is_4xx) AS ratio_4xx,
           avg(is_5xx) AS ratio_5xx
    FROM slots LEFT JOIN slotted USING (window_start) GROUP BY window_start),
latency AS ({_bucket_estimates_sql(_latency_totals_sql("slotted"))}),
serving AS (
    SELECT slots.window_start, arg_max(model_version, (requested_at, request_id)) AS serving_version
    FROM slots JOIN slotted ON is_prediction AND slotted.window_start <= slots.window_start
    GROUP BY ALL),
quality AS (
    SELECT window_start, unnest(arg_max(gauges, (written_at, summary_id)))
    FROM slots JOIN gauges ON written_at < window_start + INTERVAL 5 MINUTE GROUP BY window_start)
SELECT traffic.*, p95_seconds, serving_version, coalesce(status_code, 0) AS status_code,
       model_version AS evaluated_version
FROM traffic LEFT JOIN latency USING (window_start) LEFT JOIN serving USING (window_start)
LEFT JOIN quality USING (window_start)"""
