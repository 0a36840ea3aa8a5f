"""The prediction log, its evaluation against actual demand, and the retraining decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbcast.operators import evaluation, log_lines, performance, predictions
from curbcast.operators.quantiles import approximate_quantiles
from curbcast.plans import monitoring
from curbcast.plans.project import Project
from curbcast.queries.common import EVALUATIONS_CTE, RECENT_ERRORS_CTE
from curbcast.sources.formats import create_report_df
from curbcast.sources.tables import InputTables


def _compute_evaluations(tables: InputTables) -> DataFrame:
    return evaluation.evaluate(
        tables.read("prediction_log"), tables.read("stored_demand")
    )


def _read_model_versions(tables: InputTables) -> DataFrame:
    versions = performance.registered_versions(tables.read("model_aliases"))
    return performance.with_reference_mae(versions, tables.read("model_runs"))


def _compute_champion_summary(project: Project, tables: InputTables) -> dict | None:
    inputs = map(
        tables.read, ("prediction_log", "stored_demand", "model_aliases", "model_runs")
    )
    return monitoring.evaluate_champion(project, *inputs)


_LOG_LINES_CTE = r"""
bodies AS (SELECT *, try_cast(line_text AS JSON) AS body FROM prediction_json_lines),
fields AS (
    SELECT file_id, line_no, line_text,
           if((body ->> 'logged_at') SIMILAR TO '\d{4}-\d\d-\d\d[T ][\d:.]{8,}(Z|[+-]\d\d:\d\d)',
              make_timestamp(epoch_us(try_cast(body ->> 'logged_at' AS TIMESTAMPTZ))), NULL)
               AS logged_at,
           if(json_type(body, '$.zone_id') LIKE '%BIGINT', (body ->> 'zone_id')::BIGINT, NULL)
               AS zone_id,
           if((body ->> 'target_datetime') SIMILAR TO '\d{4}-\d\d-\d\d[T ][\d:.]{8,}',
              try_cast(body ->> 'target_datetime' AS TIMESTAMP), NULL) AS target_datetime,
           if(json_type(body, '$.predicted_trip_count') SIMILAR TO 'DOUBLE|U?BIGINT',
              (body ->> 'predicted_trip_count')::DOUBLE, NULL) AS predicted_trip_count,
           if(json_type(body, '$.model_name') = 'VARCHAR', body ->> 'model_name', NULL)
               AS model_name,
           if(json_type(body, '$.model_version') SIMILAR TO 'VARCHAR|U?BIGINT',
              body ->> 'model_version', NULL) AS model_version,
           if(json_type(body, '$.model_alias') = 'VARCHAR', body ->> 'model_alias', NULL)
               AS model_alias,
           if(json_type(body, '$.run_id') = 'VARCHAR', body ->> 'run_id', NULL) AS run_id
    FROM bodies),
lines AS (
    SELECT * EXCLUDE (line_text), CASE
        WHEN line_text SIMILAR TO '[ \t]*' THEN 'blank'
        WHEN logged_at || zone_id || target_datetime || predicted_trip_count || model_name
             || model_version || model_alias || run_id IS NULL THEN 'bad' ELSE 'good' END AS kind
    FROM fields)"""


def load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON Lines logs into a typed table, skipping blank lines and corrupt files."""
    lines = InputTables(spark, data_dir).read_to_parse("prediction_json_lines")
    return monitoring.load_log_lines(lines, Project.scratch(spark).root / "loaded_log")


LOAD_PREDICTION_LOG_SQL = f"""
WITH {_LOG_LINES_CTE}
SELECT * EXCLUDE (kind) FROM lines
WHERE kind = 'good' AND file_id NOT IN (SELECT file_id FROM lines WHERE kind = 'bad')"""


def prediction_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction log file, reporting its status and first malformed line."""
    lines = InputTables(spark, data_dir).read_to_parse("prediction_json_lines")
    return log_lines.validate_log_files(log_lines.parse_lines(lines))


PREDICTION_FILE_CHECK_SQL = f"""
WITH {_LOG_LINES_CTE}
SELECT file_id, count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'bad') AS bad_lines,
       min(line_no) FILTER (kind = 'bad') AS first_bad_line,
       CASE WHEN bad_lines > 0 THEN 'failed' WHEN good_lines = 0 THEN 'empty' ELSE 'ok' END
           AS status
FROM lines GROUP BY file_id"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per zone, target hour and version, and how many it replaced."""
    latest = predictions.latest_predictions(
        InputTables(spark, data_dir).read("prediction_log")
    )
    return latest.withColumn("replaced_count", col("logged_count") - 1).drop(
        "logged_count"
    )


LATEST_PREDICTIONS_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT zone_id, target_datetime, model_version, line_no, logged_at, predicted_trip_count,
       model_name, model_alias, run_id, logged_count - 1 AS replaced_count
FROM latest"""


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the errors of all predictions whose actual demand has arrived."""
    tables = InputTables(spark, data_dir)
    log = tables.read("prediction_log")
    stored_demand = tables.read("stored_demand")
    return monitoring.publish_evaluations(Project.scratch(spark), log, stored_demand)


EVALUATE_PREDICTIONS_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT logged_at, target_datetime, zone_id, model_name, model_version, run_id,
       predicted_trip_count, actual_trip_count, absolute_error, squared_error
FROM evaluations"""

_VERSIONS_CTE = """
champion AS (FROM model_aliases WHERE model_alias = 'champion' ORDER BY change_id DESC LIMIT 1),
versions AS (
    FROM model_aliases QUALIFY change_id = max(change_id) OVER (PARTITION BY model_version)),
thresholds AS (
    SELECT run_id, mae AS reference_mae, 1.25 * mae AS threshold_mae
    FROM model_runs WHERE mae IS NOT NULL)"""

_STATUS = """
CASE WHEN recent_mae IS NULL THEN 'not_evaluated'
     WHEN evaluation_count < 100 THEN 'insufficient_samples'
     WHEN recent_mae > threshold_mae THEN 'retrain_recommended' ELSE 'within_threshold' END"""


def evaluate_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and report the champion's recent error and whether to retrain."""
    summary = _compute_champion_summary(
        Project.scratch(spark), InputTables(spark, data_dir)
    )
    schema = """
        model_name string, model_version string, run_id string, evaluation_status string,
        evaluation_count bigint, recent_mae double, recent_rmse double, reference_mae double,
        threshold_mae double, retrain_recommended boolean, latest_target_datetime timestamp_ntz"""
    return create_report_df(spark, [summary] if summary else [], schema)


EVALUATE_CHAMPION_SQL = f"""
WITH {RECENT_ERRORS_CTE}, {_VERSIONS_CTE}
SELECT model_name, model_version, run_id, {_STATUS} AS evaluation_status,
       coalesce(evaluation_count, 0) AS evaluation_count, recent_mae, recent_rmse, reference_mae,
       threshold_mae, evaluation_status = 'retrain_recommended' AS retrain_recommended,
       latest_target_datetime
FROM champion JOIN thresholds USING (run_id) LEFT JOIN recent_errors USING (model_version)"""


def monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion and, only if it has degraded, train and register a challenger."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    rows = []
    if summary := _compute_champion_summary(project, tables):
        stored_demand = tables.read("stored_demand")
        aliases = tables.read("model_aliases")
        rows.append(
            summary
            | monitoring.retrain_if_recommended(
                project, summary, stored_demand, aliases
            )
        )
    schema = """
        model_version string, evaluation_status string, recent_mae double, status string,
        cutoff_date date, snapshot_rows bigint, validation_rows bigint, baseline_mae double,
        candidate_mae double, registration string"""
    return create_report_df(spark, rows, schema)


def performance_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retraining rule to every registered model version."""
    tables = InputTables(spark, data_dir)
    return performance.summarize(
        _compute_evaluations(tables), _read_model_versions(tables)
    ).select(
        "model_version",
        "evaluation_status",
        "evaluation_count",
        "recent_mae",
        "recent_rmse",
        "reference_mae",
        "threshold_mae",
        "latest_target_datetime",
    )


PERFORMANCE_BY_VERSION_SQL = f"""
WITH {RECENT_ERRORS_CTE}, {_VERSIONS_CTE}
SELECT model_version, {_STATUS} AS evaluation_status,
       coalesce(evaluation_count, 0) AS evaluation_count, recent_mae, recent_rmse, reference_mae,
       threshold_mae, latest_target_datetime
FROM versions JOIN thresholds USING (run_id) LEFT JOIN recent_errors USING (model_version)"""


def performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's recent error and retraining decision at the end of each target day."""
    tables = InputTables(spark, data_dir)
    return performance.summarize_by_day(
        _compute_evaluations(tables), _read_model_versions(tables)
    ).select(
        "model_version",
        "target_date",
        "evaluation_count",
        "recent_mae",
        "threshold_mae",
        "evaluation_status",
    )


PERFORMANCE_HISTORY_SQL = f"""
WITH {EVALUATIONS_CTE}, {_VERSIONS_CTE},
days AS (SELECT DISTINCT model_version, target_datetime::DATE AS target_date FROM evaluations),
recent AS (
    FROM days JOIN evaluations USING (model_version) WHERE target_datetime::DATE <= target_date
    QUALIFY row_number() OVER (PARTITION BY model_version, target_date
                               ORDER BY target_datetime DESC, zone_id DESC) <= 500),
errors AS (
    SELECT model_version, target_date, count(*) AS evaluation_count,
           avg(absolute_error) AS recent_mae
    FROM recent GROUP BY ALL)
SELECT errors.*, threshold_mae, {_STATUS} AS evaluation_status
FROM errors JOIN versions USING (model_version) JOIN thresholds USING (run_id)"""


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged predictions that can be evaluated, and break down the rest by reason."""
    tables = InputTables(spark, data_dir)
    return evaluation.coverage(
        tables.read("prediction_log"), tables.read("stored_demand")
    )


PREDICTION_COVERAGE_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT model_version, target_datetime::DATE AS target_date,
       sum(logged_count)::BIGINT AS logged_count, count(*) AS target_count,
       count(actual_trip_count) AS evaluated_count,
       count(*) FILTER (target_datetime::DATE NOT IN (SELECT hour_start::DATE FROM cells))
           AS awaiting_day_count,
       count(*) FILTER (actual_trip_count IS NULL
           AND target_datetime::DATE IN (SELECT hour_start::DATE FROM cells)) AS missing_hour_count
FROM matched GROUP BY model_version, target_date"""


def version_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of model versions on the zone-hours both predicted, e.g. before promotion."""
    return evaluation.compare_model_versions(
        _compute_evaluations(InputTables(spark, data_dir))
    )


VERSION_HEAD_TO_HEAD_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_count,
       avg(a.absolute_error) AS mae_a, avg(b.absolute_error) AS mae_b,
       count(*) FILTER (b.absolute_error - a.absolute_error > 0.000001) AS wins_a,
       count(*) FILTER (a.absolute_error - b.absolute_error > 0.000001) AS wins_b
FROM evaluations a JOIN evaluations b USING (zone_id, target_datetime)
WHERE a.model_version < b.model_version GROUP BY ALL"""


def champion_vs_baseline_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current champion with the naive 24-hour lag baseline in each zone."""
    tables = InputTables(spark, data_dir)
    champion = performance.current_champion(tables.read("model_aliases")).select(
        "model_version"
    )
    log = tables.read("prediction_log").filter(
        col("model_version") == champion.scalar()
    )
    stored_demand = tables.read("stored_demand")
    return evaluation.compare_to_baseline_by_zone(
        evaluation.evaluate(log, stored_demand), stored_demand
    )


CHAMPION_VS_BASELINE_BY_ZONE_SQL = f"""
WITH {EVALUATIONS_CTE}, {_VERSIONS_CTE}
SELECT known.zone_id, count(*) AS sample_count, avg(absolute_error) AS model_mae,
       avg(abs(trip_count - actual_trip_count)) AS baseline_mae,
       model_mae < baseline_mae AS beats_baseline
FROM evaluations JOIN champion USING (model_version)
JOIN known ON known.zone_id = evaluations.zone_id AND hour_start = target_datetime - INTERVAL 1 DAY
GROUP BY known.zone_id"""


def error_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each version's production error by hour of day and weekend flag."""
    return evaluation.errors_by_time_of_day(
        _compute_evaluations(InputTables(spark, data_dir))
    )


ERROR_BY_TIME_OF_DAY_SQL = f"""
WITH {EVALUATIONS_CTE}
SELECT model_version, hour(target_datetime)::INT AS hour,
       (isodow(target_datetime) >= 6)::INT AS is_weekend, count(*) AS evaluation_count,
       avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
       count(*) FILTER (predicted_trip_count > actual_trip_count) AS over_count,
       count(*) FILTER (predicted_trip_count < actual_trip_count) AS under_count
FROM evaluations GROUP BY ALL"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's median and tail forecast errors, which the mean does not show."""
    probabilities = {"p50_error": 0.5, "p95_error": 0.95, "p99_error": 0.99}
    return (
        _compute_evaluations(InputTables(spark, data_dir))
        .groupBy("model_version")
        .agg(
            count("*").alias("evaluation_count"),
            *approximate_quantiles("absolute_error", probabilities),
            F.max("absolute_error").alias("max_error"),
        )
    )


def approx_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct zones and zone-hours each version served per day."""
    return predictions.distinct_targets(
        InputTables(spark, data_dir).read("prediction_log")
    )


def stale_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions made by a version that their alias no longer pointed to."""
    tables = InputTables(spark, data_dir)
    log = tables.read("prediction_log")
    aliases = tables.read("model_aliases")
    return predictions.find_stale_predictions(log, aliases)


STALE_MODEL_PREDICTIONS_SQL = """
SELECT line_no, logged_at, log.model_alias, log.model_version,
       move.model_version AS expected_version, changed_at,
       CASE WHEN changed_at IS NULL THEN 'unassigned'
            WHEN logged_at < changed_at + INTERVAL 30 SECOND THEN 'within_refresh'
            ELSE 'stale' END AS verdict
FROM prediction_log log LEFT JOIN model_aliases move
    ON (log.model_name, log.model_alias) = (move.model_name, move.model_alias)
    AND changed_at <= logged_at
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY changed_at DESC, change_id DESC) = 1
    AND log.model_version IS DISTINCT FROM move.model_version"""


def serving_model_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last model served per alias and hour, flagging model switches."""
    return predictions.serving_timeline(
        InputTables(spark, data_dir).read("prediction_log")
    )


SERVING_MODEL_TIMELINE_SQL = """
WITH hours AS (
    SELECT model_alias, date_trunc('hour', logged_at) AS hour_start, count(*) AS prediction_count,
           count(DISTINCT model_version) AS version_count,
           last(model_name ORDER BY logged_at, line_no) AS model_name,
           last(model_version ORDER BY logged_at, line_no) AS model_version
    FROM prediction_log GROUP BY ALL)
SELECT *, coalesce(model_name != lag(model_name) OVER timeline
                   OR model_version != lag(model_version) OVER timeline, false) AS switched
FROM hours WINDOW timeline AS (PARTITION BY model_alias ORDER BY hour_start)"""


def trace_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's lineage, from its training run to its predictions."""
    tables = map(
        InputTables(spark, data_dir).read,
        ("model_aliases", "model_runs", "prediction_log"),
    )
    return predictions.build_model_lineage(*tables)


TRACE_MODEL_VERSIONS_SQL = """
WITH moves AS (
    SELECT *, change_id = max(change_id) OVER (PARTITION BY model_name, model_alias) AS is_current
    FROM model_aliases),
events AS (FROM moves UNION ALL BY NAME SELECT * EXCLUDE (model_alias) FROM prediction_log),
models AS (
    SELECT model_name, model_version, run_id,
           CASE WHEN bool_or(model_alias = 'champion') THEN 'approved'
                WHEN count(change_id) > 0 THEN 'pending' ELSE 'unregistered'
           END AS validation_status,
           arg_max(changed_at, change_id) FILTER (model_alias = 'champion') AS promoted_at,
           count(*) FILTER (is_current AND model_alias = 'champion') > 0 AS is_champion,
           count(*) FILTER (is_current AND model_alias = 'challenger') > 0 AS is_challenger,
           {'prediction_count': count(logged_at), 'first_logged_at': min(logged_at),
            'last_logged_at': max(logged_at)} AS answers
    FROM events GROUP BY ALL)
SELECT models.* EXCLUDE (answers), run_status, stage, config_name, dataset_sha256, mae, params.*,
       answers.*
FROM models LEFT JOIN model_runs USING (run_id)"""
