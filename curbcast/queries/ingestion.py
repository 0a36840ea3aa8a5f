"""Ingestion queries over source trips, the zone lookup and raw daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, to_date, when

from curbcast.functions.dates import date_range
from curbcast.operators import trip_csv, trips
from curbcast.operators.comparison import compare_row_counts
from curbcast.plans import ingestion
from curbcast.plans.project import Project
from curbcast.queries import common
from curbcast.queries.common import DEMAND_CTE, PICKUPS_CTE
from curbcast.session import materialize
from curbcast.sources.formats import create_report_df
from curbcast.sources.tables import InputTables

LAST_CSV_BATCH = date(2025, 2, 23)


def borough_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Manhattan zones with their names and lookup row counts."""
    return common.get_forecast_zones(InputTables(spark, data_dir))


BOROUGH_ZONES_SQL = f"WITH {PICKUPS_CTE} FROM zones"


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each monthly trip file."""
    profile_df = trips.profile_nulls(
        InputTables(spark, data_dir).read("taxi_trips"), "source_month"
    )
    return profile_df.select(
        "source_month", "column_name", "row_count", "null_count", "null_share"
    )


TRIP_NULL_PROFILE_SQL = """
WITH flags AS (
    SELECT source_month, store_and_fwd_flag IS NULL AS store_and_fwd_flag,
           coalesce(COLUMNS(* EXCLUDE (source_month, store_and_fwd_flag))::VARCHAR LIKE '%nan',
                    true)
    FROM taxi_trips)
SELECT source_month, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
       null_count / row_count AS null_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (source_month)) INTO NAME column_name VALUE missing)
GROUP BY source_month, column_name"""


def trip_source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw monthly file: total and distinct rows, zone count and time range."""
    return trips.profile_source(InputTables(spark, data_dir).read("taxi_trips"))


TRIP_SOURCE_OVERVIEW_SQL = """
SELECT source_month, count(*) AS row_count, count(DISTINCT trip) AS distinct_rows,
       count(DISTINCT pulocationid) AS zone_count, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       count(DISTINCT tpep_pickup_datetime::DATE) AS pickup_days
FROM taxi_trips trip GROUP BY source_month"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones with their names."""
    tables = InputTables(spark, data_dir)
    pickups_df = trips.extract_valid_pickups(tables.read("taxi_trips"))
    return trips.rank_busiest_zones(pickups_df, common.get_forecast_zones(tables))


TOP_PICKUP_ZONES_SQL = f"""
WITH {PICKUPS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, zone_id)::INT AS zone_rank, zone_id, zone_name,
       count(*) AS pickup_count
FROM pickups JOIN zones USING (zone_id) GROUP BY zone_id, zone_name QUALIFY zone_rank <= 10"""


def pickup_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source trips with demand: each trip is dropped for one reason or counted once."""
    tables = InputTables(spark, data_dir)
    demand_df = common.compute_hourly_demand(tables, common.FIRST_DAY, common.LAST_DAY)
    return trips.reconcile_trip_counts(
        tables.read("taxi_trips"), tables.read("zone_lookup"), demand_df
    )


PICKUP_CONSERVATION_SQL = f"""
WITH {DEMAND_CTE},
fates AS (
    SELECT source_month, CASE
        WHEN tpep_pickup_datetime IS NULL THEN 1
        WHEN strftime(tpep_pickup_datetime, '%Y-%m') != source_month THEN 2
        WHEN pulocationid IS NULL THEN 3
        WHEN pulocationid NOT IN (SELECT locationid FROM zone_lookup) THEN 4
        WHEN pulocationid NOT IN (SELECT zone_id FROM zones) THEN 5 ELSE 6 END AS fate
    FROM taxi_trips),
monthly AS (
    SELECT strftime(hour_start, '%Y-%m') AS source_month, count(*) AS n, sum(trip_count) AS total
    FROM demand GROUP BY 1)
SELECT source_month, count(*) AS source_rows, count(*) FILTER (fate = 1) AS null_time,
       count(*) FILTER (fate = 2) AS outside_month, count(*) FILTER (fate = 3) AS null_zone,
       count(*) FILTER (fate = 4) AS unlisted_zone, count(*) FILTER (fate = 5) AS other_borough,
       count(*) FILTER (fate = 6) AS pickups, coalesce(max(n), 0) AS demand_rows,
       coalesce(max(total), 0)::BIGINT AS demand_total, demand_total = pickups AS balanced
FROM fates LEFT JOIN monthly USING (source_month) GROUP BY source_month"""


def _build_run_statuses(
    spark: SparkSession, first: dict[str, str], second: dict[str, str]
) -> DataFrame:
    rows = [
        {"source_month": month, "first_status": status, "second_status": second[month]}
        for month, status in first.items()
    ]
    schema = "source_month string, first_status string, second_status string"
    return create_report_df(spark, rows, schema)


def convert_trips_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the monthly files to CSV twice and compare the round-tripped rows with the source."""
    source_df = InputTables(spark, data_dir).read("taxi_trips")
    project = Project.scratch(spark)
    first_statuses, second_statuses = (
        ingestion.convert_to_csv(project, source_df) for _ in range(2)
    )
    row_count = sum(
        metadata["output"]["row_count"]
        for metadata in project.trip_csv.published().values()
    )
    stored_count = col("right_copies")
    stored_pickup_time = when(stored_count > 0, col("tpep_pickup_datetime"))
    monthly_summary_df = (
        compare_row_counts(source_df, project.trip_csv.read(), 2 * row_count)
        .groupBy("source_month")
        .agg(
            F.sum(stored_count).alias("row_count"),
            F.sum(stored_count * isnull("tpep_pickup_datetime").cast("int")).alias(
                "null_pickups"
            ),
            F.min(stored_pickup_time).alias("first_pickup"),
            F.max(stored_pickup_time).alias("last_pickup"),
            F.sum(F.abs(col("left_copies") - stored_count)).alias("differing_rows"),
        )
    )
    return monthly_summary_df.join(
        _build_run_statuses(spark, first_statuses, second_statuses), "source_month"
    )


CONVERT_TRIPS_TO_CSV_SQL = """
SELECT source_month, count(*) AS row_count, count(*) - count(tpep_pickup_datetime) AS null_pickups,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       0::BIGINT AS differing_rows, 'converted' AS first_status, 'cached' AS second_status
FROM taxi_trips GROUP BY source_month"""


def bootstrap_replay_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the replay source for all three months twice and summarize the stored data."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    inputs = tables.read("taxi_trips"), tables.read("zone_lookup"), common.TRIP_MONTHS
    first_statuses, second_statuses = (
        ingestion.prepare_replay_source(project, *inputs) for _ in range(2)
    )
    replay_source = project.replay_source
    monthly_summary_df = trips.summarize_pickups(
        replay_source.read(), replay_source.part().alias("source_month")
    )
    return (
        _build_run_statuses(spark, first_statuses, second_statuses)
        .join(monthly_summary_df, "source_month", "left")
        .select(*monthly_summary_df.columns, "first_status", "second_status")
        .fillna(0)
    )


BOOTSTRAP_REPLAY_SOURCE_SQL = f"""
WITH {PICKUPS_CTE}
SELECT source_month, count(zone_id) AS row_count, count(DISTINCT zone_id) AS zone_count,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
       'prepared' AS first_status, 'skipped' AS second_status
FROM (VALUES ('2025-01'), ('2025-02'), ('2025-03')) months (source_month)
LEFT JOIN pickups USING (source_month) GROUP BY source_month"""


def release_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the first replay day, then all replay days, and summarize the second run by date."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    ingestion.prepare_replay_source(
        project,
        tables.read("taxi_trips"),
        tables.read("zone_lookup"),
        common.TRIP_MONTHS,
    )
    ingestion.release_batches(project, [common.FIRST_REPLAY_DAY])
    days = date_range(common.FIRST_REPLAY_DAY, common.LAST_DAY)
    statuses = ingestion.release_batches(project, days)
    batch_date = to_date("pickup_time").alias("batch_date")
    daily_summary_df = trips.summarize_pickups(project.raw_batches.read(), batch_date)
    return common.with_statuses(daily_summary_df, "batch_date", statuses)


RELEASE_DAILY_BATCHES_SQL = f"""
WITH {PICKUPS_CTE}
SELECT day::DATE AS batch_date,
       CASE WHEN count(zone_id) = 0 THEN 'no_trips' WHEN day = DATE '2025-01-27' THEN 'skipped'
            ELSE 'released' END AS status,
       count(zone_id) AS row_count, count(DISTINCT zone_id) AS zone_count,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM generate_series(DATE '2025-01-27', DATE '2025-03-31', INTERVAL 1 DAY) days (day)
LEFT JOIN pickups ON pickup_time::DATE = day GROUP BY day"""


CSV_RECORDS_CTE = r"""
headers AS (
    SELECT file_id, batch_date, line_no AS header_line, split(line_text, ',') AS names,
           list_position(names, 'tpep_pickup_datetime') AS time_cell,
           list_position(names, 'PULocationID') AS zone_cell,
           time_cell IS NOT NULL AND zone_cell IS NOT NULL AS accepted
    FROM trip_csv_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
record_cells AS (
    SELECT file_id, line_no, headers.batch_date, accepted,
           trim(split(line_text, ',')[time_cell], ' ') AS time_text,
           trim(split(line_text, ',')[zone_cell], ' ') AS zone_text
    FROM trip_csv_lines JOIN headers USING (file_id)
    WHERE line_no > header_line AND trim(line_text, ' ') != ''),
records AS (
    SELECT file_id, line_no, batch_date,
           if(time_text SIMILAR TO
                  '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?',
              try_cast(time_text AS TIMESTAMP), NULL) AS pickup_time,
           try_cast(regexp_extract(zone_text, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS zone_id
    FROM record_cells WHERE accepted),
batches AS (SELECT batch_date, bool_and(accepted) AS accepted FROM headers GROUP BY batch_date)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered CSV file for the required columns and list any that are missing."""
    headers_df = trip_csv.file_headers(
        InputTables(spark, data_dir).read("trip_csv_lines")
    )
    return headers_df.drop("header_line", "time_cell", "zone_cell")


CSV_HEADER_CHECK_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id, batch_date, len(names)::INT AS column_count,
       nullif(concat_ws(', ', if(zone_cell IS NULL, 'PULocationID', NULL),
                        if(time_cell IS NULL, 'tpep_pickup_datetime', NULL)), '')
           AS missing_columns,
       accepted,
       (SELECT count(*) FROM record_cells WHERE file_id = headers.file_id) AS record_count
FROM headers"""


def parse_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed pickups, with nulls for malformed timestamps and zone IDs."""
    lines_df = InputTables(spark, data_dir).read("trip_csv_lines")
    return trip_csv.parse_records(lines_df, trip_csv.file_headers(lines_df))


PARSE_TRIP_CSV_SQL = f"WITH {CSV_RECORDS_CTE} FROM records"


def validate_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's CSV batch for aggregation and report the first failed check, if any."""
    lines_df = InputTables(spark, data_dir).read("trip_csv_lines")
    headers_df = materialize(trip_csv.file_headers(lines_df))
    date_rows = [
        {"batch_date": day}
        for day in date_range(common.FIRST_REPLAY_DAY, LAST_CSV_BATCH)
    ]
    expected_dates_df = create_report_df(spark, date_rows, "batch_date date")
    batches_df = expected_dates_df.join(
        trip_csv.summarize_delivered_batches(headers_df), "batch_date", "left"
    )
    return trip_csv.validate_batches(
        trip_csv.parse_records(lines_df, headers_df), batches_df
    )


VALIDATE_DAILY_BATCHES_SQL = f"""
WITH {CSV_RECORDS_CTE},
days AS (SELECT DATE '2025-01-27' + range::INT AS batch_date FROM range(28))
SELECT batch_date, CASE
           WHEN accepted IS NULL THEN 'missing' WHEN NOT accepted THEN 'missing_columns'
           WHEN count(line_no) = 0 THEN 'empty'
           WHEN count(pickup_time) < count(*) THEN 'invalid_time'
           WHEN bool_or(pickup_time::DATE != batch_date) THEN 'wrong_date'
           WHEN count(zone_id) < count(*) THEN 'missing_zone' ELSE 'valid' END AS status,
       if(status = 'valid', count(*), NULL) AS row_count,
       if(status = 'valid', count(DISTINCT zone_id), NULL) AS zone_count
FROM days LEFT JOIN batches USING (batch_date) LEFT JOIN records USING (batch_date)
GROUP BY batch_date, accepted"""
