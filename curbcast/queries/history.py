"""Maintenance, data quality and feature queries over the forecast service's demand history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.errors import EmptySplit
from curbcast.functions import clock
from curbcast.operators import features, history, validation
from curbcast.plans import demand
from curbcast.plans.project import Project
from curbcast.queries.common import KNOWN_DEMAND_CTE, complete_features_sql
from curbcast.sources.formats import scratch_table
from curbcast.sources.tables import InputTables


def _read_stored_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("stored_demand")


def upsert_stored_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history written before 22 April, upsert all later writes, and return the result."""
    writes_df = _read_stored_demand(spark, data_dir)
    project = Project.scratch(spark)
    is_before_cutoff = col("written_at") < clock.at(date(2025, 4, 22))
    demand.upsert_history(project, writes_df.filter(is_before_cutoff))
    demand.upsert_history(project, writes_df.filter(~is_before_cutoff))
    return project.history.read()


UPSERT_STORED_DEMAND_SQL = f"""
WITH {KNOWN_DEMAND_CTE} SELECT zone_id, hour_start, trip_count, line_no, written_at FROM cells"""


def changed_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date as new, changed or unchanged against fingerprints recorded on 1 May."""
    writes_df = _read_stored_demand(spark, data_dir)
    project = Project.scratch(spark)
    baseline_df = writes_df.filter(col("written_at") < clock.at(date(2025, 5, 1)))
    demand.record_history_fingerprints(project, baseline_df)
    return demand.record_history_fingerprints(project, writes_df)


# The fingerprints are omitted because their format is specific to this library.
CHANGED_DEMAND_DAY_FIGURES_SQL = """
WITH states AS (
    SELECT hour_start::DATE AS demand_date, bool_or(written_at < '2025-05-01') AS was_there,
           last(trip_count ORDER BY line_no) FILTER (written_at < '2025-05-01')
               IS NOT DISTINCT FROM last(trip_count ORDER BY line_no) AS same
    FROM stored_demand GROUP BY zone_id, hour_start)
SELECT demand_date, count(*) FILTER (was_there) AS old_rows, count(*) AS new_rows,
       CASE WHEN old_rows = 0 THEN 'new' WHEN bool_and(was_there AND same) THEN 'unchanged'
            ELSE 'changed' END AS status
FROM states GROUP BY demand_date"""


def demand_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate, null and negative zone-hours for each stored date."""
    return history.check_grid_completeness(_read_stored_demand(spark, data_dir))


DEMAND_GRID_CHECK_SQL = """
WITH cells AS (
    SELECT hour_start::DATE AS demand_date, count(*) AS writes,
           last(trip_count ORDER BY line_no) AS trip_count
    FROM stored_demand GROUP BY zone_id, hour_start),
days AS (
    SELECT demand_date, sum(writes)::BIGINT AS row_count, count(*) AS present,
           (SELECT 24 * count(DISTINCT zone_id) FROM stored_demand) AS expected_cells,
           count(*) FILTER (writes > 1) AS repeated_cells,
           count(*) FILTER (trip_count IS NULL) AS null_cells,
           count(*) FILTER (trip_count < 0) AS negative_cells
    FROM cells GROUP BY demand_date)
SELECT demand_date, row_count, expected_cells, expected_cells - present AS missing_cells,
       repeated_cells, null_cells, negative_cells, missing_cells + repeated_cells = 0 AS is_dense,
       missing_cells + null_cells + negative_cells = 0 AS is_usable
FROM days"""


def demand_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates from 1 April to 18 May that have no stored demand."""
    return history.find_missing_dates(
        _read_stored_demand(spark, data_dir), date(2025, 4, 1), date(2025, 5, 18)
    )


DEMAND_MISSING_DATES_SQL = """
WITH missing AS (
    SELECT DATE '2025-04-01' + range::INT AS missing_date FROM range(48)
    EXCEPT SELECT hour_start::DATE FROM stored_demand)
SELECT missing_date, row_number() OVER (ORDER BY missing_date)::INT AS missing_no,
       (SELECT array_to_string(list(missing_date ORDER BY missing_date)[:5], ', ')
               || if(count(*) > 5, '...', '') FROM missing) AS preview
FROM missing"""


def demand_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's hourly demand, which block its forecasts for the following week."""
    return history.find_gap_ranges(_read_stored_demand(spark, data_dir))


DEMAND_GAP_RANGES_SQL = f"""
WITH {KNOWN_DEMAND_CTE},
span AS (
    SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM stored_demand),
unknown_hours AS (
    SELECT zone_id, unnest((FROM span)) AS hour_start FROM (SELECT DISTINCT zone_id FROM cells)
    EXCEPT SELECT zone_id, hour_start FROM known),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY hour_start))
               AS run
    FROM unknown_hours)
SELECT zone_id, min(hour_start) AS gap_start, max(hour_start) AS gap_end, count(*) AS missing_hours
FROM runs GROUP BY zone_id, run"""


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retraining features for hours with valid demand and a complete week of history."""
    features_df = features.build_training_features(
        history.known_demand(_read_stored_demand(spark, data_dir))
    )
    return features_df.select(
        "hour_start", "zone_id", *features.FEATURES, features.TARGET
    )


STORED_FEATURES_SQL = f"WITH {KNOWN_DEMAND_CTE} {complete_features_sql('known')}"


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train and validation (last five days) splits; no rows if either is empty."""
    columns = ("hour_start", "zone_id", features.TARGET)
    features_df = scratch_table(stored_features(spark, data_dir).select(*columns))
    try:
        split = validation.split_by_time(features_df)
    except EmptySplit:
        return validation.summarize_split(features_df.limit(0), features_df.limit(0))
    return validation.summarize_split(split.train.rows, split.validation.rows)


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH sides AS (
    SELECT *, if(hour_start::DATE > max(hour_start::DATE) OVER () - 5, 'validation', 'train')
               AS split_name
    FROM ({STORED_FEATURES_SQL}))
SELECT split_name, count(*) AS row_count, count(DISTINCT zone_id) AS zone_count,
       min(hour_start) AS start_hour, max(hour_start) AS end_hour,
       sum(target_trip_count)::BIGINT AS target_sum
FROM sides GROUP BY split_name QUALIFY count(*) OVER () = 2"""


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing row-based lags with time-based lags."""
    return features.lag_skew(history.known_demand(_read_stored_demand(spark, data_dir)))


TRAINING_SERVING_SKEW_SQL = f"""
WITH {KNOWN_DEMAND_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour_start) AS place FROM known),
asked AS (SELECT *, unnest([1, 2, 3, 24, 168]) AS lag_hours FROM placed)
SELECT asked.zone_id, lag_hours, count(by_row.trip_count) AS compared_rows,
       count(by_row.trip_count) FILTER (by_clock.trip_count IS NULL) AS unservable_rows,
       count(*) FILTER (by_row.trip_count != by_clock.trip_count) AS differing_rows,
       max(abs(by_row.trip_count - by_clock.trip_count)) AS max_difference
FROM asked
LEFT JOIN placed by_row ON by_row.zone_id = asked.zone_id AND by_row.place = asked.place - lag_hours
LEFT JOIN known by_clock ON by_clock.zone_id = asked.zone_id
    AND by_clock.hour_start = asked.hour_start - to_hours(lag_hours)
GROUP BY ALL"""
