"""Date ranges, helpers and SQL fragments shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame

from curbcast.functions.dates import date_range
from curbcast.operators.demand import hourly_demand
from curbcast.operators.trips import extract_valid_pickups
from curbcast.operators.zones import get_borough_zones
from curbcast.plans.demand import backfill
from curbcast.plans.project import Project
from curbcast.plans.snapshots import TrainingPeriod
from curbcast.sources.formats import create_report_df
from curbcast.sources.tables import InputTables

TRIP_MONTHS = ("2025-01", "2025-02", "2025-03")
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 31)
TRAINING_CUTOFF = date(2025, 1, 26)
FIRST_REPLAY_DAY = date(2025, 1, 27)


def get_forecast_zones(tables: InputTables) -> DataFrame:
    """Return the zones to forecast."""
    return get_borough_zones(tables.read("zone_lookup"))


def compute_hourly_demand(tables: InputTables, start: date, end: date) -> DataFrame:
    """Compute gap-filled hourly demand from the trips in a date range, without storing it."""
    pickups_df = extract_valid_pickups(tables.read("taxi_trips"))
    return hourly_demand(pickups_df, get_forecast_zones(tables), date_range(start, end))


def create_scratch_project(tables: InputTables) -> Project:
    """Create an empty scratch project with the default training period in its parameter file."""
    project = Project.scratch(tables.spark)
    TrainingPeriod(FIRST_DAY, TRAINING_CUTOFF).save(project.parameters)
    return project


def create_project_with_demand(tables: InputTables, end: date) -> Project:
    """Create a scratch project with demand backfilled from ``FIRST_DAY`` through ``end``."""
    project = create_scratch_project(tables)
    backfill(
        project, tables.read("taxi_trips"), get_forecast_zones(tables), FIRST_DAY, end
    )
    return project


def with_statuses(
    metrics_df: DataFrame, date_col: str, statuses: dict[date, str]
) -> DataFrame:
    """Left-join each date's job ``status`` to its metrics, filling numeric nulls with 0."""
    rows = [{date_col: day, "status": status} for day, status in statuses.items()]
    statuses_df = create_report_df(
        metrics_df.sparkSession, rows, f"{date_col} date, status string"
    )
    return statuses_df.join(metrics_df, date_col, "left").fillna(0)


PICKUPS_CTE = """
zones AS (
    SELECT locationid AS zone_id, first(zone_name ORDER BY line_no) AS zone_name,
           count(*) AS listed_count
    FROM zone_lookup WHERE lower(borough) = 'manhattan' GROUP BY locationid),
pickups AS (
    SELECT source_month, received_at, tpep_pickup_datetime AS pickup_time,
           date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid AS zone_id
    FROM taxi_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = source_month
      AND pulocationid IN (SELECT zone_id FROM zones))"""

DEMAND_CTE = f"""{PICKUPS_CTE},
grid AS (
    SELECT zone_id, zone_name,
           unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR))
               AS hour_start
    FROM zones),
demand AS (
    SELECT hour_start, zone_id, zone_name, count(pickup_time) AS trip_count
    FROM grid LEFT JOIN pickups USING (zone_id, hour_start) GROUP BY ALL)"""

KNOWN_DEMAND_CTE = """
cells AS (
    SELECT * FROM stored_demand
    QUALIFY line_no = max(line_no) OVER (PARTITION BY zone_id, hour_start)),
known AS (SELECT hour_start, zone_id, trip_count FROM cells WHERE trip_count IS NOT NULL)"""

EVALUATIONS_CTE = f"""{KNOWN_DEMAND_CTE},
latest AS (
    SELECT *, count(*) OVER answers AS logged_count FROM prediction_log
    WINDOW answers AS (PARTITION BY zone_id, target_datetime, model_version)
    QUALIFY row_number() OVER (answers ORDER BY logged_at DESC, line_no DESC) = 1),
matched AS (
    SELECT latest.*, trip_count AS actual_trip_count,
           abs(predicted_trip_count - trip_count) AS absolute_error,
           pow(predicted_trip_count - trip_count, 2) AS squared_error
    FROM latest LEFT JOIN known ON latest.zone_id = known.zone_id AND target_datetime = hour_start),
evaluations AS (SELECT * FROM matched WHERE actual_trip_count IS NOT NULL)"""

RECENT_ERRORS_CTE = f"""{EVALUATIONS_CTE},
recent_errors AS (
    SELECT model_version, count(*) AS evaluation_count, avg(absolute_error) AS recent_mae,
           sqrt(avg(squared_error)) AS recent_rmse, max(target_datetime) AS latest_target_datetime
    FROM (FROM evaluations QUALIFY row_number() OVER (
              PARTITION BY model_version ORDER BY target_datetime DESC, zone_id DESC) <= 500)
    GROUP BY model_version)"""


def features_sql(demand_table: str) -> str:
    """Build SQL that computes features for every row of a demand table, using row-based lags."""
    lag_exprs = "".join(
        f"lag(trip_count, {n}) OVER timeline::DOUBLE AS lag_{n}h, "
        for n in (1, 2, 3, 24, 168)
    )
    rolling_mean_exprs = "".join(f"""if(row_number() OVER timeline > {n},
               avg(trip_count) OVER (timeline ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING),
               NULL) AS rolling_mean_{n}h, """ for n in (3, 6, 24))
    return f"""
    SELECT * EXCLUDE (trip_count), hour(hour_start)::INT AS hour,
           (isodow(hour_start) - 1)::INT AS day_of_week,
           (isodow(hour_start) >= 6)::INT AS is_weekend, {lag_exprs} {rolling_mean_exprs}
           trip_count AS target_trip_count,
           lag(hour_start, 168) OVER timeline
               IS NOT DISTINCT FROM hour_start - INTERVAL 168 HOUR AS is_complete
    FROM {demand_table} WINDOW timeline AS (PARTITION BY zone_id ORDER BY hour_start)"""


def complete_features_sql(demand_table: str) -> str:
    """Build SQL that returns features only for rows with a full week of preceding history."""
    return f"SELECT * EXCLUDE (is_complete) FROM ({features_sql(demand_table)}) WHERE is_complete"


FEATURES_CTE = f"{DEMAND_CTE}, features AS ({complete_features_sql('demand')})"
