"""Queries for full backfills and daily incremental updates of hourly demand and features."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from curbcast.errors import EmptySnapshotError, InvalidBatchError
from curbcast.functions import clock
from curbcast.functions.dates import date_range
from curbcast.operators import trips
from curbcast.operators.features import HISTORY_FEATURES, TARGET, with_features
from curbcast.plans import daily, demand, features, ingestion, snapshots
from curbcast.plans.project import Project
from curbcast.queries import common
from curbcast.queries.common import (
    DEMAND_CTE,
    FEATURES_CTE,
    FIRST_DAY,
    FIRST_REPLAY_DAY,
    LAST_DAY,
    PICKUPS_CTE,
    TRAINING_CUTOFF,
)
from curbcast.queries.ingestion import CSV_RECORDS_CTE
from curbcast.sources.formats import create_report_df
from curbcast.sources.tables import InputTables


def backfill_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the complete zone-hour demand grid for all three months."""
    return common.create_project_with_demand(
        InputTables(spark, data_dir), LAST_DAY
    ).demand.read()


BACKFILL_HOURLY_DEMAND_SQL = f"WITH {DEMAND_CTE} FROM demand"


def daily_demand_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return demand for every delivered CSV batch that has the required columns."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    demand.publish_csv_demand(
        project, tables.read("trip_csv_lines"), common.get_forecast_zones(tables)
    )
    return project.demand.read()


DAILY_DEMAND_FROM_CSV_SQL = f"""
WITH {PICKUPS_CTE}, {CSV_RECORDS_CTE},
hours AS (SELECT batch_date + to_hours(unnest(range(24))) AS hour FROM batches WHERE accepted),
grid AS (SELECT *, unnest((SELECT list(hour) FROM hours)) AS hour_start FROM zones),
usable AS (
    SELECT *, date_trunc('hour', pickup_time) AS hour_start
    FROM records WHERE pickup_time::DATE = batch_date)
SELECT hour_start, zone_id, zone_name, count(line_no) AS trip_count
FROM grid LEFT JOIN usable USING (zone_id, hour_start) GROUP BY ALL"""


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish demand as of each midnight, merge late-arriving trips, and return the changes."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    pickups_df = trips.extract_valid_pickups(tables.read("taxi_trips"), "received_at")
    days = date_range(FIRST_DAY, LAST_DAY)
    on_time_df = pickups_df.filter(~trips.is_late_arrival())
    demand.publish_demand(project, on_time_df, common.get_forecast_zones(tables), days)
    return demand.merge_late_pickups(project, pickups_df)


MERGE_LATE_TRIPS_SQL = f"""
WITH {PICKUPS_CTE}
SELECT hour_start, zone_id, count(*) FILTER (NOT late) AS published_count,
       count(*) FILTER (late) AS late_count, count(*) AS trip_count,
       max(received_at) FILTER (late) AS last_received_at
FROM (SELECT *, received_at >= pickup_time::DATE + 1 AS late FROM pickups)
GROUP BY hour_start, zone_id HAVING bool_or(late)"""


def build_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the model-ready features for all three months."""
    project = common.create_project_with_demand(InputTables(spark, data_dir), LAST_DAY)
    features.build_features(project.demand, project.features, FIRST_DAY, LAST_DAY)
    return project.features.read()


BUILD_FEATURE_DATASET_SQL = f"WITH {FEATURES_CTE} FROM features"


def features_with_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for every hour, with nulls in the first week where history is too short."""
    demand_df = common.compute_hourly_demand(
        InputTables(spark, data_dir), FIRST_DAY, LAST_DAY
    )
    return with_features(demand_df.drop("zone_name"))


FEATURES_WITH_WARMUP_SQL = f"""
WITH {DEMAND_CTE} SELECT * EXCLUDE (zone_name) FROM ({common.features_sql("demand")})"""


def append_feature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a week to a feature table that ends on 8 March and return the new rows."""
    new_days = date_range(date(2025, 3, 9), date(2025, 3, 15))
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), new_days[-1]
    )
    features.build_features(
        project.demand, project.features, FIRST_DAY, date(2025, 3, 8)
    )
    features.update_days(project.demand, project.features, new_days)
    return project.features.read(new_days).drop("zone_name")


APPEND_FEATURE_DAYS_SQL = f"""
WITH {FEATURES_CTE}
SELECT * EXCLUDE (zone_name) FROM features
WHERE hour_start::DATE BETWEEN '2025-03-09' AND '2025-03-15'"""


def daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the first two replay days and return one row per completed day."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    zones_df = common.get_forecast_zones(tables)
    history_days = date_range(FIRST_DAY, TRAINING_CUTOFF)
    ingestion.prepare_replay_source(
        project, tables.read("taxi_trips"), tables.read("zone_lookup"), ["2025-01"]
    )
    demand.publish_demand(
        project,
        ingestion.read_replay_pickups(project, history_days),
        zones_df,
        history_days,
    )
    report_rows = []
    for day in date_range(FIRST_REPLAY_DAY, date(2025, 1, 28)):
        try:
            metrics = daily.replay_day(project, zones_df, day)
        except InvalidBatchError:
            break
        sum_exprs = F.sum(TARGET).alias("target_sum"), expr(
            "sum(bigint(lag_168h)) AS lag_168h_sum"
        )
        report_rows.append(
            metrics | project.features.read().agg(*sum_exprs).first().asDict()
        )
    schema = """
        replay_date date, batch_rows bigint, batch_zones bigint, demand_rows bigint,
        demand_total bigint, feature_rows bigint, feature_end timestamp_ntz, target_sum bigint,
        lag_168h_sum bigint"""
    return create_report_df(spark, report_rows, schema)


DAILY_REPLAY_SQL = f"""
WITH {FEATURES_CTE},
batches AS (
    SELECT pickup_time::DATE AS replay_date, count(*) AS batch_rows,
           count(DISTINCT zone_id) AS batch_zones
    FROM pickups WHERE replay_date BETWEEN '2025-01-27' AND '2025-01-28' GROUP BY replay_date
    QUALIFY min(replay_date) OVER () = '2025-01-27'),
days AS (
    SELECT hour_start::DATE AS replay_date, count(*) AS demand_rows,
           sum(trip_count)::BIGINT AS demand_total
    FROM demand GROUP BY replay_date)
SELECT replay_date, batch_rows, batch_zones, demand_rows, demand_total, count(*) AS feature_rows,
       max(hour_start) AS feature_end, sum(target_trip_count)::BIGINT AS target_sum,
       sum(lag_168h)::BIGINT AS lag_168h_sum
FROM batches JOIN days USING (replay_date) JOIN features ON hour_start::DATE <= replay_date
GROUP BY ALL"""


def rerun_older_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the first replay day with late-arriving trips and return the changed features."""
    tables = InputTables(spark, data_dir)
    project = Project.scratch(spark)
    last_day = date(2025, 2, 9)
    zones_df = common.get_forecast_zones(tables)
    day = FIRST_REPLAY_DAY
    pickups_df = trips.extract_valid_pickups(tables.read("taxi_trips"), "received_at")
    initial_df = pickups_df.filter(
        ~(trips.is_late_arrival() & clock.in_date_range("pickup_time", day, day))
    )
    demand.publish_demand(
        project, initial_df, zones_df, date_range(FIRST_DAY, last_day)
    )
    features.build_features(project.demand, project.features, FIRST_DAY, last_day)
    previous_features_df = project.features.read()

    demand.publish_demand(project, pickups_df, zones_df, [day], force=True)
    table_end = clock.at(daily.refresh_features(project, day)["end_hour"]).alias(
        "table_end"
    )
    changed_df = project.features.read().exceptAll(previous_features_df)
    return changed_df.select(
        "hour_start", "zone_id", *HISTORY_FEATURES, TARGET, table_end
    )


RERUN_OLDER_DAY_SQL = f"""
WITH {FEATURES_CTE},
first_demand AS (
    SELECT hour_start, zone_id, zone_name, count(pickup_time) FILTER (
               hour_start::DATE != '2025-01-27' OR received_at < '2025-01-28') AS trip_count
    FROM grid LEFT JOIN pickups USING (zone_id, hour_start) GROUP BY ALL)
SELECT * EXCLUDE (zone_name, hour, day_of_week, is_weekend),
       TIMESTAMP '2025-02-09 23:00:00' AS table_end
FROM (FROM features EXCEPT {common.complete_features_sql("first_demand")})"""


def training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the features through the training cutoff and summarize the stored snapshot."""
    project = common.create_project_with_demand(
        InputTables(spark, data_dir), TRAINING_CUTOFF
    )
    name = snapshots.snapshot_name(TRAINING_CUTOFF)
    with suppress(EmptySnapshotError):
        snapshots.reproduce_snapshot(project)
    summary_df = snapshots.summarize_features(project.snapshot(name).read()).filter(
        "row_count > 0"
    )
    return summary_df.select(lit(name).alias("snapshot_name"), "*")


# The fingerprint is omitted because its format is specific to this library.
TRAINING_SNAPSHOT_FIGURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT 'taxi_demand_2025-01-26' AS snapshot_name, count(*) AS row_count,
       count(DISTINCT zone_id) AS zone_count, min(hour_start) AS start_hour,
       max(hour_start) AS end_hour, sum(target_trip_count)::BIGINT AS target_sum
FROM features WHERE hour_start < '2025-01-27' HAVING count(*) > 0"""
