"""Tests for query plan properties needed at scale and code paths that only run on large inputs."""

import re
from bisect import bisect_left, bisect_right
from contextlib import ExitStack
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from curbcast import schemas
from curbcast.models.boosting import BoostingParams
from curbcast.operators import (
    history,
    joins,
    ordering,
    predictions,
    quantiles,
    requests,
)
from curbcast.operators.features import build_training_features
from curbcast.plans import scoring, training
from curbcast.plans.demand import backfill
from curbcast.plans.monitoring import publish_evaluations
from curbcast.queries import common, dashboard, ingestion, monitoring, streams
from curbcast.session import default_setting, materialize
from curbcast.sources import formats
from curbcast.sources.datasets import date_partitioned_dataset
from curbcast.sources.tables import InputTables
from curbcast.streaming.batches import run_available_now
from curbcast.streaming.scoring import RequestScorer
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_seasonal_features,
    collect_sorted_rows,
    run_duckdb_query,
    time,
)


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: disable auto-broadcast and coalescing, and target 8 KB partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(default_setting(spark, *setting))
        yield


def test_features_add_no_shuffle_and_scan_is_pruned(spark, odd_dir):
    demand = common.compute_hourly_demand(
        InputTables(spark, odd_dir), date(2025, 1, 5), date(2025, 1, 20)
    )
    with default_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan = get_final_plan(build_training_features(demand))
    assert plan.count("Exchange") == get_final_plan(demand).count("Exchange") == 3
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-05" in plan
    assert "fare_amount" not in plan and "received_at" not in plan


@pytest.fixture
def scans(spark, monkeypatch):
    """Yield a function listing a table's pushed filters per scan in checkpointed or saved plans."""
    plans = []

    def capture_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        capture_plan(type(spark.range(0)).checkpoint),
    )
    monkeypatch.setattr(formats, "save", capture_plan(formats.save))
    with default_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        yield lambda table: re.findall(
            rf"{table}\.parquet.*PushedFilters: (.*)", "\n".join(plans)
        )


def extract_filter_dates(filters):
    return {
        day
        for expr in filters
        for day in re.findall(r"hour_start,([\d-]+)", expr) or ["all"]
    }


def test_serving_scans_only_lookback_windows(spark, odd_dir, project, scans, tmp_path):
    training.train_champion(
        project, create_seasonal_features(spark), BoostingParams(0.5, 1, 2)
    )
    rows = [(1, None, 1, "2025-03-09T02:00:00"), (2, None, 1, "2031-01-20T00:00:00")]
    odd_tables.write_table(
        "forecast_requests", rows, tmp_path / "forecast_requests.parquet"
    )
    tables = InputTables(spark, str(tmp_path))
    demand_df = InputTables(spark, odd_dir).read("stored_demand")
    requests_df = tables.read("forecast_requests")

    materialize(requests.build_request_features(requests_df, demand_df))
    materialize(
        requests.find_missing_history(
            requests.requested_targets(requests.validate(requests_df)), demand_df
        )
    )
    scoring.score_requests(project, requests_df, demand_df)
    run_available_now(
        RequestScorer(project, lambda: demand_df).follow(
            tables.stream("forecast_requests")
        )
    )
    assert len(scans("stored_demand")) == 4
    assert extract_filter_dates(scans("stored_demand")) == {
        "2025-03-02",
        "2025-03-10",
        "2031-01-13",
        "2031-01-21",
    }


def test_monitoring_scans_only_evaluated_dates(spark, odd_dir, project, scans):
    demand_df = InputTables(spark, odd_dir).read("stored_demand")
    day_by_version = {"1": "2025-03-05", "2": "2025-03-09"}
    rows = [
        (1, time(day), 1, time(day), 1.0, "m", version)
        for version, day in day_by_version.items()
    ]
    for version in day_by_version:
        publish_evaluations(
            project, create_df(spark, "prediction_log", rows), demand_df, version
        )
    assert project.evaluations.dates() == [date(2025, 3, 9)]
    materialize(history.features_as_of(demand_df, date(2025, 3, 20)))
    filter_dates = [extract_filter_dates([expr]) for expr in scans("stored_demand")[1:]]
    assert filter_dates == [{"2025-03-09", "2025-03-10"}, {"2025-03-21"}]


def test_backfill_scans_only_requested_months(spark, odd_dir, project, scans):
    tables = InputTables(spark, odd_dir)
    day = date(2025, 2, 3)
    backfill(
        project, tables.read("taxi_trips"), common.get_forecast_zones(tables), day, day
    )
    assert ["source_month,2025-02" in expr for expr in scans("taxi_trips")] == [True]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.parse_trip_csv, ingestion.PARSE_TRIP_CSV_SQL),
        (monitoring.stale_model_predictions, monitoring.STALE_MODEL_PREDICTIONS_SQL),
        (monitoring.load_prediction_log, monitoring.LOAD_PREDICTION_LOG_SQL),
        (streams.stream_hourly_counts, streams.STREAM_HOURLY_COUNTS_SQL),
    ],
    ids=["inner", "left", "anti", "streaming semi"],
)
def test_non_broadcast_lookup_joins_match_reference_sql(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(40_000).withColumn("key", F.expr("id div 1000000"))
    joined_df = joins.join_lookup(
        df, spark.range(3).toDF("key"), ["key"], "inner", "id"
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 40_000 / 3


def test_hot_request_target_triggers_aqe_skew_join(spark, odd_dir, as_if_large):
    requests_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS request_id",
        "1 + id div 59990 AS zone_id",
        "'2025-03-09T02:00:00' AS target_text",
    )
    demand_df = InputTables(spark, odd_dir).read("stored_demand")
    assert "skew=true" in get_final_plan(
        requests.build_request_features(requests_df, demand_df)
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, folder, as_if_large):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS pickup_time",
        "id AS zone_id",
    )
    dataset = date_partitioned_dataset(folder, schemas.PICKUPS, "pickup_time")
    dataset.publish(df)
    assert len(dataset.dates()) == 1 and len(dataset.read().inputFiles()) >= 4


@pytest.mark.parametrize(
    "query", [monitoring.performance_history, dashboard.retrain_alert_episodes]
)
def test_ordered_results_are_stable_after_shuffle_file_loss(
    spark, odd_dir, as_if_large, query
):
    result = query(spark, odd_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)


def test_top_n_per_group_handles_skewed_groups(spark):
    rows = [("hot", n // 7, n % 7) for n in range(5000)] + [("tiny", 1, 1)]
    df = create_df(spark, "g string, a int, b int", rows).repartition(5)
    top_df = ordering.top_n_per_group(df, ["g"], ["a", "b"], 10)
    assert collect_sorted_rows(top_df) == rows[-11:]


@pytest.mark.parametrize("own_row", [True, False])
def test_forward_fill_spans_all_null_blocks(spark, as_if_large, own_row):
    values = [{3: "a", 4: "b", 70: "c", 99: "d"}.get(index) for index in range(100)]
    df = ordering.with_range_blocks(
        create_df(spark, "n int, v string", [*enumerate(values)]), ["n"]
    )
    assert df.select("block").distinct().count() > 3
    filled_df = ordering.forward_fill(df, ["n"], {"last": col("v")}, own_row)
    expected = [
        (n, next(filter(None, values[: n + own_row][::-1]), None)) for n in range(100)
    ]
    assert collect_sorted_rows(filled_df, "n", "last") == expected


def test_alert_episodes_continue_across_blocks(spark, odd_dir, as_if_large):
    episodes = dashboard.retrain_alert_episodes(spark, odd_dir)
    assert_matches_sql(episodes, odd_dir, dashboard.RETRAIN_ALERT_EPISODES_SQL)


def test_exact_quantiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "wide": [rng.lognormvariate(0, 20) for _ in range(3001)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(500)],
        "ties": [rng.choice([0.0, 0.0, 0.5, 1.0]) for _ in range(200)],
        "pair": [0.0, 10.0],
        "single": [0.0],
    }
    df = create_df(
        spark, "g string, v double", [(g, v) for g in groups for v in groups[g]]
    )
    probabilities = {"low": 0.0, "mid": 0.5, "high": 0.95, "top": 1.0}
    result = quantiles.exact_quantiles(df, ["g"], "v", probabilities)
    expected = [
        (g, len(v), *np.quantile(v, [*probabilities.values()]))
        for g, v in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def assert_within_rank_error(values, count, estimates):
    assert count == len(values) and list(estimates) == sorted(estimates)
    for probability, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= probability * count <= max_rank + tolerance
        )


def test_approx_quantiles_for_group_much_larger_than_sketch(spark):
    df = spark.range(300_000, numPartitions=16).selectExpr("double(hash(id)) AS v")
    probabilities = {"a": 0.5, "b": 0.95, "c": 0.99}
    estimates = df.agg(*quantiles.approximate_quantiles("v", probabilities)).first()
    assert_within_rank_error(sorted(df.toArrow()["v"].to_pylist()), 300_000, estimates)


def test_approx_latency_quantiles(spark, odd_dir):
    sql = f"""WITH {dashboard.REQUESTS_CTE}
        SELECT path, requested_at::DATE, list_sort(list(duration_seconds))
        FROM requests GROUP BY ALL"""
    result = collect_sorted_rows(dashboard.approx_latency_quantiles(spark, odd_dir))
    for row, (path, day, values) in zip(
        result, run_duckdb_query(odd_dir, sql)[1], strict=True
    ):
        assert row[:2] == (path, day)
        assert_within_rank_error(values, row[2], row[3:])


def test_approx_error_quantiles(spark, odd_dir):
    sql = f"""WITH {common.EVALUATIONS_CTE}
        SELECT model_version, list_sort(list(absolute_error)) FROM evaluations GROUP BY ALL"""
    result = collect_sorted_rows(monitoring.approx_error_quantiles(spark, odd_dir))
    for row, (version, values) in zip(
        result, run_duckdb_query(odd_dir, sql)[1], strict=True
    ):
        assert (row[0], row[-1]) == (version, values[-1])
        assert_within_rank_error(values, row[1], row[2:-1])


@pytest.mark.parametrize("zones", [1, 40_000])
def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, zones
):
    log = spark.range(5 * zones).selectExpr(
        "'1' AS model_version",
        "TIMESTAMP_NTZ '2025-05-01' AS logged_at",
        "id div 5 AS zone_id",
        "timestampadd(HOUR, id % 5, TIMESTAMP_NTZ '2025-05-01') AS target_datetime",
    )
    original, doubled = (
        predictions.distinct_targets(df).first() for df in (log, log.union(log))
    )
    assert (original.logged_count, doubled.logged_count) == (5 * zones, 10 * zones)
    assert original[3:] == doubled[3:] == pytest.approx((zones, 5 * zones), rel=0.05)


def test_hot_and_rejected_requests_avoid_skew_without_aqe(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(requests, "REQUESTS_PER_SALT", 20)
    validated_df = spark.range(6000).selectExpr(
        "id AS request_id",
        "if(id % 3 = 2, id, 1) AS zone_id",
        "if(id % 3 = 0, 'bad_time', 'valid') AS status",
        "if(id % 3 = 0, NULL, TIMESTAMP_NTZ '2025-05-09 18:00:00') AS target_datetime",
    )
    targets_df = requests.requested_targets(validated_df)
    predictions_df = targets_df.selectExpr(
        *requests.TARGET_KEY, "'ok' AS status", "2 * zone_id AS value"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = requests.join_predictions_to_requests(
            validated_df, targets_df, predictions_df
        )
        rows = sorted(joined_df.withColumn("task", spark_partition_id()).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

    expected = [
        [("bad_time", None), ("ok", 2), ("ok", 2 * n)][n % 3] for n in range(6000)
    ]
    assert [(row.status, row.value) for row in rows] == expected
    for hot_key_rows in (rows[0::3], rows[1::3]):
        assert (
            np.bincount([row.task for row in hot_key_rows]).max()
            < len(hot_key_rows) / 3
        )
