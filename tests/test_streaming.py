"""Test that streaming results match batch results when rows arrive out of order across micro-batches
and failures are injected before and after every commit."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyarrow import parquet

from curbcast.errors import MissingDataError
from curbcast.models.boosting import BoostingParams
from curbcast.operators.requests import build_request_features
from curbcast.plans import training
from curbcast.queries import common, streams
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
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    create_seasonal_features,
    collect_sorted_rows,
    run_duckdb_query,
    inject_failure_at_each_commit,
    time,
)

EDGE_CASE_ROWS = odd_tables.generate_tables()


class IncrementalFileSource:
    """Streaming input tables that grow by one Parquet file at a time."""

    def __init__(self, spark, path):
        self.path, self.files = path, 0
        self.stream = InputTables(spark, str(path)).stream

    def add(self, table, rows):
        self.files += 1
        file = self.path / f"{table}.parquet" / f"{self.files}.parquet"
        odd_tables.write_table(table, rows, file)

    def play(self, tables, writer_factory):
        """Stream the edge-case rows in three batches, injecting failures during the second."""
        for batch_index in range(3):
            for table in tables:
                self.add(table, EDGE_CASE_ROWS[table][batch_index::3])
            if batch_index == 1:
                assert (
                    inject_failure_at_each_commit(
                        lambda: run_available_now(writer_factory())
                    )
                    >= 2
                )
            else:
                run_available_now(writer_factory())


@pytest.fixture
def feed(spark, tmp_path_factory):
    return IncrementalFileSource(spark, tmp_path_factory.mktemp("feed"))


@pytest.fixture
def zones(spark, odd_dir):
    return common.get_forecast_zones(InputTables(spark, odd_dir))


def make_trip(pickup, received):
    pickup_time, received_at = (
        time(f"2025-03-09 {time_str}") for time_str in (pickup, received)
    )
    return ("2025-03", received_at, 1, pickup_time, *[None] * 4, 1)


def test_hourly_counts(feed, folder, zones, odd_dir):
    job = HourlyCounts(folder)
    feed.play(["taxi_trips"], lambda: job.follow(feed.stream("taxi_trips"), zones))
    assert_matches_sql(job.counts.read(), odd_dir, streams.STREAM_HOURLY_COUNTS_SQL)
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        job.counts.holds(0)


def test_existing_output_without_checkpoint_raises(feed, folder, zones):
    job = HourlyCounts(folder)
    job.counts.append(job.counts.read(), batch_id=0)
    feed.add("taxi_trips", [])
    with pytest.raises(MissingDataError, match="no checkpoint"):
        job.follow(feed.stream("taxi_trips"), zones)


def test_dense_demand(feed, folder, zones, odd_dir):
    job = DenseDemand(folder, zones, common.FIRST_DAY, common.LAST_DAY)
    feed.play(["taxi_trips"], lambda: job.follow(feed.stream("taxi_trips")))
    job.close_all()
    assert_matches_sql(job.read(), odd_dir, streams.STREAM_DENSE_DEMAND_SQL)
    assert (
        job.late_pickups.read().count()
        == job.read().groupBy().sum("late_count").first()[0]
    )


def test_dense_demand_publishes_an_hour_only_when_it_closes(feed, folder, zones):
    job = DenseDemand(folder, zones, date(2025, 3, 9), date(2025, 3, 9))

    def ingest_and_collect(*trips):
        feed.add("taxi_trips", list(trips))
        inject_failure_at_each_commit(
            lambda: run_available_now(job.follow(feed.stream("taxi_trips")))
        )
        return collect_published_counts()

    def collect_published_counts():
        return [
            row[2:] for row in collect_sorted_rows(job.read().filter("zone_id = 1"))
        ]

    assert ingest_and_collect(make_trip("00:10", "02:59:59")) == []
    assert ingest_and_collect(
        make_trip("02:30", "04:00"), make_trip("00:20", "03:00")
    ) == [(1, 1), (0, 0)]
    job.close_all()
    job.close_all()
    assert collect_published_counts() == [(1, 1), (0, 0), (1, 0)] + [(0, 0)] * 21


def test_closed_hours_emit_once_and_store_late_rows_separately(feed, folder, zones):
    job = ClosedHours(folder)

    def ingest_and_collect(*trips):
        feed.add("taxi_trips", list(trips))
        inject_failure_at_each_commit(
            lambda: job.catch_up(feed.stream("taxi_trips"), zones)
        )
        return [
            (hour.hour, count)
            for hour, _, count in collect_sorted_rows(job.emitted.read())
        ]

    future_trip = make_trip("23:50", "02:15")
    assert (
        ingest_and_collect(
            make_trip("02:10", "02:10"), future_trip, make_trip("04:59", "04:59:59")
        )
        == []
    )
    assert ingest_and_collect(
        make_trip("02:20", "02:20"), make_trip("02:25", "05:00")
    ) == [(2, 2)]
    assert ingest_and_collect(
        make_trip("02:30", "02:30"), make_trip("07:00", "07:00")
    ) == [(2, 2), (4, 1)]
    assert [hour.hour for hour, *_ in collect_sorted_rows(job.open_hours())] == [7, 23]
    assert [
        pickup.minute for pickup, *_ in collect_sorted_rows(job.set_aside.read())
    ] == [25, 30]


@pytest.mark.parametrize("batch_bytes", [1 << 30, 1], ids=["one batch", "four batches"])
def test_closed_hours_are_independent_of_backlog_batch_size(
    feed, folder, zones, odd_dir, batch_bytes
):
    job = ClosedHours(folder)
    for file_index in range(4):
        feed.add("taxi_trips", EDGE_CASE_ROWS["taxi_trips"][file_index::4])
    job.catch_up(feed.stream("taxi_trips", batch_bytes), zones)
    on_time_count = (
        job.emitted.read()
        .union(job.open_hours())
        .groupBy()
        .sum("trip_count")
        .first()[0]
    )
    expected = run_duckdb_query(
        odd_dir, f"WITH {common.PICKUPS_CTE} SELECT count(*) FROM pickups"
    )[1]
    assert [(on_time_count + job.set_aside.read().count(),)] == expected
    job.catch_up(feed.stream("taxi_trips"), zones, has_ended=True)
    assert_matches_sql(job.emitted.read(), odd_dir, streams.STREAM_CLOSED_HOURS_SQL)


def count_written_rows(folder):
    return sum(
        parquet.read_metadata(file).num_rows
        for file in Path(folder.path).rglob("*.parquet")
    )


@pytest.mark.parametrize("name", ["counts", "dense", "latest", "truth", "windows"])
def test_rows_written_scale_linearly_with_batch_count(feed, folder, zones, name):
    day = date(2025, 3, 9)
    noon = time("2025-03-09 12:00")

    def add_batch(index):
        feed.add("taxi_trips", [make_trip(f"{index:02}:10", "00:00")])
        feed.add(
            "prediction_log",
            [(index, noon, index, noon, 1.0, "m", "1", "champion", "r")],
        )
        feed.add("stored_demand", [(index, noon, noon, index, 1)])
        feed.add("api_requests", [(index, noon, "GET", "/health", 200, 0.1)])

    def run_and_count_rows():
        read_stream = partial(feed.stream, max_bytes_per_batch=1)
        log_df = read_stream("prediction_log")
        trips_df = read_stream("taxi_trips")
        writer_factories = {
            "counts": lambda: HourlyCounts(folder).follow(trips_df, zones),
            "dense": lambda: DenseDemand(folder, zones, day, day).follow(trips_df),
            "latest": lambda: LatestPredictions(folder).follow(log_df),
            "truth": lambda: GroundTruthJoin(folder).follow(
                log_df, read_stream("stored_demand")
            ),
            "windows": lambda: RequestWindows(folder).follow(
                read_stream("api_requests")
            ),
        }
        run_available_now(writer_factories[name]())
        return count_written_rows(folder)

    add_batch(0)
    first_batch_row_count = run_and_count_rows()
    for index in range(1, 10):
        add_batch(index)
    assert run_and_count_rows() == 10 * first_batch_row_count > 0


def test_demand_correction_recomputes_only_following_week_of_affected_zone(
    feed, folder
):
    job = StreamingFeatures(folder)
    start = "2025-04-01"
    initial_rows = [
        (h, time(start), time(start, h), zone, 5)
        for zone in (1, 2, 3)
        for h in range(480)
    ]
    for rows in (initial_rows, [(900, time(start), time(start, 200), 2, 7)]):
        feed.add("stored_demand", rows)
        run_available_now(job.follow(feed.stream("stored_demand")))
    updated_keys = collect_sorted_rows(
        job.outcomes.changes().filter("batch = 1"), "zone_id", "target_datetime"
    )
    assert updated_keys == [(2, time(start, hour)) for hour in range(201, 369)]


def test_features(feed, folder, odd_dir):
    job = StreamingFeatures(folder)
    feed.play(["stored_demand"], lambda: job.follow(feed.stream("stored_demand")))
    assert_matches_sql(job.read(), odd_dir, streams.STREAM_FEATURES_SQL)


def test_demand_correction_updates_or_retracts_following_week_of_features(feed, folder):
    job = StreamingFeatures(folder)
    start = "2025-04-01 23:00"

    def ingest_and_collect_lags(*updates):
        rows = [
            (line_no, time(start), time(start, hour), 1, count)
            for line_no, hour, count in updates
        ]
        feed.add("stored_demand", rows)
        run_available_now(job.follow(feed.stream("stored_demand")))
        return [
            lag
            for _, lag in collect_sorted_rows(job.read(), "target_datetime", "lag_168h")
        ]

    assert ingest_and_collect_lags(*[(hour, hour, 5) for hour in range(169)]) == [5, 5]
    assert ingest_and_collect_lags((900, 0, 7)) == [7, 5]
    assert ingest_and_collect_lags((902, 1, None)) == []
    assert ingest_and_collect_lags((901, 1, 3)) == []


def test_latest_predictions(feed, folder, odd_dir):
    job = LatestPredictions(folder)
    feed.play(["prediction_log"], lambda: job.follow(feed.stream("prediction_log")))
    assert_matches_sql(
        job.latest.read(), odd_dir, streams.STREAM_LATEST_PREDICTIONS_SQL
    )


def test_ground_truth_join(feed, folder, odd_dir):
    job = GroundTruthJoin(folder)
    tables = ["prediction_log", "stored_demand"]
    feed.play(tables, lambda: job.follow(*map(feed.stream, tables)))
    assert_matches_sql(job.read(), odd_dir, streams.STREAM_TRUTH_JOIN_SQL)


def test_recent_error(spark, feed, folder, odd_dir):
    job = RecentError(folder, InputTables(spark, odd_dir).read("stored_demand"))
    feed.play(["prediction_log"], lambda: job.follow(feed.stream("prediction_log")))
    assert_matches_sql(job.figures.read(), odd_dir, streams.STREAM_RECENT_ERROR_SQL)


def test_request_windows(feed, folder, odd_dir):
    job = RequestWindows(folder)
    feed.play(["api_requests"], lambda: job.follow(feed.stream("api_requests")))
    assert_matches_sql(job.read(), odd_dir, streams.STREAM_REQUEST_WINDOWS_SQL)


def test_requests_are_scored_exactly_once_by_current_champion(
    spark, feed, project, odd_dir
):
    tables = InputTables(spark, odd_dir)
    params = BoostingParams(0.5, 1, 2)
    first_champion = training.train_champion(
        project, create_seasonal_features(spark), params
    )
    job = RequestScorer(project, lambda: tables.read("stored_demand"))
    feed.play(
        ["forecast_requests"], lambda: job.follow(feed.stream("forecast_requests"))
    )

    expected_df = build_request_features(
        tables.read("forecast_requests"), tables.read("stored_demand")
    )
    served_df = expected_df.filter("status = 'ok'")
    rejected_df = expected_df.filter("status != 'ok'")
    assert collect_sorted_rows(
        project.prediction_log.read(), "request_id"
    ) == collect_sorted_rows(served_df, "request_id")
    assert collect_sorted_rows(job.rejected()) == collect_sorted_rows(
        rejected_df, *job.rejected().columns
    )

    project.registry.register_champion(first_champion.run_id)
    feed.add("forecast_requests", [(-1, None, 1, "2025-03-09T02:00:00")])
    run_available_now(job.follow(feed.stream("forecast_requests")))
    v2_predictions_df = project.prediction_log.read().filter("model_version = '2'")
    assert collect_sorted_rows(v2_predictions_df, "request_id") == [(-1,)]


def test_batch_replay_is_idempotent_when_history_changes(spark, feed, project, odd_dir):
    training.train_champion(
        project, create_seasonal_features(spark), BoostingParams(0.5, 1, 2)
    )
    demand_df = InputTables(spark, odd_dir).read("stored_demand")

    def read_history_until_logged():
        return (
            demand_df.limit(0) if project.prediction_log.location.names() else demand_df
        )

    job = RequestScorer(project, read_history_until_logged)
    for request_id in (1, 2):
        feed.add("forecast_requests", [(request_id, None, 1, "2025-03-09T02:00:00")])
        inject_failure_at_each_commit(
            lambda: run_available_now(job.follow(feed.stream("forecast_requests")))
        )
    assert collect_sorted_rows(project.prediction_log.read(), "request_id") == [(1,)]
    assert collect_sorted_rows(job.rejected(), "request_id", "status") == [
        (2, "no_history")
    ]
