"""Tests for demand, features and point-in-time model inputs against hand-computed results."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from curbcast import schemas
from curbcast.errors import MissingColumnsError
from curbcast.operators import demand, features, history, requests
from curbcast.operators.features import FEATURES, HISTORY_FEATURES, TARGET
from curbcast.operators.zones import get_borough_zones
from tests.support import assert_same_rows, create_df, collect_sorted_rows, time


def writes(spark, counts):
    """Create a stored_demand DataFrame from counts keyed by (zone, hours since 2025-01-01)."""
    rows = [
        (line_no, time("2025-06-01"), time("2025-01-01", hour), zone, count)
        for line_no, ((zone, hour), count) in enumerate(counts.items())
    ]
    return create_df(spark, "stored_demand", rows)


@pytest.fixture
def lookup(spark):
    rows = [
        (1, 161, "Manhattan", "A"),
        (2, 236, "MANHATTAN", "B"),
        (3, 132, "Queens (N.)", "C"),
    ]
    return create_df(spark, "zone_lookup", rows)


def test_borough_is_matched_literally_not_as_regex(lookup):
    assert collect_sorted_rows(get_borough_zones(lookup, "queens (n.)")) == [
        (132, "C", 1)
    ]
    assert collect_sorted_rows(get_borough_zones(lookup, ".*")) == []
    with pytest.raises(MissingColumnsError, match="borough, zone_name"):
        get_borough_zones(lookup.drop("zone_name", "borough"))


def test_demand_covers_every_zone_and_hour_of_requested_dates_only(spark, lookup):
    trips = [
        ("2025-01-27 00:00", 161),
        ("2025-01-27 08:05", 161),
        ("2025-01-27 08:14", 161),
        ("2025-01-27 09:10", 132),
        ("2025-01-27 09:10", None),
        ("2025-01-28 00:00", 161),
        ("2025-03-09 23:59:59.999999", 161),
    ]
    pickups_df = create_df(
        spark, schemas.PICKUPS, [(time(ts), zone) for ts, zone in trips]
    )
    days = [date(2025, 3, 9), date(2025, 1, 27)]
    result_df = demand.hourly_demand(pickups_df, get_borough_zones(lookup), days)
    counts = {
        (row.hour_start, row.zone_id): row.trip_count for row in result_df.collect()
    }
    assert len(counts) == result_df.count() == 2 * 2 * 24
    assert {key: count for key, count in counts.items() if count} == {
        (time("2025-01-27 00:00"), 161): 1,
        (time("2025-01-27 08:00"), 161): 2,
        (time("2025-03-09 23:00"), 161): 1,
    }


def test_training_features_start_at_first_complete_row_per_zone(spark):
    counts = {
        (zone, h): base + h
        for zone, base in ((161, 0), (162, 1000))
        for h in range(200)
    }
    features_df = features.build_training_features(
        history.known_demand(writes(spark, counts))
    )
    assert features_df.count() == 2 * 32
    first_hour = time("2025-01-08")
    assert collect_sorted_rows(features_df, "hour_start", "zone_id", *FEATURES, TARGET)[
        :2
    ] == [
        (first_hour, 161, 0, 2, 0, 167, 166, 165, 144, 0, 166, 164.5, 155.5, 168),
        (
            first_hour,
            162,
            0,
            2,
            0,
            1167,
            1166,
            1165,
            1144,
            1000,
            1166,
            1164.5,
            1155.5,
            1168,
        ),
    ]


def test_features_match_time_based_lookup_with_gaps_and_nulls(spark):
    rng = Random(3)
    counts = {(1, hour): rng.randrange(-1, 50) for hour in range(600)}
    counts |= {
        (2, h): rng.choice([None, *range(9)]) for h in rng.sample(range(300), 260)
    }
    counts[1, 400] = None
    del counts[1, 190]

    def build_expected_row(zone, hour):
        def get_window(length):
            values = [counts.get((zone, hour - lag)) for lag in range(1, length + 1)]
            return None if None in values else values

        lags = [get_window(n) and float(get_window(n)[-1]) for n in features.LAG_HOURS]
        means = [
            get_window(n) and sum(get_window(n)) / n for n in features.ROLLING_HOURS
        ]
        return (
            zone,
            time("2025-01-01", hour),
            *lags,
            *means,
            get_window(168) is not None,
        )

    result_df = features.with_features(history.current_demand(writes(spark, counts)))
    columns = ("zone_id", "hour_start", *HISTORY_FEATURES, "is_complete")
    assert_same_rows(
        collect_sorted_rows(result_df, *columns),
        [build_expected_row(*key) for key in counts],
    )


def test_request_features_exclude_target_hour_and_future_data(spark):
    timestamps = ["2025-01-08T18:00:00", "2025-01-08T18:30:00", "2025-01-08T18:00:00Z"]
    requests_df = create_df(
        spark,
        "forecast_requests",
        [(n, None, 161, t) for n, t in enumerate(timestamps)],
    )
    past_counts = {(161, hour): hour for hour in range(186)}
    for future_counts in ({}, {(161, 186): 9999, (161, 187): None}):
        result_df = requests.build_request_features(
            requests_df, writes(spark, past_counts | future_counts)
        )
        assert collect_sorted_rows(
            result_df, "request_id", "status", *HISTORY_FEATURES
        ) == [
            (0, "ok", 185, 184, 183, 162, 18, 184, 182.5, 173.5),
            (1, "off_hour", *[None] * 8),
            (2, "has_timezone", *[None] * 8),
        ]


def test_serving_features_match_training_features(spark):
    rng = Random(5)
    stored_df = writes(
        spark, {(z, h): rng.randrange(99) for z in (1, 2) for h in range(250)}
    )
    training_df = features.build_training_features(history.known_demand(stored_df))
    targets_df = training_df.withColumnRenamed("hour_start", "target_datetime")
    columns = (*requests.TARGET_KEY, *FEATURES)
    assert collect_sorted_rows(
        requests.build_target_features(targets_df, stored_df), *columns
    ) == collect_sorted_rows(targets_df, *columns)


def test_history_lookback_is_exactly_one_week(spark):
    hours = [0, 1, 168, 169]
    rows = [(1, time("2025-01-01", hour)) for hour in hours]
    targets_df = create_df(spark, "zone_id bigint, target_datetime timestamp_ntz", rows)
    result_df = requests.build_target_features(
        targets_df, writes(spark, {(1, 0): None})
    )
    statuses = [row.status for row in result_df.orderBy("target_datetime").collect()]
    assert statuses == [
        "no_history",
        "incomplete_history",
        "incomplete_history",
        "no_history",
    ]


def test_with_features_reports_missing_demand_columns(spark):
    with pytest.raises(MissingColumnsError, match="hour_start, trip_count"):
        features.with_features(spark.range(1).select(col("id").alias("zone_id")))
