"""Tests for column expressions and argument validation."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from curbcast.functions import clock, dates, json_fields, statistics, text
from curbcast.functions.fingerprints import code_revision, content_fingerprint
from tests.support import create_df, time


def evaluate_expression(spark, data_type, values, expression):
    """Apply a column expression to each value and return the results in input order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_timestamp_ntz_functions_ignore_dst_gap(spark):
    timestamps = [time("2025-03-09 02:37:10.5")]

    def evaluate(expression):
        return evaluate_expression(spark, "timestamp_ntz", timestamps, expression)[0]

    assert evaluate(clock.floor_hour) == time("2025-03-09 02:00")
    assert evaluate(lambda t: clock.floor_to_interval(t, 300)) == time(
        "2025-03-09 02:35"
    )
    assert evaluate(lambda t: clock.add_hours(t, -24)) == time("2025-03-08 02:37:10.5")
    assert evaluate(lambda t: clock.from_hour_number(clock.hour_number(t))) == time(
        "2025-03-09 02:00"
    )
    assert (
        evaluate(lambda t: text.parse_iso_utc_time(concat(clock.iso_text(t), lit("Z"))))
        == timestamps[0]
    )
    assert evaluate(clock.iso_text) == "2025-03-09T02:37:10.5"


def test_epoch_millis_rounds_down_before_and_after_epoch(spark):
    timestamps = [
        time("1970-01-01 00:00:00.001999"),
        time("1969-12-31 23:59:59.999999"),
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, clock.epoch_millis
    ) == [1, -1]


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    inputs = ["2025-01-28T18:00:00", "2025-03-09T02:30:00", "2025-11-02T01:30:00"]
    utc_times = evaluate_expression(
        spark,
        "string",
        inputs,
        lambda t: text.parse_iso_time_in_zone(t, "America/New_York"),
    )
    assert utc_times == [
        time("2025-01-28 23:00"),
        time("2025-03-09 07:30"),
        time("2025-11-02 05:30"),
    ]


def test_timestamp_parsing_is_stricter_than_cast(spark):
    malformed = [
        "2025",
        "2025-1-2 03:04:05",
        " 2025-01-02 03:04:05",
        "2025-01-02 03:04:05\n",
    ]
    invalid_dates = ["0000-01-01 00:00:00", "2025-02-29 00:00:00", None]
    assert set(
        evaluate_expression(spark, "string", malformed + invalid_dates, text.clock_time)
    ) == {None}


def test_zone_numbers_are_never_rounded(spark):
    inputs = ["161", "161.0", "007", "161.7", "161.00", "1e2", "-1", "9" * 19, ""]
    assert (
        evaluate_expression(spark, "string", inputs, text.zone_number)
        == [161, 161, 7] + [None] * 6
    )


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # The malformed records are synthetic test data.
    inputs = [
        '{"a": 1}',
        ' {"a": 1}\n',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        "{'a': 1}",
        "[1]",
    ]
    inputs += [
        '{"a": 1},"end of text"] junk',
        '{"a": 1},{"_end": "x"}]} junk',
        '{"a": 1},{}',
        "null",
    ]
    parsed = evaluate_expression(
        spark,
        "string",
        inputs,
        lambda t: json_fields.parse_object(t, ["a"]).isNotNull(),
    )
    assert parsed == [True, True] + [False] * 9


def test_duplicate_json_key_uses_last_value(spark):
    def extract_value(line):
        return json_fields.as_integer(json_fields.parse_object(line, ["a"])["a"])

    inputs = [
        '{"note": 1, "a": 4, "note": {"x": 1, "x": 2}}',
        '{"a": 4, "a": 5}',
        '{"A": 4}',
    ]
    assert evaluate_expression(spark, "string", inputs, extract_value) == [4, 5, None]


def test_iso_timestamps_may_omit_seconds(spark):
    inputs = [
        "2025-05-01T10:00",
        "2025-05-01T10:00Z",
        "2025-05-01 12:00+02:00",
        "2025-05-01T10:00.5",
    ]
    utc_times = evaluate_expression(
        spark, "string", inputs, lambda t: text.parse_iso_time_in_zone(t, "UTC")
    )
    assert utc_times == [time("2025-05-01 10:00")] * 3 + [None]
    assert evaluate_expression(spark, "string", inputs[:1], text.clock_time) == [None]


def test_fingerprint_detects_content_changes_and_ignores_row_order(spark):
    def compute_fingerprint(*rows):
        df = create_df(spark, "a string, b string", list(rows)).repartition(3)
        return df.agg(content_fingerprint(df.columns)).first()[0]

    row_a, row_b = ("x", None), ("ab", "c")
    assert compute_fingerprint(row_a, row_b) == compute_fingerprint(row_b, row_a)
    fingerprints = [
        compute_fingerprint(row_a, row_b),
        compute_fingerprint((None, "x"), row_b),
        compute_fingerprint(("x", ""), row_b),
        compute_fingerprint(row_a, ("a", "bc")),
        compute_fingerprint(row_a, row_b, row_b, row_b),
        compute_fingerprint(row_a),
        compute_fingerprint(),
    ]
    assert len(set(fingerprints)) == len(fingerprints)


def test_code_revision_contains_version_and_source_digest():
    version, digest = code_revision().split("+")
    assert version.count(".") == 2 and len(digest) == 16


def test_rmse_penalizes_outliers_more_than_mae(spark):
    residuals = (
        [("even", 6.0), ("even", -6.0)] * 2 + [("spike", -24.0)] + [("spike", 0.0)] * 3
    )
    grouped_by_zone = create_df(spark, "zone string, e double", residuals).groupBy(
        "zone"
    )
    metrics_df = grouped_by_zone.agg(
        statistics.mae(col("e")), statistics.rmse(col("e"))
    )
    assert sorted(metrics_df.collect()) == [("even", 6.0, 6.0), ("spike", 6.0, 12.0)]


def test_bucket_quantiles_interpolate_and_clamp_to_highest_finite_bound(spark):
    buckets = [(1.0, 4), (2.0, 4), (4.0, 8), (float("inf"), 10)]
    histogram_df = create_df(
        spark,
        "b array<struct<bound: double, total: bigint>>, n bigint",
        [(buckets, 10)],
    )
    quantiles = (0.2, 0.4, 0.5, 0.95)
    estimates_df = histogram_df.select(
        *[statistics.bucket_quantile("b", "n", q) for q in quantiles]
    )
    assert estimates_df.first() == (0.5, 1.0, 2.5, 4.0)


@pytest.mark.parametrize(
    "month", ["2024-00", " 2024-06", "2024-06\n", "2024-06-01", "２０２４-06", ""]
)
def test_malformed_months_are_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dates.validate_months(["2025-01", month])


def test_date_ranges():
    week = dates.date_range(date(2025, 1, 30), date(2025, 2, 5))
    assert len(week) == 7
    assert dates.expand_dates([week[2], week[3]], before=2, after=3) == week
    assert dates.format_date_preview(week[:2]) == "2025-01-30, 2025-01-31"
    assert dates.format_date_preview(week).endswith("2025-02-03...")
    with pytest.raises(ValueError, match="before the start"):
        dates.date_range(week[1], week[0])


def test_non_contiguous_dates_merge_into_limited_number_of_ranges(spark):
    days = [date.min, *(date(2025, 1, day) for day in (1, 2, 4, 20)), date.max]
    assert dates.covering_ranges(days, 9)[1:3] == [
        (days[1], days[2]),
        (days[3], days[3]),
    ]
    assert dates.covering_ranges(days, 3) == [
        (date.min,) * 2,
        (days[1], days[4]),
        (date.max,) * 2,
    ]
    assert len(dates.expand_dates([date.min, date.max], before=1, after=1)) == 4
    timestamps_df = spark.range(200).selectExpr(
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2025-01-01 12:00') AS t"
    )
    alternate_days = dates.date_range(date(2025, 1, 1), date(2025, 4, 10))[::2]
    assert (
        timestamps_df.filter(clock.in_dates("t", [*alternate_days, date.max])).count()
        == 50
    )
