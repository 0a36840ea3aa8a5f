"""Test dashboard and monitoring metrics on small inputs against hand-calculated results."""

import json
from datetime import date

from curbcast.operators import (
    evaluation,
    features,
    history,
    performance,
    predictions,
    scrapes,
    summaries,
    traffic,
    validation,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, time


def timestamp_at(time_str):
    return time(f"2025-05-01 {time_str}")


def create_request_log(spark):
    """Create a request log in which request 1 is duplicated and has values exactly on bucket boundaries."""
    duplicate_row = (
        1,
        timestamp_at("10:00:00"),
        "POST",
        "/predict",
        200,
        0.1,
        "1",
        10.0,
    )
    rows = [
        (2, timestamp_at("10:00:59"), "POST", "/predict", 422, 0.2, None, None),
        (3, timestamp_at("10:02:00"), "POST", "/predict", 503, 30.0, None, None),
        (4, timestamp_at("10:02:30"), "POST", "/predict", 200, 0.25, "2", 10.5),
        (5, timestamp_at("10:01:00"), "GET", "/predict/", 404, 0.001, None, None),
    ]
    return create_df(spark, "api_requests", [duplicate_row, duplicate_row, *rows])


def test_request_counters_and_rates(spark):
    log_df = create_request_log(spark)
    assert collect_sorted_rows(traffic.compute_request_counters(log_df)) == [
        ("GET", "other", 404, 1),
        ("POST", "/predict", 200, 2),
        ("POST", "/predict", 422, 1),
        ("POST", "/predict", 503, 1),
    ]
    expected_rates = [
        (timestamp_at("10:00"), 2, 2 / 60),
        (timestamp_at("10:01"), 0, 0),
        (timestamp_at("10:02"), 2, 2 / 60),
    ]
    assert collect_sorted_rows(traffic.compute_request_rate(log_df)) == expected_rates
    windows = collect_sorted_rows(traffic.compute_error_ratios(log_df))
    assert (windows[0][0], windows[-1][0]) == (
        timestamp_at("09:56"),
        timestamp_at("10:02"),
    )
    assert [row[1:] for row in windows] == [(2, 0.5, 0)] * 2 + [(4, 0.25, 0.25)] * 3 + [
        (2, 0, 0.5)
    ] * 2


def test_bucket_upper_bounds_are_inclusive(spark):
    log_df = create_request_log(spark)
    buckets_df = traffic.build_prediction_histogram(log_df).filter("le IN ('10', '25')")
    assert collect_sorted_rows(buckets_df) == [
        ("1", "10", 1),
        ("1", "25", 1),
        ("2", "10", 0),
        ("2", "25", 1),
    ]
    # The median has rank 2 of 4, which interpolates to the midpoint of the two-request bucket (0.1, 0.25].
    assert_same_rows(
        collect_sorted_rows(traffic.bucket_latencies(log_df))[4:5],
        [(timestamp_at("10:00"), 4, 0.175, 10.0)],
    )
    exact_quantiles = collect_sorted_rows(
        traffic.compute_exact_latency_quantiles(log_df),
        "p50_seconds",
        "p95_seconds",
        "max_seconds",
    )
    assert_same_rows(exact_quantiles, [(0.001, 0.001, 0.001), (0.225, 25.5375, 30.0)])


def test_counter_resets_and_missed_scrapes(spark):
    samples_by_instance = {
        "a": {"10:00:45": 7, "10:00:54.999": 9, "10:01:04.999": 2, "10:01:10": 6},
        "b": {"10:00:50": 100, "10:01:10": 130},
    }
    rows = [
        (instance, timestamp_at(time_str), "predictions_total", "", float(value))
        for instance, values in samples_by_instance.items()
        for time_str, value in values.items()
    ]
    samples_df = create_df(spark, "metric_samples", rows)
    increases = [
        row[2:]
        for row in collect_sorted_rows(scrapes.compute_counter_increases(samples_df))
    ]
    assert increases == [
        (timestamp_at("10:00"), 2, 2 / 60, 0, 2),
        (timestamp_at("10:01"), 2 + 4 + 30, 0.6, 1, 2),
    ]
    assert collect_sorted_rows(scrapes.find_scrape_gaps(samples_df)) == [
        ("a", timestamp_at("10:00:54.999"), timestamp_at("10:01:04.999"), 1, True),
        ("b", timestamp_at("10:00:50"), timestamp_at("10:01:10"), 3, False),
    ]


def test_latency_from_scraped_buckets(spark):
    rows = [
        (
            "a",
            timestamp_at(time_str),
            scrapes.LATENCY_BUCKET_METRIC,
            f'le="{bound}",path="/predict"',
            float(value),
        )
        for bound, values in {"0.1": (5, 9), "0.5": (5, 17), "+Inf": (6, 22)}.items()
        for time_str, value in zip(("10:00:00", "10:00:05"), values)
    ]
    latencies_df = scrapes.estimate_latency_quantiles(
        create_df(spark, "metric_samples", rows)
    )
    assert_same_rows(latencies_df.drop("window_start").collect(), [(16, 0.3, 0.5)] * 5)


def answer(line_no, logged_time, version, zone_id=1, target_time="12:00", value=5.0):
    return (
        line_no,
        timestamp_at(logged_time),
        zone_id,
        timestamp_at(target_time),
        value,
        "m",
        version,
        "champion",
        f"run-{version}",
    )


def test_previous_model_version_becomes_stale_at_thirty_seconds(spark):
    alias_updates = [
        (n, timestamp_at(f"{8 + n:02}:00"), "m", "champion", str(n), f"run-{n}")
        for n in (1, 2)
    ]
    times = ["08:59:59", "09:59:59", "10:00:00", "10:00:29.999999", "10:00:30"]
    log_df = create_df(
        spark,
        "prediction_log",
        [answer(n, time_str, "1") for n, time_str in enumerate(times)],
    )
    stale_df = predictions.find_stale_predictions(
        log_df, create_df(spark, "model_aliases", alias_updates)
    )
    assert collect_sorted_rows(stale_df, "line_no", "expected_version", "verdict") == [
        (0, None, "unassigned"),
        (2, "2", "within_refresh"),
        (3, "2", "within_refresh"),
        (4, "2", "stale"),
    ]


def test_version_comparison_uses_shared_targets_and_lexicographic_order(spark):
    values = {"9": {1: 4.0, 2: 8.0, 3: 5.0, 4: 0.0}, "10": {1: 6.0, 2: 5.5, 3: 9.0}}
    rows = [
        answer(1, "10:00", v, zone, value=x)
        for v in values
        for zone, x in values[v].items()
    ]
    log_df = create_df(
        spark, "prediction_log", [*rows, answer(0, "10:00", "10", value=99.0)]
    )
    demand_df = create_df(
        spark,
        "stored_demand",
        [(1, None, timestamp_at("12:00"), zone, 5) for zone in range(1, 5)],
    )
    comparison_df = evaluation.compare_model_versions(
        evaluation.evaluate(log_df, demand_df)
    )
    assert_same_rows(comparison_df.collect(), [("10", "9", 3, 5.5 / 3, 4 / 3, 1, 1)])
    day = date(2025, 5, 1)
    assert collect_sorted_rows(predictions.distinct_targets(log_df)) == [
        ("10", day, 4, 3, 3),
        ("9", day, 4, 4, 4),
    ]


def test_daily_status_uses_latest_evaluations_as_of_each_day(spark):
    errors = {(1, 1): 9.0, (2, 1): 1.0, (2, 2): 5.0, (4, 1): 2.0, (4, 2): 11.0}
    rows = [
        ("1", time(f"2025-05-0{day}"), zone, error)
        for (day, zone), error in errors.items()
    ]
    schema = """
        model_version string, target_datetime timestamp_ntz, zone_id int, absolute_error double"""
    models_df = create_df(
        spark, "model_version string, reference_mae double", [("1", 4.0)]
    )
    rule = performance.RetrainRule(1.25, min_samples=2, recent_limit=3)
    daily_df = performance.summarize_by_day(
        create_df(spark, schema, rows), models_df, rule
    )
    assert collect_sorted_rows(
        daily_df, "target_date", "evaluation_count", "recent_mae", "evaluation_status"
    ) == [
        (date(2025, 5, 1), 1, 9.0, "insufficient_samples"),
        (date(2025, 5, 2), 3, 5.0, "within_threshold"),
        (date(2025, 5, 4), 3, 6.0, "retrain_recommended"),
    ]


def test_gap_ranges_and_resulting_lag_skew(spark):
    counts = {0: 1, 1: 2, 3: 9, 4: 4, 5: 4}
    rows = [
        (hour, None, timestamp_at(f"0{hour}:00"), 1, count)
        for hour, count in counts.items()
    ]
    rows += [
        (1, None, timestamp_at("02:00"), 2, 3),
        (2, None, timestamp_at("03:00"), 2, 3),
        (3, None, timestamp_at("03:00"), 2, None),
    ]
    demand_df = create_df(spark, "stored_demand", rows)
    assert collect_sorted_rows(history.find_gap_ranges(demand_df)) == [
        (1, timestamp_at("02:00"), timestamp_at("02:00"), 1),
        (2, timestamp_at("00:00"), timestamp_at("01:00"), 2),
        (2, timestamp_at("03:00"), timestamp_at("05:00"), 3),
    ]
    skew_df = features.lag_skew(history.known_demand(demand_df)).filter(
        "zone_id = 1 AND lag_hours < 3"
    )
    assert collect_sorted_rows(skew_df) == [(1, 1, 4, 1, 0, 0), (1, 2, 3, 1, 1, 1)]


def test_best_runs_handles_ties_between_runs_and_with_baseline(spark):
    def make_run(run_id, comparison_id, mae, rmse, config="compact", status="FINISHED"):
        return (
            run_id,
            comparison_id,
            timestamp_at("10:00"),
            None,
            config,
            status,
            None,
            None,
            mae,
            rmse,
            1.0,
        )

    rows = [
        make_run("a", "x", 2.0, None),
        make_run("c", "x", 2.0, 3.0),
        make_run("b", "x", 2.0, 3.0),
    ]
    rows += [
        make_run("d", "x", 1.0, 1.0, status="FAILED"),
        make_run("e", "x", 2.0, 9.0, "baseline"),
    ]
    rows += [
        make_run("f", "y", 3.0, 4.0),
        make_run("g", "y", 4.0, 5.0, "baseline"),
        make_run("h", "z", 1.0, 1.0),
    ]
    assert collect_sorted_rows(
        validation.best_runs(create_df(spark, "model_runs", rows))
    ) == [
        ("x", 3, "b", "compact", 2.0, 3.0, 2.0, 0.0, False),
        ("y", 1, "f", "compact", 3.0, 4.0, 4.0, 25.0, True),
        ("z", 1, "h", "compact", 1.0, 1.0, None, None, False),
    ]


def test_only_last_residual_bin_includes_upper_edge(spark):
    def collect_histogram(*residuals):
        report_df = create_df(
            spark, "residual double", [(residual,) for residual in residuals]
        )
        return collect_sorted_rows(
            validation.build_residual_histogram(report_df, bins=4)
        )

    assert [row[3] for row in collect_histogram(-2.0, -1.0, -0.5, 1.0, 2.0)] == [
        1,
        2,
        0,
        2,
    ]
    assert collect_histogram(3.0, 3.0)[2] == (2, 2.5, 3.5, 2)


def test_alert_episodes_summary_ages_and_gauge_labels(spark):
    def make_summary(summary_id, written_time, version, mae):
        payload = {
            "model_name": "m",
            "model_version": version,
            "run_id": "r",
            "recent_mae": mae,
        }
        payload |= {"evaluation_count": 100, "retrain_recommended": mae > 5}
        return (
            summary_id,
            timestamp_at(written_time),
            json.dumps(payload | {"evaluated_at": f"2025-05-01T{written_time}Z"}),
        )

    rows = [
        make_summary(1, "01:00", "1", 6.0),
        make_summary(2, "01:30", "1", 8.0),
        make_summary(3, "02:10", "2", 7.0),
    ]
    rows += [(4, timestamp_at("02:20"), "{"), make_summary(5, "03:40", "2", 9.0)]
    gauges_df = summaries.gauges(create_df(spark, "performance_summaries", rows))
    assert collect_sorted_rows(summaries.find_alert_episodes(gauges_df)) == [
        (
            1,
            "1",
            timestamp_at("01:00"),
            timestamp_at("01:30"),
            2,
            8.0,
            timestamp_at("02:10"),
        ),
        (
            3,
            "2",
            timestamp_at("02:10"),
            timestamp_at("02:10"),
            1,
            7.0,
            timestamp_at("02:20"),
        ),
        (5, "2", timestamp_at("03:40"), timestamp_at("03:40"), 1, 9.0, None),
    ]
    ages = collect_sorted_rows(
        summaries.build_summary_age_series(
            gauges_df, timestamp_at("00:00"), timestamp_at("04:00")
        )
    )
    expected = [
        (None, 0, None),
        (1, 3, 0),
        (2, 3, 1_800_000),
        (4, 0, None),
        (5, 3, 1_200_000),
    ]
    assert [(row[1], row[2], row[-1]) for row in ages] == expected
    mae_gauge_df = summaries.get_latest_gauges(gauges_df).filter(
        "metric = 'recent_mae'"
    )
    assert collect_sorted_rows(
        mae_gauge_df, "model_name", "model_version", "run_id", "value"
    ) == [("m", "2", "r", 9.0)]
    log_df = create_df(
        spark, "prediction_log", [answer(2, "10:00", "3"), answer(1, "10:00", "4")]
    )
    expected_gauge = ("serving_model_info", "m", "3", "run-3", "champion", 1.0)
    assert summaries.build_serving_model_gauge(log_df).collect() == [expected_gauge]
