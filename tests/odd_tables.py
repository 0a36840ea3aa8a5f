"""Small input tables with a hot key, ties, boundary values and malformed data where allowed.

All data is synthetic, including the corrupted lines.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast import schemas

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
ONE_MICROSECOND = timedelta(microseconds=1)
# Start of the local hour skipped by the daylight saving time (DST) transition.
DST_GAP_START = datetime(2025, 3, 9, 2)


def write_table(name: str, rows: list[tuple], path: Path) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.INPUT_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        "zone_lookup": _generate_zone_lookup(),
        "taxi_trips": _generate_trips(rng),
        "trip_csv_lines": _generate_csv_lines(rng),
        "stored_demand": _generate_stored_demand(rng),
        "forecast_requests": _generate_forecast_requests(rng),
        "prediction_log": _generate_prediction_log(rng),
        "prediction_json_lines": _generate_json_lines(),
        "api_requests": _generate_api_requests(rng),
        "metric_samples": _generate_metric_samples(rng),
        "performance_summaries": _generate_summaries(rng),
        "model_aliases": _generate_aliases(),
        "model_runs": _generate_runs(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_zone_lookup() -> list[tuple]:
    return [
        (1, 1, "Queens", "Listed first elsewhere", None),
        (3, 1, "MANHATTAN", 'Café, "North"', None),
        (4, 1, "Manhattan", "Listed again", None),
        (5, 2, "manhattan", None, None),
        (6, 2, "Manhattan", "Named too late", None),
        (7, 3, "Manhattan", "No trips", None),
        (8, 4, "Manhattan ", "Padded", None),
        (9, 5, None, "No borough", None),
        (10, 6, "Manhattan\n", "Line break", None),
        (11, 2**40, "Manhattan", "Large id", None),
    ]


def _generate_trips(rng: Random) -> list[tuple]:
    boundaries = [datetime(2025, month, 1) for month in (1, 2, 3, 4)]
    boundaries += [
        datetime(2025, 1, 27),
        datetime(2025, 1, 28),
        DST_GAP_START,
        datetime(1969, 7, 20),
    ]
    rows = []
    for _ in range(3000):
        pickup = datetime(2025, 1, 1) + rng.randrange(90 * 86_400) * SECOND
        if rng.random() < 0.35:
            pickup = rng.choice(boundaries) + rng.choice(
                [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, 30 * MINUTE]
            )
        month = min(max(f"{pickup:%Y-%m}", "2025-01"), "2025-03")
        midnight = datetime.combine(pickup.date(), datetime.min.time()) + 24 * HOUR
        cutoff = pickup.replace(minute=0, second=0, microsecond=0) + 3 * HOUR
        arrivals = [
            pickup,
            midnight,
            midnight - ONE_MICROSECOND,
            cutoff,
            cutoff - ONE_MICROSECOND,
            pickup + 900 * HOUR,
        ]
        trip = (
            rng.choice([month] * 20 + ["2025-02"]),
            rng.choice(arrivals),
            rng.choice([1, None]),
            rng.choice([pickup] * 20 + [None]),
            None,
            1,
            rng.choice([0.1, 1e300, None, float("nan")]),
            rng.choice(["N", "", " ", None, 'a,"b"\r\nc\\']),
            rng.choice([1, 1, 1, 1, 2, 4, 5, 6, 99, 0, -1, None, 2**40]),
        )
        rows += [trip] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_csv_lines(rng: Random) -> list[tuple]:
    header = "tpep_pickup_datetime,PULocationID"
    times = [
        " {} 08:00:00 ",
        "{}T23:59:59.999999",
        "{} 24:00:00",
        "{} 08:00:60",
        "{} 8:00:00",
    ]
    times += [
        "{} 08:00",
        "{} 08:00:00.1234567",
        "{} 08:00:00.",
        "{} 08:00:00Z",
        "\t{} 08:00:00",
    ]
    times += ["2025-02-30 08:00:00", "2025-03-09 02:30:00", "", "NaT"]
    zones = [
        "1",
        " 2 ",
        "1.0",
        "1.00",
        "1.7",
        "+1",
        "-1",
        "01",
        "9" * 18,
        "9" * 19,
        "١",
        "",
        "1,x",
    ]
    files = [
        (0, [header, "{} 00:00:00,1", "{} 00:00:00,1", "   ", "", "{}T23:59:59,99"]),
        (
            0,
            [
                "PULocationID,x,tpep_pickup_datetime,PULocationID",
                "2.0,,{} 10:00:00.5,7",
            ],
        ),
        (1, [header]),
        (2, [header, "{} 10:00:00,1"]),
        (2, ["tpep_pickup_datetime, PULocationID", "{} 10:00:00,1"]),
        (3, ["", header, "{} 10:00:00,1"]),
        (4, [header, "{} 10:00:00,1", "2025-02-01 00:00:00,"]),
        (5, [header, "{} 10:00:00"]),
        (6, [header, header, "\t", ","]),
        (7, [header, *(f"{time},{zone}" for time in times for zone in zones)]),
        (400, [header, "{} 05:00:00,2"]),
    ]
    rows = []
    for file_id, (offset, lines) in enumerate(files):
        day, first_line_no = date(2025, 1, 27) + timedelta(days=offset), rng.randrange(
            -5, 5
        )
        rows += [
            (file_id, day, first_line_no + 2 * n, line.format(day))
            for n, line in enumerate(lines)
        ]
    return rows


def _generate_stored_demand(rng: Random) -> list[tuple]:
    """Generate three weeks of demand around the DST gap, written before and after query cutoffs."""
    start = DST_GAP_START - 200 * HOUR
    hours_by_zone = {
        1: [*range(500), *[250] * 600],
        2: [hour for hour in range(20, 480) if hour not in (30, 31, 260)],
        4: range(300, 500),
        5: [0, 499],
    }
    demand = [
        (zone, hour, rng.randrange(-1, 40))
        for zone in hours_by_zone
        for hour in hours_by_zone[zone]
    ]
    demand += [
        (1, 10, None),
        (1, 10, 7),
        (2, 470, None),
        (3, 450, None),
        (1, 11, demand[11][2]),
    ]
    write_times = [datetime(2025, 4, 22) - ONE_MICROSECOND] * 8 + [
        datetime(2025, 4, 22)
    ]
    return [
        (
            line_no,
            (
                datetime(2025, 5, 1)
                if line_no % 400 == 399 or hour > 470
                else rng.choice(write_times)
            ),
            start + hour * HOUR,
            zone,
            count,
        )
        for line_no, (zone, hour, count) in enumerate(demand)
    ]


def _generate_forecast_requests(rng: Random) -> list[tuple]:
    templates = ["{}"] * 25 + [
        "{}.000",
        "{}.000001",
        "{}Z",
        "{}z",
        "{}-04:00",
        "{}.5+99:99",
        "{}+0400",
    ]
    templates += [" {}", "{} ", "{}\n", "{}ZZ", "{}.", ""]
    templates += ["2025-02-29T10:00:00Z", "2025-03-09 02:30:00"]
    rows = []
    for request_id in range(1500):
        offset = rng.choice([0, *rng.sample(range(-210, 480), 2), 90_000])
        text = rng.choice(templates).format((DST_GAP_START + offset * HOUR).isoformat())
        zone = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 99, 0, -1, None])
        rows.append((request_id, DST_GAP_START, zone, rng.choice([text] * 30 + [None])))
    return rows


def _generate_prediction_log(rng: Random) -> list[tuple]:
    rows = []
    for line_no in range(5000):
        zone = rng.choice([1, 2, 4, 99])
        offset = rng.randrange(-220, 340)
        if line_no % 3 == 0:
            zone, offset = 1, 0
        logged_hour = DST_GAP_START + rng.randrange(-3, 4) * HOUR
        rows.append(
            (
                line_no,
                logged_hour + rng.randrange(-1, 3) * 15 * SECOND,
                zone,
                DST_GAP_START + offset * HOUR,
                rng.choice([0.0, 20.0, 20.0000005, rng.uniform(0, 40)]),
                rng.choice(["forecaster"] * 9 + ["Forecaster"]),
                rng.choice(["10"] * 40 + ["9"] * 20 + ["09", "2"]),
                rng.choice(["champion", "challenger"]),
                f"run-{line_no % 5}",
            )
        )
    return rows


def _generate_json_lines() -> list[tuple]:
    record = {
        "logged_at": "2025-03-09T02:30:00.123456+00:00",
        "zone_id": 1,
        "target_datetime": "2025-03-09T02:00:00",
        "predicted_trip_count": 0.1 + 0.2,
        "model_name": ' é"\\ ',
        "model_version": "07",
        "model_alias": "",
        "run_id": "r",
    }
    overrides = [
        {
            "logged_at": "2025-03-08T22:30:00-04:00",
            "model_version": 10,
            "note": {"zone_id": "x"},
        },
        {
            "logged_at": "2025-03-09T02:30:00Z",
            "predicted_trip_count": 5,
            "zone_id": 2**60 + 1,
        },
        {"predicted_trip_count": 1e-30},
        {"logged_at": "2025-03-09T02:30:00"},
        {"logged_at": "2025-02-30T02:30:00Z"},
        {"target_datetime": "2025-03-09T02:00:00Z"},
        {"zone_id": "1"},
        {"zone_id": 1.5},
        {"zone_id": True},
        {"predicted_trip_count": "3"},
        {"model_version": 1.5},
        {"model_name": 3},
        {"run_id": None},
        {"run_id": ["r"]},
    ]
    valid = json.dumps(record)
    variants = [json.dumps(record | override) for override in overrides]
    variants += [
        valid[:-1],
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        f" {valid}\t",
    ]
    variants += [valid.replace("zone_id", "Zone_ID"), "null", "3", "{}", " \t "]
    files = [[valid, "", variant, valid, variant] for variant in variants] + [
        ["", "\t"]
    ]
    return [
        (i, n, line) for i, lines in enumerate(files) for n, line in enumerate(lines)
    ]


def _generate_api_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in range(1500):
        minute = rng.choice([0, rng.randrange(-70, 10), rng.randrange(55, 90)])
        offset = rng.choice(
            [0 * ONE_MICROSECOND, MINUTE - ONE_MICROSECOND, 30 * SECOND]
        )
        request = (
            request_id,
            DST_GAP_START + minute * MINUTE + offset,
            rng.choice(["POST", "post", "GET"]),
            rng.choice(
                ["/predict"] * 6 + ["/predict/", "/Predict", "other", "/docs", ""]
            ),
            rng.choice([200, 200, 399, 400, 499, 500, 599, 600]),
            rng.choice([0.0, 0.005, 0.1, 10.0, 99.0, rng.random(), rng.random() / 99]),
            rng.choice(["9", "10", None]) if minute > -60 else None,
            rng.choice([0.0, 10.0, 1600.0, 1e9, None]),
        )
        rows += [request] * (700 if request_id == 0 else rng.choice([1, 1, 2]))
    return rows


def _generate_metric_samples(rng: Random) -> list[tuple]:
    bucket_metric = "api_request_duration_seconds_bucket"
    series_keys = [
        ("api_requests_total", 'status="200"'),
        ("predictions_total", ""),
        ("other", ""),
    ]
    bounds = ("0.5", "2", "2.0", "1e1", "+Inf", "NaN", "slow")
    series_keys += [
        (bucket_metric, f'handle="9",le="{bound}",path="/predict"') for bound in bounds
    ]
    series_keys += [
        (bucket_metric, 'le="+Inf",subpath="/predict"'),
        (bucket_metric, 'path="/predict/",le="1"'),
    ]
    rows = []
    for instance in ("a", "A", "b"):
        scraped_at = DST_GAP_START - 3 * MINUTE
        counters = dict.fromkeys(series_keys, 5)
        for _ in range(200 if instance == "a" else 25):
            scraped_at += rng.choice(
                [5 * SECOND] * 5
                + [10 * SECOND - ONE_MICROSECOND, 10 * SECOND, 131 * SECOND]
            )
            for key in series_keys:
                counters[key] = (
                    1 if rng.random() < 0.03 else counters[key] + rng.randrange(4)
                )
                if rng.random() < 0.8:
                    rows.append((instance, scraped_at, *key, float(counters[key])))
    return rows


def _generate_summaries(rng: Random) -> list[tuple]:
    summary = {
        "evaluated_at": "2025-03-09T02:30:00.999999+00:00",
        "latest_target_datetime": "2025-03-09T02:00:00",
        "evaluation_count": 100,
        "reference_mae": 10,
        "threshold_mae": 12.5,
        "retrain_recommended": True,
        "model_name": "forecaster",
        "model_version": "9",
    }
    overrides = [{}] * 30 + [{key: None} for key in (*summary, "recent_mae")]
    overrides += [{"evaluation_count": count} for count in (0, 99, "many")]
    overrides += [
        {"model_name": ""},
        {"model_version": ""},
        {"model_version": "10"},
    ] * 3
    overrides += [
        {"min_samples": 101},
        {"retrain_recommended": False},
        {"threshold_mae": [1]},
    ]
    overrides += [
        {"evaluated_at": f"2025-03-09T02:30:00{suffix}"}
        for suffix in ("", "-05:00", " or so")
    ]
    overrides += [
        {"latest_target_datetime": text}
        for text in ("2025-11-02T01:30:00", "last night")
    ]
    boundaries = [
        datetime(2025, 2, 2),
        DST_GAP_START,
        DST_GAP_START + 5 * MINUTE,
        datetime(2025, 5, 15),
    ]
    rows = []
    for summary_id in range(300):
        fields = summary | {"recent_mae": rng.uniform(13, 20)} | rng.choice(overrides)
        body = json.dumps(fields, indent=2)
        written_at = rng.choice(boundaries) + rng.choice(
            [
                -ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                ONE_MICROSECOND,
                HOUR,
            ]
        )
        malformed_bodies = [None, "", "[]", "{}", body[:-1], body + "}"]
        rows.append(
            (summary_id, written_at, rng.choice([body] * 60 + malformed_bodies))
        )
    return rows


def _generate_aliases() -> list[tuple]:
    return [
        (1, DST_GAP_START - HOUR, "forecaster", "champion", "9", "run-1"),
        (2, DST_GAP_START, "forecaster", "champion", "2", "run-2"),
        (3, DST_GAP_START, "forecaster", "champion", "10", "run-3"),
        (4, DST_GAP_START + 2 * HOUR, "forecaster", "champion", "9", "run-1"),
        (5, DST_GAP_START + HOUR, "forecaster", "champion", "10", "run-3"),
        (6, DST_GAP_START, "forecaster", "challenger", "10", "run-4"),
        (7, DST_GAP_START + HOUR, "forecaster", "challenger", "11", "run-0"),
        (8, DST_GAP_START + 3 * HOUR, "forecaster", "challenger", "09", "no such run"),
    ]


def _generate_runs(rng: Random) -> list[tuple]:
    metric_values = [0.0, 1.0, 1.0, 2.0, None]
    return [
        (
            f"run-{i}",
            f"comparison-{i % 40}",
            DST_GAP_START + rng.randrange(2) * HOUR,
            None,
            rng.choice(["baseline", "Baseline", "compact", "balanced"]),
            rng.choice(["FINISHED"] * 5 + ["finished", "FAILED"]),
            None,
            None,
            5.0 * i if i < 5 else rng.choice(metric_values),
            rng.choice(metric_values),
            rng.choice(metric_values),
        )
        for i in range(250)
    ]
