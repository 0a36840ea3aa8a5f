"""Helpers for building small inputs and for comparing results."""

import math
import os
import re
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcast import schemas
from curbcast.operators.features import build_training_features
from curbcast.session import materialize
from curbcast.sources.files import Location
from curbcast.sources.formats import create_report_df

_INJECTED_FAILURE_MESSAGE = "stopped by the test"
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def time(text: str, hours: float = 0) -> datetime:
    """Parse an ISO timestamp and add an optional offset in hours."""
    return datetime.fromisoformat(text) + timedelta(hours=hours)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    struct_type = StructType.fromDDL(schemas.INPUT_SCHEMAS.get(schema, schema))
    return create_report_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def create_seasonal_features(spark: SparkSession) -> DataFrame:
    """Create features for 8 to 28 January for six zones with Poisson demand.

    One zone has no demand and one has low demand. The rest form two pairs, each with the same
    mean demand but opposite daily seasonality."""
    rng = np.random.default_rng(0)
    rows = [
        (
            time("2025-01-01", hour),
            zone,
            None,
            int(rng.poisson(base_rate * seasonality)),
        )
        for zone, base_rate in enumerate([0, 0.3, 5, 5, 60, 60], start=1)
        for hour in range(28 * 24)
        for seasonality in [1 + 0.8 * (-1) ** zone * math.sin(hour * math.tau / 24)]
    ]
    return materialize(build_training_features(create_df(spark, schemas.DEMAND, rows)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing the accumulator each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_file_mtimes(folder: Location) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    files = (path for path in Path(folder.path).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def inject_failure_at_each_commit(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, failing it once just before and once just after each commit.

    Only the first partition commit of each table is interrupted. Return the number of injected
    failures."""
    original_move = Location.move_to
    injected_failures = set()

    def fail_once(phase: str, target: Location) -> None:
        failure_point = (
            phase,
            re.sub(r"(part=|_new-)[^/]*", r"\1", str(Path(target.path).parent)),
        )
        if failure_point not in injected_failures:
            injected_failures.add(failure_point)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    def move_with_failures(source: Location, target: Location) -> None:
        fail_once("before", target)
        original_move(source, target)
        fail_once("after", target)

    with mock.patch.object(Location, "move_to", move_with_failures):
        while True:
            try:
                job()
                return len(injected_failures)
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise


def run_duckdb_query(
    folder: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a folder's Parquet tables with DuckDB and return Spark-style dtypes and sorted rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_query(folder, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0,) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
