"""Tests that the CSV jobs minimize data scans while still detecting invalid data."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from curbcast.errors import LossyConversionError
from curbcast.operators import trip_csv
from curbcast.plans import caching, ingestion, migration, source_files
from curbcast.queries.ingestion import convert_trips_to_csv
from curbcast.session import default_setting
from curbcast.sources import formats
from curbcast.sources.tables import InputTables
from tests.support import create_df, collect_sorted_rows, with_row_counter, time

CSV_HEADER = "tpep_pickup_datetime,PULocationID"
NOTES_SCHEMA = "id bigint, note string"
TRIPS = [
    ("2025-01", None),
    ("2025-01", None),
    ("2025-02", time("2025-02-03 08:00:00.000001")),
]


@pytest.fixture
def tally(spark):
    return spark.sparkContext.accumulator(0)


def publish_batches(folder, *batches):
    """Publish one batch per day starting on 2025-01-01 and return the first week's statuses."""
    source_dir = folder / "source"
    (source_dir / "zones.csv").write_text("LocationID,Borough,Zone\n1,Manhattan,A\n")
    (source_dir / "monthly/2025-01.csv").write_text(f"{CSV_HEADER}\n")
    for day, lines in enumerate(batches, start=1):
        (source_dir / f"daily/2025-01-0{day}/trips.csv").write_text("\n".join(lines))
    feed_statuses = source_files.publish_feeds(
        source_dir, folder / "feeds", date(2025, 1, 1), date(2025, 1, 7)
    )
    return list(feed_statuses["daily"].values())


def test_migration_scans_each_source_once(spark, folder, tally, monkeypatch):
    formats.write_atomic(spark.range(5), folder / "source/downloads/2025-01.parquet")
    formats.write_atomic(spark.range(7), folder / "features/a.parquet")
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: with_row_counter(read_parquet(*args), tally),
    )
    assert [entry["row_count"] for entry in migration.migrate_tree(folder)] == [5, 7]
    assert tally.value == 12


@pytest.mark.parametrize(
    "rows", [[], [(1, ""), (1, ""), (None, None), (None, 'a,"b"\n')]]
)
def test_empty_null_and_duplicate_rows_are_migrated_then_cached(spark, folder, rows):
    downloads_dir = folder / "source/downloads"
    formats.write_atomic(
        create_df(spark, NOTES_SCHEMA, rows), downloads_dir / "a.parquet"
    )
    (downloads_dir / "a.csv").write_text("id,note\n9,outdated\n")
    (first_result,), (second_result,) = (
        migration.migrate_tree(folder) for _ in range(2)
    )
    assert (first_result["status"], first_result["row_count"]) == (
        "converted",
        len(rows),
    )
    assert second_result == first_result | {"status": "cached"}
    stored_df = formats.read_folders(
        spark, [downloads_dir / "a.csv"], NOTES_SCHEMA, "csv"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        create_df(spark, NOTES_SCHEMA, rows)
    )


def test_lossy_migration_is_neither_published_nor_archived(spark, folder):
    # A single-column null row is written as a blank line, which the CSV reader skips.
    formats.write_atomic(
        create_df(spark, "id bigint", [(1,), (None,)]), folder / "features/a.parquet"
    )
    formats.write_atomic(spark.range(3), folder / "features/b.parquet")
    with pytest.raises(LossyConversionError, match="a.parquet"):
        migration.migrate_tree(folder)
    assert (folder / "features").names() == ["a.parquet", "b.csv"]


def test_uncached_or_forced_conversion_scans_source_once(spark, project, tally):
    source_df = with_row_counter(create_df(spark, "taxi_trips", TRIPS), tally)
    for options in ({"months": ["2025-01"]}, {"months": ["2025-02"]}, {"force": True}):
        tally.value = 0
        assert set(
            ingestion.convert_to_csv(project, source_df, **options).values()
        ) == {"converted"}
        assert tally.value == len(TRIPS)


def test_both_conversions_and_comparison_each_scan_source_once(
    spark, tally, monkeypatch
):
    source_df = with_row_counter(create_df(spark, "taxi_trips", TRIPS), tally)
    monkeypatch.setattr(InputTables, "read", lambda tables, name: source_df)
    monthly_counts = collect_sorted_rows(
        convert_trips_to_csv(spark, "unused"), "row_count", "differing_rows"
    )
    assert monthly_counts == [(1, 0), (2, 0)]
    assert tally.value == 3 * len(TRIPS)


@pytest.mark.parametrize("months", [None, ["2025-01", "2025-06"]])
@pytest.mark.parametrize("rows", [[], TRIPS])
def test_each_month_records_its_source_fingerprint(spark, project, rows, months):
    source_df = create_df(spark, "taxi_trips", rows)
    fingerprints = caching.compute_partition_fingerprints(
        source_df.withColumn("part", source_df.source_month)
    )
    expected = {
        month: fingerprints.get(month, caching.EMPTY_PARTITION_STATS)
        for month in months or fingerprints
    }
    assert ingestion.convert_to_csv(project, source_df, months) == dict.fromkeys(
        expected, "converted"
    )
    published = project.trip_csv.published()
    assert {
        month: entry["inputs"]["source"] for month, entry in published.items()
    } == expected
    assert ingestion.convert_to_csv(project, source_df, months) == dict.fromkeys(
        expected, "cached"
    )


@pytest.mark.parametrize("month", [None, "", "2025-13", "2025/01", "9" * 300])
def test_invalid_source_month_is_rejected(spark, project, month):
    with pytest.raises(ValueError, match=f"not: {month}$"):
        ingestion.convert_to_csv(
            project, create_df(spark, "taxi_trips", [*TRIPS, (month,)])
        )
    assert project.trip_csv.published() == {}


def test_lossy_conversion_reports_month_and_publishes_nothing(
    spark, project, monkeypatch
):
    monkeypatch.setitem(
        formats._CSV_WRITE_OPTIONS, "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    )
    with pytest.raises(LossyConversionError, match="the CSV of 2025-02 does not"):
        ingestion.convert_to_csv(project, create_df(spark, "taxi_trips", TRIPS))
    assert project.trip_csv.published() == {}


def test_daily_lines_are_parsed_once_then_unpersisted(
    spark, folder, tally, monkeypatch
):
    original_headers = trip_csv.file_headers
    original_parse = trip_csv.parse_records
    monkeypatch.setattr(
        trip_csv,
        "file_headers",
        lambda lines: original_headers(with_row_counter(lines, tally)),
    )
    monkeypatch.setattr(
        trip_csv,
        "parse_records",
        lambda *args: with_row_counter(original_parse(*args), tally),
    )
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    statuses = publish_batches(
        folder, [CSV_HEADER, "2025-01-01 08:00:00,1", "2025-01-01 09:00:00,1"]
    )
    assert (statuses[0], tally.value) == ("prepared", 3)
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_demand_counts_duplicates_and_excludes_rejected_batches(folder):
    # The invalid batches are synthetic test data.
    trip = "2025-01-01 08:59:59.999999,1"
    batches = {
        "prepared": [CSV_HEADER, trip, "", trip],
        "invalid_time": [CSV_HEADER, ",1", "2025-01-02 08:00:00,1"],
        "missing_zone": [CSV_HEADER, "2025-01-03 08:00:00,"],
        "wrong_date": [CSV_HEADER, trip],
        "empty": [CSV_HEADER, " "],
        "missing_columns": ["PULocationID", "1"],
    }
    assert publish_batches(folder, *batches.values()) == [*batches, "missing"]
    stored_df = source_files.get_feed_project(folder / "feeds", "daily").demand.read()
    assert stored_df.count() == 24
    assert collect_sorted_rows(stored_df.filter("trip_count > 0")) == [
        (time("2025-01-01 08:00"), 1, "A", 2)
    ]


def test_only_first_line_is_header_regardless_of_file_splits(spark, folder):
    large_batch = [CSV_HEADER, *["2025-01-01 08:00:00,1"] * 300]
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        statuses = publish_batches(
            folder, large_batch, ["", CSV_HEADER, "2025-01-02 08:00:00,1"], []
        )
    assert statuses[:3] == ["prepared", "missing_columns", "missing"]
    stored_df = source_files.get_feed_project(folder / "feeds", "daily").demand.read()
    assert collect_sorted_rows(stored_df.filter("trip_count > 0"), "trip_count") == [
        (300,)
    ]
