"""Tests for reading inputs and publishing outputs atomically."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from curbcast import schemas, session
from curbcast.errors import (
    ConcurrentWriteError,
    CorruptRecordError,
    MissingColumnsError,
    MissingDataError,
)
from curbcast.operators.zones import get_borough_zones
from curbcast.plans.ingestion import convert_to_csv
from curbcast.sources import formats
from curbcast.sources.datasets import Dataset, date_partitioned_dataset
from curbcast.sources.journal import Journal
from curbcast.sources.lines import read_lines
from curbcast.sources.prediction_log import PredictionLog
from curbcast.sources.tables import InputTables, read_monthly_trip_files, read_zone_csv
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    time,
)

DAY_1, DAY_2, DAY_3 = (date(2025, 1, day) for day in (1, 2, 3))


def pickups(spark, *rows):
    return create_df(
        spark, schemas.PICKUPS, [(time(str(day), 8), zone) for day, zone in rows]
    )


@pytest.fixture
def dataset(spark, folder):
    table = date_partitioned_dataset(folder / "pickups", schemas.PICKUPS, "pickup_time")
    table.publish(pickups(spark, (DAY_1, 1), (DAY_2, 2)))
    return table


def test_publish_replaces_only_affected_partitions(spark, dataset):
    snapshot_df = dataset.read()
    old_mtimes = get_file_mtimes(dataset.location)
    assert dataset.publish(pickups(spark, (DAY_2, 20), (DAY_3, 30))) == [
        str(DAY_2),
        str(DAY_3),
    ]
    assert collect_sorted_rows(dataset.read(), "zone_id") == [(1,), (20,), (30,)]
    assert collect_sorted_rows(snapshot_df, "zone_id") == [(1,), (2,)]
    assert old_mtimes.items() <= get_file_mtimes(dataset.location).items()
    superseded = [Path(location.path).name for location in dataset.superseded()]
    assert superseded == ["0000000001.json", f"part={DAY_2}"]


def test_listed_date_without_rows_is_published_as_empty_partition(spark, dataset):
    dataset.publish(pickups(spark), [DAY_2, DAY_3])
    assert dataset.dates() == [DAY_1, DAY_2, DAY_3]
    assert collect_sorted_rows(dataset.read(), "zone_id") == [(1,)]


def test_uncommitted_and_failed_writes_are_not_visible(spark, dataset):
    dataset.write(pickups(spark, (DAY_3, 3)))
    failing_df = pickups(spark, (DAY_1, 10), (DAY_2, 0)).repartition(2)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        dataset.publish(failing_df.withColumn("zone_id", expr("100 div zone_id")))
    assert dataset.dates() == [DAY_1, DAY_2]
    assert collect_sorted_rows(dataset.read(), "zone_id") == [(1,), (2,)]


def test_read_prunes_partitions_by_date(dataset):
    assert all(
        f"part={DAY_1}" in file for file in dataset.read([DAY_1, DAY_3]).inputFiles()
    )
    with pytest.raises(MissingDataError, match="2025-01-03"):
        dataset.require([DAY_1, DAY_3])


def test_corrupt_manifest_is_not_treated_as_empty_table(spark, dataset):
    Path(dataset.journal.files()[-1].path).write_text("{")
    with pytest.raises(CorruptRecordError):
        dataset.merge(pickups(spark, (DAY_1, 5)), lambda df: df)


def test_stale_commit_does_not_overwrite_concurrent_commit(spark, dataset):
    stale_manifest = dataset.published()
    date_partitioned_dataset(dataset.location, schemas.PICKUPS, "pickup_time").publish(
        pickups(spark, (DAY_3, 3))
    )
    with pytest.raises(ConcurrentWriteError):
        dataset.commit(stale_manifest)
    dataset.publish(pickups(spark, (DAY_1, 10)))
    assert collect_sorted_rows(dataset.read(), "zone_id") == [(2,), (3,), (10,)]


def test_concurrent_merges_do_not_lose_updates(spark, dataset):
    def run_concurrent_merge(df):
        dataset.merge(pickups(spark, (DAY_1, 7)), lambda concurrent_df: concurrent_df)
        return df

    with pytest.raises(ConcurrentWriteError):
        dataset.merge(pickups(spark, (DAY_1, 8)), run_concurrent_merge)
    assert collect_sorted_rows(dataset.read([DAY_1]), "zone_id") == [(1,), (7,)]


def test_empty_table_preserves_schema(spark, folder):
    table = Dataset(folder / "table", schemas.PICKUPS)
    assert table.read().dtypes == pickups(spark).dtypes
    table.publish(pickups(spark))
    assert (
        spark.read.parquet(*table.read().inputFiles()).dtypes == pickups(spark).dtypes
    )


def test_csv_round_trip_is_lossless(spark, folder):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "#é☃",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7e308, float("nan"), float("-inf")]
    timestamps = [
        None,
        time("2025-03-09 02:30:00.000001"),
        time("0001-01-01"),
        time("1582-10-10"),
    ]
    rows = [(a, b, c) for a in texts for b in numbers for c in timestamps]
    df = create_df(spark, "a string, b double, c timestamp_ntz", rows)
    formats.write_atomic(df, folder / "csv", "csv")
    loaded_df = formats.read_folders(spark, [folder / "csv"], df.schema, "csv")
    assert_same_rows(loaded_df.collect(), rows)


def test_writes_do_not_overwrite_existing_paths(spark, folder):
    formats.write_atomic(pickups(spark), folder / "table")
    (folder / "note").write_text("first")
    with pytest.raises(FileExistsError):
        formats.write_atomic(pickups(spark), folder / "table")
    with pytest.raises(FileExistsError):
        (folder / "note").write_text("second")
    assert (folder / "note").read_text() == "first"


def test_failed_journal_append_preserves_previous_record(folder):
    journal = Journal(folder / "journal")
    assert journal.latest() is None
    journal.append({"recent_mae": 1.0})
    with pytest.raises(ValueError):
        journal.append({"recent_mae": float("nan")})
    assert journal.latest() == {"recent_mae": 1.0}


def test_read_errors_report_missing_tables_and_columns(spark, folder):
    formats.write_atomic(
        create_df(spark, "locationid bigint", [(1,)]), folder / "zone_lookup.parquet"
    )
    with pytest.raises(MissingColumnsError, match="borough, line_no, zone_name"):
        InputTables(spark, folder.path).read("zone_lookup")
    with pytest.raises(MissingDataError, match="taxi_trips.parquet does not exist"):
        InputTables(spark, folder.path).read("taxi_trips")


def test_trip_csv_conversion_preserves_all_source_columns(spark, project, tmp_path):
    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID int, payment_type long, Toll double"
    file = tmp_path / "trips_2025-02.parquet"
    pq.write_table(
        create_df(spark, schema, [(time("2025-01-31 23:00"), 161, 2, 1.5)]).toArrow(),
        file,
    )
    convert_to_csv(project, read_monthly_trip_files(spark, str(file)))
    csv_df = project.trip_csv.read()
    columns = ("source_month", "pulocationid", "payment_type", "received_at")
    assert collect_sorted_rows(csv_df, *columns) == [("2025-02", 161, 2, None)]
    assert spark.read.csv(csv_df.inputFiles(), header=True).first().Toll == "1.5"


def test_read_zone_csv_preserves_order_and_rejects_invalid_ids(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_text(
        'LocationID,Borough,Zone\n7,Manhattan,"Z, first"\n7,Manhattan,A second\n'
    )
    assert collect_sorted_rows(get_borough_zones(read_zone_csv(spark, str(file)))) == [
        (7, "Z, first", 2)
    ]
    file.write_text("LocationID,Borough,Zone\nseven,Manhattan,A\n")
    with pytest.raises(Exception, match="unreadable zone id seven"):
        read_zone_csv(spark, str(file)).collect()


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    contents = {
        "a.txt": [f"line {n}" * (n % 3) for n in range(3000)],
        "b.txt": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session.default_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        df = read_lines(spark, str(tmp_path))
    actual = [
        (Path(row.file_path).name, row.line_no, row.line_text) for row in df.collect()
    ]
    expected = [
        (name, *line)
        for name in contents
        for line in enumerate(contents[name], start=1)
    ]
    assert sorted(actual) == expected


def test_prediction_log_append_and_read_round_trip(spark, folder):
    log = PredictionLog(folder / "log")
    assert log.read().count() == 0
    row = (time("2025-03-09 02:30:00.000001"), 1, time("2025-03-09 02:00"), 0.1 + 0.2)
    row += ("m", "2", "champion", "r")
    predictions_df = create_df(spark, "prediction_log", [(0, *row)])
    log.append(predictions_df)
    log.append(predictions_df, "once")
    log.append(predictions_df, "once")
    assert collect_sorted_rows(log.read().drop("line_no", "request_id")) == [row, row]
    record = json.loads(next(Path(log.location.path).glob("once/*.json")).read_text())
    assert record["logged_at"] == "2025-03-09T02:30:00.000001+00:00"

    # Synthetic log files: a blank file is ignored, while a truncated file fails the read.
    Path(log.location.path, "blank.jsonl").write_text("\n \t\n")
    assert log.read().count() == 2
    Path(log.location.path, "cut.jsonl").write_text('{"zone_id": ')
    with pytest.raises(Exception, match="cut.jsonl"):
        log.read().filter("model_version = '2'").collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_setting_respects_explicit_config_and_resets_on_exit(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    set_key = "spark.sql.shuffle.partitions"
    with session.default_setting(spark, unset_key, "5"), session.default_setting(
        spark, set_key, "5"
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(set_key)) == ("5", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(set_key)) == (None, "8")
