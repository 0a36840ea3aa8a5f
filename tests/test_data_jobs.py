"""Tests for the data jobs, from ingestion to snapshots: caching, reprocessing and validation."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbcast import errors, schemas
from curbcast.functions import clock
from curbcast.functions.dates import date_range
from curbcast.operators.features import (
    feature_summary_aggregates,
    build_training_features,
)
from curbcast.operators.trips import extract_valid_pickups
from curbcast.operators.zones import get_borough_zones
from curbcast.plans import daily, demand, features, ingestion, migration, snapshots
from curbcast.sources import formats
from tests.support import (
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    inject_failure_at_each_commit,
    time,
)


def january_date(day):
    return date(2025, 1, day)


def create_trips(spark, *pickups):
    """Create source trips from (pickup time, zone ID) pairs, deriving the month from the time."""
    rows = [
        (f"{ts:%Y-%m}", ts, 1, ts, None, 1, 1.0, "N", zone_id)
        for ts, zone_id in pickups
    ]
    return create_df(spark, "taxi_trips", rows)


def list_data_files(dataset, partition):
    return [
        Path(uri.removeprefix("file:"))
        for uri in sorted(dataset.read([partition]).inputFiles())
    ]


@pytest.fixture
def source(spark):
    hours = [hour for hour in range(0, 24 * 35, 5) if hour // 24 != 20]
    return create_trips(
        spark, *[(time("2025-01-01", hour + 0.5), 1 + hour % 3) for hour in hours]
    )


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, "zone_lookup", [(1, 1, "Manhattan", "A"), (2, 2, "Manhattan", None)]
    )


@pytest.fixture
def zones(lookup):
    return get_borough_zones(lookup)


def test_csv_conversion_is_cached_unless_changed_corrupt_or_forced(
    spark, project, source
):
    def run(trips_df, **options):
        return list(ingestion.convert_to_csv(project, trips_df, **options).values())

    assert run(source) == ["converted", "converted"]
    mtimes_before = get_file_mtimes(project.root)
    assert run(source.repartition(3)) == ["cached", "cached"]
    assert get_file_mtimes(project.root) == mtimes_before

    updated_df = source.union(create_trips(spark, (time("2025-02-10"), 1)))
    assert run(updated_df) == ["cached", "converted"]
    list_data_files(project.trip_csv, "2025-01")[0].write_text("made-up damage")
    assert run(updated_df) == ["converted", "cached"]
    extra_file = list_data_files(project.trip_csv, "2025-01")[0].with_name("added.csv")
    extra_file.write_text("source_month\n2025-02\n")
    assert run(updated_df) == ["converted", "cached"]
    Path(project.trip_csv.journal.files()[-1].path).write_text("[]")
    assert run(updated_df) == ["converted", "converted"]
    assert run(updated_df, months=["2025-02"], force=True) == ["converted"]
    assert collect_sorted_rows(project.trip_csv.read()) == collect_sorted_rows(
        updated_df
    )


def test_empty_month_writes_header_only_csv(project, source):
    ingestion.convert_to_csv(project, source, ["2025-06"])
    (file,) = list_data_files(project.trip_csv, "2025-06")
    assert file.read_text().splitlines() == [",".join(source.columns)]


def test_replay_source_is_rebuilt_when_zones_or_code_change(
    project, source, lookup, monkeypatch
):
    def run(lookup_df):
        return ingestion.prepare_replay_source(project, source, lookup_df, ["2025-01"])[
            "2025-01"
        ]

    single_zone_df = lookup.filter("locationid = 1")
    assert [run(lookup), run(lookup), run(single_zone_df)] == [
        "prepared",
        "skipped",
        "prepared",
    ]
    assert set(collect_sorted_rows(project.replay_source.read(), "zone_id")) == {(1,)}
    monkeypatch.setattr(ingestion, "code_fingerprint", lambda *modules: "edited")
    assert run(single_zone_df) == "prepared"
    with pytest.raises(ValueError, match="2025-13"):
        ingestion.prepare_replay_source(project, source, lookup, ["2025-13"])


def test_release_batches_publishes_only_requested_dates_sorted_by_time(
    project, source, lookup
):
    days = [january_date(20), january_date(21), january_date(23)]
    with pytest.raises(
        errors.MissingDataError, match="replay_source has nothing for 2025-01"
    ):
        ingestion.release_batches(project, days)
    ingestion.prepare_replay_source(project, source, lookup, ["2025-01"])
    ingestion.release_batches(project, days[:1])
    first_batch_files = list_data_files(project.raw_batches, days[0])

    statuses = ingestion.release_batches(project, days)
    assert list(statuses.values()) == ["skipped", "no_trips", "released"]
    assert project.raw_batches.dates() == [days[0], days[2]]
    assert list_data_files(project.raw_batches, days[0]) == first_batch_files
    pickup_times = [
        ts
        for file in first_batch_files
        for ts in pq.read_table(file)["pickup_time"].to_pylist()
    ]
    assert len(pickup_times) > 1 and pickup_times == sorted(pickup_times)
    assert ingestion.release_batches(project, days[:1], force=True) == {
        days[0]: "released"
    }


def test_backfill_skips_published_dates_unless_forced(project, source, zones):
    def get_total_trip_count():
        return (
            project.demand.read([january_date(1)]).agg(F.sum("trip_count")).first()[0]
        )

    demand.backfill(project, source, zones, january_date(1), january_date(1))
    initial_total = get_total_trip_count()
    doubled_df = source.union(source)
    statuses = demand.backfill(
        project, doubled_df, zones, january_date(1), january_date(2)
    )
    assert (list(statuses.values()), get_total_trip_count()) == (
        ["skipped", "prepared"],
        initial_total,
    )
    demand.backfill(
        project, doubled_df, zones, january_date(1), january_date(1), force=True
    )
    assert (project.demand.read().count(), get_total_trip_count()) == (
        2 * 2 * 24,
        2 * initial_total,
    )
    with pytest.raises(ValueError, match="before the start"):
        demand.backfill(project, source, zones, january_date(2), january_date(1))


def test_publish_csv_demand_reports_rejection_reason_per_date(spark, project, zones):
    headers = [
        (1, january_date(1), 1, "PULocationID,tpep_pickup_datetime"),
        (2, january_date(2), 1, "x"),
    ]
    lines_df = create_df(spark, "trip_csv_lines", headers)
    days = date_range(january_date(1), january_date(3))
    statuses = demand.publish_csv_demand(project, lines_df, zones, days)
    assert list(statuses.values()) == ["prepared", "missing_columns", "missing"]
    assert (
        demand.publish_csv_demand(project, lines_df, zones)[january_date(1)]
        == "skipped"
    )
    assert project.demand.dates() == [january_date(1)]


def test_merge_late_pickups_is_idempotent(spark, project, source, zones):
    demand.backfill(project, source, zones, january_date(1), january_date(3))
    unaffected_files = list_data_files(project.demand, january_date(2))

    def create_late_trips(*pickups):
        return create_trips(spark, *pickups).withColumn(
            "received_at", clock.at(january_date(20))
        )

    def merge(trips_df):
        corrections_df = demand.merge_late_pickups(
            project, extract_valid_pickups(trips_df, "received_at")
        )
        return collect_sorted_rows(
            corrections_df, "published_count", "late_count", "trip_count"
        )

    initial_df = source.union(
        create_late_trips(
            *[(time("2025-01-01 00:40"), 1)] * 2, (time("2025-01-02 03:00"), 9)
        )
    )
    updated_df = initial_df.union(
        create_late_trips((time("2025-01-01 00:50"), 1), (time("2025-01-09"), 1))
    )
    assert [*map(merge, (initial_df, initial_df, updated_df, initial_df))] == [
        [(1, 2, 3)],
        [],
        [(3, 1, 4)],
        [],
    ]
    assert list_data_files(project.demand, january_date(2)) == unaffected_files
    merged_rows = collect_sorted_rows(project.demand.read())
    demand.backfill(
        project, updated_df, zones, january_date(1), january_date(3), force=True
    )
    assert merged_rows == collect_sorted_rows(project.demand.read())


def test_upsert_history_keeps_highest_line_number_for_out_of_order_writes(
    spark, project
):
    hour = time("2025-04-01 08:00")
    newer_df = create_df(spark, "stored_demand", [(9, hour, hour, 1, None)])
    older_df = create_df(
        spark, "stored_demand", [(1, hour, hour, 1, 5), (2, hour, hour, 2, -1)]
    )
    for updates_df in (newer_df, older_df, older_df):
        demand.upsert_history(project, updates_df)
    assert collect_sorted_rows(project.history.read(), "zone_id", "trip_count") == [
        (1, None),
        (2, -1),
    ]


def test_feature_jobs_report_first_missing_demand_dates(project, source, zones):
    demand.backfill(project, source, zones, january_date(8), january_date(9))
    with pytest.raises(
        errors.MissingDataError, match=r"2025-01-01, .*2025-01-05\.\.\.$"
    ):
        features.build_features(
            project.demand, project.features, january_date(1), january_date(9)
        )
    with pytest.raises(errors.MissingDataError, match="2025-01-02"):
        features.update_days(project.demand, project.features, [january_date(9)])


def test_build_features_rebuilds_only_affected_partitions(
    project, source, zones, monkeypatch
):
    def build(end=20, **options):
        before = project.features.published()
        status = features.build_features(
            project.demand,
            project.features,
            january_date(1),
            january_date(end),
            **options,
        )
        after = project.features.published()
        return status, [int(day[-2:]) for day in after if after[day] != before.get(day)]

    demand.backfill(project, source, zones, january_date(1), january_date(20))
    assert build() == ("rebuilt", list(range(8, 21)))
    mtimes_before = get_file_mtimes(project.root)
    assert build() == ("cached", [])
    assert get_file_mtimes(project.root) == mtimes_before

    demand.backfill(
        project,
        source.union(source),
        zones,
        january_date(10),
        january_date(10),
        force=True,
    )
    assert build() == ("rebuilt", list(range(10, 18)))
    list_data_files(project.features, january_date(19))[0].write_text("made-up damage")
    assert build() == ("rebuilt", [19])
    stored_df = project.features.read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        build_training_features(project.demand.read()), *stored_df.columns
    )

    assert build(end=9) == ("rebuilt", [])
    assert features.read_feature_summary(project.features)["end_hour"] == time(
        "2025-01-09 23:00"
    )
    assert build(end=9, force=True) == ("rebuilt", [8, 9])
    project.features.commit(project.features.published())
    assert build(end=9) == ("rebuilt", [8, 9])
    monkeypatch.setattr(features, "code_fingerprint", lambda *modules: "edited")
    assert build(end=9) == ("rebuilt", [8, 9])


def test_incremental_feature_update_is_idempotent(project, source, zones):
    demand.backfill(project, source, zones, january_date(1), january_date(10))
    features.build_features(
        project.demand, project.features, january_date(1), january_date(8)
    )
    days = [january_date(9), january_date(10)]
    assert features.update_days(project.demand, project.features, days) == days
    assert features.update_days(project.demand, project.features, days) == []
    status = features.build_features(
        project.demand, project.features, january_date(1), january_date(10)
    )
    assert status == "cached"


def test_feature_summary_counts_distinct_zones_across_partitions(
    project, source, zones
):
    demand.backfill(
        project, source, zones.filter("zone_id = 1"), january_date(1), january_date(8)
    )
    demand.backfill(
        project, source, zones.filter("zone_id = 2"), january_date(9), january_date(17)
    )
    features.build_features(
        project.demand, project.features, january_date(1), january_date(17)
    )
    expected_summary = (
        project.features.read().agg(*feature_summary_aggregates()).first().asDict()
    )
    assert features.read_feature_summary(project.features) == expected_summary
    assert (expected_summary["row_count"], expected_summary["zone_count"]) == (
        3 * 24,
        2,
    )


def test_daily_job_recovers_from_failure_at_any_commit(project, source, lookup, zones):
    ingestion.prepare_replay_source(project, source, lookup, ["2025-01"])
    demand.backfill(project, source, zones, january_date(1), january_date(9))
    assert (
        inject_failure_at_each_commit(
            lambda: daily.replay_day(project, zones, january_date(10))
        )
        >= 3
    )

    metrics = daily.replay_day(project, zones, january_date(8))
    assert (metrics["feature_rows"], metrics["feature_end"]) == (
        144,
        time("2025-01-10 23:00"),
    )
    assert metrics["batch_rows"] == metrics["demand_total"]
    assert project.demand.read().count() == 10 * 48


def test_daily_job_refreshes_features_after_corrections_to_other_dates(
    project, source, zones, monkeypatch
):
    demand.backfill(project, source, zones, january_date(1), january_date(20))
    daily.refresh_features(project, january_date(20))
    demand.backfill(
        project,
        source.union(source),
        zones,
        january_date(2),
        january_date(2),
        force=True,
    )
    demand.backfill(
        project, source, zones, january_date(20), january_date(21), force=True
    )

    update_days_spy = mock.Mock(wraps=features.update_days)
    monkeypatch.setattr(features, "update_days", update_days_spy)
    daily.refresh_features(project, january_date(21))
    daily.refresh_features(project, january_date(21))
    checked_days = [
        [day.day for day in call.args[2]] for call in update_days_spy.call_args_list
    ]
    assert checked_days == [[8, 9, 20, 21], []]
    stored_df = project.features.read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        build_training_features(project.demand.read()), *stored_df.columns
    )


def test_failed_validation_stops_downstream_steps(
    spark, project, source, lookup, zones
):
    ingestion.prepare_replay_source(project, source, lookup, ["2025-01"])
    with pytest.raises(errors.InvalidBatchError, match="missing"):
        daily.replay_day(project, zones, january_date(21))
    project.raw_batches.publish(
        create_df(spark, schemas.PICKUPS, [(time("2025-01-05"), None)])
    )
    with pytest.raises(errors.InvalidBatchError, match="missing_zone"):
        daily.replay_day(project, zones, january_date(5))
    wrong_date_table = create_df(
        spark, schemas.PICKUPS, [(time("2025-01-06"), 1)]
    ).toArrow()
    pq.write_table(
        wrong_date_table,
        list_data_files(project.raw_batches, january_date(5))[0].with_name(
            "stray.parquet"
        ),
    )
    with pytest.raises(errors.InvalidBatchError, match="wrong_date"):
        daily.replay_day(project, zones, january_date(5))
    assert project.demand.dates() == project.features.dates() == []


def test_forced_replay_fails_when_source_trips_were_removed(
    project, source, lookup, zones
):
    ingestion.prepare_replay_source(project, source, lookup, ["2025-01"])
    ingestion.release_batches(project, [january_date(5)])
    filtered_df = source.filter("day(tpep_pickup_datetime) != 5")
    ingestion.prepare_replay_source(project, filtered_df, lookup, ["2025-01"])
    with pytest.raises(errors.InvalidBatchError, match="no pickups"):
        daily.replay_day(project, zones, january_date(5), force=True)
    assert project.demand.dates() == []


def test_snapshot_is_reused_until_modified(project, source, zones):
    snapshots.TrainingPeriod(january_date(1), january_date(9)).save(project.parameters)
    demand.backfill(project, source, zones, january_date(1), january_date(10))
    snapshot = snapshots.reproduce_snapshot(project)
    assert (snapshot.name, snapshot.row_count) == ("taxi_demand_2025-01-09", 96)
    assert snapshot.verified_rows().agg(F.max("hour_start")).first()[0] == time(
        "2025-01-09 23:00"
    )
    assert project.features.dates() == []

    demand.backfill(
        project,
        source.union(source),
        zones,
        january_date(10),
        january_date(10),
        force=True,
    )
    mtimes_before = get_file_mtimes(project.root)
    assert snapshots.reproduce_snapshot(project) == snapshot
    assert get_file_mtimes(project.root) == mtimes_before

    largest_file = max(
        list_data_files(snapshot.dataset, "all"),
        key=lambda path: pq.read_metadata(path).num_rows,
    )
    pq.write_table(
        pq.read_table(largest_file).slice(0, 1), largest_file.with_name("extra.parquet")
    )
    with pytest.raises(errors.SnapshotChangedError):
        snapshot.verified_rows()
    assert snapshots.reproduce_snapshot(project).verified_rows().count() == 96


def test_training_period_loads_manually_edited_parameter_file(project):
    snapshots.TrainingPeriod().save(project.parameters)
    file = Path(project.parameters.path)
    file.write_text(file.read_text().replace("2025-01-26", "2025-01-28"))
    assert snapshots.TrainingPeriod.load(
        project.parameters
    ).training_cutoff == january_date(28)


def test_invalid_snapshot_requests_are_rejected(spark, project):
    with pytest.raises(ValueError, match="before the history start"):
        snapshots.TrainingPeriod(january_date(2), january_date(1))
    with pytest.raises(ValueError, match="not by a path"):
        project.snapshot("../elsewhere")
    after_cutoff_df = create_df(spark, schemas.FEATURES, [(time("2025-01-27"), 1)])
    with pytest.raises(errors.EmptySnapshotError):
        snapshots.create_snapshot(project, after_cutoff_df, january_date(26))
    with pytest.raises(errors.MissingDataError):
        snapshots.Snapshot.open(project, "taxi_demand_2025-01-26")


def test_migration_converts_and_archives_parquet_without_overwriting_csv(
    folder, source
):
    def run(**options):
        report = migration.migrate_to_csv(folder, **options)
        return [(entry["status"], entry["archived"]) for entry in report]

    for name in ("derived", "kept", "taxi_trips"):
        formats.write_atomic(source, folder / f"{name}.parquet")
    (folder / "kept.csv").write_text("edited by hand")
    mtimes_before = get_file_mtimes(folder)
    existing_csv_result = ("existing_csv_kept", False)
    assert run(dry_run=True) == [
        ("to_convert", False),
        existing_csv_result,
        ("to_convert", False),
    ]
    assert get_file_mtimes(folder) == mtimes_before

    assert run(keep_legacy=True) == [
        ("converted", False),
        existing_csv_result,
        ("converted", False),
    ]
    assert run() == [
        ("existing_csv_kept", True),
        ("existing_csv_kept", True),
        ("cached", False),
    ]
    assert [name for name in folder.names() if "parquet" in name] == [
        "taxi_trips.parquet"
    ]
    assert len(list(Path(folder.path).glob("archive/*/*.parquet"))) == 2
    assert (folder / "kept.csv").read_text() == "edited by hand"
    migrated_df = formats.read_folders(
        folder.spark, [folder / "derived.csv"], source.schema, "csv"
    )
    assert collect_sorted_rows(migrated_df) == collect_sorted_rows(source)
    reports = [
        json.loads(file.read_text())
        for file in Path(folder.path).glob("migrations/*.json")
    ]
    assert [len(report["datasets"]) for report in reports] == [3, 3]


def test_migrate_tree_converts_datasets_recursively(folder, source):
    paths = [
        "source/downloads/2025-01.parquet",
        "features/a/b/c.parquet",
        "monitoring/log.parquet",
    ]
    for path in (*paths, "metadata/zones.parquet"):
        formats.write_atomic(source, folder / path)
    mtimes_before = get_file_mtimes(folder)
    assert [
        entry["source_path"] for entry in migration.migrate_tree(folder, dry_run=True)
    ] == paths
    assert get_file_mtimes(folder) == mtimes_before

    assert [entry["archived"] for entry in migration.migrate_tree(folder)] == [
        False,
        True,
        True,
    ]
    assert len(list(Path(folder.path).glob("archive/*/features/a/b/c.parquet"))) == 1
    assert (folder / "features/a/b").names() == ["c.csv"]
    assert (folder / "metadata").names() == ["zones.parquet"]


def test_migration_rejects_symlink_pointing_outside_work_folder(
    folder, source, tmp_path
):
    formats.write_atomic(source, folder / "outside.parquet")
    (tmp_path / "work").mkdir()
    (tmp_path / "work" / "linked.parquet").symlink_to(tmp_path / "outside.parquet")
    with pytest.raises(ValueError, match="outside the work folder"):
        migration.migrate_to_csv(folder / "work")
