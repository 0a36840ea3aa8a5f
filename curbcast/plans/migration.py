"""Migrate the Parquet datasets in a work folder to CSV."""

import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from curbcast.errors import LossyConversionError
from curbcast.functions import clock
from curbcast.functions.fingerprints import content_fingerprint
from curbcast.plans.caching import IGNORE_BAD_FILES_OPTIONS
from curbcast.session import run_concurrently
from curbcast.sources import formats
from curbcast.sources.files import Location
from curbcast.sources.journal import to_json

DOWNLOADED_DATASETS = ("taxi_trips",)
# Locations of source data and derived job outputs within a project tree.
DOWNLOAD_FOLDER = "source/downloads"
DERIVED_FOLDERS = (
    "source/replay",
    "raw/trips",
    "processed/demand",
    "features",
    "snapshots/training",
    "monitoring",
)
REPORT_SCHEMA = "dataset_name string, status string, row_count bigint, archived boolean"


def migrate_to_csv(
    folder: Location,
    downloads: Collection[str] = DOWNLOADED_DATASETS,
    dry_run: bool = False,
    keep_legacy: bool = False,
) -> list[dict]:
    """Convert every ``<name>.parquet`` in a folder to ``<name>.csv`` and return a report on each.

    ``downloads`` are source datasets: they stay in place, and their CSV is rewritten if it differs.
    All other datasets are derived. Their existing CSV is kept, since jobs may have updated it, and
    their Parquet moves to ``archive/`` unless ``keep_legacy`` is set. A dry run only reports the plan.
    """
    names = [
        name.removesuffix(".parquet")
        for name in folder.names()
        if name.endswith(".parquet")
    ]
    return _migrate(
        folder, {name: name not in downloads for name in names}, dry_run, keep_legacy
    )


def migrate_tree(
    folder: Location, dry_run: bool = False, keep_legacy: bool = False
) -> list[dict]:
    """Recursively migrate a project's datasets, following the same rules as ``migrate_to_csv``.

    Datasets under ``DOWNLOAD_FOLDER`` are downloads. Those under ``DERIVED_FOLDERS`` are derived and
    keep their relative path in the archive. Everything else is ignored. The report also includes
    row counts for existing CSV that is kept.
    """
    is_derived = {
        name: base_path != DOWNLOAD_FOLDER
        for base_path in (DOWNLOAD_FOLDER, *DERIVED_FOLDERS)
        for name in _find_parquet_datasets(folder, base_path)
    }
    return _migrate(folder, is_derived, dry_run, keep_legacy, count_kept=True)


def _find_parquet_datasets(folder: Location, path: str) -> Iterator[str]:
    _require_within_folder(folder, folder / path)
    if path.endswith(".parquet"):
        yield path.removesuffix(".parquet")
    elif not path.endswith(".csv") and not (folder / path).is_file():
        for name in (folder / path).names():
            yield from _find_parquet_datasets(folder, f"{path}/{name}")


def _require_within_folder(folder: Location, *locations: Location) -> None:
    for location in locations:
        if not location.resolved().startswith(f"{folder.resolved().rstrip('/')}/"):
            raise ValueError(f"{location} leads outside the work folder")


def _migrate(
    folder: Location,
    is_derived: dict[str, bool],
    dry_run: bool,
    keep_legacy: bool,
    count_kept: bool = False,
) -> list[dict]:
    migration_id = f"{clock.utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    archive = folder / "archive" / migration_id
    report_file = folder / "migrations" / f"{migration_id}.json"
    dataset_paths = [
        folder / f"{name}.{ext}" for name in is_derived for ext in ("parquet", "csv")
    ]
    _require_within_folder(folder, *dataset_paths, archive, report_file)

    def migrate_dataset(name: str) -> dict:
        source = folder / f"{name}.parquet"
        target = folder / f"{name}.csv"
        if is_derived[name] and target.exists():
            result = {"status": "existing_csv_kept"}
            if count_kept:
                existing_df = formats.read_folders(
                    folder.spark, [target], "first_cell string", "csv"
                )
                result["row_count"] = existing_df.count()
        elif dry_run:
            result = {"status": "to_convert"}
        else:
            result = _convert_dataset(source, target, archive / f"{name}.csv")
        should_archive = is_derived[name] and not keep_legacy and not dry_run
        if should_archive:
            source.move_to(archive / f"{name}.parquet")
        base_entry = {
            "dataset_name": name,
            "source_path": f"{name}.parquet",
            "row_count": None,
        }
        return base_entry | result | {"archived": should_archive}

    report = run_concurrently(folder.spark, migrate_dataset, list(is_derived))
    if not dry_run:
        report_file.write_text(to_json({"archive": archive.path, "datasets": report}))
    return report


def _convert_dataset(source: Location, target: Location, backup: Location) -> dict:
    """Convert to CSV and publish after round-trip validation, moving any stale CSV to ``backup``.

    Source statistics are collected during the write. Only checking an existing CSV needs an extra scan.
    """
    source_df = source.spark.read.parquet(source.path)

    def compute_csv_stats(location: Location) -> dict:
        csv_df = formats.read_folders(
            source.spark,
            [location],
            source_df.schema,
            "csv",
            **IGNORE_BAD_FILES_OPTIONS,
        )
        return _compute_stats(csv_df)

    if target.exists() and (
        expected_stats := _compute_stats(source_df)
    ) == compute_csv_stats(target):
        return {"status": "cached", **expected_stats}
    staging = target.staging()
    observation = Observation()
    formats.save(
        source_df.observe(observation, *_stats_columns(source_df)), staging, "csv"
    )
    expected_stats = observation.get
    if compute_csv_stats(staging) != expected_stats:
        raise LossyConversionError(
            f"the CSV of {source} does not read back as its source"
        )
    if target.exists():
        target.move_to(backup)
    staging.move_to(target)
    return {"status": "converted", **expected_stats}


def _stats_columns(df: DataFrame) -> tuple[Column, Column]:
    return count("*").alias("row_count"), content_fingerprint(df.columns).alias(
        "fingerprint"
    )


def _compute_stats(df: DataFrame) -> dict:
    return df.agg(*_stats_columns(df)).first().asDict()
