"""Ingest monthly source files into daily raw batches.

Each job processes all of its months or dates in one Spark job and returns a status for each.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, length

from curbcast.errors import LossyConversionError
from curbcast.functions.dates import validate_months
from curbcast.functions.fingerprints import code_fingerprint, content_fingerprint
from curbcast.operators import trip_csv, trips, zones
from curbcast.plans import caching
from curbcast.plans.project import Project
from curbcast.sources.datasets import Dataset, ManifestEntries
from curbcast.sources.formats import create_report_df


def convert_to_csv(
    project: Project,
    source: DataFrame,
    months: Iterable[str] | None = None,
    force: bool = False,
) -> dict[str, str]:
    """Losslessly convert each month (by default, all in the source) to its own CSV dataset.

    A month is ``cached`` if both source and output match their recorded fingerprints, and
    ``converted`` otherwise. Nothing is published unless the output passes round-trip validation.
    """
    declared_cols = project.trip_csv.columns
    source = source.select(*declared_cols, *source.drop(*declared_cols).columns)
    dataset = replace(project.trip_csv, schema=source.schema.toDDL())
    if months is not None:
        months = validate_months(months)
        source = _filter_by_months(source, months)

    existing_entries = caching.load_manifest(dataset)["parts"]
    if not force and any(
        months is None or month in months for month in existing_entries
    ):
        result = _convert_changed_months(dataset, source, months, existing_entries)
    else:
        result = _convert_all_months(dataset, source, months)
    entries = dict(sorted(result.entries.items()))
    if lossy_months := [
        m
        for m, entry in entries.items()
        if entry["output"] != entry["inputs"]["source"]
    ]:
        raise LossyConversionError(
            f"the CSV of {', '.join(lossy_months)} does not read back as its source"
        )
    if result.rebuilt:
        dataset.commit(existing_entries | entries)
    return {
        month: "converted" if month in result.rebuilt else "cached" for month in entries
    }


def _convert_changed_months(
    dataset: Dataset,
    source: DataFrame,
    months: list[str] | None,
    existing_entries: ManifestEntries,
) -> caching.RefreshResult:
    inputs = _build_month_inputs(_compute_month_fingerprints(dataset, source), months)
    return caching.refresh_stale_partitions(
        dataset,
        existing_entries,
        inputs,
        lambda stale_months: _filter_by_months(source, stale_months),
    )


def _convert_all_months(
    dataset: Dataset, source: DataFrame, months: list[str] | None
) -> caching.RefreshResult:
    """Convert every month, fingerprinting the source during the write so it is scanned only once.

    Every row includes its month, so a matching overall fingerprint means each month matches. On a
    mismatch, or if nothing was written, fall back to per-month fingerprints to find which failed.
    """
    source_observation = Observation()
    output_observation = Observation()
    fingerprint_col = content_fingerprint(source.columns).alias("fingerprint")
    # A null, empty or overlong month is not a valid folder name. Filter it here; it is rejected below.
    filtered_df = source.observe(source_observation, fingerprint_col).filter(
        length("source_month") == len("YYYY-MM")
    )
    written_entries = dataset.write(filtered_df, months or ())
    output_stats = caching.compute_partition_fingerprints(
        dataset.read_with_part(written_entries).observe(
            output_observation, fingerprint_col
        )
    )
    source_stats = (
        output_stats
        if output_stats and source_observation.get == output_observation.get
        else _compute_month_fingerprints(dataset, source)
    )
    entries = {
        month: written_entries[month]
        | {
            "inputs": inputs,
            "output": output_stats.get(month, caching.EMPTY_PARTITION_STATS),
        }
        for month, inputs in _build_month_inputs(source_stats, months).items()
    }
    return caching.RefreshResult(entries, list(entries))


def _compute_month_fingerprints(dataset: Dataset, source: DataFrame) -> dict[str, dict]:
    return caching.compute_partition_fingerprints(
        source.withColumn("part", dataset.part())
    )


def _build_month_inputs(
    source_stats: dict[str, dict], months: list[str] | None
) -> dict[str, dict]:
    months = validate_months(source_stats) if months is None else months
    return {
        month: {"source": source_stats.get(month, caching.EMPTY_PARTITION_STATS)}
        for month in months
    }


def prepare_replay_source(
    project: Project,
    source: DataFrame,
    lookup: DataFrame,
    months: Iterable[str],
    force: bool = False,
    borough: str = zones.DEFAULT_BOROUGH,
) -> dict[str, str]:
    """Write the time and zone of the borough's valid pickups to the replay source, by month.

    A month is ``skipped`` if its trips, the zone lookup, the code and its output are unchanged,
    and ``prepared`` otherwise.
    """
    dataset, months = project.replay_source, validate_months(months)
    zones_df = zones.get_borough_zones(lookup, borough)
    valid_pickups_df = trips.extract_valid_pickups(
        _filter_by_months(source, months), "source_month"
    )
    source_stats = caching.compute_partition_fingerprints(
        valid_pickups_df.withColumnRenamed("source_month", "part")
    )
    shared_inputs = {
        "lookup": lookup.agg(content_fingerprint(lookup.columns)).first()[0],
        "borough": borough,
        "code": code_fingerprint(trips, zones),
    }
    inputs = {
        month: {
            "source": source_stats.get(month, caching.EMPTY_PARTITION_STATS),
            **shared_inputs,
        }
        for month in months
    }

    def build_partitions(stale_months: list[str]) -> DataFrame:
        return trips.filter_by_zones(
            trips.extract_valid_pickups(_filter_by_months(source, stale_months)),
            zones_df,
        )

    existing_entries = caching.load_manifest(dataset)["parts"]
    result = caching.refresh_stale_partitions(
        dataset, {} if force else existing_entries, inputs, build_partitions
    )
    if result.rebuilt:
        dataset.commit(existing_entries | result.entries)
    return {
        month: "prepared" if month in result.rebuilt else "skipped" for month in months
    }


def read_replay_pickups(project: Project, days: Sequence[date]) -> DataFrame:
    """Read pickups for the dates from the replay source. Their months must already be prepared."""
    return trips.filter_by_dates(
        project.replay_source.require(f"{day:%Y-%m}" for day in days), days
    )


def release_batches(
    project: Project, days: Sequence[date], force: bool = False
) -> dict[date, str]:
    """Publish each date's pickups to the raw layer, sorted by time, to simulate their arrival.

    A date is ``released``, ``skipped`` if its batch exists, or ``no_trips`` (no batch is written).
    """
    existing_days = set() if force else set(project.raw_batches.dates())
    pending_days = [day for day in days if day not in existing_days]
    written_partitions = (
        project.raw_batches.publish(read_replay_pickups(project, pending_days))
        if pending_days
        else []
    )
    statuses = {
        day: "released" if str(day) in written_partitions else "no_trips"
        for day in pending_days
    }
    return {day: statuses.get(day, "skipped") for day in days}


def validate_stored_batches(project: Project, days: Sequence[date]) -> DataFrame:
    """Validate the file contents of the stored raw batches, returning one row per date."""
    published_entries = project.raw_batches.published()
    entries = {
        str(day): published_entries[str(day)]
        for day in days
        if str(day) in published_entries
    }
    records_df = project.raw_batches.read_with_part(entries)
    batches = [
        {"batch_date": day, "accepted": str(day) in entries or None} for day in days
    ]
    return trip_csv.validate_batches(
        records_df.withColumn("batch_date", col("part").try_cast("date")),
        create_report_df(project.spark, batches, "batch_date date, accepted boolean"),
    )


def _filter_by_months(source: DataFrame, months: Sequence[str]) -> DataFrame:
    return source.filter(col("source_month").isin(months))
