"""Keep a feature table in sync with its upstream demand data.

A date's features depend on the demand for that date and the previous seven. The manifest stores
those fingerprints for every date, so a change rebuilds only the affected partitions.
"""

import hashlib
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from curbcast.functions import clock
from curbcast.functions.dates import date_range, expand_dates
from curbcast.functions.fingerprints import code_fingerprint
from curbcast.operators import features
from curbcast.operators.features import HISTORY_DAYS
from curbcast.plans import caching
from curbcast.sources.datasets import Dataset, ManifestEntries

# Statistics stored per date partition, so the table can be summarized without a full scan.
_DATE_FIGURES = (
    "string(min(hour_start)) AS start_hour",
    "string(max(hour_start)) AS end_hour",
    f"sum({features.TARGET}) AS target_sum",
    # Demand is published in full days, so a zone has either every hour of a date or none.
    "count_if(hour = 23) AS zone_count",
    "bit_xor(if(hour = 23, xxhash64(zone_id), 0)) AS zone_set",
)
_SUMMARY_KEYS = {"row_count", "zone_count", "start_hour", "end_hour", "target_sum"}


def build_features(
    demand: Dataset, output: Dataset, start: date, end: date, force: bool = False
) -> str:
    """Build ``output`` from a date range of demand, using the first week only as lookback.

    Returns ``cached`` without writing if the demand, range, code, output and manifest are unchanged
    since the last build, and ``rebuilt`` otherwise. Every date in the range must have demand.
    """
    days = date_range(start, end)
    manifest = caching.load_manifest(output)
    use_cache = not force and _has_summary(manifest)
    existing_entries = manifest["parts"] if use_cache else {}
    result = _refresh_partitions(
        demand, output, existing_entries, days[HISTORY_DAYS:], days
    )
    same_range = (
        manifest.get("range") == _get_date_bounds(days)
        and existing_entries.keys() == result.entries.keys()
    )
    if use_cache and same_range and not result.rebuilt:
        return "cached"
    _commit(output, result.entries, days)
    return "rebuilt"


def update_days(demand: Dataset, output: Dataset, days: Sequence[date]) -> list[date]:
    """Add or refresh the feature partitions for the given dates, leaving all others untouched.

    Reads demand only for those dates and their one-week lookback. Returns the dates that were
    written; repeating the call writes nothing.
    """
    if not days:
        return []
    existing_entries = output.published()
    result = _refresh_partitions(
        demand, output, existing_entries, days, expand_dates(days, before=HISTORY_DAYS)
    )
    if (entries := existing_entries | result.entries) != existing_entries:
        _commit(
            output,
            entries,
            expand_dates(map(date.fromisoformat, entries), before=HISTORY_DAYS),
        )
    return [date.fromisoformat(name) for name in result.rebuilt]


def catch_up(demand: Dataset, output: Dataset, start: date, end: date) -> None:
    """Incrementally update the features for a date range without scanning the full history.

    The manifests identify partitions that are missing, were built by a different code version, or
    depend on republished demand. Only those are checked, and no partition is ever removed.
    """
    manifest = caching.load_manifest(output)
    demand_entries = demand.published()

    def needs_check(day: date) -> bool:
        entry = manifest["parts"].get(str(day), {})
        return "output" not in entry or entry.get("checked") != _compute_lineage_hash(
            demand_entries, day
        )

    if _has_summary(manifest):
        update_days(
            demand,
            output,
            [*filter(needs_check, date_range(start, end)[HISTORY_DAYS:])],
        )
    else:
        build_features(demand, output, start, end)


def read_feature_summary(output: Dataset) -> dict:
    """Read the row count, zone count, first and last hour and target sum from the manifest."""
    summary = output.manifest()["summary"]
    hour_bounds = {
        key: summary[key] for key in ("start_hour", "end_hour") if summary[key]
    }
    return summary | {
        key: datetime.fromisoformat(value) for key, value in hour_bounds.items()
    }


def _refresh_partitions(
    demand: Dataset,
    output: Dataset,
    existing_entries: ManifestEntries,
    days: Sequence[date],
    demand_days: Sequence[date],
) -> caching.RefreshResult:
    demand_entries = demand.published()
    demand_stats = caching.compute_partition_fingerprints(
        demand.require(demand_days).withColumn("part", demand.part())
    )

    def get_input_fingerprints(day: date) -> dict:
        input_partitions = map(str, expand_dates([day], before=HISTORY_DAYS))
        return {
            "code": code_fingerprint(features, clock),
            "demand": {
                name: demand_stats.get(name, caching.EMPTY_PARTITION_STATS)[
                    "fingerprint"
                ]
                for name in input_partitions
            },
        }

    def build_partitions(stale_partitions: list[str]) -> DataFrame:
        stale_days = [date.fromisoformat(name) for name in stale_partitions]
        history_df = demand.read(expand_dates(stale_days, before=HISTORY_DAYS))
        return features.build_training_features(history_df).filter(
            clock.in_dates("hour_start", stale_days)
        )

    inputs = {str(day): get_input_fingerprints(day) for day in days}
    result = caching.refresh_stale_partitions(
        output, existing_entries, inputs, build_partitions, _DATE_FIGURES
    )
    checked_entries = {
        str(d): result.entries[str(d)]
        | {"checked": _compute_lineage_hash(demand_entries, d)}
        for d in days
    }
    return caching.RefreshResult(checked_entries, result.rebuilt)


def _compute_lineage_hash(demand_entries: ManifestEntries, day: date) -> str:
    """Return a short hash of the code and the demand folders that a date's features depend on."""
    folders = [
        demand_entries.get(str(d), {}).get("folder")
        for d in expand_dates([day], HISTORY_DAYS)
    ]
    return hashlib.sha256(
        f"{code_fingerprint(features, clock)} {folders}".encode()
    ).hexdigest()[:16]


def _has_summary(manifest: dict) -> bool:
    summary = manifest.get("summary")
    return isinstance(summary, dict) and summary.keys() == _SUMMARY_KEYS


def _get_date_bounds(demand_days: Sequence[date]) -> dict[str, str]:
    return {"start_date": str(demand_days[0]), "end_date": str(demand_days[-1])}


def _commit(
    output: Dataset, entries: ManifestEntries, demand_days: Sequence[date]
) -> None:
    partition_stats = [
        entry["output"] for entry in entries.values() if entry["output"]["row_count"]
    ]
    zone_counts = {stats["zone_set"]: stats["zone_count"] for stats in partition_stats}
    if len(zone_counts) > 1:
        zone_count = output.read_entries(entries).select("zone_id").distinct().count()
    else:
        zone_count = sum(zone_counts.values())
    summary = {
        "row_count": sum(stats["row_count"] for stats in partition_stats),
        "zone_count": zone_count,
        "start_hour": min(
            (stats["start_hour"] for stats in partition_stats), default=None
        ),
        "end_hour": max((stats["end_hour"] for stats in partition_stats), default=None),
        "target_sum": (
            sum(stats["target_sum"] for stats in partition_stats)
            if partition_stats
            else None
        ),
    }
    output.commit(entries, range=_get_date_bounds(demand_days), summary=summary)
