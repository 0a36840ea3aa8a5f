"""Incrementally rebuild the partitions of a derived dataset whose inputs or content have changed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from curbcast.errors import CorruptRecordError
from curbcast.functions.fingerprints import content_fingerprint
from curbcast.sources.datasets import Dataset, ManifestEntries

EMPTY_PARTITION_STATS = {"row_count": 0, "fingerprint": None}
# When verifying output, a corrupt or missing file should change the fingerprint, not fail the job.
IGNORE_BAD_FILES_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}


def compute_partition_fingerprints(
    df: DataFrame, extra_aggs: Sequence[str] = ()
) -> dict[str, dict]:
    """Compute ``row_count``, the content ``fingerprint`` and any extra SQL aggregates per ``part``."""
    stats_df = df.groupBy("part").agg(
        struct(
            count("*").alias("row_count"),
            content_fingerprint(df.drop("part").columns).alias("fingerprint"),
            *map(expr, extra_aggs),
        )
    )
    return {str(name): stats.asDict() for name, stats in stats_df.collect()}


def load_manifest(dataset: Dataset) -> dict:
    """Load a derived dataset's manifest, omitting missing partitions, or an empty one if corrupt."""
    try:
        return dataset.manifest() | {"parts": dataset.published()}
    except CorruptRecordError:
        return {"parts": {}}


@dataclass(frozen=True)
class RefreshResult:
    """Manifest entries for all requested partitions, and the names of those that were rebuilt."""

    entries: ManifestEntries
    rebuilt: list[str]


def refresh_stale_partitions(
    dataset: Dataset,
    existing_entries: ManifestEntries,
    inputs: dict[str, dict],
    build_partitions: Callable[[list[str]], DataFrame],
    extra_aggs: Sequence[str] = (),
) -> RefreshResult:
    """Rebuild stale partitions. The caller is responsible for committing them.

    ``inputs`` maps each requested partition to its input metadata, and ``build_partitions`` returns
    the rows for the given partition names. An existing partition is reused only if its inputs are
    unchanged and its files still match the recorded fingerprint. The results of ``extra_aggs`` are
    stored alongside the fingerprint in each entry's ``output``.
    """

    def compute_stats(entries: ManifestEntries, **options) -> dict[str, dict]:
        if not entries:
            return {}
        stats = compute_partition_fingerprints(
            dataset.read_with_part(entries, **options), extra_aggs
        )
        return {name: stats.get(name, EMPTY_PARTITION_STATS) for name in entries}

    reuse_candidates = {
        n: existing_entries[n]
        for n in inputs
        if existing_entries.get(n, {}).get("inputs") == inputs[n]
    }
    actual_stats = compute_stats(reuse_candidates, **IGNORE_BAD_FILES_OPTIONS)
    entries = {
        n: entry
        for n, entry in reuse_candidates.items()
        if entry.get("output") == actual_stats[n]
    }
    stale_partitions = sorted(inputs.keys() - entries.keys())
    if stale_partitions:
        written_entries = dataset.write(
            build_partitions(stale_partitions), stale_partitions
        )
        for name, output_stats in compute_stats(written_entries).items():
            entries[name] = written_entries[name] | {
                "inputs": inputs[name],
                "output": output_stats,
            }
    return RefreshResult(entries, stale_partitions)
