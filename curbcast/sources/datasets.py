"""Datasets with atomic overwrite of date or month partitions.

Spark's partition overwrite deletes the old files before the new ones are in place, and cannot
record a fingerprint or stream offset atomically with the data. Instead, each write is a regular
partitioned Spark write to a new directory, and becomes visible once a manifest references it::

    demand/write=5f0c.../part=2025-01-27/part-00000-....parquet
    demand/manifest/0000000007.json

Uncommitted output, such as that of an interrupted job, is never read. Nothing is deleted, so an
existing DataFrame stays valid while its dataset is overwritten. A dataset should have a single
writer at a time; a commit that would revert another job's partitions is rejected.
"""

import uuid
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from curbcast.errors import CorruptRecordError, MissingDataError
from curbcast.functions.dates import format_date_preview
from curbcast.session import default_setting
from curbcast.sources import formats
from curbcast.sources.files import Location
from curbcast.sources.journal import Journal

# A partition is identified by a date or by a string such as a month.
PartitionName = date | str
# Manifest entries keyed by partition name. Each holds a "folder" and any job-specific metadata.
ManifestEntries = dict[str, dict]

WHOLE = "all"
# Without a shuffle, each task sorts its entire input split, which takes many times its on-disk size.
SMALL_SPLITS = ("spark.sql.files.maxPartitionBytes", "16m")


class WriteLayout(Enum):
    """How rows are distributed across a partition's files."""

    # No shuffle, for input that is already clustered by partition.
    AS_READ = auto()
    # Rebalance to get few files per partition while still splitting large ones across tasks.
    GATHERED = auto()
    # Range-partition so rows are sorted across files, at the cost of a sampling pass.
    ORDERED = auto()


@dataclass(frozen=True)
class Dataset:
    """A stored table with a declared schema.

    ``part_by`` is the SQL partition expression; without it the table has a single partition.
    Rows in each partition's files are sorted by ``order``.
    """

    location: Location
    schema: str
    part_by: str | None = None
    order: tuple[str, ...] = ()
    layout: WriteLayout = WriteLayout.GATHERED
    file_format: str = "parquet"

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes this dataset."""
        return self.location.spark

    @cached_property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    @cached_property
    def journal(self) -> Journal:
        """The manifest history; the latest record is the current manifest."""
        return Journal(self.location / "manifest")

    def part(self) -> Column:
        """Return the expression for a row's partition value (a date or string)."""
        return expr(self.part_by) if self.part_by else lit(WHOLE)

    def manifest(self) -> dict:
        """Return the current manifest: ``parts`` and the commit metadata."""
        manifest = self.journal.latest()
        if manifest is None:
            return {"parts": {}}
        parts = manifest.get("parts")
        if not isinstance(parts, dict) or not all(
            map(_is_folder_entry, parts.values())
        ):
            raise CorruptRecordError(f"the manifest of {self.location} is incomplete")
        return manifest

    def published(self) -> ManifestEntries:
        """Return the manifest entries whose directories exist."""
        parts = self.manifest()["parts"]
        existing = self._folders(
            {entry["folder"].split("/")[0] for entry in parts.values()}
        )
        return {
            name: entry for name, entry in parts.items() if entry["folder"] in existing
        }

    def dates(self) -> list[date]:
        """Return the published dates of a date-partitioned dataset, sorted."""
        return sorted(map(date.fromisoformat, self.published()))

    def read(self, parts: Iterable[PartitionName] | None = None) -> DataFrame:
        """Read all partitions or only the given ones, pruning the rest before file listing."""
        entries = self.manifest()["parts"]
        if parts is not None:
            entries = {
                name: entries[name] for name in map(str, parts) if name in entries
            }
        return self.read_entries(entries)

    def require(self, parts: Iterable[PartitionName]) -> DataFrame:
        """Read the given partitions, or raise an error listing the first few unpublished ones."""
        names = set(map(str, parts))
        published = self.published()
        if missing := names - published.keys():
            raise MissingDataError(
                f"{self.location} has nothing for {format_date_preview(missing)}"
            )
        return self.read_entries({name: published[name] for name in names})

    def read_entries(self, entries: ManifestEntries, **options) -> DataFrame:
        """Read the data referenced by manifest entries, whether or not they are committed."""
        folders = sorted({entry["folder"] for entry in entries.values()})
        locations = [self.location / folder for folder in folders]
        return formats.read_folders(
            self.spark, locations, self.schema, self.file_format, **options
        )

    def read_with_part(self, entries: ManifestEntries, **options) -> DataFrame:
        """Read entries with a ``part`` column taken from the directory name, not the row values."""
        dataset = replace(self, schema=f"{self.schema}, write string, part string")
        return dataset.read_entries(
            entries, basePath=self.location.path, **options
        ).drop("write")

    def write(
        self, frame: DataFrame, parts: Iterable[PartitionName] = ()
    ) -> ManifestEntries:
        """Write rows without committing. Listed partitions with no rows are written as empty."""
        write_dir = f"write={uuid.uuid4().hex}"
        df = frame.select(*self.columns)
        if self.part_by is None:
            return {WHOLE: self._save(df, f"{write_dir}/{WHOLE}")}
        sorted_df = self._arrange(df.withColumn("part", self.part()))
        target = self.location / write_dir
        unshuffled = self.layout is WriteLayout.AS_READ
        with (
            default_setting(self.spark, *SMALL_SPLITS) if unshuffled else nullcontext()
        ):
            formats.save(sorted_df, target, self.file_format, split_by="part")
        entries = {
            name.removeprefix("part="): {"folder": f"{write_dir}/{name}"}
            for name in target.names()
        }
        if empty := set(map(str, parts)) - entries.keys():
            entries |= dict.fromkeys(
                empty, self._save(df.limit(0), f"{write_dir}/part=empty")
            )
        return entries

    def commit(self, entries: ManifestEntries, **metadata) -> None:
        """Atomically commit these entries as the dataset's full contents, along with metadata."""
        write_manifest = self.journal.revise if self.part_by else self.journal.append
        write_manifest({**metadata, "parts": dict(sorted(entries.items()))})

    def publish(
        self, frame: DataFrame, parts: Iterable[PartitionName] = (), **metadata
    ) -> list[str]:
        """Overwrite only the partitions in ``frame`` or ``parts``, and return their names."""
        written = self.write(frame, parts)
        existing = self.manifest()["parts"] if self.part_by else {}
        self.commit(existing | written, **metadata)
        return sorted(written)

    def publish_whole(self, frame: DataFrame) -> None:
        """Overwrite the entire dataset, dropping partitions with no new rows from the manifest."""
        self.journal.append({"parts": self.write(frame)})

    def parts_of(self, frame: DataFrame) -> list[str]:
        """Return the distinct partition names of a DataFrame's rows, sorted."""
        return sorted(
            str(row[0]) for row in frame.select(self.part()).distinct().collect()
        )

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], **metadata
    ) -> list[str]:
        """Upsert ``updates``, rewriting only the affected partitions, and return their names.

        ``combine`` receives the union of those partitions' existing rows and the updates, and
        reduces it to one row per key. The merge is rejected if another job commits concurrently.
        """
        # A copy tracks its own journal version, so conflicts are checked against this exact read.
        snapshot = replace(self)
        existing = snapshot.manifest()["parts"]
        affected = self.parts_of(updates) if existing else []
        existing_df = self.read_entries(
            {name: existing[name] for name in affected if name in existing}
        )
        written = self.write(combine(existing_df.unionByName(updates)), affected)
        snapshot.commit(existing | written, **metadata)
        return sorted(written)

    def superseded(self) -> list[Location]:
        """List old manifests and unreferenced directories, safe to expire if no job is running."""
        write_dirs = [
            name for name in self.location.names() if name.startswith("write=")
        ]
        current = {entry["folder"] for entry in self.manifest()["parts"].values()}
        unreferenced = [
            self.location / folder
            for folder in sorted(self._folders(write_dirs) - current)
        ]
        return self.journal.files()[:-1] + unreferenced

    def _folders(self, write_dirs: Iterable[str]) -> set[str]:
        return {
            f"{parent}/{name}"
            for parent in write_dirs
            for name in (self.location / parent).names()
        }

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.layout is WriteLayout.ORDERED:
            df = df.repartitionByRange("part", *self.order)
        elif self.layout is WriteLayout.GATHERED:
            df = df.hint("rebalance", "part")
        return df.sortWithinPartitions("part", *self.order)

    def _save(self, df: DataFrame, folder: str) -> dict:
        formats.save(df, self.location / folder, self.file_format)
        return {"folder": folder}


def date_partitioned_dataset(
    location: Location,
    schema: str,
    time_col: str,
    layout: WriteLayout = WriteLayout.GATHERED,
) -> Dataset:
    """Return a Parquet dataset partitioned by the date of ``time_col`` and sorted by that column."""
    return Dataset(location, schema, f"to_date({time_col})", (time_col,), layout)


def _is_folder_entry(entry: object) -> bool:
    return isinstance(entry, dict) and isinstance(entry.get("folder"), str)
