"""Change log tables that a stream updates by appending only each micro-batch's changes.

Changes are stored as plain partitioned Parquet and merged on read into one row per key::

    counts/part=2025-01-27/batch=7/part-00000-....parquet
    counts/commits/0000000008.json

A batch becomes visible once a commit records its ID, so all its partitions appear atomically.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.types import StructType

from curbcast.sources import formats
from curbcast.sources.datasets import PartitionName
from curbcast.sources.files import Location
from curbcast.sources.journal import Journal, read_json, to_json

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as an append-only log of changes.

    ``part_by`` is a SQL expression for each row's partition value. ``reduce`` merges changes into
    current rows; its input includes each change's batch ID in a ``batch`` column.
    """

    location: Location
    schema: str
    part_by: str
    reduce: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _commits(self) -> Journal:
        return Journal(self.location / "commits")

    def last_commit(self) -> dict:
        """Return the latest commit's metadata and ``batch_id`` (-1 if there are no commits)."""
        return self._commits.latest() or {"batch_id": -1}

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, as Spark replays interrupted batches."""
        last_batch_id = self.last_commit()["batch_id"]
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.location} is ahead of the stream; was its checkpoint lost?"
            )
        return batch_id == last_batch_id

    def append(self, changes: DataFrame, batch_id: int, **metadata) -> None:
        """Idempotently append a batch's changes and commit metadata."""
        self.finish_pending()
        if self.holds(batch_id):
            return
        pending_dir = self._pending()
        staging_dir = pending_dir.staging()
        df = changes.select(*self.columns).withColumn("part", expr(self.part_by))
        formats.save(df.hint("rebalance", "part"), staging_dir, split_by="part")
        (staging_dir / _COMMIT_FILE).write_text(
            to_json({"batch_id": batch_id, **metadata})
        )
        staging_dir.move_to(pending_dir)
        self.finish_pending()

    def finish_pending(self) -> None:
        """Move a fully written pending batch into place and commit it, if one exists."""
        pending_dir = self._pending()
        if pending_dir.exists():
            commit = read_json(pending_dir / _COMMIT_FILE)
            for part in pending_dir.names():
                (pending_dir / part).move_to(
                    self.location / part / f"batch={commit['batch_id']}"
                )
            self._commits.revise(commit)

    def parts(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        folders = (name for name in self.location.names() if name.startswith("part="))
        return [name.removeprefix("part=") for name in folders]

    def read(self, parts: Iterable[PartitionName] | None = None) -> DataFrame:
        """Read the current rows from the given partitions, or from all partitions by default."""
        changes = self.changes(parts)
        return (self.reduce(changes) if self.reduce else changes).select(*self.columns)

    def changes(self, parts: Iterable[PartitionName] | None = None) -> DataFrame:
        """Read committed changes with their ``batch``, listing only selected partitions' files."""
        names = (
            self.parts() if parts is None else set(self.parts()) & set(map(str, parts))
        )
        df = formats.read_folders(
            self.location.spark,
            [self.location / f"part={name}" for name in sorted(names)],
            f"{self.schema}, part string, batch bigint",
            basePath=self.location.path,
        )
        return df.filter(col("batch") <= self.last_commit()["batch_id"]).drop("part")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that a DataFrame's rows belong to."""
        return sorted(
            str(row[0]) for row in df.selectExpr(self.part_by).distinct().collect()
        )

    def _pending(self) -> Location:
        return self.location / "incoming" / f"after={self.last_commit()['batch_id']}"


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return each key's row from the latest batch that changed it."""
    agg_exprs = [
        max_by(name, "batch").alias(name) for name in changes.drop(*keys).columns
    ]
    return changes.groupBy(*keys).agg(*agg_exprs)
