"""Live traffic, error and latency metrics from a stream of request records."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from curbcast.operators import traffic
from curbcast.session import materialize
from curbcast.sources.changes import ChangeLog
from curbcast.sources.files import Location
from curbcast.streaming.batches import build_foreach_batch_writer

_TOTALS_SCHEMA = """
    window_start timestamp_ntz, path string, request_count bigint, count_4xx bigint,
    count_5xx bigint, total_seconds double, max_seconds double"""
_SEEN_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz"
_HOUR_PARTITION_EXPR = "concat(to_date(requested_at), 'T', hour(requested_at))"


def _aggregate_window_totals(windows: GroupedData) -> DataFrame:
    sum_columns = ("request_count", "count_4xx", "count_5xx", "total_seconds")
    max_duration = F.max("max_seconds").alias("max_seconds")
    return windows.agg(*[F.sum(name).alias(name) for name in sum_columns], max_duration)


class RequestWindows:
    """Aggregates deduplicated requests per known path over a five-minute sliding window.

    A duplicate has the same timestamp as the original, so seen request IDs are partitioned by hour
    and each batch is deduplicated against only the partitions it covers.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.totals = ChangeLog(
            folder / "totals",
            _TOTALS_SCHEMA,
            "to_date(window_start)",
            lambda changes_df: _aggregate_window_totals(
                changes_df.groupBy("window_start", "path")
            ),
        )
        self.seen = ChangeLog(
            folder / "seen", _SEEN_REQUESTS_SCHEMA, _HOUR_PARTITION_EXPR
        )

    def follow(self, requests_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the window totals from a stream of request records."""
        required_columns = (
            *self.seen.columns,
            traffic.normalize_path(),
            "status_code",
            "duration_seconds",
        )
        return build_foreach_batch_writer(
            requests_df.select(*required_columns), self.folder, self._absorb
        )

    def read(self) -> DataFrame:
        """Return the current request rate, error ratios and latency per window and path."""
        return self.totals.read().select(
            "window_start",
            "path",
            "request_count",
            (col("request_count") / traffic.WINDOW_SECONDS).alias("per_second"),
            *traffic.status_ratio_columns(),
            (col("total_seconds") / col("request_count")).alias("mean_seconds"),
            "max_seconds",
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.seen.read(self.seen.parts_of(batch_df))
        new_df = materialize(
            batch_df.distinct().join(seen_df, "request_id", "left_anti")
        )
        per_minute_df = traffic.group_by_minute(new_df, "path").agg(
            *traffic.status_count_columns(),
            F.sum("duration_seconds").alias("total_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
        )
        # Write totals first: a batch retried between these writes must still find its requests unseen.
        self.totals.append(
            _aggregate_window_totals(
                traffic.group_by_sliding_window(per_minute_df, "path")
            ),
            batch_id,
        )
        self.seen.append(new_df, batch_id)
