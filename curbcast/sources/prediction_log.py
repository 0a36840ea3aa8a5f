"""The append-only prediction log, stored as one subdirectory of JSON Lines files per append."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when, xxhash64

from curbcast.functions import clock
from curbcast.operators import log_lines
from curbcast.sources import formats
from curbcast.sources.files import Location


@dataclass(frozen=True)
class PredictionLog:
    """A log of all model predictions. Existing records are never modified."""

    location: Location

    def append(self, predictions: DataFrame, name: str | None = None) -> None:
        """Atomically append one line per prediction.

        Appending under an existing ``name`` is a no-op, which makes retries idempotent.
        """
        name = name or f"{clock.utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        if not (self.location / name).exists():
            formats.write_atomic(
                log_lines.to_log_records(predictions), self.location / name, "json"
            )

    def read(self) -> DataFrame:
        """Read the log as a typed DataFrame, with ``request_id`` set for responses to requests.

        Blank lines are skipped, a malformed line fails the job with its file path, and a missing
        log reads as empty. There is no ordering across files, so ``line_no`` is a hash of the line:
        it is only a deterministic tiebreaker for predictions made in the same microsecond.
        """
        spark = self.location.spark
        if self.location.exists():
            raw_df = spark.read.text(self.location.path, recursiveFileLookup=True)
            lines = raw_df.selectExpr("value AS line_text", "_metadata.file_path")
        else:
            lines = formats.create_report_df(
                spark, [], "line_text string, file_path string"
            )
        parse_error = raise_error(
            concat(lit("damaged prediction log line in "), "file_path")
        )
        is_valid = when(col("kind") == "bad", parse_error).otherwise(
            col("kind") == "good"
        )
        return (
            log_lines.parse_lines(lines)
            .filter(is_valid)
            .select(
                xxhash64("line_text").alias("line_no"),
                *log_lines.LOG_FIELDS,
                "request_id",
            )
        )
