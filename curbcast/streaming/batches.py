"""Helpers for micro-batch processing with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbcast.errors import MissingDataError
from curbcast.sources.files import Location


def build_foreach_batch_writer(
    stream: DataFrame, folder: Location, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``handler`` with each micro-batch and its batch ID.

    Existing output without a checkpoint is rejected, since all input would be double-counted.
    """
    checkpoint = folder / "checkpoint"
    if folder.names() and not checkpoint.exists():
        raise MissingDataError(
            f"{folder} has output but no checkpoint; start in a new folder"
        )
    return stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint.path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
