"""Spark session configuration and shared scratch storage.

Results do not depend on the session time zone, and the SQL settings of a caller-provided session
are preserved.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Hourly counts compress to a few bytes per row, so Spark's default minimum partition size of 1 MB
# would leave most cores idle.
MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "64k",
)

_SPARK_CONF = (
    ("spark.sql.session.timeZone", "UTC"),
    ("spark.sql.adaptive.enabled", "true"),
    ("spark.sql.adaptive.skewJoin.enabled", "true"),
    MIN_PARTITION_SIZE_CONF,
    # Jobs run many short queries, so cache their generated code and disable call-site capture.
    ("spark.sql.codegen.cache.maxEntries", "2000"),
    ("spark.python.sql.dataFrameDebugging.enabled", "false"),
    # Streams create checkpoints in every micro-batch; let Spark clean up unreferenced ones.
    ("spark.cleaner.referenceTracking.cleanCheckpoints", "true"),
    ("spark.ui.enabled", "false"),
)


def session_builder(app_name: str = "curbcast") -> SparkSession.Builder:
    """Return a builder configured for these jobs. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=dict(_SPARK_CONF))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless it is already set. Use only for performance tuning."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="curbcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/curbcast-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    with default_setting(frame.sparkSession, *MIN_PARTITION_SIZE_CONF):
        return frame.checkpoint()


def run_concurrently(spark: SparkSession, job: Callable, arguments: Sequence) -> list:
    """Call ``job`` on each argument in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]
