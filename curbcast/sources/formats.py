"""Lossless reading and writing of Parquet, CSV and JSON Lines directories."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.session import (
    MIN_PARTITION_SIZE_CONF,
    default_setting,
    new_scratch_folder,
)
from curbcast.sources.files import Location

# Spark's CSV defaults truncate timestamps to milliseconds, trim strings and split on quoted newlines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 500_000,
}
# Caps file listing parallelism; otherwise Spark launches one task per directory in large listings.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def save(
    frame: DataFrame,
    folder: Location,
    file_format: str = "parquet",
    split_by: str | None = None,
) -> None:
    """Write a DataFrame losslessly, failing if the directory already exists."""
    options = _CSV_OPTIONS | _CSV_WRITE_OPTIONS if file_format == "csv" else {}
    with default_setting(frame.sparkSession, *MIN_PARTITION_SIZE_CONF):
        frame.write.save(folder.path, file_format, "error", split_by, **options)


def write_atomic(
    frame: DataFrame, target: Location, file_format: str = "parquet"
) -> None:
    """Write to a staging directory, then rename it to ``target`` once complete."""
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    staged = target.staging()
    save(frame, staged, file_format)
    staged.move_to(target)


def write_and_read_back(
    frame: DataFrame, target: Location, file_format: str = "parquet"
) -> DataFrame:
    """Write to a new directory and return a DataFrame that reads from it."""
    write_atomic(frame, target, file_format)
    return read_folders(target.spark, [target], frame.schema, file_format)


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame in the shared scratch directory so it survives executor loss.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    folder = Location(frame.sparkSession, new_scratch_folder(frame.sparkSession))
    save(frame, folder)
    return read_folders(frame.sparkSession, [folder], frame.schema)


def read_folders(
    spark: SparkSession,
    folders: Sequence[Location],
    schema: StructType | str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the output of :func:`save`. With no folders, return an empty DataFrame with ``schema``."""
    if not folders:
        return create_report_df(spark, [], schema)
    # An empty CSV field is null and "" is an empty string. The reader distinguishes them only if
    # the empty string is mapped to a sentinel value.
    sentinel = uuid.uuid4().hex
    if file_format == "csv":
        options |= {**_CSV_OPTIONS, "emptyValue": sentinel}
    paths = [folder.path for folder in folders]
    with default_setting(
        spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)
    ):
        frame = spark.read.load(paths, file_format, schema, **options)
    if file_format != "csv":
        return frame
    string_cols = [name for name, dtype in frame.dtypes if dtype == "string"]
    return frame.withColumns(
        {
            name: when(frame[name] == sentinel, "").otherwise(frame[name])
            for name in string_cols
        }
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from report rows. Missing keys become null; extra keys are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return (
            spark.range(1).select(inline(array(lit(None).cast(struct_type)))).limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
