"""Readers that load raw text files as DataFrames with one row per line."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    regexp_extract,
)

from curbcast.operators.joins import join_lookup
from curbcast.sources.formats import scratch_table


def read_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read files recursively as ``file_id``, 1-based ``line_no``, ``line_text`` and ``file_path``.

    Large files are read in parallel blocks. Each task numbers its own lines, and cumulative block
    line counts convert those IDs to line numbers, which avoids sorting a file in a single task.
    ``file_filter`` is a predicate on ``_metadata``; files that do not match are never opened.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    # Materialize the generated IDs, since a second scan might split the files differently.
    lines = scratch_table(
        (raw_df if file_filter is None else raw_df.filter(file_filter)).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
            "_metadata.file_path",
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("size"), F.max("serial").alias("last"))
        .select("file_id", "block", (cumulative_lines - col("last")).alias("shift"))
    )
    joined_df = join_lookup(
        lines, offsets, ["file_id", "block"], "inner", spread_by="serial"
    )
    return joined_df.selectExpr(
        "file_id", "serial + shift AS line_no", "line_text", "file_path"
    )


def read_daily_csv_lines(
    spark: SparkSession, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read daily CSV files into the ``trip_csv_lines`` schema, optionally filtered by date.

    ``batch_date`` is the last ``YYYY-MM-DD`` in the path, in either the file or a directory name.
    """

    def parse_batch_date(path_col: str) -> Column:
        parsed = regexp_extract(path_col, r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date")
        return coalesce(
            parsed, raise_error(concat(lit("no date in the path "), path_col))
        )

    file_filter = (
        None
        if days is None
        else parse_batch_date("_metadata.file_path").isin(list(days))
    )
    lines = read_lines(spark, path, file_filter).withColumn(
        "batch_date", parse_batch_date("file_path")
    )
    return lines.select("file_id", "batch_date", "line_no", "line_text")
