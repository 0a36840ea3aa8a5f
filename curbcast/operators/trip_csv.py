"""Parse delivered CSV files, given as one row per line, and validate daily batches.

Each file has its own header, so column order may vary between files. Fields are not quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    split,
    to_date,
    trim,
    try_element_at,
    when,
)

from curbcast.functions import text
from curbcast.operators.joins import join_lookup

# Required header names, which must match exactly.
ZONE_COLUMN = "PULocationID"
TIME_COLUMN = "tpep_pickup_datetime"


def _is_non_blank(line_col: str) -> Column:
    return trim(line_col) != ""


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's time and zone column positions and any missing required columns."""
    files = lines.groupBy("file_id").agg(
        min_by("batch_date", "line_no").alias("batch_date"),
        min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("header_line"),
        count_if(_is_non_blank("line_text")).alias("filled_lines"),
    )
    header_fields = split("header", ",")
    missing_cols = array_except(lit([ZONE_COLUMN, TIME_COLUMN]), header_fields)
    return files.select(
        "file_id",
        "batch_date",
        "header_line",
        array_position(header_fields, TIME_COLUMN).cast("int").alias("time_cell"),
        array_position(header_fields, ZONE_COLUMN).cast("int").alias("zone_cell"),
        size(header_fields).alias("column_count"),
        nullif(array_join(missing_cols, ", "), lit("")).alias("missing_columns"),
        (size(missing_cols) == 0).alias("accepted"),
        (col("filled_lines") - _is_non_blank("header").cast("int")).alias(
            "record_count"
        ),
    )


def summarize_delivered_batches(headers: DataFrame) -> DataFrame:
    """Return one row per delivered batch date, ``accepted`` only if all of its files are."""
    return headers.groupBy("batch_date").agg(bool_and("accepted").alias("accepted"))


def parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse pickups from accepted files, setting only malformed or missing fields to null."""
    layouts = headers.filter("accepted").select(
        "file_id", "header_line", "time_cell", "zone_cell"
    )
    records = join_lookup(
        lines.filter(_is_non_blank("line_text")),
        layouts,
        ["file_id"],
        "inner",
        spread_by="line_no",
        condition=col("line_no") > col("header_line"),
    )
    extracted = records.withColumn("cells", split("line_text", ",")).withColumns(
        {
            name: trim(try_element_at("cells", name))
            for name in ("time_cell", "zone_cell")
        }
    )
    return extracted.select(
        "file_id",
        "line_no",
        "batch_date",
        text.clock_time(col("time_cell")).alias("pickup_time"),
        text.zone_number(col("zone_cell")).alias("zone_id"),
    )


def validate_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Label each batch ``valid`` or with the first failed check that prevents its aggregation.

    ``records`` are pickups with their ``batch_date``. ``batches`` has one row per date to validate,
    with ``accepted`` false for missing columns and null if nothing was delivered. An invalid record
    fails only its own batch. Row and zone counts are reported only for valid batches.
    """
    batch_stats = records.groupBy("batch_date").agg(
        count("*").alias("row_count"),
        count_distinct("zone_id").alias("zone_count"),
        bool_or(isnull("pickup_time")).alias("invalid_time"),
        bool_or(to_date("pickup_time") != col("batch_date")).alias("wrong_date"),
        bool_or(isnull("zone_id")).alias("missing_zone"),
    )
    status = (
        when(isnull("accepted"), "missing")
        .when(~col("accepted"), "missing_columns")
        .when(isnull("row_count"), "empty")
        .when(col("invalid_time"), "invalid_time")
        .when(col("wrong_date"), "wrong_date")
        .when(col("missing_zone"), "missing_zone")
        .otherwise("valid")
    )
    count_cols = [
        when(status == "valid", col(c)).alias(c) for c in ("row_count", "zone_count")
    ]
    batches_with_stats = batches.join(batch_stats, "batch_date", "left")
    return batches_with_stats.select("batch_date", status.alias("status"), *count_cols)
