"""Parse, validate and serialize prediction logs in JSON Lines format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from curbcast.functions import clock, json_fields, text
from curbcast.operators.joins import join_lookup

# Fields required in every log line. The response to a request also includes its request_id.
LOG_FIELDS = (
    "logged_at",
    "zone_id",
    "target_datetime",
    "predicted_trip_count",
    "model_name",
    "model_version",
    "model_alias",
    "run_id",
)


def _parse_typed_fields(line: Column) -> dict[str, Column]:
    version = line["model_version"]
    return {
        "logged_at": text.parse_iso_utc_time(json_fields.as_text(line["logged_at"])),
        "zone_id": json_fields.as_integer(line["zone_id"]),
        "target_datetime": text.parse_iso_local_time(
            json_fields.as_text(line["target_datetime"])
        ),
        "predicted_trip_count": json_fields.as_number(line["predicted_trip_count"]),
        "model_name": json_fields.as_string(line["model_name"]),
        "model_version": coalesce(
            json_fields.as_string(version),
            json_fields.as_integer(version).cast("string"),
        ),
        "model_alias": json_fields.as_string(line["model_alias"]),
        "run_id": json_fields.as_string(line["run_id"]),
        "request_id": json_fields.as_integer(line["request_id"]),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and set ``kind`` to good, blank or bad.

    A good line is a single JSON object with every required field correctly typed. Key order and
    extra keys are ignored. ``logged_at`` must include an offset and is converted to UTC.
    """
    keys = (*LOG_FIELDS, "request_id")
    parsed = lines.withColumn(
        "_object", json_fields.parse_object(col("line_text"), keys)
    )
    has_required_fields = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in LOG_FIELDS)
    )
    kind = (
        when(has_required_fields, "good")
        .when(col("line_text").rlike(r"\A[ \t]*\z"), "blank")
        .otherwise("bad")
    )
    typed = parsed.withColumns(_parse_typed_fields(col("_object")))
    # The generator blocks predicate pushdown, so downstream filters don't re-parse the line.
    record = struct(*LOG_FIELDS, "request_id", kind.alias("kind"))
    return typed.select(*lines.columns, inline(array(record)))


def validate_log_files(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, first bad line and validation status."""

    def count_lines(kind: str) -> Column:
        return count_if(col("kind") == kind)

    status = when(count_lines("bad") > 0, "failed").when(
        count_lines("good") == 0, "empty"
    )
    return parsed.groupBy("file_id").agg(
        *[
            count_lines(kind).alias(f"{kind}_lines")
            for kind in ("good", "blank", "bad")
        ],
        F.min(when(col("kind") == "bad", col("line_no"))).alias("first_bad_line"),
        status.otherwise("ok").alias("status"),
    )


def filter_valid_predictions(parsed: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Return valid lines, excluding those from failed files. Duplicates are kept."""
    valid = parsed.filter(col("kind") == "good").select(
        "file_id", "line_no", *LOG_FIELDS
    )
    return join_lookup(
        valid, failed_files.select("file_id"), ["file_id"], "left_anti", "line_no"
    )


def to_log_records(predictions: DataFrame) -> DataFrame:
    """Select the log fields and format timestamps as ISO strings for the JSON writer."""
    optional_cols = {"request_id"}.intersection(predictions.columns)
    return predictions.select(*LOG_FIELDS, *optional_cols).withColumns(
        {
            "logged_at": concat(clock.iso_text(col("logged_at")), lit("+00:00")),
            "target_datetime": clock.iso_text(col("target_datetime")),
        }
    )
