"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_substr,
)
from pyspark.sql.types import StructType

from curbcast import schemas
from curbcast.errors import MissingDataError
from curbcast.functions import text
from curbcast.sources.files import Location

_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class InputTables:
    """A directory of input tables, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> Location:
        """Return a table's location, raising an error if it does not exist."""
        location = Location(self.spark, str(self.folder)) / f"{name}.parquet"
        if not location.exists():
            raise MissingDataError(f"the input table {location} does not exist")
        return location

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        A declared column missing from the files would silently read as null, so the file schema
        is checked for required columns first.
        """
        path = self.location(name).path
        df = self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)
        required = schemas.REQUIRED_COLUMNS.get(name, df.columns)
        schemas.require_columns(self.spark.read.parquet(path), required, name)
        return df

    def read_to_parse(self, name: str) -> DataFrame:
        """Read a table of strings that are far more expensive to parse than to scan.

        Small tables have too few row groups to use every core, so they are repartitioned first.
        """
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = self.location(name).size() < parallelism * _ROW_GROUP_BYTES
        return df.repartition(parallelism) if is_small else df

    def stream(self, name: str, max_bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
        location = self.location(name)
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{location.path[:-1]}[t]" if location.is_file() else location.path
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)


def read_monthly_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded trip files named like ``*_2025-01.parquet`` into the ``taxi_trips`` schema.

    The month is parsed from each file name. Declared columns missing from the files, such as the
    arrival time, are filled with nulls, and extra columns are kept at the end.
    """
    raw_df = spark.read.parquet(path, mergeSchema=True)
    schemas.require_columns(
        raw_df, ("tpep_pickup_datetime", "pulocationid"), "the trip files"
    )
    month = regexp_substr(col("_metadata.file_name"), lit(r"\d{4}-\d\d(?=\.parquet$)"))
    file_name_error = raise_error(
        lit("a trip file's name must end with YYYY-MM.parquet")
    )
    source_cols = {name.lower(): col(name) for name in raw_df.columns}
    source_cols["source_month"] = coalesce(month, file_name_error)
    declared_cols = [
        source_cols.pop(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schemas.INPUT_SCHEMAS["taxi_trips"])
    ]
    return raw_df.select(*declared_cols, *source_cols.values())


def read_monthly_trip_csv(files_by_month: Mapping[str, Location]) -> DataFrame:
    """Read ``source_month``, pickup time and pickup zone from one CSV dataset per month.

    Columns are resolved by header name, and unparseable values become null. Fields may contain
    quoted newlines, so files are not splittable; supply a large month as multiple files.
    """

    def read_month(month: str, file: Location) -> DataFrame:
        reader = file.spark.read.options(header=True, escape='"', multiLine=True)
        raw_df = reader.csv(file.path, enforceSchema=False)
        schemas.require_columns(
            raw_df, ("tpep_pickup_datetime", "PULocationID"), file.path
        )
        zone = col("PULocationID")
        return raw_df.select(
            lit(month).alias("source_month"),
            text.clock_time(col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
            coalesce(zone.try_cast("bigint"), text.zone_number(zone)).alias(
                "pulocationid"
            ),
        )

    return reduce(
        DataFrame.union, map(read_month, files_by_month, files_by_month.values())
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV of ``LocationID``, ``Borough`` and ``Zone`` into the ``zone_lookup`` schema.

    A non-integer ID fails the job. The file is read as a single split, which ensures that
    ``line_no`` follows file order.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    schemas.require_columns(raw_df, ("LocationID", "Borough", "Zone"), "the zone list")
    parse_error = raise_error(concat_ws(" ", lit("unreadable zone id"), "LocationID"))
    return raw_df.select(
        monotonically_increasing_id().alias("line_no"),
        coalesce(col("LocationID").try_cast("bigint"), parse_error).alias("locationid"),
        col("Borough").alias("borough"),
        col("Zone").alias("zone_name"),
    )
