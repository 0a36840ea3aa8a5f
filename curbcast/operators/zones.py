"""Select the zones to forecast from the zone lookup table."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by

from curbcast import schemas

DEFAULT_BOROUGH = "Manhattan"


def in_borough(borough: str) -> Column:
    """Return a case-insensitive match on the borough name. Whitespace is not trimmed."""
    return col("borough").rlike(rf"(?iu)\A{re.escape(borough)}\z")


def get_borough_zones(lookup: DataFrame, borough: str = DEFAULT_BOROUGH) -> DataFrame:
    """Return the borough's zones, deduplicated by ID and keeping the first name listed."""
    schemas.require_columns(
        lookup, schemas.REQUIRED_COLUMNS["zone_lookup"], "the zone list"
    )
    return (
        lookup.filter(in_borough(borough))
        .groupBy(col("locationid").cast("bigint").alias("zone_id"))
        .agg(
            min_by("zone_name", "line_no").alias("zone_name"),
            count("*").alias("listed_count"),
        )
    )
