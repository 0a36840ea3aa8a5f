"""Compare two versions of a table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

ROWS_PER_TASK = 1_000_000


def compare_row_counts(
    left: DataFrame, right: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return each distinct row with ``left_copies`` and ``right_copies``; nulls compare equal.

    One shuffle covers both directions, whereas ``exceptAll`` would need one for each. Most rows are
    distinct, so map-side aggregation would only waste memory. Rows are repartitioned first, into
    enough partitions to keep each task small. ``row_count``, the total across both sides, only
    determines the number of partitions; pass it to avoid counting the inputs.
    """
    if row_count is None:
        row_count = left.count() + right.count()
    min_tasks = left.sparkSession.sparkContext.defaultParallelism
    df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    shuffled = df.repartition(
        max(min_tasks, math.ceil(row_count / ROWS_PER_TASK)), *left.columns
    )
    return shuffled.groupBy(*left.columns).agg(
        count_if("_left").alias("left_copies"),
        count_if(~col("_left")).alias("right_copies"),
    )
