"""Exact and approximate quantiles of groups that may be too large for one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    percentile_approx,
    when,
)

# The sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 2000
_BANDS_PER_DOUBLING = 256


def approximate_quantiles(
    value_col: str, probabilities: dict[str, float]
) -> list[Column]:
    """Return aggregates that estimate the named quantiles from one bounded, mergeable sketch."""
    sketch = percentile_approx(value_col, list(probabilities.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute ``row_count`` and the named, linearly interpolated quantiles for each group.

    Values must be non-negative. Spark's ``percentile`` holds a group's distinct values in one
    task's memory, so this counts them in narrow logarithmic bands instead. Cumulative counts
    identify the bands containing the required ranks, and only those are sorted, each independently.
    """
    band = coalesce(floor(log2(value_col) * _BANDS_PER_DOUBLING), lit(-(2**31)))
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", band)
    )

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("n").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("n")

    def contains_rank(rank: Column) -> Column:
        return (col("start") <= rank) & (rank < col("start") + col("n"))

    ranks = {name: p * (col("row_count") - 1) for name, p in probabilities.items()}
    adjacent_ranks = [
        round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)
    ]
    required_bands = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("start", count_preceding_rows(group_cols, "band"))
        .withColumn("row_count", F.sum("n").over(Window.partitionBy(*group_cols)))
        .filter(reduce(or_, map(contains_rank, adjacent_ranks)))
        .drop("n")
    )
    ranked_values = value_counts.join(required_bands, [*group_cols, "band"]).withColumn(
        "start", col("start") + count_preceding_rows([*group_cols, "band"], value_col)
    )

    def interpolate_at_rank(rank: Column) -> Column:
        low = F.max(when(contains_rank(floor(rank)), col(value_col)))
        high = F.max(when(contains_rank(ceil(rank)), col(value_col)))
        return low + (high - low) * (rank - floor(rank))

    return ranked_values.groupBy(*group_cols, "row_count").agg(
        *[interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()]
    )
