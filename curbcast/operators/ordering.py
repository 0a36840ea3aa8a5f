"""Order-dependent operations that avoid sorting a table or a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from curbcast.functions import clock
from curbcast.session import materialize

_NUM_SALT_BUCKETS = 64


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_cols`` descending.

    Each task emits only its local top rows. These are then ranked within salt buckets, so a group's
    final ranking processes a bounded number of rows regardless of the number of tasks.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*map(desc, order_cols))
        ranked = candidates.withColumn("_rank", row_number().over(window))
        return ranked.filter(col("_rank") <= n).drop("_rank")

    salted = df.withColumn("_heat", spark_partition_id() % _NUM_SALT_BUCKETS)
    return keep_top_n(keep_top_n(salted, *group_cols, "_heat"), *group_cols).drop(
        "_heat"
    )


def with_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by ``order_cols`` and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is materialized to keep them stable across retries.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def forward_fill(
    df: DataFrame,
    order_cols: Sequence[str],
    values: dict[str, Column],
    own_row: bool = True,
) -> DataFrame:
    """Forward-fill each of ``values`` with its last non-null value across the whole DataFrame.

    ``df`` needs a ``block`` column that is non-decreasing in ``order_cols``. Blocks are filled in
    parallel, and only one row per block is used to carry values into later blocks. If ``own_row``
    is False, only strictly preceding rows are considered.
    """
    sort_key = struct(*order_cols)
    last_per_block = df.groupBy("block").agg(
        *[
            max_by(v, when(v.isNotNull(), sort_key)).alias(name)
            for name, v in values.items()
        ]
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_per_block.select(
        "block",
        *[last(name, True).over(preceding_blocks).alias(f"_{name}") for name in values],
    )
    frame_bounds = (Window.unboundedPreceding, 0 if own_row else -1)
    window = Window.partitionBy("block").orderBy(*order_cols).rowsBetween(*frame_bounds)
    filled = df.withColumns(
        {name: last(v, True).over(window) for name, v in values.items()}
    )
    return (
        filled.join(carryover, "block")
        .withColumns({name: coalesce(name, f"_{name}") for name in values})
        .drop(*[f"_{name}" for name in values])
    )


def time_slots(span: DataFrame, seconds: int, output_col: str) -> DataFrame:
    """Generate slot start times from a one-row span's ``first`` to ``last``; empty if null."""
    days = explode(sequence(to_date("first"), to_date("last")))
    offsets = explode(sequence(lit(0), lit(86_400 - seconds), lit(seconds)))
    return (
        span.withColumn("day", days)
        .repartition(span.sparkSession.sparkContext.defaultParallelism, "day")
        .withColumn("offset", offsets)
        .withColumn(
            output_col, clock.add_seconds(clock.start_of_day("day"), col("offset"))
        )
        .filter(col(output_col).between(col("first"), col("last")))
        .select(output_col)
    )
