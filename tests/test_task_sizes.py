"""Test that larger inputs increase the task count rather than the task size."""

from pathlib import Path

from pyspark.sql.functions import expr, spark_partition_id

from curbcast.operators import comparison
from curbcast.session import default_setting
from curbcast.sources import datasets, formats
from tests.support import create_df, collect_sorted_rows


def test_comparison_bounds_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(comparison, "ROWS_PER_TASK", 1000)
    counts_df = comparison.compare_row_counts(
        spark.range(20_000), spark.range(5, 20_005)
    )
    partition_sizes_df = counts_df.groupBy(spark_partition_id()).agg(
        expr("sum(left_copies + right_copies)")
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1200
    assert counts_df.filter("left_copies != right_copies").count() == 10


def test_comparison_matches_nulls_signed_zeros_and_nans(spark):
    left_df = create_df(spark, "x double", [(None,), (0.0,), (float("nan"),)])
    right_df = left_df.select((-left_df.x).alias("x"))
    counts_df = comparison.compare_row_counts(
        left_df, right_df.union(right_df), 40 * comparison.ROWS_PER_TASK
    )
    assert collect_sorted_rows(counts_df, "left_copies", "right_copies") == [(1, 2)] * 3


def test_write_without_shuffle_uses_small_input_splits(spark, folder, monkeypatch):
    config_key = datasets.SMALL_SPLITS[0]
    monkeypatch.setattr(datasets, "SMALL_SPLITS", (config_key, "1m"))
    source_df = formats.write_and_read_back(
        spark.range(600, numPartitions=6), folder / "source"
    )
    target = datasets.Dataset(
        folder / "copy", "id bigint", "id % 2", layout=datasets.WriteLayout.AS_READ
    )
    with default_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        target.publish(source_df)
    assert len([*Path(target.location.path).rglob("part=0/*.parquet")]) == 6
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(source_df)
    assert spark.conf.get(config_key, None) is None
