"""Tests for connected components and salted joins on skewed data."""

from itertools import pairwise
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from curbcast.llm import joins
from curbcast.llm.components import connected_components
from curbcast.session import default_setting
from tests.llm.support import find_connected_components
from tests.support import create_df, collect_sorted_rows

EDGE_SCHEMA = "a bigint, b bigint"


def test_finds_components_in_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [*pairwise(range(100)), *pairwise(rng.sample(range(1000, 1100), 100))]
    edges += [(2500, leaf) for leaf in range(2000, 3000)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    edges += [(-(2**63), 2**63 - 1)] * 2
    edges = [(a, b) for a, b in edges if a != b]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, EDGE_SCHEMA, [*edges, (7777, 7777), (None, 1)])
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_join_salts_hot_key_when_summaries_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(30_000).withColumn("key", expr("if(id < 29000, 0, id)"))
    summaries_df = skewed_df.groupBy("key").agg(
        count("*").alias("size"), joins.collect_salt_mask("id")
    )
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined_df = joins.join_group_summaries(skewed_df, summaries_df, ["key"], "id")
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("size"))
            .collect()
        )
    assert sum(row[2] for row in partition_stats) == 29_000**2 + 1000
    assert max(row[1] for row in partition_stats) < 30_000 / 3
