"""Distributed connected components for graphs that are too large for one machine.

Nodes are hash-partitioned. In each round, every partition contracts the edges incident to its
nodes: a node points to its local root, the smallest connected node in its partition, and only that
node points to the component root. The root of even a huge component has one edge per partition, and
no task collects the component (Park et al., "Partition Aware Connected Component Computation").
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, bool_and, col, explode

from curbcast.llm.words import mix64
from curbcast.session import materialize

EDGES_PER_PARTITION = 500_000

_ROUND_SCHEMA = "a bigint, b bigint, a_part bigint, b_part bigint, component_id bigint, settled boolean"
# Rewiring both endpoints converges fastest on shallow graphs, but may double the edge count. Later
# rounds alternate between the larger endpoint ``a`` and the smaller endpoint ``b``.
_FIRST_ROUNDS = ("ab", "ab", "ab")
_LATER_ROUNDS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (smallest reachable id) for each node of edges ``a, b``.

    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")).distinct())
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(edges.count() / EDGES_PER_PARTITION))
    state = edges.mapInArrow(
        partial(_contract_edge_batches, parts=num_partitions), _ROUND_SCHEMA
    )
    for ends in chain(_FIRST_ROUNDS, cycle(_LATER_ROUNDS)):
        state = materialize(_run_contraction_round(state, num_partitions, ends))
        if state.agg(bool_and("settled")).first()[0] is not False:
            break
    return state.filter("component_id IS NOT NULL").select(
        col("a").alias("id"), "component_id"
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each row with the smallest index in its component, using in-memory union-find."""
    while True:
        a, b = labels[a], labels[b]
        needs_merge = a != b
        if not needs_merge.any():
            return labels
        a = a[needs_merge]
        b = b[needs_merge]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents


def _run_contraction_round(state: DataFrame, parts: int, ends: str) -> DataFrame:
    def contract_partition(key: tuple, edges: pa.Table) -> pa.Table:
        return _contract_edges(edges, parts, key[0].as_py(), ends)

    endpoint_partitions = explode(array_distinct(array("a_part", "b_part"))).alias(
        "part"
    )
    replicated_edges = state.filter(col("a") != col("b")).select(
        "a", "b", endpoint_partitions
    )
    return replicated_edges.groupBy("part").applyInArrow(
        contract_partition, _ROUND_SCHEMA
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        yield from _contract_edges(edges, parts, own_part=-1, ends="ab").to_batches()


def _contract_edges(
    edges: pa.Table | pa.RecordBatch, parts: int, own_part: int, ends: str
) -> pa.Table:
    endpoint_ids = np.concatenate(
        [edges["a"].to_numpy(), edges["b"].to_numpy()]
    ).astype(np.int64)
    nodes, node_indices = np.unique(endpoint_ids, return_inverse=True)
    endpoints = dict(zip("ab", np.split(node_indices, 2)))
    partition = (mix64(nodes) % np.uint64(parts)).astype(np.int64)
    root = merge_labels(np.arange(len(nodes)), endpoints["a"], endpoints["b"])
    # A cross-partition edge has converged once its smaller endpoint is the root in both partitions.
    boundary_nodes = endpoints["b"][
        partition[endpoints["a"]] != partition[endpoints["b"]]
    ]
    converged = np.array_equal(root[boundary_nodes], boundary_nodes)

    is_rewired = partition == own_part
    for name in ends:
        is_rewired[endpoints[name]] = True
    source = np.flatnonzero(is_rewired)
    root = root[source]
    _, first_index, inverse = np.unique(
        root * parts + partition[source], return_index=True, return_inverse=True
    )
    local_root = source[first_index[inverse]]
    target = np.where(local_root == source, root, local_root)
    return pa.table(
        {
            "a": nodes[source],
            "b": nodes[target],
            "a_part": partition[source],
            "b_part": partition[target],
            "component_id": pa.array(nodes[root], mask=partition[source] != own_part),
            "settled": np.full(len(source), converged),
        }
    )
