"""Tests for embedding near-duplicate detection, checked against exact all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.errors import DataError
from curbcast.llm import embeddings, proximity_graph
from curbcast.llm.embeddings import GraphParams
from tests.llm.support import find_connected_components
from tests.support import create_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors(singles, crowd, spread=0.1):
    """Return random vectors, neighbours around the threshold, a cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(singles, 32))
    neighbours = base[: singles // 3] + 0.38 * rng.normal(size=(singles // 3, 32))
    cluster = base[-1] + spread * rng.normal(size=(crowd, 32))
    return rng.permutation(
        np.vstack([base, neighbours, cluster, cluster[:20], base[:20]])
    ).astype("f4")


def generate_vector_pairs(count, cosine):
    """Return random unit vectors, followed by one neighbour each at the given cosine similarity."""
    base, orthogonal = map(unit, np.random.default_rng(2).normal(size=(2, count, 64)))
    orthogonal = unit(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])


def create_single_label_df(spark, vectors, ids=None):
    indexed_vectors = zip(ids or range(len(vectors)), vectors.tolist())
    return create_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in indexed_vectors],
    )


@pytest.mark.parametrize("spread", [0.1, 0.19], ids=["tight crowd", "frayed crowd"])
def test_sharded_search_has_high_recall_and_no_false_positives(spark, spread):
    vectors = generate_vectors(singles=900, crowd=500, spread=spread)
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    normalized = unit(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = embeddings.near_duplicates(
        create_df(spark, VECTOR_SCHEMA, rows), GraphParams(shard_rows=64, fanout=16)
    )
    ids, degrees, component_ids, _, recall = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    expected_degrees = adjacency.sum(axis=1)
    assert (
        ids.tolist() == list(expected_components)
        and (degrees <= expected_degrees).all()
    )
    assert degrees.sum() >= 0.99 * expected_degrees.sum()
    assert (degrees == expected_degrees)[
        (expected_degrees > 0) & (expected_degrees < 5)
    ].mean() >= 0.95
    assert all(
        expected_components[component_id] == expected_components[vec_id]
        for vec_id, component_id in zip(ids, component_ids)
    )
    assert (
        component_ids == list(expected_components.values())
    ).mean() >= 0.99 and recall[0] >= 0.95


def test_search_skips_pairs_within_dense_cluster(spark, monkeypatch):
    original_search = embeddings._search
    tile_row_counts = []

    def spy_search(df, params):
        tile_row_counts.append(df.groupBy().sum("others").first()[0])
        return original_search(df, params)

    monkeypatch.setattr(embeddings, "_search", spy_search)
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(generate_vectors(singles=300, crowd=3000).tolist())
    ]
    result_df = embeddings.near_duplicates(
        create_df(spark, VECTOR_SCHEMA, rows), GraphParams(shard_rows=64)
    )
    assert result_df.filter("n_links = 3020").count() == 3021
    assert tile_row_counts[0] < 6 * len(rows)


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    rows += [(33, [1.0, 0.0, 0.0], 1), (34, [0.929, -0.3701], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [3e38, 0.0], 1),
        (2, [0.931, 0.365], 1),
        (2, [0.931, 0.365], 1),
        (3, [0.75, 0.66], 1),
    ]
    vectors_df = create_df(
        spark,
        f"{VECTOR_SCHEMA}, key string, n_links int",
        [*rows, (None, [1.0, 0.0], 1)],
    )
    expected_connected = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 2, 1, False),
    ]
    assert collect_sorted_rows(
        embeddings.near_duplicates(vectors_df), *RESULT_COLUMNS
    ) == [(None, 0, None, True), *expected_connected, *expected_singletons]


def test_handles_empty_input(spark):
    assert (
        embeddings.near_duplicates(create_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )


def test_low_recall_retries_with_wider_beam_then_raises(spark, monkeypatch):
    original_search = embeddings._search
    beam_widths = []

    def search_with_no_results(df, params):
        beam_widths.append(params.beam)
        return original_search(df, params).limit(0)

    monkeypatch.setattr(embeddings, "_search", search_with_no_results)
    with pytest.raises(DataError, match="only 0.0%"):
        embeddings.near_duplicates(
            create_df(spark, VECTOR_SCHEMA, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)])
        )
    assert beam_widths == [16, 32, 64]


def test_deeper_tree_finds_near_threshold_pairs_without_retry(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_ATTEMPTS", 1)
    vectors_df = create_single_label_df(
        spark, generate_vector_pairs(2000, cosine=0.935)
    )
    result_df = embeddings.near_duplicates(
        vectors_df, GraphParams(shard_rows=64, fanout=32)
    )
    assert result_df.filter("n_links = 1").count() >= 0.995 * 4000


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(spark, monkeypatch):
    original_search = embeddings._search
    monkeypatch.setattr(
        embeddings, "_search", lambda *args: original_search(*args).filter("a >= 10")
    )
    monkeypatch.setattr(embeddings, "_ATTEMPTS", 1)
    cluster = 1 + 0.05 * np.random.default_rng(3).normal(size=(150, 64))
    with pytest.raises(DataError, match="only 0.0%"):
        embeddings.near_duplicates(
            create_single_label_df(
                spark, np.vstack([generate_vector_pairs(5, cosine=0.95), cluster])
            )
        )


@pytest.mark.parametrize(
    "ids", [range(3000), range(1, 6000, 2)], ids=["dense ids", "odd ids"]
)
def test_audit_sample_scales_with_row_count_and_covers_all_blocks(
    spark, monkeypatch, ids
):
    original_audit = embeddings._audit
    audited_rows = []

    def spy_audit(exact_df, *args):
        audited_rows.extend(collect_sorted_rows(exact_df, "true_links", "neighbours"))
        return original_audit(exact_df, *args)

    monkeypatch.setattr(embeddings, "_audit", spy_audit)
    monkeypatch.setattr(embeddings, "_AUDIT_BLOCK_VALUES", 40 * 64)
    vectors_df = create_single_label_df(
        spark, generate_vector_pairs(1500, cosine=0.99), ids
    )
    embeddings.near_duplicates(vectors_df, GraphParams(audit_queries=5))
    assert set(audited_rows) == {(1, 1)}
    assert len(audited_rows) == pytest.approx(60, abs=0 if ids.step == 1 else 20)


def test_recall_is_null_when_no_edges_are_audited(spark):
    result_df = embeddings.near_duplicates(create_single_label_df(spark, np.eye(2)))
    assert collect_sorted_rows(result_df, "audited_recall") == [(None,), (None,)]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 12, 14, -20, -22])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    graph = proximity_graph.robust_prune(
        vectors, np.tile(np.arange(6), (6, 1)), 3, alpha=1.2
    )
    assert graph[0].tolist() == [1, 4, -1]


def test_range_search_from_medoids_finds_neighbours_of_unindexed_queries():
    vectors, queries = np.split(unit(generate_vectors(singles=900, crowd=500)), [1000])
    adjacency = proximity_graph._to_adjacency_matrix(
        proximity_graph.build_graph(vectors, 16, 16, 1.2)
    )
    actual_counts = proximity_graph.range_search(
        vectors, adjacency, queries, 0.9, beam=16
    ).sum(axis=1)
    expected_counts = (queries @ vectors.T >= 0.9).sum(axis=1)
    assert (
        expected_counts.max() > 100
        and (actual_counts == expected_counts)[expected_counts > 0].mean() >= 0.95
    )
