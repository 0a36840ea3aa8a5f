"""Tests for the quality and toxicity models on held-out texts. All texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from curbcast.llm import quality, toxicity
from curbcast.llm.training import sample_labelled_docs, minimize
from tests.llm.support import (
    DOC_SCHEMA,
    TOXIC_WORDS,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def generate_graded_text(rng, grade):
    """Return text with all (grade 0), about half (1) or none (2) of its words as ``WORD!!``."""
    words = generate_text(rng, 120).split()
    return " ".join(w if rng.random() < grade / 2 else f"{w.upper()}!!" for w in words)


def generate_toxic_text(rng, num_toxic_words, num_words=120):
    return replace_random_words(
        rng, generate_text(rng, num_words), num_toxic_words, TOXIC_WORDS
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_graded_text(rng, doc_id % 3), 1 + 2 * (doc_id % 3))
        for doc_id in range(300)
    ]
    docs_df = create_df(
        spark,
        f"{DOC_SCHEMA}, grade int",
        [*rows, (300, None, 1), (301, "x", None), (None, "", 5)],
    )
    return quality.fit(docs_df, docs_df.union(docs_df), max_examples=250)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = Random(2)
    rows = [
        (n, generate_toxic_text(rng, 3 * (n % 5 == 0)), int(n % 5 == 0))
        for n in range(500)
    ]
    docs_df = create_df(
        spark,
        f"{DOC_SCHEMA}, toxic int",
        [*rows, (500, None, 0), (501, "", None), (None, "x", 1)],
    )
    return toxicity.fit(docs_df, docs_df.union(docs_df))


def test_quality_model_predicts_held_out_grades(spark, quality_model):
    rng = Random(3)
    rows = [(1 + 2 * (i % 3), generate_graded_text(rng, i % 3)) for i in range(150)]
    scored_rows = quality.score_quality(
        create_df(spark, DOC_SCHEMA, rows), quality_model, min_grade=3
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - row.doc_id) < 1 for row in scored_rows])
        >= 0.95
    )
    assert all((row.tail_probability > 0.5) == (row.doc_id >= 3) for row in scored_rows)
    assert (
        quality_model.grades.tolist() == [1, 3, 5]
        and np.diff(quality_model.thresholds) > 0
    )


def test_quality_filter_scores_full_text_and_preserves_other_columns(
    spark, quality_model
):
    rng = Random(4)
    good_text = generate_graded_text(rng, 2)
    bad_text = generate_graded_text(rng, 0)
    high_quality_rows = [
        (None, good_text, "a"),
        (1, good_text, "b"),
        (1, good_text, "b"),
        (2, f"{bad_text} {f'{good_text} ' * 900}", None),
    ]
    low_quality_rows = [
        (3, None, "c"),
        (4, "", "d"),
        (5, " \n", "e"),
        (6, f"{good_text} {f'{bad_text} ' * 900}", "f"),
    ]
    docs_df = create_df(
        spark,
        f"{DOC_SCHEMA}, expected_grade string",
        high_quality_rows + low_quality_rows,
    )
    assert (
        collect_sorted_rows(
            quality.filter_by_quality(docs_df, quality_model, min_grade=3)
        )
        == high_quality_rows
    )
    blank_scores_df = quality.score_quality(
        docs_df.filter("doc_id IN (3, 4, 5)"), quality_model, min_grade=3
    )
    assert (
        collect_sorted_rows(blank_scores_df, "expected_grade", "tail_probability")
        == [(1, 0)] * 3
    )


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    data = (rng.integers(40, size=200), rng.integers(9, size=200), rng.random(200))

    def objective(params):
        return quality._penalised_loss(params, *data, levels=np.arange(40) % 4, l2=0.3)

    params = rng.normal(size=12)
    numerical_gradient = [
        (objective(params + h)[0] - objective(params - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(12)
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)
    assert objective(minimize(objective, params))[1] == pytest.approx(0, abs=1e-3)


def test_toxicity_model_separates_held_out_toxic_and_clean_texts(toxicity_model):
    rng = Random(6)
    texts = pa.array(
        [generate_toxic_text(rng, num_toxic_words) for num_toxic_words in [0, 3] * 100]
    )
    scores = toxicity_model.probabilities(texts).to_numpy()
    assert scores[0::2].max() < 0.3 and (scores[1::2] >= toxicity.DEFAULT_CUTOFF).all()


def test_toxicity_filter_scores_full_text_and_preserves_other_columns(
    spark, toxicity_model
):
    rng = Random(7)
    long_text = generate_text(rng, 100_000)
    clean_rows = [
        (None, "", 1),
        (1, None, 2),
        (1, None, 2),
        (2, "?!", 3),
        (3, long_text, 4),
    ]
    toxic_rows = [
        (4, f"{long_text} {generate_toxic_text(rng, 12)}", 5),
        (5, "ZORCH, Grawlix! zorch.", 6),
    ]
    docs_df = create_df(spark, f"{DOC_SCHEMA}, score int", clean_rows + toxic_rows)
    assert (
        collect_sorted_rows(toxicity.drop_toxic(docs_df, toxicity_model)) == clean_rows
    )


def test_handles_single_class_missing_labels_and_empty_input(spark, caplog):
    docs_df = create_df(
        spark,
        f"{DOC_SCHEMA}, toxic int, grade int",
        [(n, f"word {n}", 0, 2) for n in range(9)],
    )
    assert toxicity.drop_toxic(docs_df, toxicity.fit(docs_df, docs_df)).count() == 9
    assert (
        quality.filter_by_quality(docs_df, quality.fit(docs_df, docs_df)).count() == 9
    )
    empty_df = docs_df.limit(0)
    assert (
        toxicity.drop_toxic(empty_df, toxicity.fit(empty_df, empty_df)).collect() == []
    )
    assert (
        quality.score_quality(empty_df, quality.fit(empty_df, empty_df)).collect() == []
    )
    assert (
        collect_sorted_rows(
            docs_df.select(toxicity.toxicity_score(toxicity.fit(docs_df, empty_df)))
        )
        == [(0.5,)] * 9
    )
    assert (
        quality.filter_by_quality(docs_df, quality.fit(docs_df, empty_df)).count() == 9
    )
    assert "has a rating" in caplog.text and "has a toxicity label" in caplog.text


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(500).select(
        expr("least(id, 400) AS doc_id"), lit("x").alias("text")
    )
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS label")
    samples = [
        collect_sorted_rows(sample_labelled_docs(df, labels_df, 50))
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
