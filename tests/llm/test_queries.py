"""Test the corpus queries on the shared tables and the pipeline on synthetic data."""

import html
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from curbcast.llm import queries
from tests.llm.support import TOXIC_WORDS, replace_random_words, generate_text
from tests.support import assert_matches_sql, data_dir, create_df, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "score label kept id count docs special suspect text_hash salts item a.b".split()
)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["archive", "near duplicates"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


def test_page_texts_extracts_article_text(spark, tables):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(queries.read_table(spark, tables, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, tables)) == expected


@pytest.mark.parametrize(
    ("query", "is_right", "least"),
    [
        (queries.quality_scores, "kept = (quality = 1)", 0.97),
        (queries.toxicity_scores, "predicted = toxic", 0.92),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, tables, query, is_right, least):
    labels_df = queries.read_table(spark, tables, "labels").filter(
        queries.is_held_out()
    )
    scored_df = query(spark, tables).join(labels_df, "doc_id")
    assert scored_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least


def write_tables(spark, folder, texts, labels, benchmark_items):
    doc_rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    schemas = {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for (name, schema), rows in zip(
        schemas.items(), (doc_rows, labels, [*enumerate(benchmark_items)])
    ):
        df = create_df(spark, schema, rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_keeps_exactly_the_clean_documents(spark, tmp_path):
    # Synthetic data: clean, toxic, low-quality, duplicate and benchmark-contaminated documents.
    rng = Random(1)
    clean = [generate_text(rng, 150) for _ in range(200)]
    benchmark_item = generate_text(rng, 20)
    toxic = [
        replace_random_words(rng, generate_text(rng, 150), 4, TOXIC_WORDS)
        for _ in range(80)
    ]
    low_quality = [
        generate_text(rng, 150).upper().replace(" ", "!! ") for _ in range(40)
    ]
    labels = [
        (doc_id, int(doc_id < 280), int(200 <= doc_id < 280)) for doc_id in range(320)
    ]
    edge_cases = [
        clean[0],
        replace_random_words(rng, clean[1], 1),
        f"{generate_text(rng, 300)} {benchmark_item}",
        None,
        "",
    ]
    texts = [
        *enumerate(clean + toxic + low_quality + edge_cases),
        (5, clean[5]),
        (900, generate_text(rng, 50_000)),
    ]

    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, labels, [benchmark_item, None])
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == [
        *range(200),
        900,
    ]
    assert result_df.filter(
        "n_tokens < 150 OR length(packed_ids) != 4 * n_tokens"
    ).isEmpty()
    assert {result_df.first()[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
