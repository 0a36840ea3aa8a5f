"""Queries that run each corpus operator on its full table, as ``(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the directory in the ``TOKENIZER_DIR`` environment variable, unless
another directory is passed.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from curbcast import schemas
from curbcast.llm import (
    bpe,
    chat,
    decontamination,
    embeddings,
    html_text,
    minhash,
    quality,
    token_counts,
    toxicity,
    warc,
)
from curbcast.session import new_scratch_folder

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
}
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns and validate that the required ones are present."""
    table = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schemas.require_columns(table, REQUIRED_COLUMNS[table_name], table_name)
    return table


def read_tokenizer(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file. Its bytes ship with the job, so executors need no local copy."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the labelled documents that are not held out."""
    ratings = quality.grades_from_flags(
        read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return quality.fit(read_table(spark, data_dir, "documents"), ratings)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is more likely readable than junk."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, fit_quality_model(spark, data_dir)).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        (col("tail_probability") >= quality.MIN_PROBABILITY).alias("kept"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", html_text.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    params = minhash.MinHashParams(shingle_words=3, threshold=0.85)
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), params)


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, read them back and return record metadata."""
    archive_dir = new_scratch_folder(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_json(read_tokenizer(BPE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at the default cutoff."""
    score = toxicity.toxicity_score(fit_toxicity_model(spark, data_dir)).alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.DEFAULT_CUTOFF).cast("int")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with its loss mask spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, read_tokenizer(PIECE_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))
