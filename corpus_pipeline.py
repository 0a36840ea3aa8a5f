"""Pipeline that turns raw documents into a tokenized training corpus.

The stages run in order: toxicity filtering, quality filtering, near-duplicate removal, benchmark
decontamination and tokenization. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is
the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. The classifiers are
trained on that directory's labelled documents, including those removed by an earlier stage.

The four filters preserve the input columns, regardless of their names, and return an empty result
for empty input. Text that is null or has no words passes the toxicity filter but fails the quality
filter. Duplicate rows are kept or dropped together until the third stage deduplicates them. A null
id, language or source does not cause a document to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from curbcast.llm import bpe, decontamination, minhash, quality, queries, toxicity
from curbcast.session import new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression-based classifier flags as toxic."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to have the lowest quality grade."""
    return quality.filter_by_quality(docs, queries.fit_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle similarity >= 0.8)."""
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids and the text decoded from them."""
    tokenizer = bpe.BpeTokenizer.from_json(
        queries.read_tokenizer(queries.BPE_TOKENIZER)
    )
    return bpe.round_trip(docs, tokenizer)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet in the shared
    scratch directory, so losing an executor never recomputes an earlier stage."""
    scratch_dir = new_scratch_folder(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
