"""Quality scoring using ordinal cumulative-link regression on hashed text features.

A single weight vector gives each text a latent score ``s``, and ordered thresholds convert it to
``P(grade >= k) = sigmoid(s - threshold_k)``. Documents are ranked by expected grade and filtered by
the tail probability of reaching a minimum grade.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from curbcast.llm.batches import map_texts, texts_to_byte_buffer
from curbcast.llm.training import sample_labelled_docs, minimize, sigmoid
from curbcast.llm.words import hash_strings, mix64, split_words

MIN_GRADE, MIN_PROBABILITY = 1, 0.5

_LOG = logging.getLogger(__name__)
_FEATURES_SCHEMA = "struct<buckets: array<int>, shares: array<float>>"
_SCORES_SCHEMA = "struct<expected_grade: double, tail_probability: double>"

# In word shapes, letters and digits map to their character class; ASCII punctuation is unchanged.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
for _kind, _last in ((b"a", b"z"), (b"A", b"Z"), (b"0", b"9"), (b"\x80", b"\xff")):
    _BYTE_TO_SHAPE[ord(_kind) : ord(_last) + 1] = ord(_kind)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: ``thresholds[k]`` separates ``grades[k]`` from the next grade. Both ascend."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-grade probability matrix. Texts without words get the lowest grade."""
        buckets, offsets = _word_buckets(texts, len(self.weights))
        word_counts = np.diff(offsets)
        latent_scores = np.full(len(texts), -np.inf)
        weight_sums = np.add.reduceat(
            self.weights[buckets].sum(axis=0), offsets[:-1][word_counts > 0]
        )
        latent_scores[word_counts > 0] = weight_sums / word_counts[word_counts > 0]
        return -np.diff(
            sigmoid(latent_scores[:, None] - self.thresholds), prepend=1, append=0
        )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert ``quality`` and ``toxic`` flags to grades: 0 for junk, 1 for readable but toxic text
    and 2 for good text. The grade is null if the quality flag is null."""
    readable_grade = when(col("toxic") == 1, 1).otherwise(2)
    return labels.select("doc_id", (col("quality") * readable_grade).alias("grade"))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 5000,
    buckets: int = 1 << 15,
    l2: float = 0.01,
) -> QualityModel:
    """Fit a model to ``doc_id, grade`` ratings by L2-penalised maximum likelihood.

    At most ``max_examples`` rated documents are used, each reduced on the executors to at most
    ``buckets`` features. Null grades are ignored, and a document with several ratings uses the
    highest. If only one grade occurs, the model always predicts it. If no document is rated, a
    warning is logged and the model predicts ``MIN_GRADE`` so that nothing is filtered out.
    """
    sample = sample_labelled_docs(
        docs, ratings.selectExpr("doc_id", "grade AS label"), max_examples
    )
    features = map_texts(
        partial(_extract_features, buckets=buckets), _FEATURES_SCHEMA, "text"
    ).alias("features")
    examples = sample.select("doc_id", "label", features).select(
        "doc_id", "label", "features.*"
    )
    examples = examples.toArrow().sort_by("doc_id")
    if not len(examples):
        _LOG.warning("no document has a rating, so every text will pass")
    grades, levels = np.unique(
        examples["label"].to_pylist() or [MIN_GRADE], return_inverse=True
    )
    if len(grades) == 1:
        return QualityModel(np.zeros(buckets), np.zeros(0), grades)
    objective = partial(
        _penalised_loss,
        example=pc.list_parent_indices(examples["buckets"]).to_numpy(),
        bucket=pc.list_flatten(examples["buckets"]).to_numpy().astype(np.intp),
        share=pc.list_flatten(examples["shares"]).to_numpy().astype(float),
        levels=levels,
        l2=l2,
    )
    weights, steps = np.split(
        minimize(objective, np.zeros(buckets + len(grades) - 1)), [buckets]
    )
    return QualityModel(weights, _steps_to_thresholds(steps), grades)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float = MIN_GRADE
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    Each row, including duplicates, is scored independently on its full ``text``; null and wordless
    texts get the lowest grade. Existing columns with those two names are overwritten, and all
    others are preserved. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.grade_probabilities(texts)
        columns = [
            probabilities @ model.grades,
            probabilities[:, model.grades >= min_grade].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )

    scores_struct = col("expected_grade")
    scored = docs.withColumn(
        "expected_grade", map_texts(score_batch, _SCORES_SCHEMA, "text")
    )
    return scored.withColumns(
        {name: scores_struct[name] for name in ("expected_grade", "tail_probability")}
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = MIN_GRADE,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows, unchanged, where ``P(grade >= min_grade) >= min_probability``."""

    def meets_threshold(texts: pa.Array) -> pa.Array:
        tail_probability = model.grade_probabilities(texts)[
            :, model.grades >= min_grade
        ].sum(axis=1)
        return pa.array(tail_probability >= min_probability)

    return docs.filter(map_texts(meets_threshold, "boolean", "text"))


def _word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash three features per word: its lowercase form, its shape and its repetition pattern."""
    words = split_words(texts)
    data, byte_offsets = texts_to_byte_buffer(words.distinct)
    shapes = (
        _BYTE_TO_SHAPE[data[byte_offsets[:-1]]] << 16
        | _BYTE_TO_SHAPE[data[byte_offsets[1:] - 1]] << 8
    )
    positions = np.arange(len(words.codes)) - words.offsets[:-1].repeat(
        np.diff(words.offsets)
    )
    repeat_flags = sum(
        ((words.codes == np.roll(words.codes, lag)) & (positions >= lag)) * lag
        for lag in (1, 2)
    )
    lookups = [
        (hash_strings(pc.utf8_lower(words.distinct)), words.codes),
        (mix64(shapes), words.codes),
        (mix64(np.arange(4)), repeat_flags),
    ]
    bucket_ids = [
        (hashes % np.uint64(buckets)).astype(np.intp)[index]
        for hashes, index in lookups
    ]
    return np.stack(bucket_ids), words.offsets


def _extract_features(texts: pa.Array, buckets: int) -> pa.Array:
    bucket_ids, offsets = _word_buckets(texts, buckets)
    word_counts = np.diff(offsets)
    keys = bucket_ids + buckets * np.arange(len(texts)).repeat(word_counts)
    keys, counts = np.unique(keys, return_counts=True)
    list_offsets = np.searchsorted(keys, buckets * np.arange(len(texts) + 1)).astype(
        np.int32
    )
    columns = [
        (keys % buckets).astype(np.int32),
        np.float32(counts / word_counts[keys // buckets]),
    ]
    list_arrays = [pa.ListArray.from_arrays(list_offsets, values) for values in columns]
    return pa.StructArray.from_arrays(list_arrays, ["buckets", "shares"])


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Add softplus increments to the first threshold, so any parameters give ordered thresholds."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _penalised_loss(
    parameters: np.ndarray,
    example: np.ndarray,
    bucket: np.ndarray,
    share: np.ndarray,
    levels: np.ndarray,
    l2: float,
) -> tuple[float, np.ndarray]:
    weights, steps = np.split(parameters, [-levels.max()])
    latent_scores = np.bincount(example, weights[bucket] * share, len(levels))
    thresholds = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    p_at_least = sigmoid(latent_scores - thresholds[levels])
    p_above = sigmoid(latent_scores - thresholds[levels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = p_above * (1 - p_above) / likelihood

    grad_weights = (
        np.bincount(bucket, (grad_upper - grad_lower)[example] * share, len(weights))
        + l2 * weights
    )
    grad_thresholds = np.bincount(levels, grad_lower, len(thresholds)) - np.bincount(
        levels + 1, grad_upper, len(thresholds)
    )
    grad_steps = np.cumsum(grad_thresholds[-2:0:-1])[::-1] * np.append(
        1, sigmoid(steps[1:])
    )
    loss = l2 / 2 * weights @ weights - np.log(likelihood).sum()
    return loss / len(levels), np.concatenate([grad_weights, grad_steps]) / len(levels)
