"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic texts. Each window of a
text is compressed with both, and its gain is the number of bytes saved by the toxic dictionary.
Gains are filtered by a calibrated threshold, and logistic regression converts them into a
probability.

A few insults among hundreds of words save only a few bytes, so two sources of noise are removed.
First, each word and its stem are encoded as fixed-width hashes before compression, which prevents
accidental substring matches. Second, the dictionaries are trained contrastively: both contain the
common words, and each adds only the terms significantly associated with its class, excluding those
that occur in it by chance.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, lit, min_by, pmod

from curbcast.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    byte_lengths,
    map_texts,
    lengths_to_offsets,
)
from curbcast.llm.training import sample_labelled_docs, minimize, sigmoid
from curbcast.llm.words import hash_strings, mix64, shingle_sets, split_words
from curbcast.session import materialize

WINDOW_WORDS = 16
DEFAULT_CUTOFF = 0.7

_LOG = logging.getLogger(__name__)
_STEM_LENGTH = 4
_CODE_BYTES = 16
_NUM_FOLDS = 4
_COMMON_WORDS, _TYPICAL_TERMS = 200, 4000
# Term selection thresholds: (minimum frequency ratio between classes, minimum log-likelihood ratio).
_TYPICAL, _SUGGESTIVE = (20, 11), (6, 5)
_GAIN_THRESHOLDS = range(1, 8)
_NUM_FEATURES = 5


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the non-toxic and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def window_gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's compression gain and the index of its source text."""
        codes, offsets = _word_codes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_WORDS)
        text_idx = np.arange(len(texts)).repeat(window_counts)
        if not len(text_idx):
            return text_idx, text_idx
        starts = offsets[text_idx] + WINDOW_WORDS * (
            np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx]
        )
        spans = _CODE_BYTES * np.stack(
            [starts, np.diff(starts, append=len(codes))], axis=1
        )
        windows = zstandard.BufferWithSegments(codes.tobytes(), spans.tobytes())
        lengths = [
            _compressed_lengths(windows, content)
            for content in (self.ordinary, self.toxic)
        ]
        return lengths[0] - lengths[1], text_idx


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted dictionaries, noise threshold for window gains, and logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    gain_threshold: int
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        gains, text_idx = self.dictionaries.window_gains(texts)
        features = _compute_gain_features(
            gains, text_idx, len(texts), self.gain_threshold
        )
        return pa.array(sigmoid(features @ self.coefficients))


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 24_000
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents labelled in ``labels`` (``doc_id, toxic``).

    Near-duplicates count once. The threshold and logistic regression are calibrated on out-of-fold
    gains. Null labels are ignored, and a document with conflicting labels is treated as toxic.
    If only one class is present, every text scores close to that class. With no labelled documents,
    every text scores 0.5, so nothing is filtered out, and a warning is logged.
    """
    binary_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("label")
    )
    sample = sample_labelled_docs(docs, binary_labels, max_examples)
    with_minhash = sample.withColumn(
        "family", map_texts(_min_shingle_hash, "bigint", "text")
    )
    examples = with_minhash.groupBy("family", "label").agg(
        min_by("text", "doc_id").alias("text")
    )
    examples = materialize(examples.withColumn("fold", pmod("family", lit(_NUM_FOLDS))))
    class_sizes = np.zeros((_NUM_FOLDS, 2))
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        class_sizes[fold, label] = count
    if not class_sizes.any():
        _LOG.warning("no document has a toxicity label, so every text will pass")

    terms, doc_freqs = _select_candidate_terms(examples, class_sizes.sum(axis=0))
    train_masks = ~np.eye(_NUM_FOLDS, dtype=bool)
    out_of_fold_dictionaries = [
        _train_dictionaries(
            terms, doc_freqs[:, mask].sum(axis=1), class_sizes[mask].sum(axis=0)
        )
        for mask in train_masks
    ]
    threshold, coefficients = _calibrate(examples, out_of_fold_dictionaries)
    dictionaries = _train_dictionaries(
        terms, doc_freqs.sum(axis=1), class_sizes.sum(axis=0)
    )
    return ToxicityModel(dictionaries, threshold, coefficients)


def toxicity_score(model: ToxicityModel, texts: Column | str = "text") -> Column:
    """Return the probability that a text is toxic, computed over all its windows. Null or empty
    text has no windows and scores the same as any text with no sign of toxicity."""
    return map_texts(model.probabilities, "double", texts)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Keep rows whose full ``text`` scores below ``cutoff``. Duplicate rows and all columns are
    preserved, including nulls. Empty input returns an empty DataFrame."""
    return docs.filter(toxicity_score(model) < cutoff)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (stem, word) pair of 64-bit hashes for each word, and the per-text offsets."""
    tokens = split_words(texts)
    alphanumeric = pc.replace_substring_regex(tokens.distinct, r"[^\pL\pM\pN]+", " ")
    words = split_words(pc.utf8_lower(alphanumeric))
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH)
    code_table = np.stack(
        [mix64(hash_strings(stems)), hash_strings(words.distinct)], axis=1
    )
    words_by_token = pa.LargeListArray.from_arrays(words.offsets, words.codes).take(
        tokens.codes
    )
    codes = code_table.take(words_by_token.values.to_numpy(), axis=0)
    return codes, words_by_token.offsets.to_numpy()[tokens.offsets]


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates usually share."""
    min_hashes = [shingles[:1].sum() for shingles in shingle_sets(texts, 3)]
    return pa.array(np.array(min_hashes, np.uint64).view(np.int64))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_ranges_by_size(
            byte_lengths(batch["text"]), SLICE_BYTES
        ):
            yield batch[start:stop]


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words and stems. Stem-only terms have a word code of 0."""
    for batch in _slice_batches(batches):
        codes, offsets = _word_codes(batch["text"])
        terms = []
        for start, stop in pairwise(offsets):
            text_codes = codes[start:stop].view(np.int64)
            stems, words = (
                text_codes[np.unique(column, return_index=True)[1]]
                for column in text_codes.T
            )
            terms.append(np.concatenate([stems * (1, 0), words]))
        cell = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        stem, word = np.concatenate(terms).T
        yield pa.record_batch(
            {"stem": stem, "word": word, "cell": cell.repeat([*map(len, terms)])}
        )


def _select_candidate_terms(
    examples: DataFrame, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent and most discriminative terms, with document counts by fold and class."""
    occurrences = examples.mapInArrow(
        _distinct_terms, "stem bigint, word bigint, cell bigint"
    )
    cell, total = col("cell"), F.count("*")
    residual = count_if(cell % 2 == 1) - total * (
        class_sizes[1] / max(class_sizes.sum(), 1)
    )
    term_stats = occurrences.groupBy("stem", "word").agg(
        array(*[count_if(cell == i) for i in range(2 * _NUM_FOLDS)]).alias("counts"),
        total.alias("total"),
        (residual**2 / total).alias("lean"),
    )
    term_stats = materialize(term_stats.filter("total > 2"))
    common = (
        term_stats.filter("word != 0")
        .orderBy(desc("total"), "word")
        .limit(2 * _COMMON_WORDS)
    )
    discriminative = term_stats.orderBy(desc("lean"), "stem", "word").limit(
        2 * _TYPICAL_TERMS
    )
    counts_by_term = {
        (row.stem, row.word): row.counts
        for row in common.union(discriminative).collect()
    }
    terms = np.array(list(counts_by_term), np.int64).reshape(-1, 2)
    return terms, np.array(list(counts_by_term.values()), float).reshape(
        -1, _NUM_FOLDS, 2
    )


def _train_dictionaries(
    terms: np.ndarray, doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> CompressionDictionaries:
    """Build the dictionaries from each term's document frequency in non-toxic and toxic texts.

    A word only weakly associated with its class is stored without its stem, which halves its gain.
    """
    class_sizes = np.maximum(class_sizes, 1)
    expected = doc_freqs.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    llr = (doc_freqs * np.log((doc_freqs + 1e-9) / (expected + 1e-9))).sum(
        axis=1, keepdims=True
    )
    rates = doc_freqs / class_sizes
    is_word = terms[:, 1] != 0
    is_typical, is_suggestive = (
        (rates >= min_ratio * rates[:, ::-1]) & (llr >= min_llr)
        for min_ratio, min_llr in (_TYPICAL, _SUGGESTIVE)
    )
    half_codes = np.where(is_word[:, None], terms * (0, 1), terms)
    shared_idx = np.flatnonzero(
        ~is_suggestive.any(axis=1) & is_word & doc_freqs.all(axis=1)
    )
    shared_idx = shared_idx[
        np.argsort(doc_freqs[shared_idx].sum(axis=1), kind="stable")
    ][-_COMMON_WORDS:]

    def build_dictionary(
        typical_mask: np.ndarray, suggestive_mask: np.ndarray
    ) -> bytes:
        # Put common words last in both dictionaries so their matches cost the same number of bits.
        codes = np.concatenate(
            [
                half_codes[suggestive_mask & ~typical_mask],
                terms[typical_mask],
                terms[shared_idx],
            ]
        )
        return np.pad(codes, [(1, 1), (0, 0)]).tobytes()

    return CompressionDictionaries(
        *map(build_dictionary, is_typical.T, is_suggestive.T)
    )


def _compressed_lengths(
    windows: zstandard.BufferWithSegments, dict_content: bytes
) -> np.ndarray:
    # Use the greedy strategy: faster ones keep one match per hash slot and lose others to collisions.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        hash_log=18,
        chain_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    frames = compressor.multi_compress_to_buffer(windows)
    return np.fromiter(map(len, frames), np.int64, len(frames))


def _compute_gain_features(
    gains: np.ndarray, text_idx: np.ndarray, texts: int, threshold: int
) -> np.ndarray:
    """Return per-text features: an intercept, the total gain above the threshold and above what half
    a code can save, and both totals normalised for length, as long texts get more spurious matches.
    """
    cutoffs = (threshold, _CODE_BYTES // 2 + 1)
    window_counts = np.bincount(text_idx, minlength=texts)
    excess = np.stack(
        [
            np.bincount(text_idx, np.maximum(gains - cutoff, 0), texts)
            for cutoff in cutoffs
        ]
    )
    return np.vstack(
        [
            np.ones(texts),
            np.log1p(excess),
            np.log1p(excess / np.sqrt(1 + window_counts)),
        ]
    ).T


def _out_of_fold_features(
    batches: Iterator[pa.RecordBatch], unseen: list[CompressionDictionaries]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        for fold, dictionaries in enumerate(unseen):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            gains, text_idx = dictionaries.window_gains(held_out["text"])
            features = np.hstack(
                [
                    _compute_gain_features(gains, text_idx, len(held_out), t)
                    for t in _GAIN_THRESHOLDS
                ]
            )
            column = pa.array(list(features), pa.list_(pa.float64()))
            yield held_out.select(["family", "label"]).append_column("evidence", column)


def _calibrate(
    examples: DataFrame, unseen: list[CompressionDictionaries]
) -> tuple[int, np.ndarray]:
    """Return the gain threshold and logistic regression coefficients with the lowest loss.

    ``unseen[i]`` holds the dictionaries trained with fold ``i`` held out.
    """
    schema = "family bigint, label int, evidence array<double>"
    table = examples.mapInArrow(
        partial(_out_of_fold_features, unseen=unseen), schema
    ).toArrow()
    table = table.sort_by([("family", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    features = (
        pc.list_flatten(table["evidence"])
        .to_numpy()
        .reshape(-1, len(_GAIN_THRESHOLDS), _NUM_FEATURES)
    )

    def log_loss(
        coefficients: np.ndarray, inputs: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits = inputs @ coefficients
        l2_gradient = 0.1 * coefficients
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_gradient @ coefficients / 2
        return loss, (sigmoid(logits) - labels) @ inputs + l2_gradient

    candidates = []
    for threshold, inputs in zip(_GAIN_THRESHOLDS, features.swapaxes(0, 1)):
        coefficients = minimize(
            partial(log_loss, inputs=inputs), np.zeros(_NUM_FEATURES)
        )
        candidates.append((log_loss(coefficients, inputs)[0], threshold, coefficients))
    return min(candidates)[1:]
