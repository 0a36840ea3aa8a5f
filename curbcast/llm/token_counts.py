"""Exact SentencePiece token counts for texts of any length, using overlapping chunks.

Long texts are split into overlapping chunks, which are tokenised with offsets in parallel. Tokens
near a chunk's edges may be wrong, so adjacent chunks are merged at a shared token boundary that is
provably stable: the two characters around it are not adjacent in any vocabulary piece. No BPE merge
can cross such a boundary, so the two sides tokenise independently. If an overlap has no stable
boundary, the text is retried with larger overlaps, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    array_min,
    bool_and,
    col,
    count,
    explode,
    lead,
    length,
    lit,
    map_keys,
    md5,
    sequence,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor

from curbcast.llm.batches import byte_lengths
from curbcast.llm.joins import broadcast_if_small
from curbcast.session import materialize

_SPACE_MARKER = "▁"
_OVERLAP_GROWTH_FACTOR = 8
_CHUNKS_SCHEMA = "doc_id bigint, digest string, n_bytes bigint, start bigint, is_last boolean, text string"
# ``head`` and ``tail`` map each stable boundary in a chunk's overlaps to the token count before it.
_CHUNK_BOUNDARIES_SCHEMA = """doc_id bigint, digest string, n_bytes bigint, start bigint, is_last boolean,
    n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"""


def count_tokens(
    docs: DataFrame, model: bytes, chunk_chars: int = 32_768, overlap_chars: int = 64
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row of ``docs``, excluding BOS and EOS tokens.

    ``model`` must be a serialised SentencePiece BPE model with byte fallback and no normalisation;
    other models raise ``ValueError``. Null text is treated as empty. Rows with null or duplicate
    ids are counted independently, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    _validate_tokenizer_model(SentencePieceProcessor(model_proto=model))
    docs = docs.selectExpr("CAST(doc_id AS bigint)", "coalesce(text, '') AS text")
    is_long = length("text") > chunk_chars + overlap_chars
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    results = [
        docs.filter(~is_long).mapInArrow(partial(_count_unchunked, model=model), schema)
    ]

    pending = long_texts = docs.filter(is_long).withColumn("digest", md5("text"))
    while True:
        totals = materialize(
            _merge_chunk_counts(
                _compute_chunk_boundaries(pending, model, chunk_chars, overlap_chars)
            )
        )
        copy_index = explode(sequence(lit(1), "copies"))
        aligned = totals.filter("is_aligned").withColumn("copy", copy_index)
        results.append(aligned.select("doc_id", "n_bytes", "n_tokens"))
        unaligned = totals.filter("NOT is_aligned").select("digest")
        if not unaligned.count():
            return reduce(DataFrame.union, results)
        pending = long_texts.join(broadcast_if_small(unaligned), "digest", "semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _compute_chunk_boundaries(
    docs: DataFrame, model: bytes, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    split_fn = partial(
        _split_into_chunks, step=max(chunk_chars, overlap_chars), overlap=overlap_chars
    )
    chunks = docs.mapInArrow(split_fn, _CHUNKS_SCHEMA).hint(
        "rebalance", "doc_id", "digest", "start"
    )
    return chunks.mapInArrow(
        partial(_encode_chunks, model=model, overlap=overlap_chars),
        _CHUNK_BOUNDARIES_SCHEMA,
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum token counts per document, merging adjacent chunks at their first shared boundary."""
    doc_keys = ["doc_id", "digest", "n_bytes"]
    dedup_aggs = [
        any_value(name).alias(name) for name in ("is_last", "n_tokens", "head", "tail")
    ]
    chunks = chunks.groupBy(*doc_keys, "start").agg(
        count("*").alias("copies"), *dedup_aggs
    )
    chunks = chunks.withColumn(
        "next", lead("head").over(Window.partitionBy(doc_keys).orderBy("start"))
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next")))
    net_tokens = try_element_at("tail", boundary) - try_element_at("next", boundary)
    token_count = when(col("is_last"), col("n_tokens")).otherwise(net_tokens)
    return chunks.groupBy(doc_keys).agg(
        F.sum(token_count).alias("n_tokens"),
        bool_and(token_count.isNotNull()).alias("is_aligned"),
        F.max("copies").alias("copies"),
    )


def _count_unchunked(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    encode = SentencePieceProcessor(model_proto=model).encode
    for batch in batches:
        counts = pa.array(
            [len(encode(text.as_py())) for text in batch["text"]], pa.int64()
        )
        sizes = pa.array(byte_lengths(batch["text"]), pa.int64())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": counts}
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, size in enumerate(byte_lengths(batch["text"]).tolist()):
            text = batch["text"][row_idx].as_py()
            starts = range(0, max(len(text) - overlap, 1), step)
            doc_keys = batch.select(["doc_id", "digest"]).take([row_idx] * len(starts))
            columns = {
                "n_bytes": [size] * len(starts),
                "start": starts,
                "is_last": [start == starts[-1] for start in starts],
                "text": [text[start : start + step + overlap] for start in starts],
            }
            yield pa.record_batch(
                dict(zip(doc_keys.column_names, doc_keys.columns)) | columns
            )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], model: bytes, overlap: int
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    mergeable_pairs = _mergeable_char_pairs(processor)
    boundary_map_type = pa.map_(pa.int64(), pa.int64())

    def find_stable_boundaries(
        text: str, start: int, offsets: list, token_indices: range, window: range
    ) -> list:
        """Collect stable boundaries, scanning from one end of the chunk until the overlap ends."""
        boundaries = []
        for token_idx in token_indices:
            pos = offsets[token_idx][0]
            if pos not in window:
                break
            if (
                pos > offsets[token_idx - 1][0]
                and (text[pos - 1], text[pos]) not in mergeable_pairs
            ):
                boundaries.append((start + pos, token_idx))
        return boundaries

    for batch in batches:
        counts, heads, tails = [], [], []
        for start, chunk in zip(batch["start"].to_pylist(), batch["text"]):
            offsets = processor.encode_as_offset_mapping(chunk.as_py())["offsets"]
            text, token_indices = chunk.as_py().replace(" ", _SPACE_MARKER), range(
                1, len(offsets)
            )
            counts.append(len(offsets))
            heads.append(
                find_stable_boundaries(
                    text, start, offsets, token_indices, range(overlap)
                )
            )
            tails.append(
                find_stable_boundaries(
                    text,
                    start,
                    offsets,
                    token_indices[::-1],
                    range(len(text))[-overlap:],
                )
            )
        batch = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counts, pa.int64())
        )
        batch = batch.append_column("head", pa.array(heads, boundary_map_type))
        yield batch.append_column("tail", pa.array(tails, boundary_map_type))


def _mergeable_char_pairs(processor: SentencePieceProcessor) -> set[tuple[str, str]]:
    """Return the character pairs that are adjacent in at least one vocabulary piece."""
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not processor.is_byte(piece_id)
    ]
    return {pair for piece in processor.id_to_piece(ids) for pair in pairwise(piece)}


def _validate_tokenizer_model(processor: SentencePieceProcessor) -> None:
    # Round-trip repeated spaces, a ligature, a combining accent and a private-use character.
    probe = " a  ﬁ é\n\U000f0000 "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError(
            "the model normalises text or lacks byte fallback, so no cut is provable"
        )
