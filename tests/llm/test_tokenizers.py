"""Test BPE encoding and token counts against the reference tokenizer libraries."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbcast.llm import bpe, queries, token_counts
from tests.llm.support import DOC_SCHEMA, generate_text
from tests.support import create_df, collect_sorted_rows

# Synthetic edge cases: repeated characters, unusual whitespace, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "It's   THEY'RE\t'll\r\n 12345 3.14",
    "a" * 1001 + " " * 700 + "ab" * 300 + "!" * 77,
    "ΟΔΟΣ İstanbul ẞ é ́ ﬁ \xa0 x  y\x85 z\x1c w",
    "漢字かな交じり文" * 40 + "😀🏳️‍🌈𐍈\x00",
    "x<|endoftext|> y <|startoftext|><|ENDOFTEXT|> <s></s><unk> ▁ ▁▁x <0x0A>",
]


@pytest.fixture(scope="module", params=[queries.BPE_TOKENIZER, "byte_bpe_50k.json"])
def both_tokenizers(request):
    content = queries.read_tokenizer(request.param)
    return bpe.BpeTokenizer.from_json(content), Tokenizer.from_buffer(content)


def encode_with_reference(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference(spark, both_tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(bpe, "SLICE_BYTES", 100)
    (tokenizer, reference), texts = both_tokenizers, [
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 50_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(i % 5 or None, text, "old") for i, text in enumerate(texts)]
    docs_df = create_df(spark, f"{DOC_SCHEMA}, token_ids string", rows).coalesce(1)
    expected_ids = [encode_with_reference(reference, text) for text in texts]
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)

    encoded_df = bpe.encode(docs_df, tokenizer)
    assert encoded_df.collect() == [
        (row[0], ids) for row, ids in zip(rows, expected_ids)
    ]
    assert [
        row.text for row in bpe.decode(encoded_df, tokenizer).collect()
    ] == expected_texts
    expected_packed = [
        (len(ids), np.array(ids, "<u4").tobytes(), t)
        for ids, t in zip(expected_ids, expected_texts)
    ]
    assert (
        bpe.round_trip(docs_df.select("text"), tokenizer).collect() == expected_packed
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text("ab' \n!1é"), min_size=1, max_size=20
    )
)
def test_encoding_matches_reference_for_arbitrary_text(both_tokenizers, texts):
    tokenizer, reference = both_tokenizers
    actual = pa.concat_arrays(
        list(bpe._encode_batch(pa.array(texts), tokenizer))
    ).to_pylist()
    assert actual == [encode_with_reference(reference, text) for text in texts]


def test_decode_skips_null_and_unknown_ids(both_tokenizers):
    tokenizer, reference = both_tokenizers
    ids = pa.array([None, [], [500, None, -1, 10**6, 600]], pa.list_(pa.int32()))
    assert tokenizer.decode_each(ids).to_pylist() == [
        "",
        "",
        reference.decode([500, 600]),
    ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(queries.read_tokenizer(queries.BPE_TOKENIZER))
    for override in ({"dropout": 0.1}, {"merges": config["model"]["merges"][::-1]}):
        with pytest.raises(ValueError):
            bpe.BpeTokenizer.from_json(
                json.dumps(config | {"model": config["model"] | override})
            )
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\w \w"},
        "content": "_",
    }
    with pytest.raises(ValueError, match="across spaces"):
        bpe.BpeTokenizer.from_json(
            json.dumps(config | {"normalizer": cross_word_normalizer})
        )


@pytest.mark.parametrize(
    "sizes", [(), (20, 3)], ids=["default chunks", "tiny chunks that widen"]
)
def test_chunked_token_counts_match_unchunked_encoding(spark, sizes):
    model = queries.read_tokenizer(queries.PIECE_TOKENIZER)
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "=" * (5000 if sizes else 33_000) + " end",
    ]
    texts += [
        "".join(rng.choices("the  ▁\n😀𐍈é1", k=length)) for length in range(15, 200)
    ]
    rows = [(i % 5 or None, text, "old") for i, text in enumerate(texts)] * 2
    docs_df = create_df(spark, f"{DOC_SCHEMA}, n_tokens string", rows)
    encode = SentencePieceProcessor(model_proto=model).encode
    expected = [
        (doc_id, len((t or "").encode()), len(encode(t or ""))) for doc_id, t, _ in rows
    ]
    counts_df = token_counts.count_tokens(docs_df, model, *sizes)
    assert collect_sorted_rows(counts_df) == sorted(
        expected, key=lambda row: (row[0] or 0, row[1:])
    )


def test_handles_empty_input(spark, both_tokenizers):
    docs_df = create_df(spark, DOC_SCHEMA, [])
    model = queries.read_tokenizer(queries.PIECE_TOKENIZER)
    assert bpe.round_trip(docs_df, both_tokenizers[0]).collect() == []
    assert token_counts.count_tokens(docs_df, model).collect() == []
