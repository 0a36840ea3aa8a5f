"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from curbcast.llm import joins, minhash
from curbcast.llm.minhash import MinHashParams
from tests.llm.support import (
    DOC_SCHEMA,
    replace_random_words,
    generate_text,
    shingles,
    find_connected_components,
)
from tests.support import create_df, collect_sorted_rows


def brute_force_deduplicate(texts, params):
    sets = [shingles(t, params.shingle_words) for t in texts]
    threshold = Fraction(str(params.threshold))
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_set), components[i], components[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def generate_corpus():
    rng = Random(2)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    texts = [replace_random_words(rng, original, rng.randrange(7)) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    numbers = [str(number) for number in range(24)]
    texts += [" ".join(numbers[:length]) for length in (22, 19, 15)]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one\x0b",
        "ÄB c",
        "äb c",
        "a b",
        "A\r\nb",
        "a\xa0b",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "params",
    [MinHashParams(3, 0.85), MinHashParams(signatures_per_block=16, sets_per_block=8)],
    ids=["whole groups", "groups in many blocks"],
)
def test_near_duplicates_match_brute_force(spark, params, monkeypatch):
    if params.sets_per_block == 8:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(minhash, "_SHARD_ROWS", 50)
    texts = generate_corpus()
    result_df = minhash.near_duplicates(
        create_df(spark, DOC_SCHEMA, [*enumerate(texts)]), params
    )
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(texts, params)


def test_splits_templated_pages_into_small_groups_without_losing_edges(
    spark, monkeypatch
):
    rng = Random(6)
    params = MinHashParams(3, 0.85, sets_per_block=8)
    template = generate_text(rng, 172)
    texts = [f"{template} {generate_text(rng, 25)}" for _ in range(300)]
    texts += [replace_random_words(rng, text, 2) for text in texts[:20]]
    # These two have a Jaccard similarity of 170/200, which is exactly the threshold.
    texts += [
        f"{template} {' '.join(f'{prefix}{n}' for n in range(15))}" for prefix in "xy"
    ]
    original_split = minhash._by_rarest_shingles
    split_dfs = []

    def split_spy(sets, threshold):
        split_dfs.append(original_split(sets, threshold))
        return split_dfs[-1]

    monkeypatch.setattr(minhash, "_by_rarest_shingles", split_spy)
    result_df = minhash.near_duplicates(
        create_df(spark, DOC_SCHEMA, [*enumerate(texts)]), params
    )
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(texts, params)
    assert max(row.size for row in split_dfs[0].collect()) <= params.sets_per_block


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_finds_all_pairs_within_max_hamming_distance(spark, chunk_errors):
    params = MinHashParams(chunks=8, chunk_errors=chunk_errors)
    rng = Random(3)
    rows = []
    for pair in range(100):
        signature = bytearray(rng.randbytes(params.symbols))
        rows.append((2 * pair, bytes(signature)))
        # Worst case: every chunk exceeds the mismatch limit by one, except one chunk in even pairs.
        mismatches = [
            6 * c + offset
            for c in range(8)
            for offset in rng.sample(range(6), chunk_errors + 1)
        ]
        for position in rng.sample(mismatches, params.max_distance + pair % 2):
            signature[position] ^= 0x10
        rows.append((2 * pair + 1, bytes(signature)))
    edges_df = minhash.find_hamming_edges(
        create_df(spark, "id bigint, signature binary", rows), params
    )
    expected = {(2 * pair, 2 * pair + 1) for pair in range(0, 100, 2)}
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == expected


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(Random(4), 200)
    other_text = generate_text(Random(5), 200)
    expected = [
        (1, text, "x", 5),
        (3, other_text, None, None),
        (4, None, "y", 0),
        (None, "alone", "z", 1),
    ]
    rows = [*expected, expected[1], (2, f"{text} more", "w", 9), (None, text, "v", 2)]
    docs_df = create_df(spark, f"{DOC_SCHEMA}, kept string, component_id int", rows)
    assert collect_sorted_rows(minhash.drop_near_duplicates(docs_df)) == [
        expected[-1],
        *expected[:-1],
    ]


def test_handles_empty_input(spark):
    assert minhash.near_duplicates(create_df(spark, DOC_SCHEMA, [])).collect() == []
