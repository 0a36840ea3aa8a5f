"""Tests for benchmark decontamination, checked against exact all-pairs containment."""

import re
from random import Random

import pytest

from curbcast.llm import decontamination, joins
from curbcast.llm.decontamination import ContainmentParams
from tests.llm.support import (
    DOC_SCHEMA,
    replace_random_words,
    get_physical_plan,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_detected_contamination_matches_exact_containment(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    items = [
        generate_text(rng, length) for length in (5, 6, 9, 14, 20, 37, 70, 300, 2000)
    ]
    excerpts = [
        replace_random_words(rng, item, len(item.split()) // n)
        for item in items
        for n in (5, 9, 20, 999)
    ]
    excerpts += [
        item[: len(item) * tenths // 10] for item in items for tenths in (3, 5, 6, 8)
    ]
    excerpts += [items[4].upper().replace(" ", ",\n"), f"{items[2]} {items[3]}"]
    texts = [
        f"{generate_text(rng, 50)} {excerpt} {generate_text(rng, 50)}"
        for excerpt in excerpts
    ]
    texts += [
        f"{generate_text(rng, 100_000)} {items[1]}",
        items[0],
        "Très court!",
        "très court ici",
    ]
    texts, items = [*texts, None, "", "?!"], [*items, "très court", None, "", "..."]

    def build_shingle_sets(corpus, width=5):
        tokenized = [re.findall(r"\w+", (text or "").lower()) for text in corpus]
        return [shingles(" ".join(words), width) for words in tokenized]

    # Include each document's bigrams so that the two-word item can match.
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(
            ngrams | bigrams
            for ngrams, bigrams in zip(
                build_shingle_sets(texts), build_shingle_sets(texts, 2)
            )
        )
        for item_id, item_shingles in enumerate(build_shingle_sets(items))
        if 2 * len(doc_shingles & item_shingles) >= len(item_shingles) > 0
    ]
    docs_df = create_df(spark, DOC_SCHEMA, [*enumerate(texts)])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [*enumerate(items)])
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df.union(benchmark_df)
    )
    assert_same_rows(matches_df.collect(), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_detects_items_shorter_than_shingle_width(spark):
    # Items and documents are synthetic.
    items = ["Quokka", "red heron", "one lame duck", "two very old owls", "a b c d e f"]
    filler = " ".join(f"w{n}" for n in range(40))
    texts = [f"{filler} {item} {filler}" for item in items]
    texts += [f"RED, heron! {filler} one lame duck", "the quokka"]
    texts += [f"heron red {filler} one lame old duck quokkas", "two very old"]
    docs_df = create_df(spark, DOC_SCHEMA, [*enumerate(texts)])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [*enumerate(items)])

    expected = [*[(n, n, 1.0) for n in range(5)], (5, 1, 1.0), (5, 2, 1.0), (6, 0, 1.0)]
    assert (
        collect_sorted_rows(decontamination.find_contamination(docs_df, benchmark_df))
        == expected
    )
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(7,), (8,)]


def test_shared_instruction_generates_no_candidates_but_counts_towards_containment(
    spark,
):
    rng = Random(3)
    instruction = generate_text(rng, 24)
    notice = generate_text(rng, 40)
    questions = [generate_text(rng, 30) for _ in range(50)]
    items = [f"{instruction} q{n} {question}" for n, question in enumerate(questions)]
    items += [f"{notice} q{n}" for n in range(10)]
    texts = [
        f"{generate_text(rng, 30)} {instruction} {generate_text(rng, 30)}"
        for _ in range(50)
    ]
    # Straddle the threshold: of an item's 51 shingles, 30 words contain 26 and 29 words contain 25.
    texts += [
        questions[7],
        *(" ".join(items[9].split()[:num_words]) for num_words in (30, 29)),
        notice,
    ]
    docs_df = create_df(spark, DOC_SCHEMA, [*enumerate(texts)])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [*enumerate(items)])

    expected = [(50, 7), (51, 9), *[(53, item_id) for item_id in range(50, 60)]]
    assert (
        collect_sorted_rows(
            decontamination.find_contamination(docs_df, benchmark_df),
            "doc_id",
            "item_id",
        )
        == expected
    )
    params = ContainmentParams()
    candidates_df = decontamination._find_candidate_pairs(
        docs_df, decontamination._shingle_items(benchmark_df, params), params
    )
    assert candidates_df.where("suspect.doc_id < 50").count() == 0


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    item = generate_text(Random(2), 12)
    rows = [
        (1, item, 7),
        (1, item, 7),
        (None, "clean", 8),
        (1, "clean", 8),
        (None, f"x {item}", 9),
    ]
    docs_df = create_df(spark, f"{DOC_SCHEMA}, item_id int", rows)
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(None, item)])
    report_df = decontamination.contamination_report(docs_df, benchmark_df)
    expected = [(None, False), (None, True), (1, False), (1, True), (1, True)]
    assert collect_sorted_rows(report_df, "doc_id", "contaminated") == expected
    assert (
        collect_sorted_rows(decontamination.drop_contaminated(docs_df, benchmark_df))
        == rows[2:4]
    )


def test_handles_empty_input(spark):
    docs_df = create_df(spark, DOC_SCHEMA, [(1, "a b")])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "a b")])
    assert (
        decontamination.find_contamination(docs_df.limit(0), benchmark_df).collect()
        == []
    )
    report_df = decontamination.contamination_report(docs_df, benchmark_df.limit(0))
    assert report_df.collect() == [(1, False, [], 0.0)]


def test_sketch_size_guarantees_recall_for_small_items_and_stays_compact_for_large_items():
    sizes = [ContainmentParams().sketch_size(partition) for partition in (0, 2, 4, 20)]
    assert sizes == [1, 3, 9, 20]
