"""Tests for chat formatting and its lossless round trip. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from curbcast.llm import chat, joins
from tests.llm.support import get_physical_plan
from tests.support import create_df, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_template_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "😀</s>"),
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hi"),
        (1, 1, "user", r"[INST] a\b"),
        (1, 4, "tool", None),
    ]
    (result,) = chat.format_conversations(create_df(spark, TURN_SCHEMA, rows)).collect()
    assert result.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST][\INST] a\\b[/INST]"
        r"[ANSWER]Hi[MORE]😀<\/s></s>[ROLE]tool[SAYS][/ROLE]"
    )
    loss_texts = [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ]
    assert loss_texts == ["Hi", r"😀<\/s>"]


def test_adversarial_conversations_round_trip_across_parts(spark):
    rng = Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "[",
        "INST]",
        "<",
        "/s>",
        "\n",
        "é😀",
        "$1",
        "",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "[SAYS]x\\",
        "[/ROLE]",
    ]

    def generate_turn_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6))) or rng.choice(
            ["", None]
        )

    rows = [
        (c, rng.randrange(12), rng.choice(roles), generate_turn_text())
        for c in [*range(60)] * 8
    ]
    rows += [
        rows[0],
        (0, None, "user", "unnumbered"),
        (None, 0, "assistant", "x" * 500_000),
    ]
    rows += [(99, turn, "assistant", generate_turn_text()) for turn in range(3000)]

    expected = []
    for conv_id in [None, *range(60), 99]:
        conv_turns = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )

    turns_df = create_df(spark, TURN_SCHEMA, rows).withColumns(
        {"part": lit(1), "turns": lit("x")}
    )
    parts_df = chat.format_conversations(turns_df, turns_per_part=5)
    digests = chat.digest_conversations(parts_df)
    assert collect_sorted_rows(digests.drop("formatted_chars")) == expected
    assert parts_df.filter("conv_id = 99").count() == 600
    assert "Python" not in get_physical_plan(
        digests
    ) and "Arrow" not in get_physical_plan(digests)


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    turn_numbers = [-1, 0, 1000, 1_700_000_000, None]
    rows = [(1, turn, "user", text) for turn, text in zip(turn_numbers, "abcde")]
    parts_df = chat.format_conversations(create_df(spark, TURN_SCHEMA, rows))
    expected = "<s>[INST]a[MORE]b[MORE]c[MORE]d[MORE]e[/INST]"
    assert collect_sorted_rows(parts_df, "part", "is_whole", "formatted") == [
        (0, True, expected)
    ]


@pytest.mark.parametrize(
    "size, broadcast_bytes", [(256, joins.MAX_BROADCAST_BYTES), (1, 0)]
)
def test_concatenated_parts_match_unsplit_conversation(
    spark, monkeypatch, size, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(2)
    roles = ["user", "assistant", "assistant", "tool", None]
    turn_numbers_by_conv = {1: range(-5000, 595_000, 1000), 2: [7] * 300 + [None] * 212}
    rows = [
        (conv_id, turn, rng.choice(roles), rng.randbytes(200).hex())
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for turn in turn_numbers
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows)
    split_df = chat.format_conversations(turns_df, size)
    unsplit_df = chat.format_conversations(turns_df, 1000)

    def extract_loss_texts(parts):
        return [
            p.formatted[start : start + n] for p in parts for start, n in p.loss_spans
        ]

    parts = sorted(split_df.collect())
    for expected in unsplit_df.collect():
        conv_parts = [part for part in parts if part.conv_id == expected.conv_id]
        assert [part.part * size for part in conv_parts] == [
            *range(0, len(turn_numbers_by_conv[expected.conv_id]), size)
        ]
        assert "".join(part.formatted for part in conv_parts) == expected.formatted
        assert extract_loss_texts(conv_parts) == extract_loss_texts([expected])
    assert collect_sorted_rows(
        chat.digest_conversations(split_df)
    ) == collect_sorted_rows(chat.digest_conversations(unsplit_df))


def test_handles_empty_input(spark):
    parts_df = chat.format_conversations(create_df(spark, TURN_SCHEMA, []))
    assert chat.digest_conversations(parts_df).collect() == []
