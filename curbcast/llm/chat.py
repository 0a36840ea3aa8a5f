"""Format conversations as training text with a loss mask, using only Spark expressions.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][ANSWER]...</s>``. Any other role is written
as ``[ROLE]name[SAYS]...[/ROLE]``. Consecutive turns with the same role share a block, separated by
``[MORE]``. Text is escaped by doubling backslashes and inserting one after the first character of
each control string, so it is never mistaken for a marker and ``parse_turns`` is lossless.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from curbcast.llm.joins import (
    broadcast_if_small,
    join_group_summaries,
    collect_salt_mask,
)
from curbcast.session import materialize

BEGIN, MORE = "<s>", "[MORE]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
LOSS_ROLE = "assistant"

_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
CONTROL_STRINGS = (BEGIN, MORE, ROLE, SAYS, END_ROLE, *_OPENERS, *_CLOSERS)

_RANGE_KEY_CHARS = 256
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_LAYOUT_SCHEMA = "struct<length: int, spans: array<struct<start: int, length: int>>>"


def format_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as ``conv_id, part, is_whole, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based start and the length, in code points, of each assistant
    text in its row. A conversation of at most ``turns_per_part`` turns is one row, part 0. Longer
    ones are split every ``turns_per_part`` turns, regardless of turn numbering, so that no task
    collects an unbounded conversation. Concatenating the parts in order reproduces the unsplit
    text exactly. ``is_whole`` guarantees that a row contains its entire conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicates are kept, rows with a null ``conv_id`` form one long conversation, and
    other columns are ignored. Text is never truncated, and empty input gives empty output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    is_long = (col("count") > turns_per_part) | isnull("conv_id")
    long_ids = (
        turns.groupBy("conv_id")
        .count()
        .filter(is_long)
        .selectExpr("conv_id AS long_id")
    )
    long_ids = broadcast_if_small(long_ids)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    turns = turns.select("conv_id", "turn", role, text)

    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    unsplit = (
        turns.join(long_ids, join_cond, "anti")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    single_part_exprs = (
        "0L AS part",
        "true AS is_whole",
        "string(NULL) AS before",
        "string(NULL) AS after",
    )
    unsplit = _format_parts(unsplit.selectExpr("*", *single_part_exprs))
    if long_ids.isEmpty():
        return unsplit
    return unsplit.union(
        _format_parts(
            _split_into_parts(turns.join(long_ids, join_cond, "semi"), turns_per_part)
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into an array of ``role, text`` structs."""

    def parse_block(block: Column) -> Column:
        role = unescape(substring_index(substring_index(block, SAYS, 1), ROLE, -1))
        for name, (opener, _) in ROLE_MARKERS.items():
            role = when(block.startswith(opener), name).otherwise(role)
        texts = split(
            split(block, _regex_alternation(*_OPENERS, SAYS), 2)[1],
            _regex_alternation(MORE),
        )
        return transform(
            texts, lambda t: struct(role.alias("role"), unescape(t).alias("text"))
        )

    blocks = split(
        substr(formatted, lit(len(BEGIN) + 1)), _regex_alternation(*_CLOSERS, END_ROLE)
    )
    return flatten(transform(array_remove(blocks, ""), parse_block))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss mask."""
    texts = transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return unescape(array_join(texts, ""))


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation from its formatted parts.

    Unsplit conversations are hashed without a shuffle. Hashing needs the full text, so unlike
    formatting, this collects all parts of a split conversation into a single row.
    """

    def compute_digests(conversations: DataFrame) -> DataFrame:
        lines = transform("turns", lambda t: concat_ws("\n", t.role, t.text, lit("")))
        return conversations.withColumn("turns", parse_turns(col("formatted"))).select(
            "conv_id",
            size("turns").cast("bigint").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("loss").cast("bigint").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("formatted").cast("bigint").alias("formatted_chars"),
        )

    parts = parts.withColumn(
        "loss", extract_loss_text(col("formatted"), col("loss_spans"))
    )
    sorted_parts = sort_array(collect_list(struct("part", "formatted", "loss")))
    grouped_parts = (
        parts.filter("NOT is_whole").groupBy("conv_id").agg(sorted_parts.alias("parts"))
    )
    concat_cols = {
        name: array_join(f"parts.{name}", "") for name in ("formatted", "loss")
    }
    return compute_digests(parts.filter("is_whole")).union(
        compute_digests(grouped_parts.withColumns(concat_cols))
    )


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in ``text``."""
    prefix_patterns = [
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    ]
    return regexp_replace(
        text, rf"(?=[\\<\[])(?:\\|{'|'.join(prefix_patterns)})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _regex_alternation(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


def _with_turn_position(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation. Turns are range-partitioned and sorted, so
    only a conversation's per-partition row counts are shuffled to a single task."""
    sort_keys = "conv_id", asc_nulls_last("turn"), "role"
    turns = turns.repartitionByRange(*sort_keys, substring("text", 1, _RANGE_KEY_CHARS))
    run_key = struct("conv_id", spark_partition_id().alias("range"))
    id_cols = {"run": run_key, "row": monotonically_increasing_id()}
    turns = materialize(
        turns.sortWithinPartitions(*sort_keys, "text").withColumns(id_cols)
    )
    run_size = count("*").alias("size")
    first_row_id = F.min("row").alias("first")
    runs = turns.groupBy("run").agg(run_size, first_row_id, collect_salt_mask("row"))
    run_offset = F.sum("size").over(
        Window.partitionBy("run.conv_id").orderBy("first")
    ) - col("size")
    runs = runs.select("run", "salts", (run_offset - col("first")).alias("shift"))
    return join_group_summaries(turns, runs, ["run"], "row").withColumn(
        "position", expr("row + shift")
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group ``turns`` into parts, with the roles just ``before`` and ``after`` each, if any."""
    part = expr(f"position DIV {turns_per_part}")
    offset = col("position") % turns_per_part
    # Replicate the role of each boundary turn, but not its text, to the adjacent part.
    steps = array(lit(0), when(offset == 0, -1), when(offset == turns_per_part - 1, 1))
    step, role = col("step"), col("role")
    exploded = _with_turn_position(turns).withColumn(
        "step", explode(array_compact(steps))
    )
    part_turn = when(step == 0, struct("position", "role", "text"))
    parts = exploded.groupBy("conv_id", (part + step).alias("part")).agg(
        sort_array(collect_list(part_turn)).alias("turns"),
        F.max(when(step == 1, role)).alias("before"),
        F.max(when(step == -1, role)).alias("after"),
    )
    return parts.filter(size("turns") > 0).withColumn("is_whole", lit(False))


def _format_parts(parts: DataFrame) -> DataFrame:
    """Render ``turns`` as text. A block stays open across a part boundary if the roles match."""

    def build_segments(block: Column, index: Column) -> Column:
        continues_from_prev = (index == 0) & block.role.eqNullSafe(col("before"))
        continues_in_next = (index == size("blocks") - 1) & block.role.eqNullSafe(
            col("after")
        )
        return _block_segments(block, continues_from_prev, continues_in_next)

    parts = parts.withColumn(
        "blocks", aggregate("turns", array().cast(_BLOCKS_SCHEMA), _add_turn)
    )
    parts = parts.withColumn("pieces", flatten(transform("blocks", build_segments)))
    prefix = when(isnull("before"), BEGIN).otherwise("")
    initial_layout = struct(length(prefix), array()).cast(_LAYOUT_SCHEMA)
    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        concat(prefix, array_join("pieces.text", "")).alias("formatted"),
        aggregate(
            "pieces",
            initial_layout,
            _add_segment_to_layout,
            lambda layout: layout.spans,
        ).alias("loss_spans"),
    )


def _add_turn(blocks: Column, turn: Column) -> Column:
    def make_block(texts: Column) -> Column:
        return array(struct(turn.role.alias("role"), texts.alias("texts")))

    last_block = try_element_at(blocks, lit(-1))
    text = array(escape(turn.text))
    merged = concat(
        F.slice(blocks, 1, size(blocks) - 1), make_block(concat(last_block.texts, text))
    )
    return when(last_block.role == turn.role, merged).otherwise(
        concat(blocks, make_block(text))
    )


def _block_segments(
    block: Column, continues_from_prev: Column, continues_in_next: Column
) -> Column:
    """Return a block's marker and text segments in order, each with its loss mask flag."""

    def make_segment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss_mask).alias("is_learned"))

    opener, closer = concat(lit(ROLE), escape(block.role), lit(SAYS)), lit(END_ROLE)
    for name, markers in ROLE_MARKERS.items():
        opener = when(block.role == name, markers[0]).otherwise(opener)
        closer = when(block.role == name, markers[1]).otherwise(closer)

    def prepend_marker(text: Column, index: Column) -> Column:
        marker = when((index == 0) & ~continues_from_prev, opener).otherwise(MORE)
        return array(make_segment(marker), make_segment(text, block.role == LOSS_ROLE))

    closer = when(continues_in_next, "").otherwise(closer)
    return concat(
        flatten(transform(block.texts, prepend_marker)), array(make_segment(closer))
    )


def _add_segment_to_layout(layout: Column, piece: Column) -> Column:
    span = array(
        struct(layout.length.alias("start"), length(piece.text).alias("length"))
    )
    spans = when(piece.is_learned, concat(layout.spans, span)).otherwise(layout.spans)
    return struct(
        (layout.length + length(piece.text)).alias("length"), spans.alias("spans")
    )
