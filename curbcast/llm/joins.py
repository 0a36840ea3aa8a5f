"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
)

from curbcast.session import materialize

MAX_BROADCAST_BYTES = 16 << 20
_SALTS = 64
_FIELD_BYTES = 16
_FILTER_WORDS = 1 << 19


def collect_salt_mask(spread_by: str) -> Column:
    """Aggregate the salts used by a group's rows into a bitmask column named ``salts``."""
    salt_bit = call_function("shiftleft", lit(1).cast("bigint"), _salt(spread_by))
    return bit_or(salt_bit).alias("salts")


def full_salt_mask() -> Column:
    """Return a ``salts`` mask with all bits set, for a group whose rows are not known yet."""
    return lit(-1).cast("bigint").alias("salts")


def join_group_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group summaries, which must include ``collect_salt_mask(spread_by)``.

    Broadcast the summaries if their measured size is small enough. Otherwise use a salted join,
    replicating each summary only for the salts that its group uses.
    """
    summaries, can_broadcast = _materialize_and_check_size(summaries)
    if can_broadcast:
        return rows.join(broadcast(summaries.drop("salts")), list(join_keys), how)
    all_salts = sequence(lit(0), lit(_SALTS - 1))
    active_salts = F.filter(all_salts, lambda salt: bit_get("salts", salt) == 1)
    salted_summaries = summaries.withColumn("salts", explode(active_salts))
    salted_rows = rows.withColumn("salts", _salt(spread_by))
    return salted_rows.join(salted_summaries, [*join_keys, "salts"], how).drop("salts")


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if it is within the size limit."""
    frame, can_broadcast = _materialize_and_check_size(frame)
    return broadcast(frame) if can_broadcast else frame


def bloom_prefilter(rows: DataFrame, keys: DataFrame, hash_col: str) -> DataFrame:
    """Keep all rows whose 64-bit ``hash_col`` value occurs in ``keys``, plus some false positives.

    The keys are broadcast as a fixed-size Bloom filter to reduce the shuffle in a later exact join.
    The false positive rate is about 1% for up to two million keys.
    """
    hash_value = col(hash_col)
    one = lit(1).cast("bigint")
    word_idx = pmod(shiftright(hash_value, 18), lit(_FILTER_WORDS))
    bit_positions = (
        pmod(shiftright(hash_value, shift), lit(64)).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = keys.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_idx == col("filter_word")) & (
        mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def _salt(spread_by: str) -> Column:
    return pmod(F.hash(spread_by), lit(_SALTS))


def _materialize_and_check_size(frame: DataFrame) -> tuple[DataFrame, bool]:
    frame = materialize(frame)
    row_bytes = lit(_FIELD_BYTES * len(frame.columns)).cast("bigint")
    for name, dtype in frame.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            row_bytes += coalesce(octet_length(frame[name].cast("string")), lit(0))
    return frame, (frame.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
