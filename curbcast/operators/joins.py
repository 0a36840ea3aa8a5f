"""Join a large table to a lookup table when the join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from curbcast.session import materialize

# Lookup tables here are narrow, so this many rows take at most a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
SALTS = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str,
    condition: Column | None = None,
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti join on ``join_keys``.

    The lookup is materialized and counted. If it is small, it is broadcast and ``df`` is not
    shuffled. Otherwise each key is salted with a hash of ``spread_by``, a column that varies
    within a key, and the lookup is replicated for every salt. ``df`` may be a streaming DataFrame.
    """
    renames = {key: f"_lookup_{key}" for key in join_keys}
    lookup = materialize(lookup.withColumnsRenamed(renames))
    join_conditions = [col(key) == col(renamed) for key, renamed in renames.items()]
    if condition is not None:
        join_conditions.append(condition)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        lookup = broadcast(lookup)
    else:
        salts = explode(sequence(lit(0), lit(SALTS - 1)))
        lookup = lookup.withColumn("_salt", salts).hint("merge")
        join_conditions.append(pmod(F.hash(spread_by), lit(SALTS)) == col("_salt"))
    return df.join(lookup, join_conditions, how).drop("_salt", *renames.values())
