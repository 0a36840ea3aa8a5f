"""Target validation and feature binning for the tree model.

The zone is treated as categorical, never numeric. At any cardinality, it is encoded in three ways:

- ``level``, its mean training demand, is the baseline prediction and normalises the history
  features, so the same tree works for low- and high-volume zones.
- ``rhythm``, its typical demand by hour of day, lets a single split capture every zone's peak,
  whenever it occurs.
- Its rank by gradient sums, recomputed during training, lets trees isolate the zones that the
  model currently over- or underpredicts.

Tree size is therefore independent of the zone count, and per-zone data stays in a distributed table.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, posexplode

from curbcast import schemas
from curbcast.errors import EmptySplit, InvalidTarget
from curbcast.models.trees import Bins
from curbcast.operators.features import (
    CALENDAR_FEATURES,
    FEATURES,
    HISTORY_FEATURES,
    TARGET,
)
from curbcast.session import materialize

MODEL_INPUTS = ("zone_id", *FEATURES)
ZONE_PROFILES = "zone_id bigint, level double, rhythm array<double>, ranks binary"

# Features the trees can split on. The first two encode the zone, so their bins are unordered.
TREE_INPUTS = ("zone_rank", "level", "usual", *FEATURES)
CATEGORICAL = tuple(name in ("zone_rank", "level") for name in TREE_INPUTS)

MAX_BINS = 64
# Demand is quantised on an unbounded log scale, with this many steps per factor of e.
_STEPS = 24


def validate_and_count_targets(df: DataFrame) -> int:
    """Validate the training data and return its row count. It must be non-empty, and Poisson loss
    requires finite, non-negative targets."""
    schemas.require_columns(
        df, ("hour_start", *MODEL_INPUTS, TARGET), "the training data"
    )
    target = col(TARGET).cast("double")
    row_count, valid_count = df.agg(
        count("*"), count_if((target >= 0) & (target < float("inf")))
    ).first()
    if row_count == 0:
        raise EmptySplit("there are no training rows")
    if valid_count < row_count:
        raise InvalidTarget(
            f"{row_count - valid_count} training targets are null, infinite or negative"
        )
    return row_count


def zone_profiles(df: DataFrame) -> DataFrame:
    """Compute each training zone's mean demand (``level``) and hourly profile (``rhythm``)."""
    hourly_df = df.groupBy("zone_id", "hour").agg(
        F.sum(TARGET).cast("double").alias("total"), count("*").alias("n")
    )
    # A pseudocount of 0.5 keeps the level positive for zones with no pickups.
    zones_df = hourly_df.groupBy("zone_id").agg(
        expr("(sum(total) + 0.5) / sum(n) AS level"),
        expr("map_from_entries(collect_list(struct(hour, total / n))) AS means"),
    )
    # Each hourly mean is based on only a few days, so smooth it with the two adjacent hours.
    weighted_sum = " + ".join(
        f"coalesce(means[pmod(h + {offset}, 24)], level)" for offset in (-1, 0, 0, 1)
    )
    profile_expr = f"transform(sequence(0, 23), h -> ({weighted_sum}) / 4) AS rhythm"
    return materialize(zones_df.selectExpr("zone_id", "level", profile_expr))


def join_by_zone(df: DataFrame, zones: DataFrame, how: str) -> DataFrame:
    """Join a table with one row per zone, using a shuffle hash join.

    The table grows with the zone count, so it is not broadcast. Skew is limited because a zone's
    feature row count is bounded by the date range, regardless of trip volume.
    """
    return df.join(zones.hint("shuffle_hash"), "zone_id", how)


def with_model_inputs(df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add the zone profile and ``steps``, the quantised tree features excluding the zone rank.

    For zones unseen in training, ``level`` falls back to the 24-hour rolling mean and ``usual`` to
    the mean of the one-day and one-week lags.
    """
    schemas.require_columns(df, MODEL_INPUTS, "the model input")
    zone_cols = {
        "level": expr("coalesce(level, greatest(rolling_mean_24h, 0.5D / 24))"),
        "usual": expr("coalesce(rhythm[hour], (lag_24h + lag_168h) / 2)"),
    }
    ratios = {
        n: f"(greatest({n}, 0) + 0.5) / (level + 0.5)"
        for n in ("usual", *HISTORY_FEATURES)
    }
    step_exprs = [
        (
            name
            if name in CALENDAR_FEATURES
            else f"floor({_STEPS} * ln({ratios.get(name, name)}))"
        )
        for name in TREE_INPUTS[1:]
    ]
    joined_df = join_by_zone(df, profiles_df, "left").withColumns(zone_cols)
    return joined_df.withColumn("steps", expr(f"array({', '.join(step_exprs)})"))


def fit_bins(inputs: DataFrame) -> Bins:
    """Fit bin edges from exact value counts of ``steps``.

    The range of a double bounds the number of distinct steps, so the counts are safe to collect.
    Half of a feature's edges are row quantiles, and half are quantiles of its distinct values. This
    gives fine bins where the data is dense while still separating rare spikes of different sizes.
    """
    value_counts = sorted(
        inputs.select(posexplode("steps")).groupBy("pos", "col").count().collect()
    )
    positions, values, counts = np.array(value_counts, float).T
    quantiles = np.arange(1, MAX_BINS // 2) / (MAX_BINS // 2)
    edges = []
    for pos in np.unique(positions):
        distinct_values = values[positions == pos]
        cum_counts = counts[positions == pos].cumsum()
        cuts = np.arange(len(distinct_values))
        if len(distinct_values) > MAX_BINS:
            quantile_cuts = np.searchsorted(cum_counts, quantiles * cum_counts[-1])
            cuts = np.union1d(
                quantile_cuts, (quantiles * len(distinct_values)).astype(int)
            )
        cuts = cuts[cuts < len(distinct_values) - 1]
        edges.append((distinct_values[cuts] + distinct_values[cuts + 1]) / 2)
    return Bins(edges)
