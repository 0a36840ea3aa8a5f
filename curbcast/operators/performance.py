"""Recommend retraining by comparing a version's recent live error with its validation error."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
)

from curbcast.operators.ordering import top_n_per_group

CHAMPION = "champion"
CHALLENGER = "challenger"

# Recency is based on the forecast's target hour, not on when it was logged.
_RECENCY_COLUMNS = ("target_datetime", "zone_id")


@dataclass(frozen=True)
class RetrainRule:
    """Recommend retraining when the MAE over the latest ``recent_limit`` evaluations exceeds
    the validation MAE times ``degradation_multiplier``, given at least ``min_samples``.
    """

    degradation_multiplier: float = 1.25
    min_samples: int = 100
    recent_limit: int = 500

    def __post_init__(self) -> None:
        if self.min_samples < 1 or self.recent_limit < 1:
            raise ValueError("min_samples and recent_limit must be at least 1")
        if not 1 <= self.degradation_multiplier < math.inf:
            raise ValueError("degradation_multiplier must be finite and at least 1")

    def verdict(self) -> dict[str, Column]:
        """Build result columns from ``evaluation_count``, ``recent_mae`` and ``reference_mae``."""
        threshold = col("reference_mae") * self.degradation_multiplier
        status = (
            when(col("evaluation_count") == 0, "not_evaluated")
            .when(col("evaluation_count") < self.min_samples, "insufficient_samples")
            .when(col("recent_mae") > threshold, "retrain_recommended")
            .otherwise("within_threshold")
        )
        return {
            "threshold_mae": threshold,
            "evaluation_status": status,
            "retrain_recommended": status == "retrain_recommended",
        }


DEFAULT_RULE = RetrainRule()


def _latest_alias_changes(aliases: DataFrame, key: str) -> DataFrame:
    model = struct("model_name", "model_version", "run_id")
    return (
        aliases.groupBy(key)
        .agg(max_by(model, "change_id").alias("model"))
        .select("model.*")
    )


def current_champion(aliases: DataFrame) -> DataFrame:
    """Return the current champion's name, version and run ID; empty if the alias was never set."""
    return _latest_alias_changes(
        aliases.filter(col("model_alias") == CHAMPION), "model_alias"
    )


def registered_versions(aliases: DataFrame) -> DataFrame:
    """Return the name, version and run ID of every version that was ever assigned an alias."""
    return _latest_alias_changes(aliases, "model_version")


def with_reference_mae(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the validation MAE of each model's training run. Models without one are dropped."""
    run_metrics = runs.filter("mae IS NOT NULL").select(
        "run_id", col("mae").alias("reference_mae")
    )
    return models.join(run_metrics, "run_id")


def recent_evaluations(evaluations: DataFrame, limit: int) -> DataFrame:
    """Return each version's latest ``limit`` evaluations, ranked by target time, then zone."""
    return top_n_per_group(evaluations, ["model_version"], _RECENCY_COLUMNS, limit)


def recent_errors(recent: DataFrame) -> DataFrame:
    """Aggregate recent evaluations into a count, MAE, RMSE and latest target per version."""
    return recent.groupBy("model_version").agg(
        count("*").alias("evaluation_count"),
        avg("absolute_error").alias("recent_mae"),
        sqrt(avg("squared_error")).alias("recent_rmse"),
        F.max("target_datetime").alias("latest_target_datetime"),
    )


def summarize(
    evaluations: DataFrame, models: DataFrame, rule: RetrainRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the rule to each model with a ``reference_mae``. Missing metrics are null, not 0."""
    errors = recent_errors(recent_evaluations(evaluations, rule.recent_limit))
    model_metrics = models.join(errors, "model_version", "left").fillna(
        0, ["evaluation_count"]
    )
    return model_metrics.withColumns(rule.verdict())


def summarize_by_day(
    evaluations: DataFrame, models: DataFrame, rule: RetrainRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the rule as of the end of each date on which a version has an evaluated target.

    Only a date's latest evaluations can count as recent, so each date is reduced to one bounded
    array. Dates with too few samples include only as many earlier dates as the limit requires.
    """
    limit = rule.recent_limit
    group_cols = ("model_version", "target_date")
    dated = evaluations.withColumn("target_date", to_date("target_datetime"))
    version_window = Window.partitionBy("model_version")
    daily_samples = (
        top_n_per_group(dated, group_cols, _RECENCY_COLUMNS, limit)
        .groupBy(*group_cols)
        .agg(collect_list(struct(*_RECENCY_COLUMNS, "absolute_error")).alias("samples"))
        .withColumn(
            "seen", F.sum(size("samples")).over(version_window.orderBy("target_date"))
        )
    )
    lookback_window = version_window.orderBy("seen").rangeBetween(1 - limit, 0)
    candidates = flatten(collect_list("samples").over(lookback_window))
    total_error = aggregate(
        "recent.absolute_error", lit(0.0), lambda acc, error: acc + error
    )
    return (
        daily_samples.withColumn(
            "recent", F.slice(sort_array(candidates, asc=False), 1, limit)
        )
        .select(
            *group_cols,
            size("recent").cast("bigint").alias("evaluation_count"),
            (total_error / size("recent")).alias("recent_mae"),
        )
        .join(models, "model_version")
        .withColumns(rule.verdict())
    )
