"""Deduplicate the prediction log and track which models served predictions over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
    xxhash64,
)

from curbcast.functions import clock
from curbcast.operators.joins import join_lookup
from curbcast.operators.performance import CHALLENGER, CHAMPION

PREDICTION_KEY = ("zone_id", "target_datetime", "model_version")
# Grace period in which a server may keep using its old model after an alias change.
REFRESH_SECONDS = 30
# Distinct-count sketches keep 2**14 hashes: exact below that, with about 0.8% error above.
_SKETCH_BITS = 14


def last_logged(value: Column | str) -> Column:
    """Aggregate to the most recently logged value, breaking ties by the highest ``line_no``."""
    return max_by(value, struct("logged_at", "line_no"))


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction per zone, target and version, with the key's ``logged_count``.

    An existing ``logged_count`` column is summed, so this function can also merge its own outputs.
    """
    weight = col("logged_count") if "logged_count" in log.columns else lit(1)
    value_cols = [
        name for name in log.columns if name not in (*PREDICTION_KEY, "logged_count")
    ]
    return log.groupBy(*PREDICTION_KEY).agg(
        *[last_logged(name).alias(name) for name in value_cols],
        F.sum(weight).alias("logged_count"),
    )


def find_stale_predictions(
    log: DataFrame, aliases: DataFrame, refresh_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Return predictions from a version that their alias did not point to when they were logged.

    Alias changes become non-overlapping validity periods, so each prediction matches at most one.
    """
    alias_key = ["model_name", "model_alias"]
    alias_window = Window.partitionBy(*alias_key).orderBy("changed_at", "change_id")
    periods = aliases.select(
        *alias_key,
        "changed_at",
        col("model_version").alias("expected_version"),
        lead("changed_at").over(alias_window).alias("replaced_at"),
    )
    in_period = expr(
        "changed_at <= logged_at AND coalesce(logged_at < replaced_at, true)"
    )
    grace_period_end = clock.add_seconds("changed_at", refresh_seconds)
    verdict = (
        when(isnull("changed_at"), "unassigned")
        .when(col("logged_at") < grace_period_end, "within_refresh")
        .otherwise("stale")
    )
    return (
        join_lookup(
            log, periods, alias_key, "left", spread_by="line_no", condition=in_period
        )
        .filter("model_version IS DISTINCT FROM expected_version")
        .select(
            "line_no",
            "logged_at",
            "model_alias",
            "model_version",
            "expected_version",
            "changed_at",
            verdict.alias("verdict"),
        )
    )


def serving_timeline(log: DataFrame) -> DataFrame:
    """Return the last model served per alias and UTC hour, flagging model changes."""
    hourly = log.groupBy(
        "model_alias", clock.floor_hour("logged_at").alias("hour_start")
    ).agg(
        count("*").alias("prediction_count"),
        count_distinct("model_version").alias("version_count"),
        last_logged(struct("model_name", "model_version")).alias("model"),
    )
    previous_model = lag("model").over(
        Window.partitionBy("model_alias").orderBy("hour_start")
    )
    switched = (col("model") != previous_model).eqNullSafe(True).alias("switched")
    return hourly.select(
        "model_alias",
        "hour_start",
        "prediction_count",
        "version_count",
        "model.*",
        switched,
    )


def distinct_targets(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct zones and zone-hours predicted per version and UTC date.

    Theta sketches merge across tasks and ignore duplicates, so no log rows are shuffled.
    """

    def approx_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return log.groupBy("model_version", to_date("logged_at").alias("log_date")).agg(
        count("*").alias("logged_count"),
        approx_distinct("zone_id").alias("approx_zones"),
        approx_distinct("zone_id", "target_datetime").alias("approx_targets"),
    )


def build_model_lineage(
    aliases: DataFrame, runs: DataFrame, log: DataFrame
) -> DataFrame:
    """Return every registered or served model with its aliases, training run and serving
    statistics. The log is aggregated to one row per model before any join."""
    model_key = ["model_name", "model_version", "run_id"]
    latest_id = F.max("change_id").over(Window.partitionBy("model_name", "model_alias"))
    promotion = when(col("model_alias") == CHAMPION, col("change_id"))
    alias_flags = [
        bool_or(col("is_current") & (col("model_alias") == alias)).alias(f"is_{alias}")
        for alias in (CHAMPION, CHALLENGER)
    ]
    changes = aliases.withColumn("is_current", col("change_id") == latest_id).groupBy(
        model_key
    )
    registered = changes.agg(
        when(count(promotion) > 0, "approved")
        .otherwise("pending")
        .alias("validation_status"),
        max_by("changed_at", promotion).alias("promoted_at"),
        *alias_flags,
    )
    served = log.groupBy(model_key).agg(
        count("*").alias("prediction_count"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    run_details = runs.select(
        "run_id",
        "run_status",
        "stage",
        "config_name",
        "dataset_sha256",
        "mae",
        "params.*",
    )
    defaults = {"validation_status": "unregistered", "prediction_count": 0}
    return (
        registered.join(served, model_key, "full")
        .join(run_details, "run_id", "left")
        .select(
            *registered.columns,
            *run_details.columns[1:],
            *served.columns[len(model_key) :],
        )
        .fillna(defaults | {"is_champion": False, "is_challenger": False})
    )
