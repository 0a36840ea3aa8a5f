"""Model validation: time-based splits, the naive baseline, error reports and model selection."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    grouping_id,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from curbcast.errors import EmptySplit
from curbcast.functions import clock, statistics
from curbcast.operators.features import TARGET, feature_summary_aggregates

VALIDATION_DAYS = 5
# Seasonal naive baseline: predict the demand from the same hour of the previous day.
BASELINE_COLUMN = "lag_24h"
BASELINE_CONFIG = "baseline"
# Defaults for the model comparison charts.
CHART_HOURS = 240
RESIDUAL_BINS = 30


@dataclass(frozen=True)
class SplitSubset:
    """A training or validation subset, with its row count and first and last hour."""

    rows: DataFrame
    row_count: int
    start_hour: datetime
    end_hour: datetime


@dataclass(frozen=True)
class TrainValidationSplit:
    """Training and validation features, split at the same midnight for all zones."""

    train: SplitSubset
    validation: SplitSubset


def split_by_time(
    features_df: DataFrame, validation_days: int = VALIDATION_DAYS
) -> TrainValidationSplit:
    """Hold out the last ``validation_days`` calendar days, counting a partial final day as one.

    A random split would leak future data into the training set.
    """
    if validation_days < 1:
        raise ValueError("validation needs at least one day")
    daily_stats_df = features_df.groupBy(to_date("hour_start").alias("day")).agg(
        count("*").alias("n"),
        F.min("hour_start").alias("low"),
        F.max("hour_start").alias("high"),
    )
    daily_stats = sorted(daily_stats_df.collect())
    if not daily_stats:
        raise EmptySplit("there are no feature rows to split")
    last_training_day = daily_stats[-1].day - timedelta(days=validation_days)
    train_stats = [row for row in daily_stats if row.day <= last_training_day]
    if not train_stats:
        raise EmptySplit(f"no rows precede the {validation_days} validation days")

    def build_subset(condition: Column, stats: list) -> SplitSubset:
        return SplitSubset(
            features_df.filter(condition),
            sum(row.n for row in stats),
            stats[0].low,
            stats[-1].high,
        )

    is_train = clock.on_or_before("hour_start", last_training_day)
    return TrainValidationSplit(
        build_subset(is_train, train_stats),
        build_subset(~is_train, daily_stats[len(train_stats) :]),
    )


def summarize_split(train_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return one summary row each for the training and validation sets."""
    combined_df = train_df.withColumn("split_name", lit("train")).union(
        validation_df.withColumn("split_name", lit("validation"))
    )
    return combined_df.groupBy("split_name").agg(*feature_summary_aggregates())


def build_error_report(df: DataFrame, prediction_col: str) -> DataFrame:
    """Return each zone-hour's actual, prediction, residual (actual - prediction) and absolute error."""
    residual = col(TARGET) - col(prediction_col)
    return df.select(
        "hour_start",
        "zone_id",
        TARGET,
        col(BASELINE_COLUMN).alias("baseline_prediction"),
        col(prediction_col).alias("prediction"),
        residual.alias("residual"),
        F.abs(residual).alias("absolute_error"),
    )


def compute_error_metrics(report_df: DataFrame) -> dict[str, float]:
    """Compute ``mae`` and ``rmse`` from an error report."""
    residual = col("residual")
    metrics = statistics.mae(residual).alias("mae"), statistics.rmse(residual).alias(
        "rmse"
    )
    return report_df.agg(*metrics).first().asDict()


def compute_errors_by_zone(report_df: DataFrame) -> DataFrame:
    """Compute the row count and mean absolute error per zone from an error report."""
    return report_df.groupBy("zone_id").agg(
        count("*").alias("row_count"), avg("absolute_error").alias("mae")
    )


def compute_hourly_totals(
    report_df: DataFrame, max_hours: int = CHART_HOURS
) -> DataFrame:
    """Sum actual and predicted demand across zones for the report's first ``max_hours`` hours."""
    totals_df = report_df.groupBy("hour_start").agg(
        F.sum(TARGET).alias("actual_total"),
        F.sum("prediction").alias("predicted_total"),
    )
    return totals_df.orderBy("hour_start").limit(max_hours)


def build_residual_histogram(
    report_df: DataFrame, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Count residuals in equal-width bins, keeping empty bins. The last bin includes its upper edge.

    If all residuals are equal, the range is padded by 0.5 on each side. The report is scanned
    twice, first to find the range, so it should be materialized.
    """
    low, high = report_df.agg(F.min("residual"), F.max("residual")).first()
    all_bins_df = report_df.sparkSession.range(
        0 if low is None else bins, numPartitions=1
    )
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_no = least(floor(bins * (col("residual") - low) / (high - low)), lit(bins - 1))
    counts_df = report_df.groupBy(bin_no.alias("id")).agg(count("*").alias("row_count"))
    return all_bins_df.join(counts_df, "id", "left").select(
        col("id").cast("int").alias("bin_no"),
        lit(float(low)).alias("range_low"),
        lit(float(high)).alias("range_high"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def combine_report_sections(
    report_df: DataFrame, histogram_df: DataFrame, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Combine an error report and its residual histogram into one table. ``section`` is ``row``,
    ``zone``, ``hour`` or ``bin``. Columns that do not apply to a section are null."""
    keys = ["zone_id", "hour_start"]
    totals_df = report_df.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        lit(["row", "zone", "hour"])[grouping_id().cast("int")].alias("section"),
        count("*").alias("row_count"),
        F.sum(TARGET).alias("actual_total"),
        F.sum("prediction").alias("predicted_total"),
        avg("absolute_error").alias("mae"),
    )

    def build_edge_expr(index_expr: str) -> str:
        interior_edge = (
            f"range_low + (range_high - range_low) * ({index_expr}) / {bins}"
        )
        return f"if({index_expr} = {bins}, range_high, {interior_edge})"

    bins_df = histogram_df.selectExpr(
        "'bin' AS section",
        "bin_no",
        f"{build_edge_expr('bin_no')} AS bin_low",
        f"{build_edge_expr('bin_no + 1')} AS bin_high",
        "row_count AS residual_count",
    )
    combined_df = totals_df.unionByName(bins_df, allowMissingColumns=True)
    leading_cols = ["section", *keys, "bin_no"]
    return combined_df.select(*leading_cols, *combined_df.drop(*leading_cols).columns)


def compute_errors_by_cutoff(
    report_df: DataFrame,
    first_cutoff: date,
    last_cutoff: date,
    validation_days: int = VALIDATION_DAYS,
) -> DataFrame:
    """Compute error metrics over the validation window ending on each cutoff date.

    Errors are pre-aggregated by date, so overlapping windows need no additional scans.
    """
    daily_errors_df = report_df.groupBy(to_date("hour_start").alias("day")).agg(
        count("residual").alias("n"),
        F.sum("absolute_error").alias("absolute"),
        F.sum(col("residual") * col("residual")).alias("squared"),
    )
    cutoffs = explode(sequence("day", date_add("day", validation_days - 1)))
    return (
        daily_errors_df.withColumn("cutoff_date", cutoffs)
        .filter(col("cutoff_date").between(first_cutoff, last_cutoff))
        .groupBy("cutoff_date")
        .agg(
            F.sum("n").alias("validation_rows"),
            try_divide(F.sum("absolute"), F.sum("n")).alias("mae"),
            sqrt(try_divide(F.sum("squared"), F.sum("n"))).alias("rmse"),
        )
    )


def best_runs(runs_df: DataFrame) -> DataFrame:
    """Return each comparison's best finished candidate and whether it strictly beats the baseline.

    Runs are ranked by ``mae``, ``rmse`` and ``fit_seconds`` (nulls last), then by start time and ID.
    """
    metrics = [
        coalesce(name, lit(float("inf"))) for name in ("mae", "rmse", "fit_seconds")
    ]
    sort_key = struct(*metrics, "started_at", "run_id")
    is_baseline = col("config_name") == BASELINE_CONFIG
    run_struct = struct("run_id", "config_name", "mae", "rmse")
    comparisons_df = (
        runs_df.filter("run_status = 'FINISHED' AND mae IS NOT NULL")
        .groupBy("comparison_id")
        .agg(
            count_if(~is_baseline).alias("candidate_count"),
            min_by(run_struct, when(~is_baseline, sort_key)).alias("best"),
            F.min(when(is_baseline, col("mae"))).alias("baseline_mae"),
        )
    )
    best_mae = col("best.mae")
    baseline_mae = col("baseline_mae")
    return comparisons_df.filter("candidate_count > 0").select(
        "comparison_id",
        "candidate_count",
        col("best.run_id").alias("best_run_id"),
        col("best.config_name").alias("best_config"),
        best_mae.alias("best_mae"),
        col("best.rmse").alias("best_rmse"),
        baseline_mae,
        statistics.improvement_pct(baseline_mae, best_mae).alias("improvement_pct"),
        (best_mae < baseline_mae).eqNullSafe(True).alias("model_beats_baseline"),
    )
