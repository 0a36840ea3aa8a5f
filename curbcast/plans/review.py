"""Compare the challenger with the champion before a manual promotion or rollback."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from curbcast.functions import clock, statistics
from curbcast.operators.features import TARGET
from curbcast.operators.performance import CHALLENGER, CHAMPION
from curbcast.operators.validation import BASELINE_COLUMN
from curbcast.plans.project import Project
from curbcast.plans.scoring import Forecaster
from curbcast.sources import formats
from curbcast.sources.journal import to_json


def review_challenger(
    project: Project, features_df: DataFrame, start: date, end: date = date.max
) -> tuple[DataFrame, dict]:
    """Evaluate the champion and challenger on a holdout date range that neither was trained on.

    Returns per-zone and overall error metrics. The metrics and row-level predictions are written
    to a new folder under ``project.reviews``. Model aliases are not changed.
    """
    predictions_df = features_df.filter(clock.in_date_range("hour_start", start, end))
    versions = {}
    for alias in (CHAMPION, CHALLENGER):
        forecaster = Forecaster.load(project, alias)
        predictions_df = forecaster.model.transform(predictions_df, alias)
        versions[f"{alias}_version"] = forecaster.identity.model_version

    folder = project.reviews / uuid.uuid4().hex
    prediction_cols = (col(BASELINE_COLUMN).alias("baseline"), CHAMPION, CHALLENGER)
    predictions_df = formats.write_and_read_back(
        predictions_df.select("hour_start", "zone_id", TARGET, *prediction_cols),
        folder / "rows",
    )
    version_cols = {name: lit(version) for name, version in versions.items()}
    zone_metrics_df = formats.write_and_read_back(
        _compare_model_errors(predictions_df.groupBy("zone_id")).withColumns(
            version_cols
        ),
        folder / "by_zone",
    )
    overall_metrics = (
        versions
        | _compare_model_errors(predictions_df.groupBy()).first().asDict()
        | {"folder": folder.path}
    )
    (folder / "overall.json").write_text(to_json(overall_metrics))
    return zone_metrics_df, overall_metrics


def _compare_model_errors(grouped: GroupedData) -> DataFrame:
    error_aggs = [
        metric_fn(col(TARGET) - col(name)).alias(f"{name}_{metric_fn.__name__}")
        for name in ("baseline", CHAMPION, CHALLENGER)
        for metric_fn in (statistics.mae, statistics.rmse)
    ]
    metrics_df = grouped.agg(
        count("*").alias("row_count"), F.sum(TARGET).alias("actual_sum"), *error_aggs
    )
    return metrics_df.withColumn(
        "challenger_better", expr("(challenger_mae < champion_mae) IS TRUE")
    )
