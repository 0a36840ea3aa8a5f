"""Production model monitoring: evaluations, summaries, gauges and retraining on degradation."""

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from curbcast import schemas
from curbcast.functions import clock
from curbcast.operators import evaluation, history, log_lines, performance, summaries
from curbcast.operators.performance import DEFAULT_RULE, RetrainRule
from curbcast.plans import snapshots, training
from curbcast.plans.project import Project
from curbcast.sources import formats
from curbcast.sources.files import Location


def load_log_lines(lines_df: DataFrame, folder: Location) -> DataFrame:
    """Parse raw log lines into typed predictions, rejecting any file with an invalid line.

    The lines are parsed once and written to ``folder``, which must be new. A report listing each
    failed file and its first invalid line is also written there.
    """
    parsed_df = formats.write_and_read_back(
        log_lines.parse_lines(lines_df).drop("line_text"), folder / "lines"
    )
    failed_files_df = log_lines.validate_log_files(parsed_df).filter(
        "status = 'failed'"
    )
    failure_report_df = formats.write_and_read_back(
        failed_files_df, folder / "failed_files", "json"
    )
    return log_lines.filter_valid_predictions(parsed_df, failure_report_df)


def demand_to_history(demand_df: DataFrame) -> DataFrame:
    """Convert published demand to the history schema, with one write per zone-hour."""
    return demand_df.select(
        *history.ZONE_HOUR_KEY, "trip_count", lit(0).cast("bigint").alias("line_no")
    )


def publish_evaluations(
    project: Project,
    log_df: DataFrame,
    writes_df: DataFrame,
    model_version: str | None = None,
) -> DataFrame:
    """Overwrite and return the evaluation table. The schema is preserved even when it is empty."""
    project.evaluations.publish_whole(
        evaluation.evaluate(log_df, writes_df, model_version)
    )
    return project.evaluations.read()


def evaluate_champion(
    project: Project,
    log_df: DataFrame,
    writes_df: DataFrame,
    aliases_df: DataFrame,
    runs_df: DataFrame,
    rule: RetrainRule = DEFAULT_RULE,
) -> dict | None:
    """Publish the champion's evaluations and a summary of its recent error, and return the summary.

    Returns ``None`` if there is no champion with a validation MAE to compare against.
    """
    models_df = performance.with_reference_mae(
        performance.current_champion(aliases_df), runs_df
    )
    champion = models_df.first()
    if champion is None:
        return None
    if not 0 <= champion.reference_mae < float("inf"):
        raise ValueError(
            "the champion's validation error must be finite and not negative"
        )
    evaluations_df = publish_evaluations(
        project, log_df, writes_df, champion.model_version
    )
    champion_df = formats.create_report_df(
        project.spark, [champion.asDict()], models_df.schema
    )
    summary = performance.summarize(evaluations_df, champion_df, rule).first().asDict()
    summary |= asdict(rule) | {"evaluated_at": datetime.now(timezone.utc)}
    project.summaries.append(summary)
    return summary


def retrain_if_recommended(
    project: Project, summary: dict, writes_df: DataFrame, aliases_df: DataFrame
) -> dict:
    """If the summary recommends it, snapshot history through its latest target date and retrain.
    A winning candidate is registered as the next version and challenger; the champion is unchanged.
    """
    if not summary["retrain_recommended"]:
        return {"status": "not_needed", "reason": summary["evaluation_status"]}
    cutoff = summary["latest_target_datetime"].date()
    snapshot = snapshots.create_snapshot(
        project, history.features_as_of(writes_df, cutoff), cutoff
    )
    comparison = training.compare_models(project, snapshot, "retraining-validation")
    max_version = aliases_df.agg(
        F.max(col("model_version").try_cast("bigint"))
    ).first()[0]
    return {
        "status": "retrained",
        "cutoff_date": cutoff,
        "snapshot_name": snapshot.name,
        "snapshot_rows": snapshot.row_count,
        "validation_rows": comparison.baseline["validation_rows"],
        "baseline_mae": comparison.baseline["mae"],
        "candidate_mae": comparison.best["mae"],
        "candidate_run_id": comparison.best["run_id"],
        "registration": training.register_if_better(
            project, comparison, max_version or 0
        ),
    }


def read_published_summaries(project: Project) -> DataFrame:
    """Read the project's summary files using the ``performance_summaries`` schema."""
    folder = project.summaries.folder
    if not folder.exists():
        return formats.create_report_df(
            project.spark, [], schemas.INPUT_SCHEMAS["performance_summaries"]
        )
    return project.spark.read.text(folder.path, wholetext=True).select(
        substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("summary_id"),
        clock.to_utc_ntz("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body_text"),
    )


def publish_gauges(
    project: Project, readings_df: DataFrame, log_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the dashboard gauges with values from the latest summary and return them.

    Given a prediction log, also report the serving model, which may differ from the evaluated one.
    """
    gauges_df = summaries.get_latest_gauges(readings_df)
    if log_df is not None:
        gauges_df = gauges_df.unionByName(summaries.build_serving_model_gauge(log_df))
    project.gauges.publish(gauges_df)
    return project.gauges.read()
