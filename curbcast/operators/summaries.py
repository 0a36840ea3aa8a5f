"""Build dashboard gauges, hourly series and alerts from published evaluation summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from curbcast.functions import clock, json_fields, text
from curbcast.operators.ordering import forward_fill, with_range_blocks, time_slots
from curbcast.operators.performance import DEFAULT_RULE
from curbcast.operators.predictions import last_logged

# Status codes shown on the dashboard.
NOT_EVALUATED = 0
INSUFFICIENT_SAMPLES = 1
WITHIN_THRESHOLD = 2
RETRAIN_RECOMMENDED = 3
LOCAL_TIME_ZONE = "America/New_York"

_COUNT_FIELDS = ("evaluation_count", "min_samples")
_MAE_FIELDS = ("recent_mae", "reference_mae", "threshold_mae")
_TIME_ZONES = {"evaluated_at": "UTC", "latest_target_datetime": LOCAL_TIME_ZONE}
_MODEL_FIELDS = ("model_name", "model_version", "run_id")
_LABEL_FIELDS = (*_MODEL_FIELDS, "retrain_recommended")
_WRITE_ORDER = ("written_at", "summary_id")


def _parse_bodies(summaries: DataFrame) -> DataFrame:
    """Parse ``body_text`` into a typed ``body`` struct, or null if any field is malformed."""
    keys = (*_COUNT_FIELDS, *_MAE_FIELDS, *_TIME_ZONES, *_LABEL_FIELDS)
    parsed = summaries.withColumn(
        "object", json_fields.parse_object(col("body_text"), keys)
    )
    extracted = parsed.withColumns(
        {key: json_fields.as_text(col("object")[key]) for key in keys}
    )
    typed_fields = {
        **{
            key: text.parse_number(col(key)).try_cast("bigint") for key in _COUNT_FIELDS
        },
        **{key: text.parse_number(col(key)) for key in _MAE_FIELDS},
        **{
            key: text.parse_iso_time_in_zone(col(key), tz)
            for key, tz in _TIME_ZONES.items()
        },
    }
    body = struct(
        *[field.alias(key) for key, field in typed_fields.items()], *_LABEL_FIELDS
    )
    all_parsed_sql = " AND ".join(
        f"({key} IS NULL OR body.{key} IS NOT NULL)" for key in typed_fields
    )
    validated_body = F.expr(f"if(object IS NOT NULL AND {all_parsed_sql}, body, NULL)")
    return extracted.withColumn("body", body).select(
        *_WRITE_ORDER, validated_body.alias("body")
    )


def gauges(summaries: DataFrame) -> DataFrame:
    """Extract each summary's gauges. A malformed or missing MAE is null, since 0 looks perfect."""
    body = col("body")
    evaluation_count = coalesce(body.evaluation_count, lit(0))
    min_samples = when(
        body.isNotNull(), coalesce(body.min_samples, lit(DEFAULT_RULE.min_samples))
    )
    recent_mae = when(evaluation_count != 0, body.recent_mae)
    status = (
        when(recent_mae.isNull(), NOT_EVALUATED)
        .when(evaluation_count < min_samples, INSUFFICIENT_SAMPLES)
        .when(body.retrain_recommended == "true", RETRAIN_RECOMMENDED)
        .otherwise(WITHIN_THRESHOLD)
    )
    has_model_labels = (body.model_name != "") & (body.model_version != "")
    evaluated_at = when(body.isNotNull(), coalesce(body.evaluated_at, "written_at"))
    return _parse_bodies(summaries).select(
        *_WRITE_ORDER,
        status.alias("status_code"),
        evaluation_count.alias("evaluation_count"),
        min_samples.alias("min_samples"),
        recent_mae.alias("recent_mae"),
        "body.reference_mae",
        "body.threshold_mae",
        *[when(has_model_labels, body[label]).alias(label) for label in _MODEL_FIELDS],
        clock.epoch_millis(evaluated_at).alias("evaluated_epoch_ms"),
        clock.epoch_millis(body.latest_target_datetime).alias("latest_target_epoch_ms"),
    )


def latest_by_write_order(*columns: str) -> Column:
    """Return an aggregate that selects the given columns from the last written summary."""
    return max_by(struct(*columns), struct(*_WRITE_ORDER))


def get_latest_gauges(summary_gauges: DataFrame) -> DataFrame:
    """Return one row per gauge of the latest summary, labelled with its model.

    Unknown values are NaN. With no summary, or a malformed one, status and evaluation count are 0.
    """
    nan_sql = "double('NaN')"
    metrics = {
        "evaluation_status": "coalesce(status_code, 0)",
        "retrain_recommended": f"int(status_code <=> {RETRAIN_RECOMMENDED})",
        "evaluated_predictions": "coalesce(evaluation_count, 0)",
        "min_evaluation_samples": "min_samples",
        **{name: name for name in _MAE_FIELDS},
        "last_evaluation_timestamp_seconds": "evaluated_epoch_ms / 1000",
        "latest_target_timestamp_seconds": "latest_target_epoch_ms / 1000",
    }
    latest = summary_gauges.agg(
        latest_by_write_order(*summary_gauges.columns).alias("current")
    ).select("current.*")
    metric_exprs = [
        f"coalesce(double({expr}), {nan_sql}) AS {name}"
        for name, expr in metrics.items()
    ]
    return (
        latest.selectExpr(*_MODEL_FIELDS, *metric_exprs)
        .unpivot(_MODEL_FIELDS, list(metrics), "metric", "value")
        .withColumn("model_alias", lit(None).cast("string"))
    )


def build_serving_model_gauge(prediction_log: DataFrame) -> DataFrame:
    """Build an info gauge (value 1) for the latest prediction's model; empty if there is none."""
    latest_model = prediction_log.agg(
        last_logged(struct(*_MODEL_FIELDS, "model_alias")).alias("model")
    ).dropna()
    return latest_model.selectExpr(
        "'serving_model_info' AS metric", "model.*", "1D AS value"
    )


def build_summary_age_series(
    summary_gauges: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the metrics and age of the latest summary as of each whole hour.

    A malformed summary stays current until the next one; older metrics never replace its nulls.
    """
    summary_cols = ("summary_id", "status_code", *_MAE_FIELDS, "evaluated_epoch_ms")
    effective_from = greatest(clock.ceil_hour("written_at"), clock.at(start)).alias(
        "as_of"
    )
    changes = (
        summary_gauges.filter(col("written_at") <= clock.at(end))
        .groupBy(effective_from)
        .agg(latest_by_write_order(*summary_cols).alias("current"))
    )
    time_range = summary_gauges.sparkSession.range(1, numPartitions=1).select(
        clock.at(start).alias("first"), clock.at(end).alias("last")
    )
    hours = time_slots(time_range, 3600, "as_of").join(changes, "as_of", "left")
    series = forward_fill(
        hours.withColumn("block", to_date("as_of")),
        ["as_of"],
        {"current": col("current")},
    )
    age_ms = clock.epoch_millis(col("as_of")) - col("current.evaluated_epoch_ms")
    return series.select(
        "as_of",
        "current.summary_id",
        coalesce("current.status_code", lit(NOT_EVALUATED)).alias("status_code"),
        *[f"current.{name}" for name in _MAE_FIELDS],
        when(age_ms < 0, 0).otherwise(age_ms).alias("age_ms"),
    )


def find_alert_episodes(summary_gauges: DataFrame) -> DataFrame:
    """Return one alert per run of consecutive summaries recommending retraining of one version."""
    is_alerting = col("status_code") == RETRAIN_RECOMMENDED
    state = struct(
        is_alerting.alias("alerting"),
        when(is_alerting, col("model_version")).alias("model_version"),
    )
    states = summary_gauges.select(*_WRITE_ORDER, "recent_mae", state.alias("state"))
    with_previous_state = forward_fill(
        with_range_blocks(states, _WRITE_ORDER),
        _WRITE_ORDER,
        {"previous": col("state")},
        own_row=False,
    )
    is_run_start = ~col("state").eqNullSafe(col("previous"))
    new_run = when(
        is_run_start, struct("summary_id", "state.alerting", "state.model_version")
    )
    runs = forward_fill(
        with_previous_state.withColumn("started", new_run),
        _WRITE_ORDER,
        {"running": col("started")},
        own_row=False,
    )
    # Every summary belongs to a run, and one that starts a run also ends the previous run.
    run_events = runs.selectExpr(
        "written_at",
        "recent_mae",
        """inline(array(
            named_struct('run', coalesce(started, running), 'member', true),
            named_struct('run', if(started IS NULL, NULL, running), 'member', false)))""",
    )
    return (
        run_events.filter("run.alerting")
        .groupBy(col("run.summary_id").alias("first_summary_id"), "run.model_version")
        .agg(
            F.min("written_at").alias("started_at"),
            F.expr("max(written_at) FILTER (WHERE member) AS last_seen_at"),
            count_if("member").alias("summary_count"),
            F.expr("max(recent_mae) FILTER (WHERE member) AS peak_mae"),
            F.expr("max(written_at) FILTER (WHERE NOT member) AS ended_at"),
        )
    )
