"""Streaming jobs over the prediction log: latest predictions, ground truth and error metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from curbcast import schemas
from curbcast.operators import evaluation, history, performance
from curbcast.operators.performance import DEFAULT_RULE, RetrainRule
from curbcast.operators.predictions import PREDICTION_KEY, latest_predictions
from curbcast.operators.requests import TARGET_KEY
from curbcast.session import materialize
from curbcast.sources.changes import ChangeLog, get_latest_changes
from curbcast.sources.datasets import Dataset
from curbcast.sources.files import Location
from curbcast.streaming.batches import build_foreach_batch_writer

_KEY_SCHEMA = "zone_id bigint, target_datetime timestamp_ntz, model_version string"
_PREDICTION_SCHEMA = f"{_KEY_SCHEMA}, line_no bigint, logged_at timestamp_ntz, predicted_trip_count double"
_MATCHED_SCHEMA = f"{_PREDICTION_SCHEMA}, status string, actual_trip_count bigint, absolute_error double"
_SAMPLE_SCHEMA = f"{_PREDICTION_SCHEMA}, absolute_error double, squared_error double"
_METRICS_SCHEMA = """
    model_version string, evaluation_count bigint, recent_mae double, recent_rmse double,
    latest_target_datetime timestamp_ntz, enough_samples boolean"""
_DATE_PARTITION_EXPR = "to_date(target_datetime)"


class LatestPredictions:
    """Maintains ``latest``: the latest prediction and logged count per zone, target and version."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        schema = f"{_PREDICTION_SCHEMA}, logged_count bigint"
        self.latest = ChangeLog(
            folder / "latest", schema, _DATE_PARTITION_EXPR, latest_predictions
        )

    def follow(self, predictions_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of logged predictions."""
        return build_foreach_batch_writer(predictions_df, self.folder, self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.append(latest_predictions(batch_df), batch_id)


class GroundTruthJoin:
    """Maintains ``matched``: latest predictions, ``evaluated`` given an actual, else ``pending``.

    Either side may arrive first, with unbounded delay, and either may be updated. Spark's
    stream-stream join can neither retract rows nor wait indefinitely, so both sides are stored
    partitioned by target date and only the zone-hours affected by a batch are rejoined.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.actuals = ChangeLog(
            folder / "actuals",
            schemas.CURRENT_DEMAND,
            "to_date(hour_start)",
            history.current_demand,
        )
        self.matched = ChangeLog(
            folder / "matched",
            _MATCHED_SCHEMA,
            _DATE_PARTITION_EXPR,
            lambda changes_df: get_latest_changes(changes_df, *PREDICTION_KEY),
        )

    def follow(
        self, predictions_df: DataFrame, demand_df: DataFrame
    ) -> DataStreamWriter:
        """Return one writer for both streams, so a single checkpoint tracks both offsets."""
        combined_df = predictions_df.unionByName(demand_df, allowMissingColumns=True)
        return build_foreach_batch_writer(combined_df, self.folder, self._absorb)

    def read(self) -> DataFrame:
        """Return the matched rows without the ordering columns used for deduplication."""
        return self.matched.read().drop("line_no", "logged_at")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Demand rows have no model version or log time, so one pass deduplicates both row types.
        keyed_df = batch_df.withColumn(
            "target_datetime", coalesce("target_datetime", "hour_start")
        )
        updates_df = materialize(
            latest_predictions(keyed_df.drop("model_name", "model_alias", "run_id"))
        )
        self.actuals.append(updates_df.filter("hour_start IS NOT NULL"), batch_id)

        partitions = self.matched.parts_of(updates_df)
        affected_keys_df = updates_df.select(*TARGET_KEY)
        existing_df = self.matched.changes(partitions).join(
            affected_keys_df, [*TARGET_KEY], "left_semi"
        )
        existing_df = existing_df.drop(
            "status", "actual_trip_count", "absolute_error", "batch"
        )
        predictions_df = updates_df.filter("hour_start IS NULL").select(
            *existing_df.columns
        )
        zone_hours_df = affected_keys_df.toDF(*history.ZONE_HOUR_KEY)
        demand_df = self.actuals.changes(partitions).join(
            zone_hours_df, [*history.ZONE_HOUR_KEY], "left_semi"
        )
        joined_df = evaluation.with_actuals(
            latest_predictions(existing_df.union(predictions_df)), demand_df, "left"
        )
        status = when(isnull("actual_trip_count"), "pending").otherwise("evaluated")
        self.matched.append(joined_df.withColumn("status", status), batch_id)


class RecentError:
    """Maintains ``figures``: error metrics per model version over its latest evaluated targets.

    Only the samples in that window are stored. The actuals are static, so a target that has been
    evicted from the window can never re-enter it.
    """

    def __init__(
        self, folder: Location, demand_df: DataFrame, rule: RetrainRule = DEFAULT_RULE
    ):
        self.folder = folder
        self.writes = demand_df
        self.rule = rule
        self.samples = Dataset(folder / "samples", _SAMPLE_SCHEMA)
        self.figures = Dataset(folder / "figures", _METRICS_SCHEMA)

    def follow(self, predictions_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes the metrics after each batch of logged predictions."""
        return build_foreach_batch_writer(predictions_df, self.folder, self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        demand_df = evaluation.filter_writes_to_target_dates(batch_df, self.writes)
        evaluated_df = evaluation.evaluate(batch_df, demand_df).select(
            *self.samples.columns
        )
        samples_df = latest_predictions(self.samples.read().union(evaluated_df))
        self.samples.publish(
            performance.recent_evaluations(samples_df, self.rule.recent_limit)
        )
        metrics_df = performance.recent_errors(self.samples.read())
        has_enough_samples = col("evaluation_count") >= self.rule.min_samples
        self.figures.publish(
            metrics_df.withColumn("enough_samples", has_enough_samples)
        )
