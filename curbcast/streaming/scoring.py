"""Streaming inference for forecast requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbcast.operators import requests
from curbcast.operators.performance import CHAMPION
from curbcast.plans.project import Project
from curbcast.plans.scoring import Forecaster
from curbcast.sources import formats
from curbcast.streaming.batches import build_foreach_batch_writer

_REJECTED_SCHEMA = (
    "request_id bigint, zone_id bigint, status string, target_datetime timestamp_ntz"
)


class RequestScorer:
    """Logs one prediction per servable request and stores the rest with a rejection reason.

    The alias is resolved and ``read_history`` is called for every batch, so model promotions and
    new demand data take effect without a restart. Each batch's results are staged first and its
    outputs are named by batch ID, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        project: Project,
        read_history: Callable[[], DataFrame],
        alias: str = CHAMPION,
        name: str = "scoring",
    ) -> None:
        self.project = project
        self.read_history = read_history
        self.alias = alias
        self.name = name
        self.folder = project.streams / name
        self._rejected = self.folder / "rejected"
        self._forecaster = Forecaster.load(project, alias)

    def follow(self, requests_df: DataFrame) -> DataStreamWriter:
        """Return a writer that validates and scores a stream of requests."""
        return build_foreach_batch_writer(
            requests.validate(requests_df), self.folder, self._absorb
        )

    def rejected(self) -> DataFrame:
        """Return the rejected requests, with the reason in ``status``."""
        folders = [self._rejected / name for name in self._rejected.names()]
        return formats.read_folders(self.project.spark, folders, _REJECTED_SCHEMA)

    def _absorb(self, validated_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{self.name}-{batch_id:010d}"
        staging_dir = self.folder / "answers" / batch_name
        if not staging_dir.exists():
            formats.write_atomic(self._answer(validated_df), staging_dir)
        results_df = self.project.spark.read.parquet(staging_dir.path)
        self.project.prediction_log.append(
            results_df.filter("status = 'ok'"), batch_name
        )
        if not (self._rejected / batch_name).exists():
            rejected_df = results_df.filter("status != 'ok'").select(
                *validated_df.columns
            )
            formats.write_atomic(rejected_df, self._rejected / batch_name)

    def _answer(self, validated_df: DataFrame) -> DataFrame:
        if self.project.registry.resolve(self.alias) != self._forecaster.identity:
            self._forecaster = Forecaster.load(self.project, self.alias)
        return self._forecaster.answer(validated_df, self.read_history())
