"""Training run tracking and a model registry with versions and aliases."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from curbcast import schemas
from curbcast.errors import UnknownModelError
from curbcast.functions import clock
from curbcast.functions.fingerprints import code_revision
from curbcast.operators.performance import CHALLENGER, CHAMPION
from curbcast.sources import formats
from curbcast.sources.files import Location
from curbcast.sources.journal import Journal

MODEL_NAME = "pickup-forecaster"

RUN_SCHEMA = f"""{schemas.INPUT_SCHEMAS["model_runs"]},
    seed int, fitted_trees int, snapshot_name string, features array<string>, validation_days int,
    train_rows bigint, train_start timestamp_ntz, train_end timestamp_ntz,
    validation_rows bigint, validation_start timestamp_ntz, validation_end timestamp_ntz,
    parameters string, parameters_sha256 string,
    code_revision string, spark_version string, application_id string,
    evaluation_seconds double, total_seconds double, artifacts array<string>, error string"""


@dataclass(frozen=True)
class RunStore:
    """Storage for training run records and artifacts, with one folder per run."""

    location: Location

    def artifacts(self, run_id: str) -> Location:
        """Return a run's artifact folder."""
        return self.location / run_id / "artifacts"

    def model(self, run_id: str) -> Location:
        """Return the location of a run's saved model."""
        return self.artifacts(run_id) / "model"

    @contextmanager
    def start(self, **settings) -> Iterator[dict]:
        """Start a run and yield its record for the caller to add metrics to.

        Settings are written up front, so a killed run remains traceable with status RUNNING.
        A run that raises is recorded as FAILED, along with its error and any partial output.
        """
        run_id = uuid.uuid4().hex
        start_time = time.perf_counter()
        journal = Journal(self.location / run_id / "record")
        record = {
            "run_id": run_id,
            "run_status": "RUNNING",
            "started_at": clock.utc_now(),
            "code_revision": code_revision(),
            "spark_version": self.location.spark.version,
            "application_id": self.location.spark.sparkContext.applicationId,
            **settings,
        }
        journal.append(record)
        try:
            yield record
            record["run_status"] = "FINISHED"
        except BaseException as error:
            record |= {
                "run_status": "FAILED",
                "error": f"{type(error).__name__}: {error}",
            }
            raise
        finally:
            artifacts_dir = self.artifacts(run_id)
            record["artifacts"] = [
                (artifacts_dir / name).path for name in artifacts_dir.names()
            ]
            record["total_seconds"] = time.perf_counter() - start_time
            journal.append(record)

    def read(self) -> DataFrame:
        """Return the latest record per run, with ``model_runs`` columns followed by lineage."""
        folders = [self.location / "*" / "record"] if self.location.names() else []
        records_df = formats.read_folders(
            self.location.spark, folders, RUN_SCHEMA, "json", multiLine=True
        )
        ended_df = records_df.filter("run_status != 'RUNNING'")
        return ended_df.union(records_df.join(ended_df, "run_id", "left_anti"))


@dataclass(frozen=True)
class ModelIdentity:
    """Identifiers of the model an alias resolves to, logged with every prediction."""

    model_name: str
    model_version: str
    model_alias: str
    run_id: str


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of numbered versions and alias changes for a single model.

    Each journal record holds one alias change and the resulting version and alias mappings.
    """

    location: Location
    runs: RunStore
    model_name: str = MODEL_NAME

    def register(self, run_id: str, after_version: int = 0) -> ModelIdentity:
        """Register a run's model as the next version and the challenger; the champion is unchanged.

        ``after_version`` is the highest version number assigned outside this registry.
        """
        if not self.runs.model(run_id).exists():
            raise UnknownModelError(f"run {run_id} has no saved model")
        state = self._state()
        version = str(max([after_version, *map(int, state["versions"])]) + 1)
        state["versions"][version] = run_id
        return self._move(state, CHALLENGER, version)

    def promote(self, version: str, alias: str = CHAMPION) -> ModelIdentity:
        """Point an alias to a registered version. To roll back, promote an older version."""
        state = self._state()
        if version not in state["versions"]:
            raise UnknownModelError(f"{self.model_name} has no version {version}")
        return self._move(state, alias, version)

    def register_champion(self, run_id: str) -> ModelIdentity:
        """Register a run's model and promote it immediately, e.g. for a project's first model."""
        return self.promote(self.register(run_id).model_version)

    def resolve(self, alias: str = CHAMPION) -> ModelIdentity:
        """Return the identity of the model that an alias currently points to."""
        state = self._state()
        if alias not in state["aliases"]:
            raise UnknownModelError(
                f"{self.model_name} has no {alias}; train and promote a model first"
            )
        version = state["aliases"][alias]
        return ModelIdentity(
            self.model_name, version, alias, state["versions"][version]
        )

    def read(self) -> DataFrame:
        """Return the alias change history with the ``model_aliases`` schema."""
        folders = [self.location] if self.location.exists() else []
        schema = schemas.INPUT_SCHEMAS["model_aliases"]
        return formats.read_folders(
            self.location.spark, folders, schema, "json", multiLine=True
        )

    @cached_property
    def _moves(self) -> Journal:
        return Journal(self.location)

    def _state(self) -> dict:
        return self._moves.latest() or {"change_id": 0, "versions": {}, "aliases": {}}

    def _move(self, state: dict, alias: str, version: str) -> ModelIdentity:
        identity = ModelIdentity(
            self.model_name, version, alias, state["versions"][version]
        )
        self._moves.revise(
            {
                "change_id": state["change_id"] + 1,
                "changed_at": clock.utc_now(),
                **asdict(identity),
                "versions": state["versions"],
                "aliases": state["aliases"] | {alias: version},
            }
        )
        return identity
