"""Training snapshots: feature rows stored by cutoff date with a content fingerprint."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbcast.errors import EmptySnapshotError, MissingDataError, SnapshotChangedError
from curbcast.functions import clock
from curbcast.functions.fingerprints import content_fingerprint
from curbcast.operators.features import feature_summary_aggregates
from curbcast.plans import caching, features
from curbcast.plans.daily import HISTORY_START
from curbcast.plans.project import Project
from curbcast.sources.datasets import WHOLE, Dataset
from curbcast.sources.files import Location
from curbcast.sources.journal import read_json, to_json


@dataclass(frozen=True)
class TrainingPeriod:
    """The demand date range for a snapshot, as configured in the project's parameter file."""

    history_start: date = HISTORY_START
    training_cutoff: date = date(2025, 1, 26)

    def __post_init__(self) -> None:
        if self.training_cutoff < self.history_start:
            raise ValueError("the training cutoff lies before the history start")

    @classmethod
    def load(cls, file: Location) -> "TrainingPeriod":
        """Read the start and cutoff dates from the ``data`` section of a JSON file."""
        if not file.exists():
            raise MissingDataError(f"the parameter file {file} does not exist")
        data_config = read_json(file)["data"]
        start = data_config["history_start"]
        cutoff = data_config["training_cutoff"]
        return cls(date.fromisoformat(start), date.fromisoformat(cutoff))

    def save(self, file: Location) -> None:
        """Write a new parameter file."""
        file.write_text(to_json({"data": asdict(self)}))


@dataclass(frozen=True)
class Snapshot:
    """A stored snapshot and the expected fingerprint used to verify it before training."""

    name: str
    dataset: Dataset
    fingerprint: str
    row_count: int

    @classmethod
    def open(cls, project: Project, name: str) -> "Snapshot":
        """Load a snapshot's metadata from its manifest."""
        dataset = project.snapshot(name)
        dataset.require([WHOLE])
        summary = dataset.manifest()["summary"]
        return cls(name, dataset, summary["fingerprint"], summary["row_count"])

    def verified_rows(self) -> DataFrame:
        """Read the snapshot, raising ``SnapshotChangedError`` on a fingerprint mismatch."""
        df = self.dataset.read()
        if fingerprint(df) != self.fingerprint:
            raise SnapshotChangedError(
                f"{self.name} changed after it was frozen; freeze it again"
            )
        return df


def snapshot_name(cutoff: date) -> str:
    """Return the snapshot name for a cutoff date."""
    return f"taxi_demand_{cutoff}"


def fingerprint(df: DataFrame) -> str:
    """Return a content hash that is stable for identical rows and changes if any value changes."""
    return df.agg(content_fingerprint(df.columns)).first()[0]


def summarize_features(features_df: DataFrame) -> DataFrame:
    """Return a one-row summary of row count, zones, time range, target sum and fingerprint."""
    return features_df.agg(
        *feature_summary_aggregates(),
        content_fingerprint(features_df.columns).alias("fingerprint"),
    )


def create_snapshot(
    project: Project, features_df: DataFrame, cutoff: date, inputs: dict | None = None
) -> Snapshot:
    """Write feature rows up to and including the cutoff date. Raises if the snapshot is empty.

    ``inputs`` is the cache key for the source rows. The write is skipped if an intact snapshot
    built from the same inputs already exists.
    """
    name = snapshot_name(cutoff)
    dataset = project.snapshot(name)
    if inputs is None or not _is_current(dataset, inputs):
        if "zone_name" not in features_df.columns:
            features_df = features_df.withColumn("zone_name", lit(None).cast("string"))
        entries = dataset.write(
            features_df.filter(clock.on_or_before("hour_start", cutoff))
        )
        summary = summarize_features(dataset.read_entries(entries)).first()
        if summary.row_count == 0:
            raise EmptySnapshotError(f"there are no feature rows through {cutoff}")
        dataset.commit(entries, inputs=inputs, summary=summary.asDict())
    return Snapshot.open(project, name)


def reproduce_snapshot(project: Project) -> Snapshot:
    """Refresh the snapshot configured in the project's parameter file from the stored demand.

    Training features are built separately from the daily job's features, which keep growing. The
    feature and snapshot stages are each skipped if their inputs are unchanged.
    """
    period = TrainingPeriod.load(project.parameters)
    feature_dataset = project.training_features
    features.build_features(
        project.demand, feature_dataset, period.history_start, period.training_cutoff
    )
    inputs = {
        day: entry["output"]["fingerprint"]
        for day, entry in feature_dataset.published().items()
    }
    return create_snapshot(
        project, feature_dataset.read(), period.training_cutoff, inputs
    )


def _is_current(dataset: Dataset, inputs: dict) -> bool:
    manifest = caching.load_manifest(dataset)
    if manifest.get("inputs") != inputs:
        return False
    stored_df = dataset.read_entries(
        manifest["parts"], **caching.IGNORE_BAD_FILES_OPTIONS
    )
    return fingerprint(stored_df) == manifest.get("summary", {}).get("fingerprint")
