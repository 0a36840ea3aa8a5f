"""Storage layout for the datasets and artifacts of a forecasting project."""

from pyspark.sql import DataFrame, SparkSession

from curbcast import schemas
from curbcast.plans.tracking import ModelRegistry, RunStore
from curbcast.session import new_scratch_folder
from curbcast.sources.datasets import Dataset, WriteLayout, date_partitioned_dataset
from curbcast.sources.files import Location
from curbcast.sources.journal import Journal
from curbcast.sources.prediction_log import PredictionLog

_READABLE_TYPES = (Dataset, PredictionLog, ModelRegistry, RunStore)


class Project:
    """The storage layers under a project's root folder, defined in pipeline order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.root = root = Location(spark, str(folder))

        trips_schema = schemas.INPUT_SCHEMAS["taxi_trips"]
        pickups_schema = schemas.PICKUPS
        self.trip_csv = Dataset(
            root / "trip_csv",
            trips_schema,
            "source_month",
            layout=WriteLayout.AS_READ,
            file_format="csv",
        )
        month_expr = "substring(string(to_date(pickup_time)), 1, 7)"
        self.replay_source = Dataset(
            root / "replay_source",
            pickups_schema,
            month_expr,
            layout=WriteLayout.AS_READ,
        )
        self.raw_batches = date_partitioned_dataset(
            root / "raw_batches", pickups_schema, "pickup_time", WriteLayout.ORDERED
        )
        self.demand = date_partitioned_dataset(
            root / "demand", schemas.DEMAND, "hour_start"
        )
        self.features = date_partitioned_dataset(
            root / "features", schemas.FEATURES, "hour_start"
        )

        self.history = date_partitioned_dataset(
            root / "history", schemas.CURRENT_DEMAND, "hour_start"
        )
        self.history_fingerprints = Journal(root / "history_fingerprints")

        self.parameters = root / "params.json"
        self.training_features = date_partitioned_dataset(
            root / "training_features", schemas.FEATURES, "hour_start"
        )
        self.runs = RunStore(root / "runs")
        self.comparisons = root / "comparisons"
        self.reviews = root / "reviews"
        self.registry = ModelRegistry(root / "registry", self.runs)

        self.prediction_log = PredictionLog(root / "prediction_log")
        self.evaluations = date_partitioned_dataset(
            root / "evaluations", schemas.EVALUATIONS, "target_datetime"
        )
        self.summaries = Journal(root / "summaries")
        self.gauges = Dataset(root / "gauges", schemas.GAUGES)

        self.streams = root / "streams"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Project":
        """Create an empty project in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark))

    def snapshot(self, name: str) -> Dataset:
        """Return the dataset for the named training snapshot."""
        if "/" in name or name.startswith("."):
            raise ValueError(f"a snapshot is given by its name, not by a path: {name}")
        return Dataset(self.root / "snapshots" / name, schemas.FEATURES)

    def read(self, name: str) -> DataFrame:
        """Read a storage layer (such as ``demand`` or ``runs``) or a snapshot by name."""
        layers = {
            key: layer
            for key, layer in vars(self).items()
            if isinstance(layer, _READABLE_TYPES)
        }
        layers |= {key: self.snapshot(key) for key in (self.root / "snapshots").names()}
        if name not in layers:
            raise ValueError(
                f"the project has no {name}; choose from {', '.join(layers)}"
            )
        return layers[name].read()

    def superseded(self) -> list[Location]:
        """List obsolete locations across all project datasets, including those of streaming jobs."""
        stream_dirs = [self.streams / name for name in self.streams.names()]
        parents = (self.root, self.root / "snapshots", *stream_dirs)
        datasets = [
            Dataset(parent / name, "") for parent in parents for name in parent.names()
        ]
        return [location for dataset in datasets for location in dataset.superseded()]
