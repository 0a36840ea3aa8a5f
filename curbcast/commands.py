"""CLI commands. Each passes its inputs to a batch plan or streaming job and returns a summary."""

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbcast import schemas
from curbcast.functions.dates import date_range
from curbcast.models.boosting import BoostingParams
from curbcast.operators.performance import CHAMPION, DEFAULT_RULE, RetrainRule
from curbcast.operators.summaries import gauges
from curbcast.operators.trips import extract_valid_pickups
from curbcast.operators.validation import VALIDATION_DAYS
from curbcast.operators.zones import get_borough_zones
from curbcast.plans import (
    daily,
    demand,
    features,
    ingestion,
    migration,
    monitoring,
    scoring,
    snapshots,
    source_files,
    training,
)
from curbcast.plans.lifecycle import run_lifecycle
from curbcast.plans.project import Project
from curbcast.plans.review import review_challenger
from curbcast.queries.catalog import discover_queries, find_query
from curbcast.sources import formats
from curbcast.sources.datasets import date_partitioned_dataset
from curbcast.sources.files import Location
from curbcast.sources.lines import read_daily_csv_lines
from curbcast.sources.tables import InputTables, read_monthly_trip_files, read_zone_csv
from curbcast.streaming.batches import run_available_now
from curbcast.streaming.demand import ClosedHours, DenseDemand, HourlyCounts
from curbcast.streaming.features import StreamingFeatures
from curbcast.streaming.predictions import (
    LatestPredictions,
    RecentError,
    GroundTruthJoin,
)
from curbcast.streaming.scoring import RequestScorer
from curbcast.streaming.traffic import RequestWindows

COMMANDS: list[Callable[..., dict]] = []


def _register_command(function: Callable[..., dict]) -> Callable[..., dict]:
    COMMANDS.append(function)
    return function


@dataclass(frozen=True)
class Context:
    """The Spark session and global CLI options shared by all commands."""

    spark: SparkSession
    project_folder: str | None
    data_folder: str | None
    trip_files: str | None
    zone_csv: str | None
    borough: str

    @property
    def project(self) -> Project:
        """The project that jobs write their output to."""
        if self.project_folder is None:
            raise ValueError("this command needs --project")
        return Project(self.spark, self.project_folder)

    @property
    def tables(self) -> InputTables:
        """The input tables."""
        if self.data_folder is None:
            raise ValueError("this command needs --data")
        return InputTables(self.spark, self.data_folder)

    def trips(self) -> DataFrame:
        """Read the source trips."""
        if self.trip_files:
            return read_monthly_trip_files(self.spark, self.trip_files)
        return self.tables.read("taxi_trips")

    def lookup(self) -> DataFrame:
        """Read the zone lookup table."""
        if self.zone_csv:
            return read_zone_csv(self.spark, self.zone_csv)
        return self.tables.read("zone_lookup")

    def zones(self) -> DataFrame:
        """Return the zones of the borough being forecast."""
        return get_borough_zones(self.lookup(), self.borough)

    def snapshot(self, name: str | None) -> snapshots.Snapshot:
        """Open the named snapshot, or by default refresh the one defined in the parameter file."""
        if name:
            return snapshots.Snapshot.open(self.project, name)
        return snapshots.reproduce_snapshot(self.project)

    def service_table(self, name: str, from_tables: bool) -> DataFrame:
        """Read a forecast service table from the input tables or from its project equivalent."""
        if from_tables:
            return self.tables.read(name)
        project = self.project
        readers = {
            "prediction_log": project.prediction_log.read,
            "stored_demand": lambda: monitoring.demand_to_history(
                project.demand.read()
            ),
            "model_aliases": project.registry.read,
            "model_runs": project.runs.read,
        }
        return readers[name]()


def _summarize_statuses(statuses: dict) -> dict:
    status_by_partition = {
        str(partition): status for partition, status in statuses.items()
    }
    return {"counts": Counter(statuses.values()), "statuses": status_by_partition}


@_register_command
def init(context: Context, history_start: date, training_cutoff: date) -> dict:
    """Write a new project's parameter file, which can be edited later."""
    period = snapshots.TrainingPeriod(history_start, training_cutoff)
    period.save(context.project.parameters)
    return asdict(period)


@_register_command
def convert_csv(
    context: Context, months: list[str] | None = None, force: bool = False
) -> dict:
    """Convert monthly trips to CSV, skipping unchanged months."""
    return _summarize_statuses(
        ingestion.convert_to_csv(context.project, context.trips(), months, force)
    )


@_register_command
def migrate(
    context: Context,
    folder: str,
    downloads: list[str] | None = None,
    dry_run: bool = False,
    keep_legacy: bool = False,
) -> dict:
    """Migrate a directory of Parquet datasets to CSV and archive those not in --downloads."""
    location = Location(context.spark, folder)
    downloaded_datasets = downloads or migration.DOWNLOADED_DATASETS
    return {
        "datasets": migration.migrate_to_csv(
            location, downloaded_datasets, dry_run, keep_legacy
        )
    }


@_register_command
def migrate_tree(
    context: Context, folder: str, dry_run: bool = False, keep_legacy: bool = False
) -> dict:
    """Migrate the datasets in a project's directory tree to CSV and archive the derived ones."""
    location = Location(context.spark, folder)
    return {"datasets": migration.migrate_tree(location, dry_run, keep_legacy)}


@_register_command
def bootstrap(context: Context, months: list[str], force: bool = False) -> dict:
    """Build the replay source from monthly trips."""
    inputs = context.trips(), context.lookup(), months, force, context.borough
    return _summarize_statuses(
        ingestion.prepare_replay_source(context.project, *inputs)
    )


@_register_command
def release(
    context: Context, start: date, end: date | None = None, force: bool = False
) -> dict:
    """Release the raw batches for one or more dates from the replay source."""
    days = date_range(start, end or start)
    return _summarize_statuses(ingestion.release_batches(context.project, days, force))


@_register_command
def validate(context: Context, start: date, end: date | None = None) -> dict:
    """Validate the stored raw batches for one or more dates."""
    results_df = ingestion.validate_stored_batches(
        context.project, date_range(start, end or start)
    )
    return _summarize_statuses(
        dict(sorted(results_df.select("batch_date", "status").collect()))
    )


@_register_command
def backfill(context: Context, start: date, end: date, force: bool = False) -> dict:
    """Backfill hourly demand for a date range. Rerun to resume an interrupted backfill."""
    inputs = context.trips(), context.zones(), start, end, force
    return _summarize_statuses(demand.backfill(context.project, *inputs))


@_register_command
def csv_demand(
    context: Context,
    start: date | None = None,
    end: date | None = None,
    files: str | None = None,
    force: bool = False,
) -> dict:
    """Publish hourly demand from the delivered CSV batches (all dates by default).

    Reads the trip_csv_lines table, or the files under --files, whose paths contain the batch date.
    """
    days = date_range(start or end, end or start) if start or end else None
    if files:
        lines_df = read_daily_csv_lines(context.spark, files)
    else:
        lines_df = context.tables.read("trip_csv_lines")
    return _summarize_statuses(
        demand.publish_csv_demand(
            context.project, lines_df, context.zones(), days, force
        )
    )


@_register_command
def file_demand(
    context: Context, folder: str, start: date, end: date, force: bool = False
) -> dict:
    """Publish each feed's hourly demand from a directory with zones.csv, monthly/ and daily/."""
    source = Location(context.spark, folder)
    output = context.project.root / "feeds"
    feed_statuses = source_files.publish_feeds(
        source, output, start, end, force, context.borough
    )
    return {
        feed: _summarize_statuses(statuses) for feed, statuses in feed_statuses.items()
    }


@_register_command
def merge_late(context: Context) -> dict:
    """Merge late-arriving trips into the published demand.

    The next replay-day or build-features rebuilds the features that depend on the corrected dates.
    """
    pickups_df = extract_valid_pickups(context.trips(), "received_at")
    return {
        "corrected_zone_hours": demand.merge_late_pickups(
            context.project, pickups_df
        ).count()
    }


@_register_command
def upsert_history(context: Context) -> dict:
    """Upsert the service's demand writes into the history table and report which dates changed."""
    project = context.project
    demand.upsert_history(project, context.tables.read("stored_demand"))
    changes_df = demand.record_history_fingerprints(project, project.history.read())
    return _summarize_statuses(
        dict(sorted(changes_df.select("demand_date", "status").collect()))
    )


@_register_command
def build_features(
    context: Context,
    start: date,
    end: date,
    output: str | None = None,
    force: bool = False,
) -> dict:
    """Build the feature table from the demand in a date range, unless it is up to date."""
    project = context.project
    table = project.features
    if output:
        table = date_partitioned_dataset(
            Location(context.spark, output), schemas.FEATURES, "hour_start"
        )
    status = features.build_features(project.demand, table, start, end, force)
    return {"status": status, **features.read_feature_summary(table)}


@_register_command
def append_features(context: Context, start: date, end: date | None = None) -> dict:
    """Add date partitions to the feature table without a full rebuild."""
    project = context.project
    days = date_range(start, end or start)
    return {"written": features.update_days(project.demand, project.features, days)}


@_register_command
def replay_day(context: Context, day: date, force: bool = False) -> dict:
    """Run the daily job: release, validate, aggregate, and update the features."""
    period = snapshots.TrainingPeriod.load(context.project.parameters)
    return daily.replay_day(
        context.project, context.zones(), day, force, period.history_start
    )


@_register_command
def snapshot(context: Context, cutoff: date | None = None) -> dict:
    """Create a training snapshot from the parameter file, or the daily features through --cutoff."""
    project = context.project
    if cutoff:
        training_snapshot = snapshots.create_snapshot(
            project, project.features.read(), cutoff
        )
    else:
        training_snapshot = snapshots.reproduce_snapshot(project)
    return {
        "snapshot_name": training_snapshot.name,
        **training_snapshot.dataset.manifest()["summary"],
    }


@_register_command
def train(
    context: Context,
    snapshot_name: str | None = None,
    config_name: str = "balanced",
    learning_rate: float | None = None,
    max_iter: int | None = None,
    max_leaf_nodes: int | None = None,
    validation_days: int = VALIDATION_DAYS,
) -> dict:
    """Train on a snapshot, and register the model as challenger if it beats the baseline.

    Hyperparameters come from the compact, balanced or slow-learning preset and can be overridden by
    the other options. Any other configuration name uses the balanced defaults.
    """
    options = {
        "learning_rate": learning_rate,
        "max_iter": max_iter,
        "max_leaf_nodes": max_leaf_nodes,
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    params = replace(
        training.CONFIGURATIONS.get(config_name, BoostingParams()), **overrides
    )
    inputs = context.snapshot(snapshot_name), {config_name: params}, validation_days
    return training.train_challenger(context.project, *inputs)


@_register_command
def search(
    context: Context,
    snapshot_name: str | None = None,
    validation_days: int = VALIDATION_DAYS,
) -> dict:
    """Compare three model configurations on a snapshot and select one."""
    training_snapshot = context.snapshot(snapshot_name)
    runs_df = training.search(
        context.project, training_snapshot, validation_days=validation_days
    )
    return {"runs": [run.asDict() for run in runs_df.collect()]}


@_register_command
def chart_data(context: Context, run_id: str, output: str) -> dict:
    """Write a run's hourly validation totals and residual histogram to a directory."""
    training.write_chart_data(context.project, run_id, Location(context.spark, output))
    return {"output": output}


@_register_command
def register(context: Context, run_id: str) -> dict:
    """Register a run's model as the next version and assign it the challenger alias."""
    return asdict(context.project.registry.register(run_id))


@_register_command
def review(context: Context, start: date, end: date) -> dict:
    """Compare champion and challenger on out-of-time features, without changing any alias."""
    return review_challenger(
        context.project, context.project.features.read(), start, end
    )[1]


@_register_command
def promote(context: Context, version: str, alias: str = CHAMPION) -> dict:
    """Point an alias (champion by default) to a registered model version."""
    return asdict(context.project.registry.promote(version, alias))


@_register_command
def model_info(context: Context, alias: str = CHAMPION) -> dict:
    """Show which model an alias points to."""
    return asdict(context.project.registry.resolve(alias))


@_register_command
def score(
    context: Context, output: str, alias: str = CHAMPION, from_tables: bool = False
) -> dict:
    """Score the forecast requests, write the responses to a new directory and log the predictions.

    History comes from the project's demand, or from the stored_demand table with --from-tables.
    """
    requests_df = context.tables.read("forecast_requests")
    demand_df = context.service_table("stored_demand", from_tables)
    responses_df = scoring.score_requests(
        context.project, requests_df, demand_df, alias
    )
    formats.write_atomic(responses_df, Location(context.spark, output))
    return {"counts": dict(responses_df.groupBy("status").count().collect())}


@_register_command
def replay_predictions(context: Context, day: date, alias: str = CHAMPION) -> dict:
    """Generate and log predictions for every zone and hour of a past date."""
    return asdict(scoring.replay_predictions(context.project, day, alias))


@_register_command
def evaluate(
    context: Context, version: str | None = None, from_tables: bool = False
) -> dict:
    """Publish the errors of logged predictions, optionally for a single model version."""
    inputs = [
        context.service_table(n, from_tables)
        for n in ("prediction_log", "stored_demand")
    ]
    return {
        "row_count": monitoring.publish_evaluations(
            context.project, *inputs, version
        ).count()
    }


@_register_command
def monitor(
    context: Context,
    multiplier: float = DEFAULT_RULE.degradation_multiplier,
    min_samples: int = DEFAULT_RULE.min_samples,
    recent_limit: int = DEFAULT_RULE.recent_limit,
    retrain: bool = False,
    from_tables: bool = False,
) -> dict:
    """Evaluate the champion and publish its summary and gauges; --retrain retrains if recommended.

    The prediction log, demand, aliases and runs come from the project, or from the input tables
    with --from-tables.
    """
    project = context.project
    rule = RetrainRule(multiplier, min_samples, recent_limit)
    table_names = ("prediction_log", "stored_demand", "model_aliases", "model_runs")
    log_df, demand_df, aliases_df, runs_df = (
        context.service_table(name, from_tables) for name in table_names
    )
    summary = monitoring.evaluate_champion(
        project, log_df, demand_df, aliases_df, runs_df, rule
    )
    if summary is None:
        raise ValueError("there is no champion with a validation error to compare with")
    monitoring.publish_gauges(
        project, gauges(monitoring.read_published_summaries(project)), log_df
    )
    if retrain:
        summary["retraining"] = monitoring.retrain_if_recommended(
            project, summary, demand_df, aliases_df
        )
    return summary


@_register_command
def lifecycle(context: Context) -> dict:
    """Run the pipeline end to end, from raw trips to one day of evaluated forecasts."""
    return run_lifecycle(
        context.project, context.trips(), context.lookup(), context.borough
    )


@_register_command
def stream(context: Context, job: str, every_seconds: int | None = None) -> dict:
    """Run a streaming job on the available data, or keep it running with --every-seconds.

    Jobs: hourly-counts, closed-hours, features, latest-predictions, truth-join, recent-error,
    request-windows, scoring. Each resumes from its checkpoint.
    """
    folder = context.project.streams / job
    if job == "closed-hours":
        _emit_closed_hours(context, ClosedHours(folder), every_seconds)
    else:
        _run_stream(_build_stream_writer(context, job, folder), every_seconds)
    return {"folder": folder.path}


@_register_command
def stream_demand(
    context: Context,
    start: date,
    end: date,
    close: bool = False,
    every_seconds: int | None = None,
) -> dict:
    """Publish dense demand from the trip stream as hours close; --close finalizes the range."""
    job = DenseDemand(context.project.streams / "demand", context.zones(), start, end)
    _run_stream(job.follow(context.tables.stream("taxi_trips")), every_seconds)
    if close:
        job.close_all()
    return {"folder": job.folder.path, "closed_until": job.closed_until()}


def _build_stream_writer(
    context: Context, job: str, folder: Location
) -> DataStreamWriter:
    read = context.tables.read
    read_stream = context.tables.stream
    match job:
        case "hourly-counts":
            return HourlyCounts(folder).follow(
                read_stream("taxi_trips"), context.zones()
            )
        case "features":
            return StreamingFeatures(folder).follow(read_stream("stored_demand"))
        case "latest-predictions":
            return LatestPredictions(folder).follow(read_stream("prediction_log"))
        case "truth-join":
            return GroundTruthJoin(folder).follow(
                read_stream("prediction_log"), read_stream("stored_demand")
            )
        case "recent-error":
            return RecentError(folder, read("stored_demand")).follow(
                read_stream("prediction_log")
            )
        case "request-windows":
            return RequestWindows(folder).follow(read_stream("api_requests"))
        case "scoring":
            scorer = RequestScorer(
                context.project, lambda: read("stored_demand"), name=job
            )
            return scorer.follow(read_stream("forecast_requests"))
    raise ValueError(f"there is no streaming job called {job}")


def _emit_closed_hours(
    context: Context, job: ClosedHours, every_seconds: int | None
) -> None:
    while True:
        job.catch_up(context.tables.stream("taxi_trips"), context.zones())
        if every_seconds is None:
            return
        time.sleep(every_seconds)


def _run_stream(writer: DataStreamWriter, every_seconds: int | None) -> None:
    if every_seconds is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{every_seconds} seconds"
        ).start().awaitTermination()


@_register_command
def reports(context: Context) -> dict:
    """List the built-in queries with their descriptions."""
    return {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }


@_register_command
def report(
    context: Context, name: str, output: str | None = None, file_format: str = "parquet"
) -> dict:
    """Run a built-in query on the input tables and show its first rows or write the full result."""
    result_df = find_query(name)(context.spark, context.tables.folder)
    if output:
        formats.write_atomic(result_df, Location(context.spark, output), file_format)
    else:
        result_df.show(truncate=False)
    return {"columns": dict(result_df.dtypes), "output": output}


@_register_command
def export(context: Context, table: str, output: str, file_format: str = "csv") -> dict:
    """Export a project table (such as demand or runs) or a snapshot to a new directory."""
    formats.write_atomic(
        context.project.read(table), Location(context.spark, output), file_format
    )
    return {"output": output}


@_register_command
def superseded(context: Context) -> dict:
    """List the project's superseded directories and manifests without deleting them."""
    return {"paths": [location.path for location in context.project.superseded()]}
