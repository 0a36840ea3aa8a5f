"""Generate and log predictions using a model resolved by its registry alias."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from curbcast.functions import clock
from curbcast.functions.dates import expand_dates
from curbcast.models.boosting import BoostedModel
from curbcast.operators import features, requests
from curbcast.operators.performance import CHAMPION
from curbcast.plans.project import Project
from curbcast.plans.tracking import ModelIdentity
from curbcast.session import materialize


@dataclass(frozen=True)
class Forecaster:
    """A saved model and the registry identity attached to its predictions."""

    identity: ModelIdentity
    model: BoostedModel

    @classmethod
    def load(cls, project: Project, alias: str = CHAMPION) -> "Forecaster":
        """Load the model that the alias currently points to."""
        identity = project.registry.resolve(alias)
        return cls(identity, BoostedModel.load(project.runs.model(identity.run_id)))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_trip_count``, the model identity and a UTC timestamp to feature rows."""
        output_cols = {
            name: lit(value) for name, value in asdict(self.identity).items()
        }
        output_cols["logged_at"] = clock.at(clock.utc_now())
        output_cols["predicted_trip_count"] = greatest("predicted_trip_count", lit(0.0))
        return self.model.transform(features_df, "predicted_trip_count").withColumns(
            output_cols
        )

    def answer(self, validated_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return every request with its status, plus features and a prediction if it is ``ok``.

        Requests are deduplicated before scoring, so each zone and target time is scored once.
        """
        targets_df = requests.requested_targets(validated_df)
        features_df = materialize(
            requests.build_target_features(
                targets_df, requests.filter_history_for_targets(targets_df, history_df)
            )
        )
        scored_df = self.predict(features_df.filter("status = 'ok'"))
        results_df = scored_df.unionByName(
            features_df.filter("status != 'ok'"), allowMissingColumns=True
        )
        return requests.join_predictions_to_requests(
            validated_df, targets_df, results_df
        )


def score_requests(
    project: Project,
    requests_df: DataFrame,
    history_df: DataFrame,
    alias: str = CHAMPION,
) -> DataFrame:
    """Score a batch of requests using stored history. Only successful predictions are logged."""
    results_df = materialize(
        Forecaster.load(project, alias).answer(
            requests.validate(requests_df), history_df
        )
    )
    project.prediction_log.append(results_df.filter("status = 'ok'"))
    return results_df


def replay_predictions(
    project: Project, day: date, alias: str = CHAMPION
) -> ModelIdentity:
    """Predict and log every zone and hour of a past date, using a one-week lookback per hour.

    Demand must be published for that date and the preceding seven. Zones added during that week
    have incomplete history and are skipped. Returns the identity of the model used.
    """
    forecaster = Forecaster.load(project, alias)
    demand_df = project.demand.require(
        expand_dates([day], before=features.HISTORY_DAYS)
    )
    features_df = features.build_training_features(demand_df).filter(
        clock.in_date_range("hour_start", day, day)
    )
    targets_df = features_df.drop(features.TARGET).withColumnRenamed(
        "hour_start", "target_datetime"
    )
    project.prediction_log.append(forecaster.predict(targets_df))
    return forecaster.identity
