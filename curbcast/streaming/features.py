"""Serving features computed from a stream of demand updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from curbcast import schemas
from curbcast.functions import clock
from curbcast.functions.dates import expand_dates
from curbcast.operators import history, requests
from curbcast.operators.features import HISTORY_DAYS, HISTORY_HOURS, zone_time_window
from curbcast.operators.joins import join_lookup
from curbcast.session import materialize
from curbcast.sources.changes import ChangeLog, get_latest_changes
from curbcast.sources.files import Location
from curbcast.streaming.batches import build_foreach_batch_writer

_OUTCOME_SCHEMA = f"""
    target_datetime timestamp_ntz, zone_id bigint, {schemas.FEATURE_VALUES}, status string"""


class StreamingFeatures:
    """Maintains one feature row per zone and target hour with a complete week of prior history.

    A late or corrected hour inserts, updates or retracts that zone's rows for the following week.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.history = ChangeLog(
            folder / "history",
            schemas.CURRENT_DEMAND,
            "to_date(hour_start)",
            history.current_demand,
        )
        self.outcomes = ChangeLog(
            folder / "features",
            _OUTCOME_SCHEMA,
            "to_date(target_datetime)",
            lambda changes: get_latest_changes(changes, *requests.TARGET_KEY),
        )

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Build a stream writer that refreshes the features from demand updates."""
        return build_foreach_batch_writer(updates, self.folder, self._absorb)

    def read(self) -> DataFrame:
        """Read the current features."""
        return self.outcomes.read().filter("status = 'ok'").drop("status")

    def _absorb(self, updates: DataFrame, batch_id: int) -> None:
        latest_updates = materialize(history.current_demand(updates))
        self.history.append(latest_updates, batch_id)
        updated_dates = map(date.fromisoformat, self.history.parts_of(latest_updates))
        changes = self.history.changes(
            expand_dates(updated_dates, HISTORY_DAYS, HISTORY_DAYS)
        )
        zones = latest_updates.select("zone_id").distinct()
        zone_history = join_lookup(
            changes, zones, ["zone_id"], "left_semi", spread_by="hour_start"
        )

        changed_hour = when(col("batch") == batch_id, col("hour_start"))
        affected_until = clock.add_hours(
            F.max(changed_hour).over(zone_time_window()), HISTORY_HOURS
        )
        targets = zone_history.withColumns(
            {
                "target_datetime": clock.add_hours("hour_start", 1),
                "reach": affected_until,
            }
        )
        affected_targets = targets.filter("target_datetime <= reach")
        self.outcomes.append(
            requests.build_target_features(affected_targets, zone_history), batch_id
        )
