"""Hourly demand from a stream of trips."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from curbcast import schemas
from curbcast.functions import clock
from curbcast.functions.dates import date_range
from curbcast.operators import demand, trips
from curbcast.operators.history import ZONE_HOUR_KEY
from curbcast.session import materialize
from curbcast.sources.changes import ChangeLog
from curbcast.sources.files import Location
from curbcast.streaming.batches import run_available_now, build_foreach_batch_writer

# Allowed lateness: how long an hourly window stays open after it ends.
GRACE_HOURS = 2

_COUNTS_SCHEMA = "hour_start timestamp_ntz, zone_id bigint, trip_count bigint"
_SPLIT_COUNTS_SCHEMA = f"{_COUNTS_SCHEMA}, late_count bigint"
_LATE_PICKUPS_SCHEMA = f"{schemas.PICKUPS}, received_at timestamp_ntz"
_DATE_PARTITION_EXPR = "to_date(hour_start)"


def _sum_by_zone_hour(counts: DataFrame) -> DataFrame:
    value_cols = counts.drop(*ZONE_HOUR_KEY, "batch").columns
    return counts.groupBy(*ZONE_HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )


def _arrived_after_hour_closed() -> Column:
    close_time = clock.add_hours(clock.floor_hour("pickup_time"), 1 + GRACE_HOURS)
    return (col("received_at") >= close_time).eqNullSafe(True)


def _count_by_lateness(
    pickups: DataFrame, is_late: Column
) -> tuple[DataFrame, datetime]:
    """Return on-time and late counts per zone-hour, and the watermark (the first open hour).
    The watermark follows arrival time, not event time, so a misdated trip cannot close an hour.
    """
    counts = materialize(
        pickups.groupBy(
            clock.floor_hour("pickup_time").alias("hour_start"), "zone_id"
        ).agg(
            count_if(~is_late).alias("trip_count"),
            count_if(is_late).alias("late_count"),
            F.max("received_at").alias("now"),
        )
    )
    watermark = clock.add_hours(clock.floor_hour(F.max("now")), -GRACE_HOURS)
    return counts.drop("now"), counts.agg(watermark).first()[0] or datetime.min


def _read_watermark(log: ChangeLog, default: datetime = datetime.min) -> datetime:
    watermark = log.last_commit().get("closed_until")
    return datetime.fromisoformat(watermark) if watermark else default


class HourlyCounts:
    """Maintains pickup counts per zone-hour in ``counts``, including arbitrarily late trips."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.counts = ChangeLog(
            folder / "counts", _COUNTS_SCHEMA, _DATE_PARTITION_EXPR, _sum_by_zone_hour
        )

    def follow(self, source: DataFrame, zones: DataFrame) -> DataStreamWriter:
        """Build a stream writer that counts pickups in the given zones."""
        pickups = trips.filter_by_zones(trips.extract_valid_pickups(source), zones)
        return build_foreach_batch_writer(pickups, self.folder, self._absorb)

    def _absorb(self, pickups: DataFrame, batch_id: int) -> None:
        self.counts.append(demand.hourly_counts(pickups), batch_id)


class ClosedHours:
    """Writes each zone-hour's count to ``emitted`` once, for consumers that cannot handle updates.

    An hour closes two hours after it ends, measured by ``received_at``. Hours are emitted only
    after all available input is counted, so results do not depend on how a backlog is ordered or
    batched. Pickups received after their hour closed, or delivered after it was emitted, go to
    ``set_aside``. Every pickup is therefore emitted, pending in an open hour or recorded as late.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.emitted = ChangeLog(
            folder / "emitted", _COUNTS_SCHEMA, _DATE_PARTITION_EXPR
        )
        self.set_aside = ChangeLog(
            folder / "set_aside", _LATE_PICKUPS_SCHEMA, "to_date(pickup_time)"
        )
        self._counted = ChangeLog(
            folder / "counted", _COUNTS_SCHEMA, _DATE_PARTITION_EXPR, _sum_by_zone_hour
        )

    def catch_up(
        self, source: DataFrame, zones: DataFrame, has_ended: bool = False
    ) -> None:
        """Count all available trips, then emit the closed hours, or all hours if ``has_ended``."""
        self.emitted.finish_pending()
        pickups = trips.filter_by_zones(
            trips.extract_valid_pickups(source, "received_at"), zones
        )
        run_available_now(
            build_foreach_batch_writer(pickups, self.folder, self._absorb)
        )
        watermark = datetime.max if has_ended else _read_watermark(self._counted)
        if watermark > _read_watermark(self.emitted):
            final_counts = self.open_hours().filter(
                col("hour_start") < clock.at(watermark)
            )
            commit_id = self.emitted.last_commit()["batch_id"] + 1
            self.emitted.append(final_counts, commit_id, closed_until=watermark)

    def open_hours(self) -> DataFrame:
        """Return the running counts for hours that have not been emitted."""
        watermark = _read_watermark(self.emitted)
        days = [
            day for day in self._counted.parts() if day >= watermark.date().isoformat()
        ]
        return self._counted.read(days).filter(col("hour_start") >= clock.at(watermark))

    def _absorb(self, pickups: DataFrame, batch_id: int) -> None:
        was_emitted = col("pickup_time") < clock.at(_read_watermark(self.emitted))
        is_late = _arrived_after_hour_closed() | was_emitted
        self.set_aside.append(pickups.filter(is_late), batch_id)
        counts, batch_watermark = _count_by_lateness(pickups, is_late)
        watermark = max(batch_watermark, _read_watermark(self._counted))
        self._counted.append(
            counts.filter("trip_count > 0"), batch_id, closed_until=watermark
        )


class DenseDemand:
    """Maintains on-time and late pickup counts for every zone and closed hour in a date range.

    The watermark follows the latest ``received_at``. Lateness depends only on a record's own pickup
    and arrival times, so the final table is independent of delivery order. Each batch writes its
    counts, plus a zero row for every zone-hour that it closes.
    """

    def __init__(
        self, folder: Location, zones: DataFrame, start: date, end: date
    ) -> None:
        self.folder = folder
        self.zones = zones
        self.days = date_range(start, end)
        self.late_pickups = ChangeLog(
            folder / "late_pickups", _LATE_PICKUPS_SCHEMA, "to_date(received_at)"
        )
        # Micro-batch n is committed as 2n + 1, reserving even IDs for close_all().
        self._demand = ChangeLog(
            folder / "demand",
            _SPLIT_COUNTS_SCHEMA,
            _DATE_PARTITION_EXPR,
            _sum_by_zone_hour,
        )
        self._start = datetime.combine(start, time())
        self._end = datetime.combine(end + timedelta(days=1), time())

    def follow(self, source: DataFrame) -> DataStreamWriter:
        """Build a stream writer that publishes each hour's demand as the hour closes."""
        pickups = trips.filter_by_dates(
            trips.extract_valid_pickups(source, "received_at"), self.days
        )
        return build_foreach_batch_writer(
            trips.filter_by_zones(pickups, self.zones), self.folder, self._absorb
        )

    def read(self) -> DataFrame:
        """Read the demand for closed hours."""
        return self._demand.read().filter(
            col("hour_start") < clock.at(self.closed_until())
        )

    def close_all(self) -> None:
        """Close the remaining hours once the stream has ended."""
        if self.closed_until() < self._end:
            batch_id = self.late_pickups.last_commit()["batch_id"]
            if batch_id >= 0 and not self._demand.holds(2 * batch_id + 1):
                raise RuntimeError(
                    "the stream stopped within a batch; resume it before closing"
                )
            self._publish(self._demand.read([]), self._end, 2 * batch_id + 2)

    def closed_until(self) -> datetime:
        """Return the watermark: the first hour that is still open."""
        return _read_watermark(self._demand, self._start)

    def _absorb(self, pickups: DataFrame, batch_id: int) -> None:
        is_late = _arrived_after_hour_closed()
        self.late_pickups.append(pickups.filter(is_late), batch_id)
        if self._demand.last_commit()["batch_id"] < 2 * batch_id + 1:
            self._publish(*_count_by_lateness(pickups, is_late), 2 * batch_id + 1)

    def _publish(self, counts: DataFrame, watermark: datetime, commit_id: int) -> None:
        prev_watermark = self.closed_until()
        watermark = min(max(watermark, prev_watermark), self._end)
        if watermark > prev_watermark:
            last_hour = watermark - timedelta(hours=1)
            days = date_range(prev_watermark.date(), last_hour.date())
            zeros = demand.fill_missing_hours(counts.limit(0), self.zones, days).drop(
                "zone_name"
            )
            is_closing = col("hour_start").between(
                clock.at(prev_watermark), clock.at(last_hour)
            )
            counts = counts.unionByName(zeros.filter(is_closing))
        self._demand.append(counts, commit_id, closed_until=watermark)
