"""Validate forecast requests and build features using only the hours before each target."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    to_date,
    transform,
    when,
    xxhash64,
)

from curbcast.functions import clock, text
from curbcast.functions.dates import PREVIEW_LENGTH, expand_dates
from curbcast.operators.features import (
    FEATURES,
    HISTORY_DAYS,
    HISTORY_HOURS,
    preceding_hours_window,
    with_features,
)
from curbcast.operators.history import ZONE_HOUR_KEY, current_demand, known_demand
from curbcast.operators.joins import join_lookup
from curbcast.session import materialize

TARGET_KEY = ("zone_id", "target_datetime")
# Approximate number of requests per salt bucket when joining on a skewed target key.
REQUESTS_PER_SALT = 100_000

_OFFSET_LENGTH = """CASE WHEN endswith(target_text, 'Z') THEN 1
    WHEN right(target_text, 6) RLIKE '^[+-][0-9]{2}:[0-9]{2}' THEN 6 ELSE 0 END"""


def validate(requests: DataFrame) -> DataFrame:
    """Label each request ``valid`` or with its first failed rule; invalid ones get no target."""
    status = (
        when(isnull("zone_id") | (col("zone_id") < 1), "bad_zone")
        .when(isnull("time"), "bad_time")
        .when(col("clock_text") != col("target_text"), "has_timezone")
        .when(col("time") != clock.floor_hour("time"), "off_hour")
        .otherwise("valid")
    )
    without_offset = expr(f"left(target_text, length(target_text) - {_OFFSET_LENGTH})")
    validated = (
        requests.withColumn("clock_text", without_offset)
        .withColumn("time", text.clock_time(col("clock_text")))
        .withColumn("status", status)
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the text again.
    result_sql = "struct(status, if(status = 'valid', time, NULL) AS target_datetime)"
    return validated.selectExpr("request_id", "zone_id", f"inline(array({result_sql}))")


def requested_targets(validated: DataFrame) -> DataFrame:
    """Return the distinct zone-hours of valid requests, with their ``request_count``.

    The result is materialized because it is reused to determine which history to read.
    """
    valid_requests = validated.filter(col("status") == "valid")
    return materialize(
        valid_requests.groupBy(*TARGET_KEY).agg(count("*").alias("request_count"))
    )


def target_dates(targets: DataFrame) -> list[date]:
    """Collect the distinct dates of ``target_datetime``, at most one row per calendar day."""
    days = targets.select(to_date("target_datetime")).dropna().distinct()
    return [day for (day,) in days.collect()]


def filter_history_for_targets(targets: DataFrame, writes: DataFrame) -> DataFrame:
    """Filter history writes to the zones and dates in the targets' lookback windows.

    Dates are pushed down to the scan as ranges, so a target years away adds only its own week.
    """
    days = expand_dates(target_dates(targets), before=HISTORY_DAYS)
    lookback_writes = writes.filter(clock.in_dates("hour_start", days))
    zones = targets.select("zone_id")
    return join_lookup(
        lookback_writes,
        zones.distinct(),
        ["zone_id"],
        "left_semi",
        spread_by="hour_start",
    )


def build_target_features(targets: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute ``status`` and features for each distinct target from the preceding week of writes.

    The status is ``ok``, ``incomplete_history``, or ``no_history`` if the zone has no write in
    that week; features are null unless it is ``ok``. Targets are unioned into each zone's timeline
    and use the same window functions as training, which avoids joining each one to 168 rows.
    """
    target_hours = targets.select("zone_id", col("target_datetime").alias("hour_start"))
    timeline = (
        writes.select(*ZONE_HOUR_KEY, "trip_count", "line_no")
        .unionByName(target_hours, allowMissingColumns=True)
        .groupBy(*ZONE_HOUR_KEY)
        .agg(
            max_by("trip_count", "line_no").alias("trip_count"),
            bool_or(isnotnull("line_no")).alias("stored"),
            bool_or(isnull("line_no")).alias("asked"),
        )
    )
    last_stored_hour = F.max(when(col("stored"), col("hour_start"))).over(
        preceding_hours_window()
    )
    week_start = clock.add_hours("hour_start", -HISTORY_HOURS)
    status = (
        when(col("is_complete"), "ok")
        .when(col("last_stored") >= week_start, "incomplete_history")
        .otherwise("no_history")
    )
    return (
        with_features(timeline.withColumn("last_stored", last_stored_hour))
        .filter("asked")
        .select(
            "zone_id",
            col("hour_start").alias("target_datetime"),
            status.alias("status"),
            *[expr(f"if(is_complete, {name}, NULL) AS {name}") for name in FEATURES],
        )
    )


def join_predictions_to_requests(
    validated: DataFrame, targets: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each target's result to all of its requests; rejected requests keep their status.

    The join key is salted in proportion to ``request_count`` in ``targets``, so only results for
    hot keys are replicated. Rejected requests match nothing and are salted by ID to avoid skew.
    """
    value_cols = [
        name for name in results.columns if name not in (*TARGET_KEY, "status")
    ]
    required_salts = ceil(col("request_count") / REQUESTS_PER_SALT).alias("salts")
    hot_keys = targets.select(*TARGET_KEY, required_salts).filter("salts > 1")
    salt_count = lit(1)
    if hot_keys.count():
        validated = join_lookup(
            validated, hot_keys, TARGET_KEY, "left", spread_by="request_id"
        )
        results, salt_count = results.join(hot_keys, [*TARGET_KEY], "left"), coalesce(
            "salts", salt_count
        )
    request_hash = xxhash64("request_id")
    salt = when(isnull("target_datetime"), request_hash).otherwise(
        pmod(request_hash, salt_count)
    )
    salted_results = results.withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    joined = validated.withColumn("salt", salt).join(
        salted_results.withColumnRenamed("status", "outcome"),
        [*TARGET_KEY, "salt"],
        "left",
    )
    status = coalesce("outcome", "status").alias("status")
    return joined.select(
        "request_id", "zone_id", status, "target_datetime", *value_cols
    )


def build_request_features(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each request with its features, or a status explaining why it has none."""
    validated = validate(requests)
    targets = requested_targets(validated)
    return join_predictions_to_requests(
        validated,
        targets,
        build_target_features(targets, filter_history_for_targets(targets, writes)),
    )


def _lookback_hours(target_col: str) -> Column:
    """Return the hour numbers in a target's lookback window."""
    target_hour = clock.hour_number(target_col)
    return sequence(target_hour - HISTORY_HOURS, target_hour - 1)


def find_missing_history(targets: DataFrame, writes: DataFrame) -> DataFrame:
    """Return targets with missing lookback hours, including the count and the earliest few.

    Time is bucketed into fixed weeks, with one array per zone and week listing the hours missing
    from that week and the previous one. Each target then joins to a single, usually empty, array.
    """

    def to_week_number(time_col: str) -> Column:
        return floor(clock.hour_number(time_col) / HISTORY_HOURS)

    two_week_hours = expr(
        f"sequence((week - 1) * {HISTORY_HOURS}, (week + 1) * {HISTORY_HOURS} - 1)"
    )
    weekly_gaps = (
        known_demand(filter_history_for_targets(targets, writes))
        .groupBy("zone_id", to_week_number("hour_start").alias("week"))
        .agg(collect_list(clock.hour_number("hour_start")).alias("known"))
        .withColumn("week", expr("explode(array(week, week + 1))"))
        .groupBy("zone_id", "week")
        .agg(
            array_except(two_week_hours, flatten(collect_list("known"))).alias("holes")
        )
    )
    lookback_gaps = expr(
        f"filter(holes, hole -> target_hour - hole BETWEEN 1 AND {HISTORY_HOURS})"
    )
    earliest_missing = F.slice(sort_array("unknown"), 1, PREVIEW_LENGTH)
    preview = array_join(
        transform(
            earliest_missing, lambda n: clock.iso_text(clock.from_hour_number(n))
        ),
        ", ",
    )
    return (
        targets.withColumn("week", to_week_number("target_datetime"))
        .withColumn("target_hour", clock.hour_number("target_datetime"))
        .join(weekly_gaps, ["zone_id", "week"], "left")
        .withColumn(
            "unknown", coalesce(lookback_gaps, _lookback_hours("target_datetime"))
        )
        .filter(size("unknown") > 0)
        .select(
            *targets.columns,
            size("unknown").cast("bigint").alias("missing_hours"),
            preview.alias("first_missing"),
        )
    )


def check_forecast_readiness(zones: DataFrame, writes: DataFrame) -> DataFrame:
    """Check if each zone has enough history to forecast the hour after the latest stored one."""
    target = clock.at(writes.agg(clock.add_hours(F.max("hour_start"), 1)).first()[0])
    lookback_writes = writes.filter(
        col("hour_start") >= clock.add_hours(target, -HISTORY_HOURS)
    )
    known_hour = when(isnotnull("trip_count"), clock.hour_number("hour_start"))
    known_hours_by_zone = (
        current_demand(lookback_writes)
        .groupBy("zone_id")
        .agg(collect_list(known_hour).alias("known"))
    )
    known_hour_count = coalesce(array_size("known"), lit(0)).cast("bigint")
    missing_hours = array_except(
        _lookback_hours("target_datetime"), coalesce("known", array())
    )
    status = (
        when(isnull("known"), "no_history")
        .when(known_hour_count == HISTORY_HOURS, "ready")
        .otherwise("incomplete_history")
    )
    return (
        zones.select("zone_id", target.alias("target_datetime"))
        .join(known_hours_by_zone, "zone_id", "left")
        .select(
            *TARGET_KEY,
            known_hour_count.alias("known_hours"),
            clock.from_hour_number(array_max(missing_hours)).alias("last_unknown_hour"),
            status.alias("status"),
        )
    )
