"""Validation and arithmetic helpers for date and month job arguments."""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

PREVIEW_LENGTH = 5


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the end date {end} lies before the start date {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def expand_dates(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Pad each date by ``before`` and ``after`` days and return the sorted, distinct dates."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


def covering_ranges(days: Iterable[date], max_ranges: int) -> list[tuple[date, date]]:
    """Cover the dates with at most ``max_ranges`` inclusive ranges, split at the largest gaps."""
    sorted_days = sorted(set(days))
    gaps = [(after - before, before, after) for before, after in pairwise(sorted_days)]
    largest_gaps = sorted(
        gap[1:]
        for gap in sorted(gaps, reverse=True)[: max_ranges - 1]
        if gap[0].days > 1
    )
    starts = sorted_days[:1] + [after for _, after in largest_gaps]
    return list(zip(starts, [before for before, _ in largest_gaps] + sorted_days[-1:]))


def format_date_preview(days: Iterable[date]) -> str:
    """Format the earliest ``PREVIEW_LENGTH`` dates, followed by ``...`` if there are more."""
    sorted_days = sorted(days)
    preview = ", ".join(str(day) for day in sorted_days[:PREVIEW_LENGTH])
    return preview + "..." if len(sorted_days) > PREVIEW_LENGTH else preview


def distinct_months(days: Iterable[date]) -> list[str]:
    """Return the sorted, distinct months of the dates as ``YYYY-MM``."""
    return sorted({f"{day:%Y-%m}" for day in days})


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the sorted, distinct months; raise ``ValueError`` unless all are valid ``YYYY-MM``."""
    sorted_months = sorted(set(months))
    invalid = [
        month
        for month in sorted_months
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month)
    ]
    if invalid:
        raise ValueError(
            f"months are written YYYY-MM with 01 to 12, not: {', '.join(invalid)}"
        )
    return sorted_months
