"""Detect the market's observation periods, excluding outliers caused by mistyped dates."""

import math
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, unix_date

from roomtally.history.timelines import select_dated_scrapes

# Listings are scraped about once a quarter, so one not scraped for this long counts as delisted.
SCRAPE_VALID_DAYS = 120
# A period with at most this share of all scrapes is treated as an outlier from mistyped dates.
OUTLIER_PERIOD_SHARE = 0.001

_EPOCH = date(1970, 1, 1)
_PERIOD_DAYS_SCHEMA = pa.schema(
    dict.fromkeys(("scrape_date", "period_first", "period_last"), pa.date32())
)


class ObservedScrapes(NamedTuple):
    """Dated ``scrapes`` with ``period_first`` and ``period_last``; ``outside`` counts those excluded."""

    scrapes: DataFrame
    outside: int


def _split_into_periods(
    daily_counts: dict[int, int], max_gap_days: int, outlier_share: float
) -> list[list[int]]:
    """Split scrape days into periods at gaps over ``max_gap_days`` and drop outlier periods."""
    periods: list[list[int]] = []
    for day in sorted(daily_counts):
        if not periods or day - periods[-1][-1] > max_gap_days:
            periods.append([])
        periods[-1].append(day)
    sizes = [sum(map(daily_counts.get, days)) for days in periods]
    outlier_threshold = min(
        math.ceil(outlier_share * sum(sizes)), max(sizes, default=0) - 1
    )
    return [days for days, size in zip(periods, sizes) if size > outlier_threshold]


def assign_observation_periods(
    calendars: DataFrame,
    max_gap_days: int,
    window: tuple[date, date] | None = None,
    outlier_share: float = OUTLIER_PERIOD_SHARE,
) -> ObservedScrapes:
    """Assign scrapes to detected periods, or to a single inclusive date range ``window`` if given.

    A gap of more than ``max_gap_days`` between scrapes ends a period. A period is dropped only if
    it has at most ``outlier_share`` of the scrapes, rounded up, and another period is larger.
    """
    scrapes = select_dated_scrapes(calendars)
    # Safe to collect: one row per distinct date, regardless of the size of the history.
    daily_counts = dict(scrapes.groupBy(unix_date("scrape_date")).count().collect())
    if window:
        first_day, last_day = ((day - _EPOCH).days for day in window)
        observed = [
            (day, first_day, last_day)
            for day in daily_counts
            if first_day <= day <= last_day
        ]
    else:
        periods = _split_into_periods(daily_counts, max_gap_days, outlier_share)
        observed = [(day, days[0], days[-1]) for days in periods for day in days]
    excluded_count = sum(daily_counts.values()) - sum(
        daily_counts[day] for day, *_ in observed
    )
    table = pa.Table.from_pylist(
        [dict(zip(_PERIOD_DAYS_SCHEMA.names, row)) for row in observed],
        _PERIOD_DAYS_SCHEMA,
    )
    days = calendars.sparkSession.createDataFrame(table)
    return ObservedScrapes(scrapes.join(broadcast(days), "scrape_date"), excluded_count)
