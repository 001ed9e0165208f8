"""Data-skipping filters that limit a scan to the days affected by a batch of events."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import any_of
from marginkit.functions.dates import day_of, first_of_month, timestamp_literal

# Maximum number of date ranges in a filter. Beyond this, the shortest gaps are scanned as well.
_MAX_RUNS = 16
_DAY = timedelta(days=1)


class Days:
    """A set of calendar days, bounded by the supported date range regardless of batch size."""

    def __init__(self, days: Iterable[date]):
        self._days = sorted(set(days))
        self.months = sorted({first_of_month(day) for day in self._days})

    @classmethod
    def around(
        cls, events_df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "Days":
        """Collect the days within `margin` of any event, clamped to the supported date range."""
        first_day = F.greatest(
            day_of(F.col(time_col) - F.lit(margin)), _day_literal(date.min)
        )
        last_day = F.least(
            day_of(F.col(time_col) + F.lit(margin)), _day_literal(date.max)
        )
        days_df = events_df.where(F.col(time_col).isNotNull()).select(
            F.explode(F.sequence(first_day, last_day))
        )
        return cls(days_df.agg(F.collect_set("col")).first()[0])

    def to_month_ends(self) -> "Days":
        """Return a new set that extends each day through the end of its month."""
        return Days(
            day.replace(day=day_of_month)
            for day in self._days
            for day_of_month in range(day.day, monthrange(day.year, day.month)[1] + 1)
        )

    def touch(self, start_col: str, end_col: str | None = None) -> Column:
        """Build a filter for rows whose `start_col`, or interval to `end_col`, overlaps these days.

        May also match rows in the gaps between merged date ranges. The filter compares dates
        because Parquet page skipping works on dates but not on `timestamp_ntz` values.
        """
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(self._days)
            if next_day - prev_day > _DAY
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RUNS - 1]
        bounds = sorted(
            [
                *self._days[:1],
                *(day for gap in largest_gaps for day in gap),
                *self._days[-1:],
            ]
        )
        range_filters = [
            (day_of(end_col or start_col) >= _day_literal(first_day))
            & (day_of(start_col) <= _day_literal(last_day))
            for first_day, last_day in zip(bounds[::2], bounds[1::2])
        ]
        return any_of([F.lit(False), *range_filters])


def _day_literal(day: date) -> Column:
    return day_of(timestamp_literal(day))
