"""Date and time arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `months_between` and `timestamp_diff` convert to the session's time zone,
and `add_months` drops the time of day. These expressions do neither.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def day_of(timestamp: ColumnLike) -> Column:
    """Return the calendar day as a date."""
    return to_column(timestamp).cast("date")


def month_of(timestamp: ColumnLike) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(day_of(timestamp), "month")


def inclusive_end(timestamp: ColumnLike) -> Column:
    """Convert an exclusive end to an inclusive one by subtracting one microsecond."""
    return to_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")


def ceil_to_month(timestamp: ColumnLike) -> Column:
    """Return the earliest month start date whose midnight is at or after `timestamp`."""
    return F.add_months(month_of(inclusive_end(timestamp)), 1)


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    start_date, end_date = day_of(start), day_of(end)
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def plus_months(timestamp: ColumnLike, months: ColumnLike) -> Column:
    """Add calendar months, keeping the time of day and clamping to the end of a shorter month."""
    return to_column(timestamp) + F.make_ym_interval(
        F.lit(0), to_column(months).cast("int")
    )


def plus_days(timestamp: ColumnLike, days: ColumnLike) -> Column:
    """Add whole 24-hour days."""
    return to_column(timestamp) + F.make_dt_interval(to_column(days).cast("int"))


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of complete 24-hour days from `start` to `end`."""
    return F.extract(F.lit("DAY"), to_column(end) - to_column(start))


def time_bucket(timestamp: ColumnLike, width: timedelta) -> Column:
    """Return a bucket index that is non-decreasing in time. `width` is truncated to seconds."""
    seconds = (to_column(timestamp) - timestamp_literal(date.min)).cast("bigint")
    return F.floor(seconds / int(width.total_seconds()))
