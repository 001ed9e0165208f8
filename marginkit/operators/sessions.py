"""Sessionization without sorting each key's individual events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.dates import time_bucket
from marginkit.operators.combine import lookup


def sessionize(
    df: DataFrame, key: str, start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Replace each row's `start` and `end` with the bounds of its session.

    Intervals with the same key share a session if they are at most `max_gap` apart. A single event
    is a zero-length interval, and an existing session is also an interval, so new events can be
    merged into existing sessions.

    Intervals that start in the same time bucket of width `max_gap` always share a session. The
    window therefore processes one row per bucket, so its size is bounded by the time range
    regardless of how many events a key has.
    """
    bucketed_df = df.withColumn("_slot", time_bucket(start, max_gap))
    key_window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.when(
        F.col(start) <= prev_max_end + F.lit(max_gap), 0
    ).otherwise(1)
    session_window = Window.partitionBy(key, "_session")
    bounds_df = (
        bucketed_df.groupBy(key, "_slot")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .withColumn("_begins", is_session_start)
        .withColumn("_session", F.sum("_begins").over(key_window))
        .withColumns(
            {
                start: F.min(start).over(session_window),
                end: F.max(end).over(session_window),
            }
        )
    )
    return lookup(bucketed_df.drop(start, end), bounds_df, [key, "_slot"]).select(
        *df.columns
    )
