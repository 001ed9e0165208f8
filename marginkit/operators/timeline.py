"""Keyed events and periods, and a sweep-line scan over both in time order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.operators.combine import union_all
from marginkit.operators.skew import Sample
from marginkit.operators.sliced_window import RunningTotal, Scan, SlicedWindow

# Timeline marker types, ordered so that both ends of a period are inclusive.
OPENING, EVENT, CLOSING = range(3)


@dataclass(frozen=True)
class Events:
    """Event rows with `id` and `time` columns. Duplicates count once if `has_repeats` is set.

    Pass a `sample` of the source table to avoid resampling for hot key detection.
    """

    rows: DataFrame
    id: str
    time: str
    has_repeats: bool = False
    sample: Sample | None = None

    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate a DataFrame derived from these events if `has_repeats` is set."""
        return df.distinct() if self.has_repeats else df


@dataclass(frozen=True)
class Periods:
    """Time intervals from `start` to `end`, each with a `key` and a unique `id`.

    Events must use the same key column name and share no other column names with the periods.
    Null keys never match.
    """

    rows: DataFrame
    key: str
    id: str
    start: str
    end: str

    def where(self, condition: Column) -> "Periods":
        return replace(self, rows=self.rows.where(condition))

    def able_to_cover(self) -> "Periods":
        """Return the periods with a non-null key and `start <= end`."""
        return self.where(
            F.col(self.key).isNotNull() & (F.col(self.start) <= F.col(self.end))
        )


def is_marker(marker_type: int) -> Column:
    """Build a predicate matching markers of the given type, for use during or after a sweep."""
    return F.col("_kind") == marker_type


def open_period_count() -> Scan:
    """Build a scan that counts the periods open after each marker."""
    return RunningTotal(
        F.when(is_marker(OPENING), 1).when(is_marker(CLOSING), -1).otherwise(0)
    )


def running_event_count() -> Scan:
    """Build a scan that counts events up to and including each marker (an event's rank)."""
    return RunningTotal(is_marker(EVENT).cast("int"))


def sweep(
    events: Events, periods: Periods, keys: Sequence[str], **scans: Scan
) -> DataFrame:
    """Scan each key's markers in time order, with one marker per event and two per period.

    Each marker keeps the columns of its event or period, with nulls in the other side's columns.
    """
    stack_expr = f"stack(2, {OPENING}, {periods.start}, {CLOSING}, {periods.end}) AS (_kind, _time)"
    endpoints_df = periods.able_to_cover().rows.selectExpr(
        "*", f"{periods.id} AS _id", stack_expr
    )

    def build_timeline(events_df: DataFrame) -> DataFrame:
        marker_exprs = [
            f"{events.id} AS _id",
            f"{EVENT} AS _kind",
            f"{events.time} AS _time",
        ]
        return union_all([endpoints_df, events_df.selectExpr("*", *marker_exprs)])

    window = SlicedWindow(build_timeline(events.rows), keys, ["_time", "_kind", "_id"])
    return window.scan(build_timeline(events.once(events.rows)), **scans)
