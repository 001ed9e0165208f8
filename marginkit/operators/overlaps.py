"""Overlap detection for periods with the same key: each starts strictly before the other ends."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions.dates import inclusive_end
from marginkit.functions.money import total
from marginkit.operators.covering import join_covering_periods
from marginkit.operators.sliced_window import PrecedingMax, RunningTotal, SlicedWindow
from marginkit.operators.timeline import (
    CLOSING,
    EVENT,
    OPENING,
    Events,
    Periods,
    running_event_count,
    is_marker,
    open_period_count,
    sweep,
)
from marginkit.sources.scratch import materialize


def find_overlapping_pairs(periods: Periods) -> DataFrame:
    """Return the key, `first_id`, `second_id`, `overlap_start` and `overlap_end` of each overlap.

    Pairs are ordered so that `first_id < second_id`. When two periods overlap, one contains the
    other's start, so only those candidate pairs are generated.
    """
    start = F.col(periods.start)
    end = F.col(periods.end)
    period_id = F.col(periods.id)
    other_start = F.col("_other_start")
    other_id = F.col("_other_id")
    return (
        join_covering_periods(_to_start_events(periods), _to_half_open(periods))
        .where(
            (start < F.col("_other_end"))
            & ((start < other_start) | (period_id < other_id))
        )
        .select(
            periods.key,
            F.least(period_id, other_id).alias("first_id"),
            F.greatest(period_id, other_id).alias("second_id"),
            other_start.alias("overlap_start"),
            F.least(end, "_other_end").alias("overlap_end"),
        )
    )


def count_overlaps(periods: Periods) -> DataFrame:
    """Count overlapping pairs without generating them, returning one row with a `pairs` column.

    A period overlaps every period that is open when it starts. Degenerate periods (end <= start)
    are never open, so they are counted separately.
    """
    # The sweep counts, samples and scans the periods, so materialize to read the source only once.
    periods = replace(periods, rows=materialize(periods.rows))
    degenerate_starts = _to_start_events(
        periods.where(F.col(periods.end) <= F.col(periods.start))
    )
    swept_df = sweep(
        degenerate_starts,
        _to_half_open(periods),
        [periods.key],
        _open=open_period_count(),
        _rank=running_event_count(),
    )
    can_overlap = F.when(is_marker(OPENING), F.col("_open") > 1).otherwise(
        F.col("_rank") > 0
    )
    markers_df = materialize(swept_df.where(can_overlap))
    regular_df = markers_df.where(is_marker(OPENING)).select(
        (F.col("_open") - 1).alias("pairs")
    )
    degenerate_df = _count_enclosing_pairs(
        markers_df.where(~is_marker(OPENING)), periods
    )
    return regular_df.union(degenerate_df).agg(total("pairs").alias("pairs"))


def assign_island_ids(periods: Periods, output_column: str) -> DataFrame:
    """Number each key's islands: groups of periods that overlap or touch, even transitively."""
    window = SlicedWindow(periods.rows, [periods.key], [periods.start, periods.id])
    max_end_df = window.scan(periods.rows, _reach=PrecedingMax(periods.end))
    is_island_start = F.when(F.col(periods.start) <= F.col("_reach"), 0).otherwise(1)
    return window.scan(
        max_end_df, **{output_column: RunningTotal(is_island_start)}
    ).drop("_reach")


def _to_half_open(periods: Periods) -> Periods:
    """Exclude each period's end timestamp so that adjacent periods do not overlap."""
    df = periods.rows.withColumn("_until", inclusive_end(periods.end))
    return replace(periods, rows=df, end="_until")


def _to_start_events(periods: Periods) -> Events:
    df = periods.rows.select(periods.key, periods.id, periods.start, periods.end)
    renamed_df = df.toDF(periods.key, "_other_id", "_other_start", "_other_end")
    return Events(renamed_df, "_other_id", "_other_start")


def _count_enclosing_pairs(markers_df: DataFrame, periods: Periods) -> DataFrame:
    """Return partial counts of the `pairs` in which a regular period encloses a degenerate one.

    Two inequalities must hold, so this uses divide and conquer. The degenerate periods that start
    before a regular period ends are the first `_rank` for its key. That prefix splits into one
    aligned block per set bit of `_rank`. Within each block, a sweep counts the regular periods
    that start before each degenerate period ends.
    """
    is_regular = is_marker(CLOSING)
    levels = F.explode(F.lit(list(range(markers_df.count().bit_length() + 1))))
    blocks_df = (
        markers_df.withColumn("_place", F.col("_rank") - is_marker(EVENT).cast("int"))
        .withColumn("_level", levels)
        .where(F.getbit("_place", "_level").cast("boolean") == is_regular)
        .withColumn("_block", F.expr("shiftright(_place, _level + 1)"))
        .withColumn("_time", F.coalesce(periods.start, "_other_end"))
    )
    window = SlicedWindow(
        blocks_df, [periods.key, "_level", "_block"], ["_time", "_kind", "_id"]
    )
    counts_df = window.scan(blocks_df, pairs=RunningTotal(is_regular.cast("int")))
    return counts_df.where(is_marker(EVENT)).select("pairs")
