"""Range joins between events and periods with the same key, where start <= time <= end.

Joining on the key alone compares all of a key's events with all of its periods in a single task.
Instead, both sides are bucketed by key and calendar month. In a sparse bucket, each event is
compared with the few periods in that bucket. Dense buckets use a sweep-line algorithm, which only
generates event-period pairs when the caller needs the pairs themselves.

Long periods, such as open-ended ones, are not exploded by month. They go into one extra bucket per
key, which also receives all of that key's events, so extreme dates cannot cause a row explosion.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.functions.dates import timestamp_literal, calendar_months_between
from marginkit.functions.money import total
from marginkit.operators.combine import lookup
from marginkit.operators.sliced_window import PrecedingMax
from marginkit.operators.timeline import (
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

# Maximum number of periods per bucket for direct comparison; buckets with more are dense.
DENSE_BUCKET_THRESHOLD = 64
# A period is long if it ends at least this many months after it starts.
LONG_PERIOD_MONTHS = 24
# Ranks are joined in blocks of size 2 ** _BLOCK_BITS.
_BLOCK_BITS = 6
# Sentinel month for the bucket that holds a key's long periods.
_ALL_TIME = 2**31 - 1


def join_covering_periods(events: Events, periods: Periods) -> DataFrame:
    """Return one row per event and covering period. Cost scales only with input and output size."""
    pairs_df, dense_inputs = _split_by_bucket_density(events, periods)
    pairs_df = events.once(pairs_df)
    return (
        pairs_df.unionByName(_join_by_rank(*dense_inputs)) if dense_inputs else pairs_df
    )


def count_covering_pairs(events: Events, periods: Periods) -> DataFrame:
    """Return the row count of `join_covering_periods` as a single row with a `pairs` column."""
    pairs_df, dense_inputs = _split_by_bucket_density(events, periods)
    counts_df = events.once(pairs_df.select(events.id, periods.id)).select(
        F.lit(1).alias("pairs")
    )
    if dense_inputs:
        timeline_df = sweep(
            *dense_inputs, _bucket_keys(periods), pairs=open_period_count()
        )
        counts_df = counts_df.union(timeline_df.where(is_marker(EVENT)).select("pairs"))
    return counts_df.agg(total("pairs").alias("pairs"))


def join_latest_covering_period(
    events: Events, periods: Periods, value_col: str
) -> DataFrame:
    """Return covered events with `value_col` from the latest covering period, by start then ID."""
    pairs_df, dense_inputs = _split_by_bucket_density(events, periods)
    event_cols = events.rows.columns
    period_struct = F.struct(
        periods.start, periods.id, periods.end, F.col(value_col).alias("_value")
    )
    candidates_df = pairs_df.select(*event_cols, period_struct.alias("_best"))
    if dense_inputs:
        candidates_df = candidates_df.union(
            _latest_by_sweep(*dense_inputs, period_struct).select(*event_cols, "_best")
        )
    return candidates_df.groupBy(*event_cols).agg(
        F.max("_best")["_value"].alias(value_col)
    )


def _bucket_keys(periods: Periods) -> list[str]:
    return [periods.key, "_month"]


def _split_by_bucket_density(
    events: Events, periods: Periods
) -> tuple[DataFrame, tuple[Events, Periods] | None]:
    """Return the joined pairs of sparse buckets, and the events and periods of any dense buckets."""
    periods, bucket_keys = periods.able_to_cover(), _bucket_keys(periods)
    start_month, end_month, event_month = (
        calendar_months_between(timestamp_literal(date.min), time)
        for time in (periods.start, periods.end, events.time)
    )
    months = F.when(
        end_month - start_month < LONG_PERIOD_MONTHS, F.sequence(start_month, end_month)
    )
    periods_df = periods.rows.withColumn(
        "_month", F.explode(months.otherwise(F.lit([_ALL_TIME])))
    )
    bucket_sizes_df = periods_df.groupBy(*bucket_keys).count()
    max_bucket_size, max_month = bucket_sizes_df.agg(
        F.max("count"), F.max("_month")
    ).first()
    if max_month == _ALL_TIME:
        event_month = F.explode(F.array(event_month, F.lit(_ALL_TIME)))
    events_df = events.rows.withColumn("_month", event_month)

    def join_events(buckets_df: DataFrame, how: str) -> DataFrame:
        return lookup(
            events_df,
            buckets_df,
            bucket_keys,
            how,
            like=events.sample,
            hot_by=[periods.key],
        )

    dense_inputs = None
    if max_bucket_size and max_bucket_size > DENSE_BUCKET_THRESHOLD:
        dense_buckets_df = materialize(
            bucket_sizes_df.where(F.col("count") > DENSE_BUCKET_THRESHOLD)
        )
        dense_events_df = materialize(
            events.once(join_events(dense_buckets_df, "left_semi"))
        )
        dense_periods_df = materialize(
            lookup(periods_df, dense_buckets_df, bucket_keys, "left_semi")
        )
        dense_inputs = Events(dense_events_df, events.id, events.time), replace(
            periods, rows=dense_periods_df
        )
        periods_df = lookup(periods_df, dense_buckets_df, bucket_keys, "left_anti")
    in_period = F.col(events.time).between(F.col(periods.start), F.col(periods.end))
    return (
        join_events(periods_df, "inner").where(in_period).drop("_month"),
        dense_inputs,
    )


def _rank_events_and_periods(
    events: Events, periods: Periods
) -> tuple[DataFrame, DataFrame]:
    """Return events with a chronological `_rank`, and periods with their rank range `_from`, `_to`."""
    timeline_df = materialize(
        sweep(
            events, periods, _bucket_keys(periods), _rank=running_event_count()
        ).where("_rank > 0")
    )
    rank_at_start = total(F.when(is_marker(OPENING), F.col("_rank")))
    ranges_df = (
        timeline_df.where(~is_marker(EVENT))
        .groupBy(*periods.rows.columns)
        .agg((rank_at_start + 1).alias("_from"), F.max("_rank").alias("_to"))
        .where("_from <= _to")
    )
    return (
        timeline_df.where(is_marker(EVENT)).select(*events.rows.columns, "_rank"),
        ranges_df,
    )


def _join_by_rank(events: Events, periods: Periods) -> DataFrame:
    """Join on rank blocks. Only a period's first and last blocks can hold out-of-range events."""
    events_df, ranges_df = _rank_events_and_periods(events, periods)
    event_block, first_block, last_block = [
        F.shiftright(rank, _BLOCK_BITS) for rank in ("_rank", "_from", "_to")
    ]
    return (
        ranges_df.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
        .transform(
            lookup,
            events_df.withColumn("_block", event_block),
            [*_bucket_keys(periods), "_block"],
        )
        .where("_rank BETWEEN _from AND _to")
        .drop("_month", "_block", "_rank", "_from", "_to")
    )


def _latest_by_sweep(
    events: Events, periods: Periods, period_struct: Column
) -> DataFrame:
    """Return covered events with `_best`, the maximum `period_struct` of their covering periods.

    The struct's first field must be the period start. One sweep finds the most recently started
    period for each event, which almost always covers it. The segment tree fallback is only needed
    when that period has already ended and a longer, enclosing period still covers the event.
    """
    timeline_df = sweep(
        events,
        periods,
        _bucket_keys(periods),
        _best=PrecedingMax(F.when(is_marker(OPENING), period_struct)),
        _reach=PrecedingMax(periods.end),
    )
    event_time = F.col(events.time)
    event_cols = events.rows.columns
    covered_df = timeline_df.where(is_marker(EVENT) & (F.col("_reach") >= event_time))
    covered_df = materialize(covered_df.select(*event_cols, "_best"))
    is_resolved = F.col("_best")[periods.end] >= event_time
    unresolved_events = replace(
        events, rows=covered_df.where(~is_resolved).drop("_best")
    )
    num_unresolved = unresolved_events.rows.count()
    if not num_unresolved:
        return covered_df
    return covered_df.where(is_resolved).union(
        _max_by_segment_tree(unresolved_events, num_unresolved, periods, period_struct)
    )


def _max_by_segment_tree(
    events: Events, num_events: int, periods: Periods, value: Column
) -> DataFrame:
    """Return each event with `_best`, the maximum `value` of its covering periods.

    Implements a segment tree as a join. Each rank range is covered by up to two aligned blocks per
    power of two. Each block stores its maximum value, and each event joins to one block per level.
    """
    events_df, ranges_df = _rank_events_and_periods(events, periods)
    levels = F.explode(F.lit(list(range(num_events.bit_length()))))
    block_keys = [*_bucket_keys(periods), "_level", "_block"]
    blocks_df = (
        ranges_df.withColumn("_level", levels)
        .withColumn("_first", F.expr("shiftright(_from - 1, _level) + 1"))
        .withColumn("_last", F.expr("shiftright(_to + 1, _level) - 1"))
        .where("_first <= _last")
        .withColumn("_block", F.explode(F.array("_first", "_last")))
        .groupBy(*block_keys)
        .agg(F.max(value).alias("_best"))
    )
    return (
        events_df.withColumn("_level", levels)
        .withColumn("_block", F.expr("shiftright(_rank, _level)"))
        .transform(lookup, blocks_df, block_keys)
        .groupBy(*events.rows.columns)
        .agg(F.max("_best").alias("_best"))
    )
