"""Unions and skew-tolerant joins that only broadcast after checking the input size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.operators.skew import (
    Sample,
    find_hot_key_boundaries,
    find_hot_values,
    estimate_input_bytes,
    get_slice_count,
    spread,
    estimate_tasks_for_input,
)

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of the source tables is within `limit_bytes`."""
    return F.broadcast(df) if estimate_input_bytes(df) <= limit_bytes else df


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    parent_key: str | None = None,
    like: DataFrame | Sample | None = None,
    hot_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to `parents`, which must have few rows per join key.

    No salting is needed if Spark will broadcast `parents`. Otherwise, hot keys (including null) are
    salted across all tasks and only their parent rows are replicated. Adaptive query execution
    (AQE) is not enough: it skips skew handling when the next step groups by the same key.

    Args:
        on: Join key columns in `rows`.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        parent_key: Join key column in `parents`, if named differently. Both columns are then kept.
        like: A proxy for `rows` that is cheaper to sample, or a `Sample` of one. With a `Sample`,
            the join's task count is based on the sizes of the sampled table and `parents`.
        hot_by: Subset of the join keys used to detect hot keys. Defaults to all of them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_by = hot_by or keys
    hot_hashes = _find_hot_key_hashes(rows if like is None else like, hot_by, parents)
    num_tasks = (
        _estimate_join_tasks(like.table, parents) if isinstance(like, Sample) else None
    )
    parent_keys = [parent_key] if parent_key else keys
    if not hot_hashes:
        rows = spread(rows, num_tasks, *keys)
        parents = spread(parents, num_tasks, *parent_keys)
        return rows.join(
            parents, F.col(on) == F.col(parent_key) if parent_key else keys, how
        )

    # Salt by input partition ID, which also spreads exact duplicates and is stable across retries.
    num_salts = get_slice_count(rows.sparkSession)
    salt = F.when(
        F.xxhash64(*hot_by).isin(hot_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    is_hot_parent = F.xxhash64(*([parent_key] if parent_key else hot_by)).isin(
        hot_hashes
    )
    parent_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_parent, num_salts - 1).otherwise(0))
    )
    parent_salt_col = "_copy" if parent_key else "_salt"
    rows = spread(rows.withColumn("_salt", salt), num_tasks, *keys, "_salt")
    parents = spread(
        parents.withColumn(parent_salt_col, parent_salts),
        num_tasks,
        *parent_keys,
        parent_salt_col,
    )
    if parent_key:
        join_condition = (F.col(on) == F.col(parent_key)) & (
            F.col("_salt") == F.col("_copy")
        )
        return rows.join(parents, join_condition, how).drop("_salt", "_copy")
    return rows.join(parents, [*keys, "_salt"], how).drop("_salt")


def with_membership_flag(
    rows: DataFrame, value: Column, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `value` is in `lookup_df`, which must contain distinct values."""
    probe_df = rows.withColumn("_value", value)
    lookup_df = lookup_df.toDF("_value").withColumn(flag_col, F.lit(True))
    if estimate_input_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES:
        joined_df = probe_df.join(F.broadcast(lookup_df), "_value", "left")
    else:
        joined_df = lookup(probe_df, lookup_df, "_value", "left")
    return joined_df.drop("_value").fillna({flag_col: False})


def rows_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return rows with duplicate non-null keys, along with the aggregates of their group.

    `group_size` is always added. A window would sort each group in a single task, so groups are
    instead partially aggregated before the shuffle and joined back.
    """
    aggregates = {"group_size": F.count("*"), **aggregates}
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return lookup(
        rows,
        rows.groupBy(*keys).agg(*agg_exprs).where("group_size > 1"),
        keys,
        like=like,
    )


def _requires_shuffle_join(rows: DataFrame, parents: DataFrame) -> bool:
    """Return whether both sides of the join exceed Spark's auto-broadcast threshold."""
    threshold = (
        parents.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_input_bytes(rows) <= threshold:
        return False
    return (
        int(parents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        > threshold
    )


def _estimate_join_tasks(rows: DataFrame, parents: DataFrame) -> int | None:
    """Estimate tasks needed to sort the larger side; None if `rows` is small or a side is broadcast."""
    if not (num_tasks := estimate_tasks_for_input(rows)) or not _requires_shuffle_join(
        rows, parents
    ):
        return None
    return max(num_tasks, estimate_tasks_for_input(parents) or 0)


def _find_hot_key_hashes(
    like: DataFrame | Sample, keys: Sequence[str], parents: DataFrame
) -> list[int]:
    """Return the hashes of keys to salt; empty if either side is small enough to broadcast."""
    if not _requires_shuffle_join(
        like.table if isinstance(like, Sample) else like, parents
    ):
        return []
    key_hash = F.xxhash64(*keys).alias("key")
    if isinstance(like, Sample):
        return find_hot_values(like.rows().select(key_hash))
    return [
        key_hash
        for (key_hash,) in find_hot_key_boundaries(like.select(key_hash), ["key"])
    ]
