"""Deduplication for tables of any size, with a bounded number of rows per task.

`distinct` holds each task's unique rows in memory on both sides of the shuffle, and Spark sizes
those tasks by compressed bytes. When most rows are unique, that means many millions per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.operators.grouping import TASK_COLUMN, deal
from marginkit.operators.skew import Sample, find_hot_values, estimate_tasks_for_input


def drop_duplicate_rows(
    df: DataFrame, keys: Sequence[str], like: Sample, partition_key: str | None = None
) -> DataFrame:
    """Drop duplicate rows, giving the same result as `df.distinct()`.

    Args:
        keys: Columns whose values are rarely shared by distinct rows.
        like: A sample of the source table, including `keys` and `partition_key`.
        partition_key: A column to co-locate rows by, so that a later aggregation on it shuffles
            little data. Values with too many rows for one task are spread across tasks.
    """
    return deduplicate_with_task_ids(df, keys, like, partition_key).drop(TASK_COLUMN)


def deduplicate_with_task_ids(
    df: DataFrame, keys: Sequence[str], like: Sample, partition_key: str | None = None
) -> DataFrame:
    """Deduplicate like `drop_duplicate_rows`, adding task ids in `TASK_COLUMN` for large inputs."""
    if not (num_tasks := estimate_tasks_for_input(df)):
        return df.distinct()
    partition_hash = F.xxhash64(*df.columns)
    if (
        partition_key
        and (is_hot := _hot_value_condition([partition_key], like, num_tasks))
        is not None
    ):
        partition_hash = F.when(is_hot, partition_hash).otherwise(
            F.xxhash64(partition_key)
        )
    elif partition_key:
        partition_hash = F.xxhash64(partition_key)
    return deal(
        deduplicate_hot_rows(df, keys, like), num_tasks, partition_hash
    ).distinct()


def deduplicate_hot_rows(df: DataFrame, keys: Sequence[str], like: Sample) -> DataFrame:
    """Deduplicate rows with hot keys, passing all other rows through without a shuffle."""
    num_tasks = estimate_tasks_for_input(df)
    if not num_tasks or (is_hot := _hot_value_condition(keys, like, num_tasks)) is None:
        return df
    return df.where(~is_hot).union(df.where(is_hot).distinct())


def _hot_value_condition(
    columns: Sequence[str], like: Sample, num_tasks: int
) -> Column | None:
    """Build a predicate matching hot values of `columns`, including null; None if none are hot."""
    key_hash = F.xxhash64(*columns)
    hot_hashes = find_hot_values(like.rows().select(key_hash), num_tasks)
    return key_hash.isin(hot_hashes) if hot_hashes else None
