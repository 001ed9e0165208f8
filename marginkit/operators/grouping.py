"""Two-stage aggregation for high-cardinality keys, such as accounts, with bounded rows per task.

A plain `groupBy` uses the session's shuffle partition count regardless of the number of groups, and
calling `repartition` first would send all rows of a hot key to one task. Instead, rows are
partially aggregated in their assigned partitions, and only the partial results are shuffled by key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.operators.combine import union_all
from marginkit.operators.skew import spread, estimate_tasks_for_aggregates

# Partition ID column added by `deal`. Including it in the grouping keys avoids a shuffle.
TASK_COLUMN = "_task"


def deal(rows: DataFrame, tasks: int | None, place: Column) -> DataFrame:
    """Repartition by the hash `place` modulo `tasks` and add `TASK_COLUMN`, if `tasks` is set."""
    if not tasks:
        return rows
    return rows.withColumn(
        TASK_COLUMN, F.pmod(place, tasks).cast("int")
    ).repartitionById(tasks, TASK_COLUMN)


def reduce_by(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    tasks: int | None = None,
) -> DataFrame:
    """Union the DataFrames, group by `keys` and aggregate all other columns.

    Args:
        dfs: Input DataFrames. If any was partitioned by `deal`, the others must be small or have
            few rows per key.
        keys: Grouping keys. For inputs partitioned by `deal`, the result is partitioned by the
            first key, so later steps on that key need no shuffle. Each value of that key must have
            few groups, such as one per month for a user.
        agg_func: An aggregate function that can also merge its partial results, such as sum or max.
        tasks: Number of final aggregation tasks for inputs partitioned by `deal`. Defaults to an
            estimate based on the input size.
    """

    def aggregate(rows: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name)
            for name in rows.columns
            if name not in group_cols
        ]
        return rows.groupBy(*group_cols).agg(*agg_exprs).drop(TASK_COLUMN)

    single_stage_df = aggregate(union_all(dfs).drop(TASK_COLUMN), *keys)
    if not any(TASK_COLUMN in df.columns for df in dfs):
        return single_stage_df
    partial_df = union_all(
        aggregate(df, TASK_COLUMN, *keys) if TASK_COLUMN in df.columns else df
        for df in dfs
    )
    result_df = aggregate(
        spread(partial_df, tasks or estimate_tasks_for_aggregates(partial_df), keys[0]),
        *keys
    )
    # Summing partial sums widens the data type, so cast back to the single-stage schema.
    return result_df.select(
        *[F.col(field.name).cast(field.dataType) for field in single_stage_df.schema]
    )
