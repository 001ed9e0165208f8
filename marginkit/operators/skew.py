"""Sample-based detection of hot keys, which have too many rows for one task.

These estimates only affect partitioning, never query results.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# These cap the sample size, and everything derived from it, regardless of input size.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20
# Slices are hash-partitioned, so using several per task evens out collisions.
_SLICES_PER_TASK = 2
# Assumed maximum stored row size, used to derive the sampling fraction from a table's byte size.
_STORED_ROW_BYTES = 64
# A task that hashes or sorts this many rows needs a few hundred megabytes at most.
ROWS_PER_TASK = 500_000
# One task merges partial aggregates from this many tasks, which fits even if no rows were combined.
_AGGREGATE_TASK_FACTOR = 4
# Assumed minimum stored size of a row with an id and a timestamp.
_MIN_ROW_BYTES = 8
# The value Spark reports when a source's size is unknown.
_UNKNOWN_BYTES = 2**63 - 1


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of equal slices per table. A key larger than one slice is hot."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(tasks * _SLICES_PER_TASK, MAX_SLICES)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the tables that `rows` reads.

    Spark's output size estimate is unsuitable because it multiplies the sizes of both sides of a
    join, even for an equi-join.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_tasks_for_rows(spark: SparkSession, count: int) -> int | None:
    """Estimate the tasks needed for `count` rows; None (defer to Spark) if they fit in one."""
    if count <= ROWS_PER_TASK:
        return None
    return min(
        max(ceil(count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism),
        MAX_SLICES,
    )


def estimate_tasks_for_input(rows: DataFrame) -> int | None:
    """Estimate the task count from the input size; None if it is unknown or fits in one task."""
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= _UNKNOWN_BYTES:
        return None
    return estimate_tasks_for_rows(rows.sparkSession, input_bytes // _MIN_ROW_BYTES)


def estimate_tasks_for_aggregates(rows: DataFrame) -> int | None:
    """Estimate the task count for aggregated rows, which are fewer and narrower than the input."""
    if not (tasks := estimate_tasks_for_input(rows)):
        return None
    return max(
        ceil(tasks / _AGGREGATE_TASK_FACTOR),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition for a join or aggregation on non-skewed `keys`, if `tasks` is set."""
    return rows.repartition(tasks, *keys) if tasks else rows


class Sample:
    """A table sample for hot key detection, collected in one pass on first use."""

    def __init__(self, table: DataFrame, name: str):
        self.table = table
        self._name = name
        self._rows: DataFrame | None = None
        self._drawing = Lock()

    def rows(self) -> DataFrame:
        """Return the sampled rows, aliased so columns can be qualified by the table name."""
        with self._drawing:
            if self._rows is None:
                spark = self.table.sparkSession
                num_slices = max(
                    get_slice_count(spark), estimate_tasks_for_input(self.table) or 0
                )
                sample_size = num_slices * _SAMPLES_PER_SLICE
                sample = self.table.sample(
                    fraction=sample_size / max(self._size(), sample_size), seed=0
                )
                sample = sample.orderBy(F.rand(seed=1)).limit(sample_size).toArrow()
                self._rows = spark.createDataFrame(sample, self.table.schema).alias(
                    self._name
                )
            return self._rows

    def _size(self) -> float:
        num_bytes = estimate_input_bytes(self.table)
        return (
            num_bytes / _STORED_ROW_BYTES
            if num_bytes < _UNKNOWN_BYTES
            else self.table.count()
        )


def find_hot_values(sample_df: DataFrame, num_slices: int | None = None) -> list:
    """Return the values too frequent for one slice, given a single column of a `Sample`'s rows."""
    counts = Counter(value for (value,) in sample_df.collect())
    threshold = max(
        counts.total() / (num_slices or get_slice_count(sample_df.sparkSession)), 1
    )
    return [value for value, count in counts.items() if count > threshold]


def find_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> dict[tuple, list[tuple]]:
    """Map each hot key to the ascending `order_by` values that split its rows into slices."""
    sample_size = get_slice_count(rows.sparkSession) * _SAMPLES_PER_SLICE
    sample = (
        rows.select(*keys, *order_by)
        .sample(fraction=sample_size / max(rows.count(), sample_size), seed=0)
        .orderBy(*keys, *order_by)
        .take(2 * sample_size)
    )
    boundaries = {}
    for key, key_rows in groupby(sample, key=lambda row: row[: len(keys)]):
        sort_keys = [row[len(keys) :] for row in key_rows]
        if len(sort_keys) > _SAMPLES_PER_SLICE:
            boundaries[key] = sort_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    return boundaries
