"""Ordered window functions that stay parallel on skewed keys.

A Spark window sorts all rows for a key in one task. `SlicedWindow` samples the table and splits
each hot key into ordered slices. The window then runs within each slice, and a one-row summary
per slice carries state across slice boundaries. Sampling only affects load balancing: results are
exact for any choice of boundaries. The boundaries are fixed in the query plan, so a retried task
rebuilds the same slices. The two broadcast tables, of boundaries and carry values, hold at most
`2 * skew.MAX_SLICES` rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column
from marginkit.operators.skew import find_hot_key_boundaries
from marginkit.sources.literals import create_literal_df

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class Scan(ABC):
    """A window function whose state at a slice boundary fits in a single value."""

    def __init__(self, value: ColumnLike):
        self.value = to_column(value)

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Evaluate the function over the rows of one slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into a single value, with rows ordered by `sort_key`."""

    @abstractmethod
    def carry(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the state carried into a slice from the summaries of its key's other slices."""

    @abstractmethod
    def combine(self, slice_result: Column, carry: Column) -> Column:
        """Compute the result over the whole key. `carry` is null if there is no carried state."""


class RunningTotal(Scan):
    """Cumulative sum of a non-null value, including the current row."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, window):
        return F.sum(summary).over(window.rowsBetween(*_PRECEDING_ROWS))

    def combine(self, slice_result, carry):
        return slice_result + F.coalesce(carry, F.lit(0))


class RowNumber(RunningTotal):
    """A 64-bit row number starting at 1."""

    def __init__(self):
        super().__init__(F.lit(1))


class PrecedingMax(Scan):
    """The maximum non-null value over all preceding rows."""

    def within(self, rows):
        return self.carry(self.value, rows)

    def summary(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, window):
        return F.max(summary).over(window.rowsBetween(*_PRECEDING_ROWS))

    def combine(self, slice_result, carry):
        return F.greatest(slice_result, carry)


class _OffsetScan(Scan):
    """An adjacent row's value, wrapped in a struct to distinguish a null from a missing row."""

    def __init__(self, value: ColumnLike):
        super().__init__(F.struct(to_column(value).alias("value")))

    def within(self, rows):
        return self.carry(self.value, rows)

    def combine(self, slice_result, carry):
        return F.coalesce(slice_result, carry)["value"]


class Lag(_OffsetScan):
    """The value in the previous row."""

    def summary(self, sort_key):
        return F.max_by(self.value, sort_key)

    def carry(self, summary, window):
        return F.lag(summary).over(window)


class Lead(_OffsetScan):
    """The value in the next row."""

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def carry(self, summary, window):
        return F.lead(summary).over(window)


class SlicedWindow:
    """An ascending window specification that splits hot keys across tasks.

    Args:
        like: A DataFrame with the same distribution as the one to scan. It is counted and sampled
            eagerly, so pass something cheap to read, such as the table before deduplication.
        partition_by: The key columns. If empty, the whole table is one ordered sequence.
        order_by: Sort columns within each key, nulls first. Tied rows stay in the same slice.
    """

    def __init__(
        self, like: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(partition_by)
        self._order = list(order_by)
        self._cuts = find_hot_key_boundaries(like, self._keys, self._order)

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column to `rows` for each named scan."""
        if not self._cuts:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(
                {
                    name: s.combine(s.within(key_window), F.lit(None))
                    for name, s in scans.items()
                }
            )
        sliced_df = self._with_slice(rows)
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        # Without the explicit shuffle, Spark would reuse an existing partitioning by key alone.
        return (
            sliced_df.repartition(*self._keys, "_slice")
            .withColumns({name: s.within(slice_window) for name, s in scans.items()})
            .join(
                F.broadcast(self._carries(sliced_df, scans)),
                ["_hot_key", "_slice"],
                "left",
            )
            .select(
                *rows.columns,
                *[
                    s.combine(F.col(n), F.col(f"_carry_{n}")).alias(n)
                    for n, s in scans.items()
                ],
            )
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of its key's boundaries at or before a row, by binary search."""
        sort_key = F.struct(*self._order)
        slice_index = F.col("_slice")
        rows = self._with_cuts(rows).withColumn("_slice", F.lit(0))
        max_boundaries = max(len(boundaries) for boundaries in self._cuts.values())
        for bit in reversed(range(max_boundaries.bit_length())):
            at_or_after = F.get("_cuts", slice_index + (2**bit - 1)) <= sort_key
            rows = rows.withColumn(
                "_slice", slice_index + F.when(at_or_after, 2**bit).otherwise(0)
            )
        return rows.drop("_cuts")

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        """Add each hot key's index (`_hot_key`) and sorted boundaries (`_cuts`) to its rows."""
        dtypes = dict(rows.dtypes)
        sort_schema = ", ".join(f"{name} {dtypes[name]}" for name in self._order)
        key_fields = [f"_key_{name} {dtypes[name]}" for name in self._keys]
        hot_keys_df = create_literal_df(
            rows.sparkSession,
            [
                (*key, i, boundaries)
                for i, (key, boundaries) in enumerate(self._cuts.items())
            ],
            ", ".join(
                [*key_fields, "_hot_key int", f"_cuts array<struct<{sort_schema}>>"]
            ),
        )
        if not self._keys:
            boundaries = hot_keys_df.select("_cuts").scalar()
            return rows.withColumns({"_hot_key": F.lit(0), "_cuts": boundaries})
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in self._keys
        ]
        joined_df = rows.join(F.broadcast(hot_keys_df), join_condition, "left")
        return joined_df.select(*rows.columns, "_hot_key", "_cuts")

    def _carries(self, sliced_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Return one row of carry values per hot key slice, so at most two rows per boundary."""
        sort_key = F.struct(*self._order)
        window = Window.partitionBy("_hot_key").orderBy("_slice")
        return (
            sliced_df.where("_hot_key IS NOT NULL")
            .groupBy("_hot_key", "_slice")
            .agg(*[s.summary(sort_key).alias(name) for name, s in scans.items()])
            .select(
                "_hot_key",
                "_slice",
                *[
                    s.carry(F.col(n), window).alias(f"_carry_{n}")
                    for n, s in scans.items()
                ],
            )
        )
