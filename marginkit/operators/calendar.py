"""Helpers for exploding rows by month and post-processing reports with one row per period.

The post-processing helpers use unpartitioned windows. Only apply them after aggregating to days,
months, plans or buckets, where the row count does not depend on the input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column, sequence_from_one
from marginkit.functions.dates import calendar_months_between
from marginkit.functions.money import safe_divide


def for_each_month(
    rows: DataFrame, first: ColumnLike, last: ColumnLike, name: str
) -> DataFrame:
    """Explode each row by month from date `first` through `last`. An empty range drops the row."""
    return (
        rows.withColumn("_first", to_column(first))
        .withColumn(
            "_nth",
            F.explode(sequence_from_one(calendar_months_between("_first", last) + 1)),
        )
        .withColumn(name, F.add_months("_first", F.col("_nth") - 1))
        .drop("_first", "_nth")
    )


def share_of_total(value_col: str) -> Column:
    """Return each row's share of the column total across the report."""
    return safe_divide(value_col, F.sum(value_col).over(Window.partitionBy()))


def cumulative_total(value_col: ColumnLike, period: str) -> Column:
    """Return the running total up to and including the current period."""
    return F.sum(value_col).over(Window.orderBy(period))


def fill_idle_periods(report: DataFrame, period: str, unit: str) -> DataFrame:
    """Zero-fill each missing `day` or `month` between the report's first and last periods."""
    next_period = F.lead(period).over(Window.orderBy(period))
    offset = F.col("_nth") - 1
    periods_to_next, filled_period = {
        "day": (F.datediff(next_period, period), F.date_add(period, offset)),
        "month": (
            calendar_months_between(period, next_period),
            F.add_months(period, offset),
        ),
    }[unit]
    measure_cols = [name for name in report.columns if name != period]
    return (
        report.withColumn("_distance", F.coalesce(periods_to_next, F.lit(1)))
        .withColumn("_nth", F.explode(sequence_from_one("_distance")))
        .select(
            filled_period.alias(period),
            *[
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ],
        )
    )


def trim_to_active(report: DataFrame, period: str, is_active: Column) -> DataFrame:
    """Keep only the rows from the first active period through the last active period."""
    active_period = F.when(is_active, F.col(period))
    window = Window.partitionBy()
    in_range = F.col(period).between(
        F.min(active_period).over(window), F.max(active_period).over(window)
    )
    return report.withColumn("_inside", in_range).where("_inside").drop("_inside")
