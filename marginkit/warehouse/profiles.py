"""Row counts and column profiles for verifying a load, rebuild or restore."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.operators.combine import union_all
from marginkit.operators.repeats import drop_duplicate_rows
from marginkit.operators.skew import Sample, estimate_tasks_for_input
from marginkit.session import run_concurrently
from marginkit.sources.schema import WAREHOUSE_TABLES, TableSpec
from marginkit.sources.tables import Source, open_tables


def count_rows(
    specs: Sequence[TableSpec], **readers: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Return one row per table, with a row count column for each named reader."""
    counts_df = union_all(
        reader(spec).selectExpr(
            f"'{spec.name}' AS table_name", f"'{metric}' AS kind", "count(*) AS n"
        )
        for spec in specs
        for metric, reader in readers.items()
    )
    return counts_df.groupBy("table_name").pivot("kind", list(readers)).sum("n")


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's row count, including duplicates, ordered by table name."""
    tables = open_tables(spark, source)
    counts_df = count_rows(
        WAREHOUSE_TABLES, row_count=lambda spec: tables.raw(spec.name)
    )
    return counts_df.orderBy("table_name")


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column of each table."""
    tables = open_tables(spark, source)

    def profile_table(spec: TableSpec) -> DataFrame:
        df = tables.raw(spec.name)
        column_stats = [
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
                distinct_count.alias("distinct_count"),
            )
            for name, distinct_count in _distinct_counts(df, spec).items()
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(run_concurrently(spark, profile_table, WAREHOUSE_TABLES))


def _distinct_counts(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return an exact distinct count expression for each column.

    A single aggregation holds the values of all columns at once, so it is only used on small tables.
    """
    if not estimate_tasks_for_input(df):
        return {name: F.count_distinct(name) for name in spec.columns}
    sample = Sample(df, spec.name)
    return {
        name: drop_duplicate_rows(df.select(name), [name], sample)
        .agg(F.count(name))
        .scalar()
        for name in spec.columns
    }
