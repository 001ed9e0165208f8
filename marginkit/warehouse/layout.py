"""Partition and sort event tables for data skipping in place of indexes, and compact partitions."""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.dates import month_of
from marginkit.operators.combine import union_all
from marginkit.session import run_concurrently
from marginkit.sources.schema import EVENT_TABLES, TableSpec
from marginkit.sources.store import Store, Transaction, month_of_folder
from marginkit.sources.tables import Source, open_tables
from marginkit.warehouse.admission import get_layout

CompactionReducer = Callable[[DataFrame], DataFrame]


def write_month_partitioned(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Write deduplicated payments, AI requests and ad events, partitioned by month.

    Rows are sorted by owner and time. Reports on recent months prune older partitions, and a lookup
    by owner skips most files using their statistics. Returns a monthly summary of the written data.
    """
    tables = open_tables(spark, source)
    with Store(spark, target).transaction() as transaction:

        def write_table(spec: TableSpec) -> None:
            transaction.replace(spec.name, tables.rows(spec.name), get_layout(spec))

        run_concurrently(spark, write_table, EVENT_TABLES)
    events_df = union_all(
        transaction.read(spec.name).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.owner} AS owner",
            f"{spec.event_time} AS time",
        )
        for spec in EVENT_TABLES
    )
    return events_df.groupBy("table_name", month_of("time").alias("month_ref")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("owner").alias("distinct_keys"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def compact(
    transaction: Transaction,
    max_pieces: int = 8,
    reducers: Mapping[str, CompactionReducer] | None = None,
) -> list[str]:
    """Compact each month partition that appends have split into more than `max_pieces` folders.

    Returns the names of the compacted tables. Their rows are unchanged, unless `reducers` has a
    function that merges a table's rows.
    """
    compacted_tables = []
    for name in [
        name for name in transaction.names if transaction.layout(name).by_month_of
    ]:
        folder_counts = Counter(map(month_of_folder, transaction.folders(name)))
        if months := [
            month for month, count in folder_counts.items() if count > max_pieces
        ]:
            reducer = (reducers or {}).get(name)
            df = transaction.read(name, months)
            transaction.replace_months(name, reducer(df) if reducer else df, months)
            compacted_tables.append(name)
    return compacted_tables
