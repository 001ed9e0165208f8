"""Incrementally refresh the materialized monthly user profitability table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.money import USER_MONTH_AMOUNT_TYPE
from marginkit.operators.combine import union_all
from marginkit.operators.grouping import TASK_COLUMN
from marginkit.operators.skew import spread, estimate_tasks_for_rows
from marginkit.sources.schema import EVENT_TABLES, USER, TableSpec
from marginkit.sources.scratch import staged
from marginkit.sources.store import Layout, Store, Transaction
from marginkit.sources.tables import DataFrameTables, Source, Tables, open_tables
from marginkit.views.monthly import (
    PROFIT_COLUMNS,
    USER_MONTH,
    event_measures,
    published_profit_columns,
    sum_by_user_month,
    with_profit,
)

PROFITABILITY_TABLE = "monthly_user_profitability"
# Metadata key for the load count, load names and each event table's watermark (highest loaded id).
PROGRESS_NOTE = "profitability_progress"

_MEASURES = (
    "subscription_revenue",
    "requests",
    "characters",
    "impressions",
    "checksum",
)
_COLUMNS = {
    USER: "bigint",
    "month_ref": "date",
    "requests": "bigint",
    "characters": "bigint",
    "impressions": "bigint",
    "checksum": "decimal(38,0)",
    **PROFIT_COLUMNS,
    "written_by_load": "int",
    "profit_before_load": USER_MONTH_AMOUNT_TYPE,
}


def refresh_profitability_table(
    spark: SparkSession,
    source: Source,
    *,
    target: str,
    load: str | None = None,
    audit: bool = True,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Incrementally refresh the table at `target` from a source holding the full event history.

    Events with ids above each table's watermark, including late-arriving ones, are added to the
    stored sums, and only the affected months are rewritten. The sums are stored unrounded, so the
    table always equals `monthly_user_profitability` for non-null users. Watermarks and rows are
    committed atomically, so an interrupted load is safe to rerun.

    Returns the table with `previous_profit`: a row's profit before the last load, null if new.

    Args:
        load: A name for this load. A new name counts as a load even if there is no new data, and
            reusing a name is a no-op. An unnamed load counts only if it finds changes.
        audit: Compare the events at or below the watermarks with the stored checksums, and
            recompute each month that differs, as happens after a late event with a low id, a
            reseed or a changed subscription. This scans the full history. Disable it only if none
            of those can occur.
    """
    tables = open_tables(spark, source)
    with Store(spark, target).transaction() as transaction:
        transaction.declare(PROFITABILITY_TABLE, _COLUMNS, Layout("month_ref"))
        initial_progress = {"loads": 0, "names": [], "marks": {}}
        progress = transaction.notes.setdefault(PROGRESS_NOTE, initial_progress)
        if load not in progress["names"]:
            has_changed = _load(transaction, tables, progress, audit, costs)
            progress["names"] += [load] if load else []
            progress["loads"] += bool(load or has_changed)
    previous_profit = F.when(
        F.col("written_by_load") == progress["loads"], F.col("profit_before_load")
    ).otherwise(F.col("estimated_profit"))
    profitability_df = transaction.read(PROFITABILITY_TABLE)
    return profitability_df.select(
        *published_profit_columns(), previous_profit.alias("previous_profit")
    )


def _load(
    transaction: Transaction,
    tables: Tables,
    progress: dict,
    audit: bool,
    costs: CostModel,
) -> bool:
    """Run an incremental load, advance the watermarks, and return whether anything changed."""
    watermarks = dict(progress["marks"])

    def is_new(spec: TableSpec) -> Column:
        return (
            F.col(*spec.key) > watermarks[spec.name]
            if spec.name in watermarks
            else F.lit(True)
        )

    new_events = _filter_events(tables, is_new)
    prior_events = _filter_events(tables, lambda spec: ~is_new(spec))
    stale_months = (
        _find_stale_months(transaction, prior_events) if audit and watermarks else []
    )
    progress["marks"] |= _get_max_ids(new_events)
    if progress["marks"] == watermarks and not stale_months:
        return False
    is_stale = F.col("month_ref").isin(stale_months)
    recomputed_dfs = (
        [df.where(is_stale) for df in _compute_measures(prior_events)]
        if stale_months
        else []
    )
    with staged(
        sum_by_user_month(*_compute_measures(new_events), *recomputed_dfs)
    ) as new_totals_df:
        _merge_totals(
            transaction, new_totals_df, stale_months, progress["loads"] + 1, costs
        )
    return True


def _filter_events(tables: Tables, condition: Callable[[TableSpec], Column]) -> Tables:
    event_dfs = {
        spec.name: tables.raw(spec.name).where(condition(spec)) for spec in EVENT_TABLES
    }
    filtered_tables = DataFrameTables(
        tables.spark,
        event_dfs | {"user_subscription": tables.rows("user_subscription")},
    )
    filtered_tables.has_repeats = tables.has_repeats
    return filtered_tables


def _compute_measures(tables: Tables) -> list[DataFrame]:
    """Compute each event's contribution to its user-month measures and checksum."""
    measure_dfs = [df.where(F.col(USER).isNotNull()) for df in event_measures(tables)]
    dtypes = union_all(measure_dfs).drop(TASK_COLUMN, *USER_MONTH).dtypes
    zeros = {name: F.lit(0).cast(dtype) for name, dtype in dtypes}

    def compute_checksum(df: DataFrame) -> Column:
        measures = {
            name: F.coalesce(name, zeros[name]) for name in df.columns if name in zeros
        }
        return F.xxhash64(*USER_MONTH, *(zeros | measures).values()).cast(
            "decimal(20,0)"
        )

    return [df.withColumn("checksum", compute_checksum(df)) for df in measure_dfs]


def _find_stale_months(transaction: Transaction, prior_events: Tables) -> list[date]:
    negated_checksums_df = transaction.read(PROFITABILITY_TABLE).select(
        "month_ref", -F.col("checksum")
    )
    combined_df = (
        union_all(_compute_measures(prior_events))
        .select("month_ref", "checksum")
        .union(negated_checksums_df)
    )
    differences_df = combined_df.groupBy("month_ref").agg(
        F.sum("checksum").alias("difference")
    )
    return [month for month, _ in differences_df.where("difference != 0").collect()]


def _get_max_ids(tables: Tables) -> dict[str, int]:
    ids_df = union_all(
        tables.raw(spec.name).select(
            F.lit(spec.name).alias("source"), F.col(*spec.key).alias("id")
        )
        for spec in EVENT_TABLES
    )
    return dict(ids_df.groupBy("source").max("id").collect())


def _merge_totals(
    transaction: Transaction,
    new_totals_df: DataFrame,
    stale_months: list[date],
    load_number: int,
    costs: CostModel,
) -> None:
    """Add new totals to the stored ones; for `stale_months`, retain only the previous profit."""
    months = [*new_totals_df.agg(F.collect_set("month_ref")).first()[0], *stale_months]
    stored_df = transaction.read(PROFITABILITY_TABLE, months)
    is_fresh = ~F.col("month_ref").isin(stale_months)
    num_tasks = estimate_tasks_for_rows(
        transaction.spark, stored_df.count() + new_totals_df.count()
    )
    merged_df = (
        union_all(
            [
                stored_df.withColumns(
                    {m: F.when(is_fresh, F.col(m)) for m in _MEASURES}
                ),
                new_totals_df,
            ]
        )
        .transform(spread, num_tasks, *USER_MONTH)
        .groupBy(*USER_MONTH)
        .agg(
            *[F.sum(name).alias(name) for name in _MEASURES],
            F.max("estimated_profit").alias("profit_before_load"),
        )
        .where("checksum IS NOT NULL")
        .transform(with_profit, costs)
        .withColumn("written_by_load", F.lit(load_number))
        .select(*[F.col(name).cast(dtype) for name, dtype in _COLUMNS.items()])
    )
    transaction.replace_months(PROFITABILITY_TABLE, merged_df, months, num_tasks)
