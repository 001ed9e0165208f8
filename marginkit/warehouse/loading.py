"""Load a raw export into a warehouse, either in full or for the activity tables only."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marginkit.session import Result, run_concurrently
from marginkit.sources.literals import create_literal_df
from marginkit.sources.schema import ACTIVITY_TABLES, WAREHOUSE_TABLES, TableSpec
from marginkit.sources.store import Store, Transaction
from marginkit.sources.tables import (
    HAS_DUPLICATES,
    Source,
    Tables,
    Warehouse,
    open_tables,
)
from marginkit.views.publish import publish_views
from marginkit.warehouse.admission import (
    IngestResult,
    append_or_quarantine,
    create_with_quarantine,
    reset_table,
    foreign_key_rules,
    quarantine_of,
    screened,
    validate_constraints,
)
from marginkit.warehouse.profiles import count_rows


def load_in_dependency_order(
    spark: SparkSession,
    load: Callable[[TableSpec], Result],
    specs: Sequence[TableSpec],
    prepare: Callable[[TableSpec], None] = lambda spec: None,
) -> list[Result]:
    """Load each table after its parents, running independent loads concurrently.

    `prepare` runs before each table's load. It does not wait for parents, so it uses idle executors.
    """

    def depends_on(step: tuple, earlier_step: tuple) -> bool:
        (action, spec), (_, earlier_spec) = step, earlier_step
        return action is load and (
            earlier_spec is spec or earlier_spec.name in spec.parents.values()
        )

    steps = [(action, spec) for action in (prepare, load) for spec in specs]
    results = run_concurrently(spark, lambda step: step[0](step[1]), steps, depends_on)
    return results[len(specs) :]


def load_all_tables(transaction: Transaction, raw_tables: Tables) -> list[IngestResult]:
    """Overwrite the eleven tables with the distinct raw rows that satisfy every constraint."""

    def load_table(spec: TableSpec) -> IngestResult:
        reset_table(transaction, spec)
        with validate_constraints(
            raw_tables.raw(spec.name), spec, Warehouse(transaction)
        ) as validated_df:
            return append_or_quarantine(
                transaction, spec, validated_df, like=raw_tables.raw(spec.name)
            )

    transaction.notes.pop(HAS_DUPLICATES, None)
    return load_in_dependency_order(transaction.spark, load_table, WAREHOUSE_TABLES)


def setup_warehouse(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Load the raw tables into the store at `target`, publish the views, and return row counts.

    A missing or mistyped column fails the job before anything is written. A row that violates a
    constraint goes to `<table>_quarantine` with its reasons. Foreign keys are checked against the
    loaded parents, so rejections cascade, e.g. from a plan to its prices, subscriptions and
    payments. All eleven tables are committed atomically.
    """
    raw_tables = open_tables(spark, source)
    store = Store(spark, target)
    raw_tables.verify(WAREHOUSE_TABLES)
    with store.transaction() as transaction:
        results = load_all_tables(transaction, raw_tables)
    publish_views(spark, store)
    counts = [
        (
            spec.name,
            result.rows_read,
            result.rows_repeated,
            result.bad_value + result.not_unique + result.no_parent,
        )
        for spec, result in zip(WAREHOUSE_TABLES, results)
    ]
    schema = "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint"
    loaded_counts_df = count_rows(
        WAREHOUSE_TABLES, rows_loaded=lambda spec: transaction.read(spec.name)
    )
    return create_literal_df(spark, counts, schema).join(loaded_counts_df, "table_name")


def reload_activity_tables(
    spark: SparkSession, source: Source, *, target: str
) -> DataFrame:
    """Atomically replace a warehouse's documents, AI requests and ad events from a new export.

    A row is loaded if its foreign keys match the stored accounts and settings and the reloaded
    documents; otherwise it is quarantined. No other table is modified, and a failed reload leaves
    the three existing tables unchanged.
    """
    raw_tables = open_tables(spark, source)
    raw_tables.verify(ACTIVITY_TABLES)
    with Store(spark, target).transaction() as transaction:
        for spec in ACTIVITY_TABLES:
            create_with_quarantine(transaction, spec)
        previous_dfs = {
            spec.name: transaction.read(spec.name) for spec in ACTIVITY_TABLES
        }

        def reload_table(spec: TableSpec) -> None:
            reset_table(transaction, spec)
            warehouse = Warehouse(transaction)
            with screened(
                raw_tables.raw(spec.name), spec, warehouse, foreign_key_rules(spec)
            ) as validated_df:
                append_or_quarantine(
                    transaction, spec, validated_df, like=raw_tables.raw(spec.name)
                )

        load_in_dependency_order(spark, reload_table, ACTIVITY_TABLES)
    return count_rows(
        ACTIVITY_TABLES,
        rows_before=lambda spec: previous_dfs[spec.name],
        rows_after=lambda spec: transaction.read(spec.name),
        rows_rejected=lambda spec: transaction.read(quarantine_of(spec)),
    )
