"""Validation and reporting pipelines, run standalone or after loading the warehouse.

Failed quality checks are reported without stopping the run. Exceptions abort it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.analytics.profitability import current_profitability, in_report_order
from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, CostModel
from marginkit.functions.money import ESTIMATE_TYPE
from marginkit.operators.combine import union_all
from marginkit.quality.report import quality_report
from marginkit.sources.schema import FEATURE, WAREHOUSE_TABLES
from marginkit.sources.store import Snapshot, Store
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.publish import publish_views
from marginkit.warehouse.loading import load_all_tables

log = logging.getLogger(__name__)

QUALITY_TABLE = "quality_report"
PROFITABILITY_TABLE = "current_profitability"
_LAST_SETUP_NOTE = "last_setup"


def validate_and_report(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Write the quality report, then the profitability report, to the store at `target`.

    Returns a summary of the output, with one row per failed check and one row of totals per
    reported month.
    """
    tables = open_tables(spark, source)
    tables.verify([spec for spec in WAREHOUSE_TABLES if spec is not FEATURE])
    snapshot = _write_reports(Store(spark, target), tables, as_of, costs)
    checks_df = snapshot.read(QUALITY_TABLE).selectExpr(
        "'quality' AS section", "check_name AS item", "offending_rows AS row_count"
    )
    monthly_totals_df = (
        snapshot.read(PROFITABILITY_TABLE)
        .groupBy(F.date_format("month_ref", "yyyy-MM").alias("item"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_revenue").cast(ESTIMATE_TYPE).alias("revenue"),
            F.sum("estimated_profit").cast(ESTIMATE_TYPE).alias("profit"),
        )
        .withColumn("section", F.lit("profitability"))
    )
    return union_all([checks_df, monthly_totals_df]).orderBy(F.desc("section"), "item")


def run_end_to_end(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Load and validate the warehouse at `target`, and return profitability for the accepted rows.

    The load and the reports are each committed atomically. A rerun skips the load if neither the
    export files nor the loaded tables have changed.
    """
    raw_tables = open_tables(spark, source)
    store = Store(spark, target)
    _load_if_stale(store, raw_tables)
    warehouse = open_tables(spark, store)
    publish_views(spark, warehouse, costs=costs)
    return in_report_order(
        _write_reports(store, warehouse, as_of, costs).read(PROFITABILITY_TABLE)
    )


def _load_if_stale(store: Store, raw_tables: Tables) -> None:
    raw_tables.verify(WAREHOUSE_TABLES)
    export_fingerprint = raw_tables.fingerprint(WAREHOUSE_TABLES)

    def get_load_state(snapshot: Snapshot) -> list:
        return [
            export_fingerprint,
            snapshot.fingerprint([spec.name for spec in WAREHOUSE_TABLES]),
        ]

    current = store.snapshot()
    if export_fingerprint and current.notes.get(_LAST_SETUP_NOTE) == get_load_state(
        current
    ):
        log.info("%s already holds this export", store.root)
        return
    with store.transaction() as transaction:
        load_all_tables(transaction, raw_tables)
        transaction.notes[_LAST_SETUP_NOTE] = get_load_state(transaction)


def _write_reports(
    store: Store, tables: Tables, as_of: date, costs: CostModel
) -> Snapshot:
    spark = store.spark
    with store.transaction() as transaction:
        transaction.replace(QUALITY_TABLE, quality_report(spark, tables, as_of=as_of))
        report_df = current_profitability(spark, tables, as_of=as_of, costs=costs)
        transaction.replace(PROFITABILITY_TABLE, report_df)
    return transaction
