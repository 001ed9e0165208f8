"""Register tables and business views as temporary views for `spark.sql`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.money import CASH_TYPE, total
from marginkit.operators.combine import union_all
from marginkit.sources.schema import WAREHOUSE_TABLES
from marginkit.sources.store import Store
from marginkit.sources.tables import Source, open_tables
from marginkit.views.monthly import (
    monthly_ad_revenue_by_user,
    monthly_ai_cost_by_user,
    monthly_revenue_by_plan,
    monthly_user_profitability,
    succeeded_payments,
)
from marginkit.views.subscriptions import subscription_enriched

# Short table aliases that are also available in SQL.
TABLE_ALIASES = {"plan": "service_plan", "subscription": "user_subscription"}


def publish_tables(spark: SparkSession, source: Source) -> None:
    """Create or replace a temporary view for each table, with events deduplicated.

    If the source is a store, its other tables, such as quarantine and report tables, get views too.
    """
    tables = open_tables(spark, source)
    if isinstance(source, Store):
        snapshot = source.snapshot()
        for name in snapshot.names:
            snapshot.read(name).createOrReplaceTempView(name)
    view_to_table = {spec.name: spec.name for spec in WAREHOUSE_TABLES} | TABLE_ALIASES
    for view_name, table_name in view_to_table.items():
        tables.rows(table_name).createOrReplaceTempView(view_name)


def publish_views(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> None:
    """Create or replace the five `vw_` temporary views, which are evaluated lazily."""
    tables = open_tables(spark, source)
    views = {
        "vw_subscription_enriched": subscription_enriched(spark, tables),
        "vw_monthly_revenue_by_plan": monthly_revenue_by_plan(spark, tables),
        "vw_monthly_ai_cost_by_user": monthly_ai_cost_by_user(
            spark, tables, costs=costs
        ),
        "vw_monthly_ad_revenue_by_user": monthly_ad_revenue_by_user(
            spark, tables, costs=costs
        ),
        "vw_monthly_user_profitability": monthly_user_profitability(
            spark, tables, costs=costs
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def sql_views_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Register the views and reconcile their monthly revenue against collected payments.

    The views join payments to subscriptions and plans, so an orphaned foreign key silently drops
    revenue. Both `missing_from_` columns are 0 when every foreign key resolves.
    """
    tables = open_tables(spark, source)
    publish_views(spark, tables)
    amounts = [
        succeeded_payments(tables).selectExpr("month_ref", "amount AS collected"),
        spark.sql(
            "SELECT month_ref, gross_revenue AS by_plan FROM vw_monthly_revenue_by_plan"
        ),
        spark.sql(
            "SELECT month_ref, subscription_revenue AS by_user FROM vw_monthly_user_profitability"
        ),
    ]
    return (
        union_all(amounts)
        .groupBy(F.col("month_ref").cast("date").alias("month_ref"))
        .agg(
            *[
                total(name).cast(CASH_TYPE).alias(name)
                for name in ("collected", "by_plan", "by_user")
            ],
            F.count("collected").alias("payments"),
        )
        .where("payments > 0")
        .drop("payments")
        .withColumns(
            {
                "missing_from_plans": (F.col("collected") - F.col("by_plan")).cast(
                    CASH_TYPE
                ),
                "missing_from_users": (F.col("collected") - F.col("by_user")).cast(
                    CASH_TYPE
                ),
            }
        )
    )
