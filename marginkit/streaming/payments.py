"""Daily revenue, updated incrementally from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.dates import day_of
from marginkit.functions.money import CASH_TYPE
from marginkit.operators.combine import lookup
from marginkit.sources.schema import PAYMENT
from marginkit.sources.store import Layout, Transaction
from marginkit.sources.tables import Source, open_tables
from marginkit.streaming.base import DerivedTable, Journal
from marginkit.views.monthly import is_succeeded
from marginkit.views.subscriptions import UNATTRIBUTED, plan_subscriptions

_REVENUE_JOURNAL = Journal(
    "daily_revenue_by_plan",
    {"payment_day": "date", "plan_name": "string", "currency_code": "string"},
    {
        "attempts": "bigint",
        "succeeded_payments": "bigint",
        "failed_payments": "bigint",
        "gross_revenue": CASH_TYPE,
    },
    Layout("payment_day"),
)


class DailyRevenueByPlan(DerivedTable):
    """Incrementally aggregates payment counts and gross revenue per day, plan and currency.

    Each payment's plan is looked up in `subscriptions` at processing time.
    """

    journals = [_REVENUE_JOURNAL]
    events = PAYMENT
    ledger_columns = ("subscription_id", "amount", "currency_code", "payment_status")

    def __init__(
        self, spark: SparkSession, subscriptions: Source, target: str | None = None
    ):
        super().__init__(spark, target)
        self.subscriptions = subscriptions

    def update(self, transaction: Transaction, new_events: DataFrame) -> None:
        subscriptions = plan_subscriptions(open_tables(self.spark, self.subscriptions))
        plans = subscriptions.select("subscription_id", "plan_name")
        deltas = lookup(new_events, plans, "subscription_id", "left").select(
            day_of("payment_date").alias("payment_day"),
            F.coalesce("plan_name", F.lit(UNATTRIBUTED)).alias("plan_name"),
            "currency_code",
            F.lit(1).alias("attempts"),
            is_succeeded().cast("int").alias("succeeded_payments"),
            (F.col("payment_status") == "failed").cast("int").alias("failed_payments"),
            F.when(is_succeeded(), F.col("amount")).otherwise(0).alias("gross_revenue"),
        )
        _REVENUE_JOURNAL.record(transaction, deltas)


def stream_daily_revenue_by_plan(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Process available payments and return revenue and counts per day, plan and currency."""
    return DailyRevenueByPlan(spark, subscriptions=source, target=target).catch_up(
        source
    )
