"""Billing schedules, payment reconciliation and revenue recognition."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.columns import sequence_from_one
from marginkit.functions.dates import (
    timestamp_literal,
    inclusive_end,
    calendar_months_between,
    plus_months,
)
from marginkit.functions.money import CASH_TYPE, total
from marginkit.operators.combine import broadcast_if_small
from marginkit.operators.sliced_window import Lag, RunningTotal, SlicedWindow
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, open_tables
from marginkit.views.monthly import is_succeeded, succeeded_payments
from marginkit.views.subscriptions import (
    END,
    START,
    months_per_billing_cycle,
    plan_subscriptions,
    priced_subscriptions,
    with_subscription,
)


def count_charges_due(as_of: date) -> Column:
    """Count the charges due on a priced subscription at or before `as_of`.

    One charge is due at the start, and another after each full billing interval that ends before
    the subscription period does.
    """
    cutoff = F.least(timestamp_literal(as_of), inclusive_end(END))
    months = calendar_months_between(START, cutoff)
    whole_months = months - (plus_months(START, months) > cutoff).cast("int")
    recurring_charges = F.greatest(
        F.floor(whole_months / months_per_billing_cycle()), F.lit(0)
    )
    return F.when(
        F.col(START) <= timestamp_literal(as_of), recurring_charges + 1
    ).otherwise(0)


def with_due_charges(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Explode priced subscriptions to one row per due charge, with `charge_number` and `due_date`.

    Due dates are offsets from the start date, so 31 January is followed by 29 February and 31 March.
    """
    charge_numbers = F.explode(sequence_from_one(count_charges_due(as_of).cast("int")))
    due_date = plus_months(
        START, (F.col("charge_number") - 1) * months_per_billing_cycle()
    )
    return subscriptions.withColumn("charge_number", charge_numbers).withColumn(
        "due_date", due_date
    )


def expand_billing_schedule(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    plan_name: str = "Pro",
) -> DataFrame:
    """List the charges due by `as_of` on each subscription to a plan, at the subscribed price."""
    return (
        plan_subscriptions(open_tables(spark, source))
        .where(F.col("plan_name") == plan_name)
        .transform(with_due_charges, as_of)
        .withColumnRenamed("price", "amount")
        .select(
            "subscription_id", "charge_number", "due_date", "amount", "currency_code"
        )
    )


def billing_reconciliation(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the amounts due and collected for each subscription with a positive price."""
    tables = open_tables(spark, source)
    collected = (
        succeeded_payments(tables)
        .where(F.col("payment_date") <= timestamp_literal(as_of))
        .groupBy("subscription_id")
        .agg(F.sum("amount").alias("amount_collected"))
    )
    billing_state = (
        F.when(F.col("balance") == 0, "settled")
        .when(F.col("balance") < 0, "overpaid")
        .when(F.col("amount_collected") <= 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        priced_subscriptions(tables)
        .where("price > 0")
        .withColumn("charges_due", count_charges_due(as_of))
        .join(collected, "subscription_id", "left")
        .select(
            "subscription_id",
            USER,
            "charges_due",
            (F.col("charges_due") * F.col("price")).cast(CASH_TYPE).alias("amount_due"),
            F.coalesce("amount_collected", F.lit(0))
            .cast(CASH_TYPE)
            .alias("amount_collected"),
        )
        .withColumn("balance", F.expr("amount_due - amount_collected").cast(CASH_TYPE))
        .withColumn("billing_state", billing_state)
    )


def price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each payment with the list price of its plan and interval as of the payment date.

    The difference reveals discounts and legacy prices. The price history is split into
    non-overlapping date ranges, so each payment matches at most one list price.
    """
    tables = open_tables(spark, source)
    product_keys = ["plan_id", "billing_interval"]
    price_window = Window.partitionBy(*product_keys).orderBy(
        "effective_date", "plan_price_id"
    )
    list_prices = tables.rows("plan_price").select(
        *[F.col(name).alias(f"list_{name}") for name in (*product_keys, "price")],
        F.col("plan_price_id").alias("list_price_id"),
        "effective_date",
        F.lead("effective_date").over(price_window).alias("superseded_date"),
    )
    join_condition = F.expr(
        """plan_id = list_plan_id AND billing_interval = list_billing_interval
           AND payment_date >= effective_date
           AND (superseded_date IS NULL OR payment_date < superseded_date)"""
    )
    subscriptions = priced_subscriptions(tables).select(
        "subscription_id", "plan_price_id", *product_keys
    )
    return (
        tables.rows("payment", "subscription_id", "payment_date", "amount")
        .transform(with_subscription, subscriptions, tables)
        .join(broadcast_if_small(list_prices), join_condition, "left")
        .select(
            "payment_id",
            "payment_date",
            "amount",
            F.col("plan_price_id").alias("subscribed_price_id"),
            "list_price_id",
            "list_price",
            F.expr("amount - list_price").cast(CASH_TYPE).alias("price_difference"),
        )
    )


def accrued_revenue_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compute earned revenue, cash collected and deferred balance by month, plan and currency.

    Monthly payments are recognized immediately. For yearly payments, one twelfth, truncated to
    cents, is recognized in each of the first eleven months and the remainder in the twelfth.
    Payments are aggregated by month and plan before being exploded into installments.
    """
    tables = open_tables(spark, source)
    plans = plan_subscriptions(tables).select(
        "subscription_id", "plan_name", months_per_billing_cycle().alias("months")
    )
    installment = F.expr("(CAST(amount * 100 AS BIGINT) div months) * 0.01")
    earned_revenue = F.expr(
        "if(nth < months, installment, paid - installment * (months - 1))"
    )
    cumulative_window = Window.partitionBy("plan_name", "currency_code").orderBy(
        "month_ref"
    )
    return (
        succeeded_payments(tables, "currency_code")
        .transform(with_subscription, plans, tables)
        .groupBy("month_ref", "plan_name", "currency_code", "months")
        .agg(
            F.sum("amount").alias("paid"),
            F.sum(installment).cast(CASH_TYPE).alias("installment"),
        )
        .withColumn("nth", F.explode(sequence_from_one("months")))
        .withColumn("month_ref", F.add_months("month_ref", F.col("nth") - 1))
        .groupBy("month_ref", "plan_name", "currency_code")
        .agg(
            total(F.when(F.col("nth") == 1, F.col("paid")))
            .cast(CASH_TYPE)
            .alias("cash_collected"),
            F.sum(earned_revenue).cast(CASH_TYPE).alias("earned_revenue"),
        )
        .withColumn(
            "deferred_balance",
            F.sum(F.expr("cash_collected - earned_revenue"))
            .over(cumulative_window)
            .cast(CASH_TYPE),
        )
    )


def failed_payment_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return each streak of failed payments on a subscription, with its recovery payment, if any.

    The failures in a streak and the success that ends it all have the same number of prior
    successes, so that count serves as the grouping key (gaps and islands).
    """
    tables = open_tables(spark, source)
    is_completed = (
        "subscription_id IS NOT NULL AND payment_status IN ('failed', 'succeeded')"
    )
    payment_window = SlicedWindow(
        tables.raw("payment").where(is_completed),
        ["subscription_id"],
        ["payment_date", "payment_id"],
    )
    payments = tables.rows(
        "payment", "subscription_id", "amount", "payment_date", "payment_status"
    )
    succeeded = is_succeeded()
    payment = F.struct("payment_date", "payment_id", "amount")
    return (
        payment_window.scan(
            payments.where(is_completed), successes=RunningTotal(succeeded.cast("int"))
        )
        .groupBy("subscription_id", F.col("successes") - succeeded.cast("int"))
        .agg(
            F.min(F.when(~succeeded, payment)).alias("failure"),
            F.count_if(~succeeded).alias("failed_attempts"),
            F.min(F.when(succeeded, payment)).alias("recovery"),
        )
        .where("failed_attempts > 0")
        .selectExpr(
            "subscription_id",
            "failure.payment_id AS first_payment_id",
            "failure.payment_date AS first_failed_at",
            "failure.amount AS amount_at_risk",
            "failed_attempts",
            "recovery.payment_id AS recovery_payment_id",
            "recovery.payment_date AS recovered_at",
            "recovery.amount AS recovered_amount",
        )
    )


def duplicate_charges(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find successful payments that duplicate the previous one and may need a refund.

    Duplicates have the same subscription, currency and positive amount but different ids, and are
    at most `within` apart.
    """
    tables = open_tables(spark, source)
    charge_keys = ["subscription_id", "amount", "currency_code"]
    payment_window = SlicedWindow(
        tables.raw("payment"), charge_keys, ["payment_date", "payment_id"]
    )
    payments = succeeded_payments(tables, "currency_code").where(
        "subscription_id IS NOT NULL AND amount > 0"
    )
    return (
        payment_window.scan(
            payments,
            previous_payment_id=Lag("payment_id"),
            previous_payment_date=Lag("payment_date"),
        )
        .where(F.col("payment_date") <= F.col("previous_payment_date") + F.lit(within))
        .select("payment_id", *charge_keys, "payment_date", "previous_payment_id")
    )
