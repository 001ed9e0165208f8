"""Subscription analytics: plan mix, renewals, plan transitions and recurring revenue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.dates import (
    day_of,
    first_of_month,
    timestamp_literal,
    month_of,
)
from marginkit.functions.money import CASH_TYPE, total
from marginkit.operators.calendar import for_each_month, share_of_total
from marginkit.operators.combine import union_all
from marginkit.operators.sliced_window import Lag, SlicedWindow
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, open_tables
from marginkit.views.subscriptions import (
    END,
    START,
    annual_price,
    subscriptions_at_month_starts,
    latest_subscription,
    of_known_users,
    plan_subscriptions,
    with_account,
)

# Conditions that classify the change in a user's ARR from `before` to `after`.
_ARR_MOVEMENT_CONDITIONS = {
    "new_arr": "before = 0",
    "expansion_arr": "before > 0 AND after > before",
    "contraction_arr": "after > 0 AND after < before",
    "churned_arr": "after = 0",
}


def plan_mix(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count users by plan and billing interval of their latest subscription started by `as_of`."""
    tables = open_tables(spark, source)
    return (
        plan_subscriptions(tables)
        .where(F.col(START) <= timestamp_literal(as_of))
        .groupBy(USER)
        .agg(latest_subscription("plan_name", "billing_interval", END).alias("latest"))
        .select(USER, "latest.*")
        .transform(of_known_users, tables)
        .groupBy("plan_name", "billing_interval")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col(END) > timestamp_literal(as_of)).alias("current_users"),
        )
        .withColumn("user_share", share_of_total("users"))
    )


def renewals_due(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return active subscriptions that renew within `days` after `as_of`, with email and price."""
    tables = open_tables(spark, source)
    renewal = F.col("next_renewal")
    return (
        plan_subscriptions(tables)
        .where(F.col("plan_status") == "active")
        .where(
            (renewal >= timestamp_literal(as_of))
            & (renewal < timestamp_literal(as_of + timedelta(days)))
        )
        .transform(with_account, tables, "email")
        .select(
            "subscription_id",
            USER,
            "email",
            "plan_name",
            "billing_interval",
            "price",
            "currency_code",
            "next_renewal",
            F.datediff(day_of(renewal), day_of(timestamp_literal(as_of))).alias(
                "days_until_renewal"
            ),
        )
    )


def subscription_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each subscription as new, renewal, upgrade or downgrade.

    The annualized price is compared with that of the user's previous subscription, so switching to
    cheaper yearly billing counts as a downgrade.
    """
    tables = open_tables(spark, source)
    subscriptions = (
        plan_subscriptions(tables)
        .transform(with_account, tables)
        .withColumn("annual_price", annual_price().cast(CASH_TYPE))
    )
    user_window = SlicedWindow(
        tables.rows("user_subscription"), [USER], [START, "subscription_id"]
    )
    previous = Lag(F.struct("subscription_id", "plan_name", "annual_price"))
    transition = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("annual_price") > F.col("previous.annual_price"), "upgrade")
        .when(F.col("annual_price") < F.col("previous.annual_price"), "downgrade")
        .otherwise("renewal")
    )
    return user_window.scan(subscriptions, previous=previous).select(
        "subscription_id",
        USER,
        START,
        "plan_name",
        "annual_price",
        F.col("previous.subscription_id").alias("previous_subscription_id"),
        F.col("previous.plan_name").alias("previous_plan_name"),
        transition.alias("transition"),
        (F.col("plan_status") == "canceled").alias("is_canceled"),
    )


def recurring_revenue_movements(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute annual recurring revenue (ARR) and its movements at the start of each month.

    Each user's month-over-month change is classified as new, expansion, contraction or churned, so
    `arr` = previous `arr` + `new_arr` + `expansion_arr` - `contraction_arr` - `churned_arr`.
    """
    tables = open_tables(spark, source)
    arr = F.greatest(annual_price(), F.lit(0)).alias("value")
    # Emit each ARR value twice: as `after` for its own snapshot and as `before` for the next.
    stack_expr = """stack(2, snapshot_date, value * 0, value * 1,
                             add_months(snapshot_date, 1), value * 1, value * 0)
                    AS (snapshot_date, before, after)"""
    last_snapshot = F.lit(first_of_month(as_of))
    arr_changes = (
        subscriptions_at_month_starts(tables, as_of, arr)
        .where("value > 0")
        .transform(of_known_users, tables)
        .selectExpr(USER, stack_expr)
        .where(F.col("snapshot_date") <= last_snapshot)
        .groupBy(USER, "snapshot_date")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    calendar = (
        plan_subscriptions(tables)
        .groupBy(USER)
        .agg(F.min(START).alias(START))
        .transform(of_known_users, tables)
        .agg(month_of(F.min(START)).alias("first_snapshot"))
        .transform(for_each_month, "first_snapshot", last_snapshot, "snapshot_date")
    )
    abs_change = F.abs(F.col("after") - F.col("before"))
    return (
        union_all([arr_changes, calendar])
        .groupBy("snapshot_date")
        .agg(
            F.count_if(F.col("after") > 0).alias("paying_users"),
            total("after").cast(CASH_TYPE).alias("arr"),
            *[
                total(F.when(F.expr(condition), abs_change)).cast(CASH_TYPE).alias(name)
                for name, condition in _ARR_MOVEMENT_CONDITIONS.items()
            ],
        )
    )
