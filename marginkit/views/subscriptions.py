"""Subscriptions enriched with price and plan, and point-in-time plan lookups.

Most reports include only subscriptions whose account exists. That filter depends only on the user,
so reports aggregate per user first and then apply `of_known_users`. This avoids join skew from
users with very many subscriptions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.dates import (
    first_of_month,
    inclusive_end,
    month_of,
    ceil_to_month,
)
from marginkit.operators.calendar import for_each_month
from marginkit.operators.combine import broadcast_if_small, lookup
from marginkit.operators.grouping import deal, reduce_by
from marginkit.operators.skew import (
    estimate_tasks_for_input,
    estimate_tasks_for_aggregates,
)
from marginkit.operators.timeline import Events, Periods
from marginkit.sources.schema import SPECS, USER
from marginkit.sources.tables import Source, Tables, open_tables

START, END = "plan_start_date", "plan_end_date"

# Placeholder plan name for activity with no matching subscription.
UNATTRIBUTED = "Unattributed"


def is_free_plan() -> Column:
    """Match plans named `free` (case-insensitive); all other plans are paid."""
    return F.lower("plan_name") == "free"


def months_per_billing_cycle() -> Column:
    """Return the billing cycle length in months: 1 for a `monthly` interval, otherwise 12."""
    return F.when(F.col("billing_interval") == "monthly", 1).otherwise(12)


def annual_price() -> Column:
    """Return the annualized price in its original currency."""
    return F.col("price") * (12 / months_per_billing_cycle()).cast("int")


def latest_subscription(*columns: Column | str) -> Column:
    """Aggregate to the `columns` of the latest-starting subscription; ties go to the highest id."""
    return F.max(F.struct(START, "subscription_id", *columns))


def earliest_subscription(*columns: Column | str) -> Column:
    """Aggregate to the `columns` of the earliest-starting subscription; ties go to the lowest id."""
    return F.min(F.struct(START, "subscription_id", *columns))


def as_periods(subscriptions: DataFrame, *columns: str) -> Periods:
    """Convert subscriptions to per-user `Periods`, keeping the additional `columns`."""
    period_columns = [USER, "subscription_id", START, END]
    return Periods(subscriptions.select(*period_columns, *columns), *period_columns)


def as_events(tables: Tables, table_name: str, *columns: str) -> Events:
    """Read a user event table as `Events` to join to subscriptions, with additional `columns`."""
    spec = SPECS[table_name]
    rows = tables.raw(table_name).select(*spec.key, USER, spec.event_time, *columns)
    return Events(
        rows, *spec.key, spec.event_time, tables.has_repeats, tables.sample(table_name)
    )


def priced_subscriptions(tables: Tables) -> DataFrame:
    """Inner join subscriptions to their prices."""
    prices = broadcast_if_small(tables.rows("plan_price"))
    return tables.rows("user_subscription").join(prices, "plan_price_id")


def plan_subscriptions(tables: Tables) -> DataFrame:
    """Inner join subscriptions to their prices and plans."""
    plans = broadcast_if_small(tables.rows("service_plan"))
    return priced_subscriptions(tables).join(plans, "plan_id")


def of_known_users(rows: DataFrame, tables: Tables) -> DataFrame:
    """Filter to users with an account. `rows` should already be aggregated to a few per user.

    Uses an inner join because Spark may push a semi join below the aggregation.
    """
    return rows.join(tables.rows("user_account", USER), USER)


def with_account(subscriptions: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Inner join subscriptions to user accounts, adding the given account `columns`."""
    accounts = tables.rows("user_account", USER, *columns)
    return lookup(
        subscriptions, accounts, USER, like=tables.sample("user_subscription")
    )


def with_subscription(
    payments: DataFrame, subscriptions: DataFrame, tables: Tables
) -> DataFrame:
    """Inner join payments to the given subscriptions."""
    return lookup(
        payments, subscriptions, "subscription_id", like=tables.sample("payment")
    )


def subscriptions_at_month_starts(
    tables: Tables, until: date, *columns: Column | str
) -> DataFrame:
    """Return `columns` of each user's subscription in effect at each month start (`snapshot_date`).

    Periods are start-inclusive and end-exclusive. If several overlap, the latest is used. Users
    without an account are not filtered out.
    """
    last_month = F.least(month_of(inclusive_end(END)), F.lit(first_of_month(until)))
    return (
        plan_subscriptions(tables)
        .transform(for_each_month, ceil_to_month(START), last_month, "snapshot_date")
        .groupBy(USER, "snapshot_date")
        .agg(latest_subscription(*columns).alias("in_force"))
        .select(USER, "snapshot_date", "in_force.*")
    )


def subscriber_months(tables: Tables, until: date, *columns: Column | str) -> DataFrame:
    """Return each account's subscription at each month start (`month_ref`) before `until`'s month.

    `is_paid` flags a paid plan, and `pays_next_month` flags a paid plan at the next month start.
    """
    user_window = Window.partitionBy(USER).orderBy("month_ref")
    next_paid_month = F.lead(F.when(F.col("is_paid"), F.col("month_ref"))).over(
        user_window
    )
    return (
        subscriptions_at_month_starts(
            tables, until, (~is_free_plan()).alias("is_paid"), *columns
        )
        .withColumnRenamed("snapshot_date", "month_ref")
        .transform(of_known_users, tables)
        .withColumn(
            "pays_next_month", next_paid_month.eqNullSafe(F.add_months("month_ref", 1))
        )
        .where(F.col("month_ref") < first_of_month(until))
    )


def with_attributed_plan(user_months: DataFrame, tables: Tables) -> DataFrame:
    """Add `plan_name` from the user's latest subscription that starts before the month ends.

    The plan is null if there is no such subscription. Subscriptions are first deduplicated by user
    and start month, so both sides of the join have at most one row per user and month.
    """
    user_window = Window.partitionBy(USER).orderBy("from_month")
    plan_starts = plan_subscriptions(tables).select(
        USER,
        month_of(START).alias("from_month"),
        F.struct(START, "subscription_id", "plan_name").alias("latest"),
    )
    repartitioned = deal(
        plan_starts,
        estimate_tasks_for_input(plan_starts),
        F.xxhash64("latest.subscription_id"),
    )
    plan_periods = (
        reduce_by(
            [repartitioned],
            [USER, "from_month"],
            F.max,
            estimate_tasks_for_aggregates(user_months),
        )
        .select(USER, "from_month", "latest.plan_name")
        .withColumn("until_month", F.lead("from_month").over(user_window))
        .transform(of_known_users, tables)
        .withColumnRenamed(USER, "subscriber")
    )
    join_condition = F.expr(f"""{USER} = subscriber AND month_ref >= from_month
            AND (until_month IS NULL OR month_ref < until_month)""")
    return user_months.join(plan_periods, join_condition, "left").select(
        *user_months.columns, "plan_name"
    )


def subscription_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Join each subscription to its account, price and plan, dropping unmatched subscriptions."""
    tables = open_tables(spark, source)
    return (
        plan_subscriptions(tables)
        .transform(with_account, tables, "username", "email")
        .select(
            "subscription_id",
            USER,
            "username",
            "email",
            "plan_status",
            START,
            END,
            "next_renewal",
            "plan_price_id",
            "price",
            "currency_code",
            "billing_interval",
            "plan_id",
            "plan_name",
        )
    )
