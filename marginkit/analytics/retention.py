"""Conversion, retention and churn analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, CostModel
from marginkit.functions.columns import power_of_two_bucket
from marginkit.functions.dates import (
    timestamp_literal,
    month_of,
    calendar_months_between,
    whole_days_between,
)
from marginkit.functions.money import EXACT_COST_TYPE, safe_divide
from marginkit.operators.calendar import for_each_month
from marginkit.operators.combine import lookup, union_all
from marginkit.operators.overlaps import assign_island_ids
from marginkit.sources.schema import USER
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.monthly import (
    USER_MONTH,
    is_succeeded,
    request_measures,
    sum_by_user_month,
)
from marginkit.views.subscriptions import (
    END,
    START,
    as_periods,
    earliest_subscription,
    is_free_plan,
    of_known_users,
    plan_subscriptions,
    subscriber_months,
    with_account,
    with_subscription,
)


def churn_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cancellation rate of subscription periods per plan, interval and end month."""
    tables = open_tables(spark, source)
    statuses = ("canceled", "past_due")
    return (
        with_account(plan_subscriptions(tables), tables)
        .groupBy(month_of(END).alias("month_ref"), "plan_name", "billing_interval")
        .agg(
            F.count("*").alias("subscriptions"),
            *[
                F.count_if(F.col("plan_status") == status).alias(status)
                for status in statuses
            ],
        )
        .withColumn("churn_rate", safe_divide("canceled", "subscriptions"))
    )


def churn_by_ai_usage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Compute monthly churn of paying users by plan and AI request count.

    A user has churned if they are paying at the start of a complete month but not at the start of
    the next. Monthly request counts are bucketed as 0, 1, 2-3, 4-7 and so on, with each bucket's
    lower bound in `min_requests`.
    """
    tables = open_tables(spark, source)
    return (
        subscriber_months(tables, as_of, "plan_name")
        .where("is_paid")
        .join(sum_by_user_month(request_measures(tables)), USER_MONTH, "left")
        .fillna(0, ["requests", "characters"])
        .groupBy("plan_name", power_of_two_bucket("requests").alias("min_requests"))
        .agg(
            F.count("*").alias("user_months"),
            F.count_if(~F.col("pays_next_month")).alias("lapses"),
            costs.ai_cost(F.sum("requests"), F.sum("characters"))
            .cast(EXACT_COST_TYPE)
            .alias("ai_cost"),
        )
        .withColumn("churn_rate", safe_divide("lapses", "user_months"))
    )


def retention_by_plan(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly retention for cohorts defined by first subscription month and plan.

    A user is active in a month if they have a successful payment, an AI request or an ad event on
    any plan, so they can count as retained again after an inactive month.
    """
    tables = open_tables(spark, source)
    cohort_keys = ["cohort_month", "plan_name"]
    cohort_users = (
        plan_subscriptions(tables)
        .groupBy(USER)
        .agg(earliest_subscription("plan_name").alias("first"))
        .select(
            USER,
            month_of(F.col("first")[START]).alias("cohort_month"),
            "first.plan_name",
        )
        .transform(of_known_users, tables)
    )
    retained_counts = (
        cohort_users.join(_active_user_months(tables), USER)
        .groupBy(*cohort_keys, "month_ref")
        .agg(F.count("*").alias("retained_users"))
    )
    return (
        cohort_users.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_users"))
        .transform(
            for_each_month, "cohort_month", timestamp_literal(as_of), "month_ref"
        )
        .join(retained_counts, [*cohort_keys, "month_ref"], "left")
        .fillna({"retained_users": 0})
        .select(
            *cohort_keys,
            calendar_months_between("cohort_month", "month_ref").alias("months_since"),
            "cohort_users",
            "retained_users",
            safe_divide("retained_users", "cohort_users").alias("retention_rate"),
        )
    )


def paid_tenure_survival(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of continuous paid tenure per initial plan.

    Overlapping or adjacent paid periods are merged into one spell. A spell still active at `as_of`
    is right-censored at that date: it counts as at risk, but not as ended.
    """
    tables = open_tables(spark, source)
    as_of_ts = timestamp_literal(as_of)
    paid_subscriptions = plan_subscriptions(tables).where(
        F.col(USER).isNotNull()
        & ~is_free_plan()
        & (F.col(START) < F.least(END, as_of_ts))
    )
    survival_window = Window.partitionBy("plan_name").orderBy("tenure_days")
    at_risk_window = Window.partitionBy("plan_name").orderBy(F.desc("tenure_days"))
    return (
        assign_island_ids(as_periods(paid_subscriptions, "plan_name"), "spell")
        .groupBy(USER, "spell")
        .agg(earliest_subscription("plan_name").alias("first"), F.max(END).alias(END))
        .select(USER, "first.*", END)
        .transform(with_account, tables)
        .groupBy(
            "plan_name",
            whole_days_between(START, F.least(END, as_of_ts)).alias("tenure_days"),
        )
        .agg(
            F.count("*").alias("spells"),
            F.count_if(F.col(END) < as_of_ts).alias("ended"),
        )
        .select(
            "plan_name",
            "tenure_days",
            F.sum("spells").over(at_risk_window).alias("at_risk"),
            "ended",
            (F.col("spells") - F.col("ended")).alias("censored"),
        )
        .withColumn(
            "survival",
            F.product(1 - safe_divide("ended", "at_risk")).over(survival_window),
        )
    )


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts per sign-up month at each funnel step: document, payment, AI request.

    A step counts only if it occurs at or after the previous step. `median_days_to_pay` is the lower
    median of the whole days from sign-up to the first qualifying payment.
    """
    tables = open_tables(spark, source)
    accounts = tables.rows("user_account").selectExpr(USER, "created_date AS signed_up")
    documents = tables.rows("document_metadata").selectExpr(
        USER, "created_date AS wrote"
    )
    payments = (
        _user_payments(tables)
        .where("amount > 0")
        .selectExpr(USER, "payment_date AS paid")
    )
    last_requests = (
        tables.raw("ai_request")
        .groupBy(USER)
        .agg(F.max("request_time").alias("last_request"))
    )
    return (
        accounts.transform(
            _with_funnel_step, documents, after="signed_up", step="wrote"
        )
        .transform(_with_funnel_step, materialize(payments), after="wrote", step="paid")
        .join(last_requests, USER, "left")
        .withColumn("days_to_pay", whole_days_between("signed_up", "paid"))
        .groupBy(month_of("signed_up").alias("signup_month"))
        .agg(
            F.count("*").alias("accounts"),
            F.count("wrote").alias("wrote"),
            F.count("paid").alias("paid"),
            F.count_if(F.col("last_request") >= F.col("paid")).alias("used_ai"),
            # The aggregation buffer holds one counter per distinct `days_to_pay` value.
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_to_pay)")
            .cast("int")
            .alias("median_days_to_pay"),
        )
    )


def _with_funnel_step(
    accounts: DataFrame, events: DataFrame, after: str, step: str
) -> DataFrame:
    """Add column `step` with each account's earliest event time at or after column `after`."""
    first_events = (
        lookup(events, accounts, USER)
        .where(F.col(step) >= F.col(after))
        .groupBy(USER)
        .agg(F.min(step).alias(step))
    )
    return accounts.join(first_events, USER, "left")


def _user_payments(tables: Tables) -> DataFrame:
    """Return successful payments with their subscription's user ID, without deduplicating."""
    payments = tables.raw("payment").where(is_succeeded())
    return with_subscription(payments, tables.rows("user_subscription", USER), tables)


def _active_user_months(tables: Tables) -> DataFrame:
    """Return the keys of `monthly_user_profitability` without deduplicating the events first."""
    event_sources = [
        (_user_payments(tables), "payment_date"),
        (tables.raw("ai_request"), "request_time"),
        (tables.raw("ad_impression"), "impression_date"),
    ]
    user_months = [
        df.select(USER, month_of(ts_col).alias("month_ref"))
        for df, ts_col in event_sources
    ]
    return union_all(user_months).distinct()
