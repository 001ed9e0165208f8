"""Row-level details of cross-table quality checks, for investigating and fixing failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.money import EXACT_COST_TYPE
from marginkit.operators.covering import join_covering_periods
from marginkit.operators.overlaps import find_overlapping_pairs
from marginkit.operators.timeline import Periods
from marginkit.quality.row_checks import PAYMENT_CHECKS, REQUEST_CHECKS, list_violations
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.subscriptions import (
    END,
    START,
    as_events,
    as_periods,
    is_free_plan,
    plan_subscriptions,
)

LIVE_STATUSES = ("active", "past_due")


def live_periods(tables: Tables) -> Periods:
    """Return the periods of active and past-due subscriptions."""
    subscriptions_df = tables.rows("user_subscription")
    return as_periods(subscriptions_df.where(F.col("plan_status").isin(*LIVE_STATUSES)))


def paid_periods(tables: Tables) -> Periods:
    """Return paid-plan subscription periods, regardless of status."""
    return as_periods(plan_subscriptions(tables).where(~is_free_plan()), "plan_name")


def free_periods(tables: Tables) -> Periods:
    """Return free-plan subscription periods, regardless of status."""
    return as_periods(plan_subscriptions(tables).where(is_free_plan()))


def user_has_multiple_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with more than one subscription, including ordinary renewals."""
    return (
        open_tables(spark, source)
        .rows("user_subscription")
        .groupBy(USER)
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("plan_status") == "active").alias("active_subscriptions"),
            F.min(START).alias("first_start"),
            F.max(END).alias("last_end"),
        )
        .where("subscriptions > 1")
    )


def overlapping_active_subscriptions_per_user(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Find pairs of a user's active or past-due subscriptions that overlap, not just touch."""
    return find_overlapping_pairs(
        live_periods(open_tables(spark, source))
    ).withColumnsRenamed(
        {"first_id": "first_subscription_id", "second_id": "second_subscription_id"}
    )


def payment_subscription_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments outside the subscription's period or in a different currency from its price."""
    columns = (
        "payment_id",
        "subscription_id",
        "payment_date",
        "amount",
        "currency_code",
    )
    return list_violations(
        open_tables(spark, source),
        PAYMENT_CHECKS,
        *[f"payment.{name}" for name in columns],
    )


def ai_request_document_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find AI requests made on another user's document or before the document was created."""
    return list_violations(
        open_tables(spark, source),
        REQUEST_CHECKS,
        "ai_request_id",
        "ai_request.document_metadata_id",
        "ai_request.user_account_id AS requester_id",
        "document_metadata.user_account_id AS owner_id",
        "request_time",
        "created_date AS document_created",
    )


def ad_events_for_paid_users(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ad event to the user's paid subscriptions that should have prevented it."""
    tables = open_tables(spark, source)
    events = as_events(tables, "ad_impression", "event_type")
    return join_covering_periods(events, paid_periods(tables)).select(
        "ad_impression_id",
        "subscription_id",
        USER,
        "event_type",
        "impression_date",
        "plan_name",
    )


def ai_requests_for_free_users(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Join each AI request and its cost to the user's free subscriptions at the request time."""
    tables = open_tables(spark, source)
    cost = costs.ai_cost(F.lit(1), "context_length").cast(EXACT_COST_TYPE)
    requests = as_events(tables, "ai_request", "context_length")
    return join_covering_periods(requests, free_periods(tables)).select(
        "ai_request_id",
        "subscription_id",
        USER,
        "request_time",
        cost.alias("request_cost"),
    )
