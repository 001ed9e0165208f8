"""Plan entitlements and quota overages."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.columns import first_match
from marginkit.functions.dates import day_of, timestamp_literal, month_of
from marginkit.operators.combine import broadcast_if_small
from marginkit.operators.covering import join_latest_covering_period
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.subscriptions import (
    END,
    START,
    as_events,
    as_periods,
    of_known_users,
    plan_subscriptions,
    with_account,
)

# By default, a request's feature name is this prefix followed by its request type.
AI_FEATURE_PREFIX = "assist_"


def user_entitlements(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the features and limits of each subscription active at `as_of`; null means unlimited."""
    tables = open_tables(spark, source)
    as_of_ts = timestamp_literal(as_of)
    enabled_features = tables.rows("plan_feature").where("is_enabled")
    return (
        plan_subscriptions(tables)
        .where(
            (F.col("plan_status") == "active")
            & (F.col(START) <= as_of_ts)
            & (F.col(END) > as_of_ts)
        )
        .transform(with_account, tables)
        .join(broadcast_if_small(enabled_features), "plan_id")
        .join(broadcast_if_small(tables.rows("feature", "feature_name")), "feature_id")
        .select(
            "subscription_id",
            USER,
            "plan_name",
            "feature_id",
            "feature_name",
            "daily_limit",
            "monthly_limit",
        )
    )


def quota_overage(
    spark: SparkSession,
    source: Source,
    *,
    feature_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Find the user-days and user-months in which AI requests of a type exceed the plan's limit.

    Each request is attributed to the latest subscription that covers it. A disabled or missing
    entitlement means a quota of zero; a null limit means unlimited. Requests with no subscription
    or no matching feature are ignored. `feature_names` maps request types to feature names,
    overriding the default naming convention.
    """
    tables = open_tables(spark, source)
    requests = join_latest_covering_period(
        as_events(tables, "ai_request", "request_type"),
        as_periods(plan_subscriptions(tables), "plan_id"),
        "plan_id",
    )
    periods = F.create_map(
        F.lit("day"), day_of("request_time"), F.lit("month"), month_of("request_time")
    )
    quota = request_allowance(
        F.expr("if(period_type = 'day', daily_limit, monthly_limit)")
    )
    usage_keys = [USER, "plan_id", "request_type"]
    return (
        requests.select(
            *usage_keys, F.explode(periods).alias("period_type", "period_start")
        )
        .groupBy(*usage_keys, "period_type", "period_start")
        .agg(F.count("*").alias("requests"))
        .transform(with_entitlement, tables, feature_names)
        .select(
            *usage_keys,
            "period_type",
            "period_start",
            "requests",
            quota.alias("allowed")
        )
        .withColumn("excess_requests", F.col("requests") - F.col("allowed"))
        .where("excess_requests > 0")
        .transform(of_known_users, tables)
    )


def with_entitlement(
    usage: DataFrame, tables: Tables, feature_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the `feature_id` for each row's `request_type`, and the plan's entitlement to it."""
    features = (
        tables.rows("feature")
        .groupBy("feature_name")
        .agg(F.min("feature_id").alias("feature_id"))
    )
    overrides = feature_names or {}
    feature_name = first_match(
        [F.col("request_type") == request_type for request_type in overrides],
        [*overrides.values(), F.concat(F.lit(AI_FEATURE_PREFIX), "request_type")],
    )
    return (
        usage.withColumn("feature_name", feature_name)
        .join(broadcast_if_small(features), "feature_name", "left")
        .join(
            broadcast_if_small(tables.rows("plan_feature")),
            ["plan_id", "feature_id"],
            "left",
        )
    )


def request_allowance(limit: Column) -> Column:
    """Return the effective request quota, or null if unlimited. Use after `with_entitlement`."""
    quota = F.when(
        F.col("is_enabled"), F.when(limit < 0, 0).otherwise(limit)
    ).otherwise(0)
    return F.when(F.col("feature_id").isNotNull(), quota)
