"""Actual ad revenue compared with business plan assumptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.dates import inclusive_end, month_of
from marginkit.functions.money import ESTIMATE_TYPE, total
from marginkit.operators.calendar import fill_idle_periods, cumulative_total
from marginkit.operators.combine import union_all
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.monthly import ad_measures, sum_by_user_month
from marginkit.views.subscriptions import (
    END,
    START,
    is_free_plan,
    of_known_users,
    plan_subscriptions,
)


def expected_ad_revenue(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compare expected ad revenue from free users with actual revenue from all ads, per month.

    A user counts as free in every month that overlaps a free period. `reached_users` counts free
    users with an ad impression, as a check on the assumed ad blocker rate. Free users are counted
    as a running sum of +1/-1 deltas at period boundaries, so open-ended periods add no extra work.
    """
    tables = open_tables(spark, source)
    free_periods = _free_periods(tables)
    deltas = free_periods.selectExpr(
        "stack(2, since, 1, add_months(until, 1), -1) AS (month_ref, step)"
    )
    in_free_period = F.expr(f"{USER} = free_user AND month_ref BETWEEN since AND until")
    ads = (
        sum_by_user_month(ad_measures(tables))
        .join(free_periods, in_free_period, "left")
        .selectExpr(
            "month_ref",
            "impressions",
            "impressions > 0 AND since IS NOT NULL AS reached",
        )
    )
    return (
        union_all([deltas, ads])
        .groupBy("month_ref")
        .agg(
            total("step").alias("step"),
            total("impressions").alias("impressions"),
            F.count("reached").alias("users_with_ads"),
            F.count_if("reached").alias("reached_users"),
        )
        .transform(fill_idle_periods, "month_ref", "month")
        .withColumn("free_users", cumulative_total("step", "month_ref"))
        .where("free_users > 0 OR users_with_ads > 0")
        .select(
            "month_ref",
            "free_users",
            "reached_users",
            costs.assumed_ad_revenue("free_users")
            .cast(ESTIMATE_TYPE)
            .alias("expected_revenue"),
            costs.ad_revenue("impressions").cast(ESTIMATE_TYPE).alias("actual_revenue"),
        )
        .withColumn(
            "revenue_gap",
            F.expr("actual_revenue - expected_revenue").cast(ESTIMATE_TYPE),
        )
    )


def _free_periods(tables: Tables) -> DataFrame:
    """Return non-overlapping free-plan month ranges per user, `since` to `until` inclusive."""
    preceding_window = (
        Window.partitionBy(USER)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        plan_subscriptions(tables)
        .where(is_free_plan() & (F.col(START) < F.col(END)))
        .groupBy(USER, month_of(START).alias("first"))
        .agg(F.max(month_of(inclusive_end(END))).alias("until"))
        .withColumn(
            "since",
            F.greatest("first", F.add_months(F.max("until").over(preceding_window), 1)),
        )
        .where("since <= until")
        .transform(of_known_users, tables)
        .selectExpr(f"{USER} AS free_user", "since", "until")
    )
