"""Aggregate monthly subscriber history into inputs for pricing decisions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.analytics.billing import billing_reconciliation
from marginkit.analytics.entitlements import request_allowance, with_entitlement
from marginkit.assumptions import CostModel
from marginkit.functions.dates import day_of, first_of_month, month_of
from marginkit.functions.money import safe_divide
from marginkit.models.features import document_measures
from marginkit.operators.combine import broadcast_if_small
from marginkit.sources.schema import USER
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Tables
from marginkit.views.monthly import USER_MONTH, ad_measures, sum_by_user_month
from marginkit.views.subscriptions import annual_price, is_free_plan, subscriber_months

# Prior weight, in user-months, for smoothing a plan's lapse rate towards the rate across all plans.
POOLED_USER_MONTHS = 20


@dataclass(frozen=True)
class Market:
    """A histogram of user-months with summary statistics. Averages default to 0 without data.

    Attributes:
        cells: One row per `plan_id`, `is_paid`, monthly `fee_today`, number of `requests`,
            `usual_requests` (the user's average on the plan) and `activity` (AI use, writing only
            or none). The measures are `user_months`, average monthly `users`, `entitled` requests,
            `ai_cost`, `ad_revenue` and `lapse_rate`: the fraction of the plan's users with that
            activity who are no longer paying a month later.
        request_cost: Average cost per request.
        ad_revenue: Average monthly ad revenue per free user.
        baseline_cost: Fixed monthly cost per user.
        collected_share: Fraction of billed amounts that is collected.
        request_percentiles: Percentiles 0 to 100 of requests per paid user-month, excluding zeros.
    """

    cells: DataFrame
    request_cost: float
    ad_revenue: float
    baseline_cost: float
    collected_share: float
    request_percentiles: list[float]


def build_market(
    tables: Tables, as_of: date, months: int | None, costs: CostModel
) -> Market:
    """Summarise active plans over all complete months before `as_of`, or only the last `months`."""
    start_date = first_of_month(as_of, -months) if months else None
    histogram = materialize(
        _with_lapse_rates(
            materialize(
                _user_month_histogram(
                    tables.between(start_date), as_of, start_date, costs
                )
            )
        )
    )
    quantiles = tuple(percent / 100 for percent in range(101))
    paid_requests_sql = "if(is_paid AND requests > 0, requests, NULL)"
    percentiles = F.expr(
        f"percentile({paid_requests_sql}, array{quantiles}, user_months)"
    )
    stats = histogram.agg(
        _weighted_average("ai_cost", "requests * user_months").alias("request_cost"),
        _weighted_average("ad_revenue", "user_months", "NOT is_paid").alias(
            "ad_revenue"
        ),
        F.coalesce(percentiles, F.array_repeat(F.lit(1.0), 101)).alias(
            "request_percentiles"
        ),
    ).first()
    bills = billing_reconciliation(tables.spark, tables, as_of=as_of)
    settled_amount_sql = "least(greatest(amount_collected, 0), amount_due)"
    return Market(
        histogram,
        baseline_cost=float(costs.baseline_cost_per_month),
        collected_share=bills.agg(
            _weighted_average(settled_amount_sql, "amount_due")
        ).first()[0],
        **stats.asDict(),
    )


def _user_month_histogram(
    tables: Tables, as_of: date, start_date: date | None, costs: CostModel
) -> DataFrame:
    monthly_fee = (
        F.when(is_free_plan(), 0.0).otherwise(annual_price() / 12.0).alias("fee_today")
    )
    subscribers = subscriber_months(
        tables, as_of, "plan_id", "is_active", monthly_fee
    ).where("is_active")
    subscribers = materialize(
        subscribers.where(F.col("month_ref") >= start_date)
        if start_date
        else subscribers
    )
    usage = sum_by_user_month(
        _monthly_requests(tables, subscribers),
        ad_measures(tables),
        document_measures(tables),
    )
    avg_requests = F.round(
        F.avg("requests").over(Window.partitionBy(USER, "plan_id"))
    ).cast("bigint")
    activity = F.expr(
        "CASE WHEN requests > 0 THEN 'ai' WHEN documents > 0 THEN 'writing' END"
    )
    months_per_plan = subscribers.groupBy("plan_id").agg(
        F.count_distinct("month_ref").alias("months")
    )
    return (
        subscribers.join(usage, USER_MONTH, "left")
        .fillna(0, ["requests", "entitled", "characters", "impressions"])
        .withColumns(
            {
                "usual_requests": avg_requests,
                "activity": F.coalesce(activity, F.lit("none")),
            }
        )
        .groupBy(
            "plan_id", "is_paid", "fee_today", "requests", "usual_requests", "activity"
        )
        .agg(
            F.count("*").alias("user_months"),
            F.count_if(~F.col("pays_next_month")).alias("lapses"),
            F.sum("entitled").alias("entitled"),
            costs.ai_cost(F.sum("requests"), F.sum("characters"))
            .cast("double")
            .alias("ai_cost"),
            costs.ad_revenue(F.sum("impressions")).cast("double").alias("ad_revenue"),
        )
        .join(months_per_plan, "plan_id")
        .withColumn("users", F.col("user_months") / F.col("months"))
    )


def _monthly_requests(tables: Tables, subscribers: DataFrame) -> DataFrame:
    """Total `requests`, `characters` and `entitled` requests by user, month and request type."""
    requests = F.col("requests")
    return (
        tables.rows(
            "ai_request", USER, "request_type", "context_length", "request_time"
        )
        .groupBy(USER, "request_type", day_of("request_time").alias("day"))
        .agg(
            F.count("*").alias("requests"), F.sum("context_length").alias("characters")
        )
        .withColumn("month_ref", month_of("day"))
        .join(subscribers.select(*USER_MONTH, "plan_id"), USER_MONTH)
        .transform(with_entitlement, tables)
        .groupBy(*USER_MONTH, "request_type")
        .agg(
            F.sum(requests).alias("requests"),
            F.sum("characters").alias("characters"),
            F.least(
                F.sum(F.least(requests, request_allowance(F.col("daily_limit")))),
                F.min(request_allowance(F.col("monthly_limit"))),
            ).alias("entitled"),
        )
        .drop("request_type")
    )


def _with_lapse_rates(histogram: DataFrame) -> DataFrame:
    activity_window = Window.partitionBy("activity")
    pooled_rate = F.sum("lapses").over(activity_window) / F.sum("user_months").over(
        activity_window
    )
    smoothed_lapses = F.col("lapses") + POOLED_USER_MONTHS * pooled_rate
    lapse_rates = (
        histogram.where("is_paid")
        .groupBy("plan_id", "activity")
        .agg(F.sum("lapses").alias("lapses"), F.sum("user_months").alias("user_months"))
        .withColumn(
            "lapse_rate", smoothed_lapses / (F.col("user_months") + POOLED_USER_MONTHS)
        )
        .drop("lapses", "user_months")
    )
    return histogram.join(
        broadcast_if_small(lapse_rates), ["plan_id", "activity"], "left"
    )


def _weighted_average(
    numerator: str, denominator: str, condition: str = "true"
) -> Column:
    sums = [
        F.expr(f"sum({expr}) FILTER (WHERE {condition})")
        for expr in (numerator, denominator)
    ]
    return F.coalesce(safe_divide(*sums), F.lit(0.0))
