"""Monthly revenue, cost and profit.

Revenue is recognized on a cash basis: a payment counts in full in the month it was made, without
currency conversion. Metrics are computed in two steps. `user_month_totals` produces additive sums
that can be updated incrementally, and `with_profit` applies the cost model, so AI cost is rounded
only once.

Every view can be filtered to events in [`since`, `until`). On a loaded warehouse, this range prunes
the files of other months, as does a filter on the view's `month_ref`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.money import (
    CASH_TYPE,
    ESTIMATE_TYPE,
    USER_MONTH_AMOUNT_TYPE,
    USER_MONTH_RATE_TYPE,
    total,
)
from marginkit.operators.grouping import deal, reduce_by
from marginkit.operators.skew import estimate_tasks_for_input
from marginkit.session import run_concurrently
from marginkit.sources.schema import AD_IMPRESSION, AI_REQUEST, USER, TableSpec
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.subscriptions import plan_subscriptions, with_subscription

USER_MONTH = [USER, "month_ref"]

# Monetary columns of a user-month and their types, in output order.
PROFIT_COLUMNS = {
    "subscription_revenue": CASH_TYPE,
    "estimated_ad_revenue": USER_MONTH_RATE_TYPE,
    "estimated_ai_cost": USER_MONTH_AMOUNT_TYPE,
    "baseline_cost": USER_MONTH_RATE_TYPE,
    "estimated_profit": USER_MONTH_AMOUNT_TYPE,
}


def is_succeeded() -> Column:
    """Match payments whose status is exactly `succeeded`; only these count as revenue."""
    return F.col("payment_status") == "succeeded"


def is_impression() -> Column:
    """Match ad events whose type is exactly `impression`; only these earn revenue."""
    return F.col("event_type") == "impression"


def succeeded_payments(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated successful payments with subscription, amount, date and `month_ref`."""
    selected_columns = [
        "payment_id",
        "subscription_id",
        "amount",
        "payment_date",
        *columns,
        "month_ref",
    ]
    return tables.once(
        "payment",
        tables.by_month("payment").where(is_succeeded()).select(*selected_columns),
    )


def payment_measures(tables: Tables, dealt: bool = False) -> DataFrame:
    """Return the `subscription_revenue` of each successful payment, with its user and month."""
    num_tasks = estimate_tasks_for_input(tables.raw("payment")) if dealt else None
    return (
        succeeded_payments(tables)
        .transform(with_subscription, tables.rows("user_subscription", USER), tables)
        .select(
            "payment_id", *USER_MONTH, F.col("amount").alias("subscription_revenue")
        )
        .transform(deal, num_tasks, F.xxhash64("payment_id"))
        .drop("payment_id")
    )


def request_measures(tables: Tables, dealt: bool = False) -> DataFrame:
    """Return the `requests` and `characters` of each AI request, with its user and month."""
    characters = F.col("context_length")
    return _compute_table_measures(
        tables, AI_REQUEST, dealt, characters=characters, requests=F.lit(1)
    )


def ad_measures(tables: Tables, dealt: bool = False) -> DataFrame:
    """Return the `impressions` of each ad event, with its user and month; clicks count as 0."""
    return _compute_table_measures(
        tables, AD_IMPRESSION, dealt, impressions=is_impression().cast("int")
    )


def event_measures(tables: Tables) -> list[DataFrame]:
    """Return the payment, AI request and ad measures to pass to `sum_by_user_month`.

    Deduplication repartitions large tables, in which case the rows retain their `TASK_COLUMN`.
    """
    has_duplicates = tables.has_repeats
    return [
        measure_fn(tables, has_duplicates)
        for measure_fn in (payment_measures, request_measures, ad_measures)
    ]


def sum_by_user_month(*measures: DataFrame) -> DataFrame:
    """Sum measures per user and month, treating missing measures as 0."""
    return reduce_by(measures, USER_MONTH, total)


def user_month_totals(tables: Tables) -> DataFrame:
    """Sum all measures for each user-month with a successful payment, AI request or ad event."""
    return sum_by_user_month(*event_measures(tables))


def with_event_summaries(tables: Tables) -> Tables:
    """Attach materialized summaries so that multiple views share one scan of requests and ads.

    Each summary holds the measures and an `events` count per user-month.
    """
    if tables.summaries:
        return tables
    measure_fns = {AI_REQUEST.name: request_measures, AD_IMPRESSION.name: ad_measures}

    def build_summary(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            sum_by_user_month(measure_fns[name](tables).withColumn("events", F.lit(1)))
        )

    return tables.with_summaries(
        dict(run_concurrently(tables.spark, build_summary, measure_fns))
    )


def with_profit(totals: DataFrame, costs: CostModel) -> DataFrame:
    """Add revenue, cost and profit to user-month totals, in types wide enough to aggregate further.

    Activity with a null user is unattributed: its row is kept for the month but carries only the
    baseline cost.
    """

    def zero_if_null_user(amount: Column, data_type: str) -> Column:
        return F.when(F.col(USER).isNotNull(), amount).otherwise(0).cast(data_type)

    priced = totals.withColumns(
        {
            "subscription_revenue": zero_if_null_user(
                F.col("subscription_revenue"), CASH_TYPE
            ),
            "estimated_ad_revenue": zero_if_null_user(
                costs.ad_revenue("impressions"), ESTIMATE_TYPE
            ),
            "estimated_ai_cost": zero_if_null_user(
                costs.ai_cost("requests", "characters"), ESTIMATE_TYPE
            ),
            "baseline_cost": F.lit(costs.baseline_cost_per_month).cast(ESTIMATE_TYPE),
        }
    )
    return priced.selectExpr(
        "*",
        "subscription_revenue + estimated_ad_revenue AS total_revenue",
        "estimated_ai_cost + baseline_cost AS total_cost",
    ).withColumn("estimated_profit", F.col("total_revenue") - F.col("total_cost"))


def published_profit_columns() -> list[Column]:
    """Return the user-month key and monetary columns, cast to the views' output types."""
    monetary_columns = [
        F.col(name).cast(data_type) for name, data_type in PROFIT_COLUMNS.items()
    ]
    return [F.col(USER), _month_start_timestamp(), *monetary_columns]


def published_ai_cost(totals: DataFrame, costs: CostModel) -> DataFrame:
    """Convert user-month AI usage totals to the output schema of the AI cost view."""
    return totals.select(
        USER,
        _month_start_timestamp(),
        F.col("requests").alias("total_requests"),
        F.col("characters").alias("total_context_length"),
        costs.ai_cost("requests", "characters")
        .cast(USER_MONTH_AMOUNT_TYPE)
        .alias("estimated_ai_cost"),
    )


def monthly_revenue_by_plan(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return gross revenue per month, plan, billing interval and payment currency."""
    tables = open_tables(spark, source).between(since, until)
    plans = plan_subscriptions(tables).select(
        "subscription_id", "plan_name", "billing_interval"
    )
    return (
        succeeded_payments(tables, "currency_code")
        .transform(with_subscription, plans, tables)
        .groupBy("month_ref", "plan_name", "billing_interval", "currency_code")
        .agg(
            F.sum("amount").cast(CASH_TYPE).alias("gross_revenue"),
            F.count("*").alias("payment_count"),
        )
        .withColumn("month_ref", _month_start_timestamp())
    )


def monthly_subscription_revenue_by_user(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return subscription revenue per user and month, regardless of subscription status."""
    totals = sum_by_user_month(
        payment_measures(open_tables(spark, source).between(since, until))
    )
    return totals.select(
        USER, _month_start_timestamp(), F.col("subscription_revenue").cast(CASH_TYPE)
    )


def monthly_ai_cost_by_user(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Return request count, character count and estimated AI cost per user and month."""
    totals = sum_by_user_month(
        request_measures(open_tables(spark, source).between(since, until))
    )
    return published_ai_cost(totals, costs)


def monthly_ad_revenue_by_user(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Return impressions and estimated ad revenue per user and month; click-only months show 0."""
    totals = sum_by_user_month(
        ad_measures(open_tables(spark, source).between(since, until))
    )
    revenue = (
        costs.ad_revenue("impressions")
        .cast(USER_MONTH_RATE_TYPE)
        .alias("estimated_ad_revenue")
    )
    return totals.select(USER, _month_start_timestamp(), "impressions", revenue)


def monthly_user_profitability(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Return profit per active user-month: payments and ad revenue minus AI and baseline costs."""
    totals = user_month_totals(open_tables(spark, source).between(since, until))
    return with_profit(totals, costs).select(*published_profit_columns())


def _compute_table_measures(
    tables: Tables, spec: TableSpec, dealt: bool, **measures: Column
) -> DataFrame:
    """Return the measures of a table's deduplicated events, using its summary if available.

    Truncating the event time to the month before deduplicating nearly halves the shuffle size.
    """
    if spec.name in tables.summaries:
        return tables.summaries[spec.name].select(*USER_MONTH, *measures)
    measure_columns = [measure.alias(name) for name, measure in measures.items()]
    events = tables.by_month(spec.name).select(*spec.key, *USER_MONTH, *measure_columns)
    deduplicate = tables.dealt_once if dealt else tables.once
    return deduplicate(spec.name, events).drop(*spec.key)


def _month_start_timestamp() -> Column:
    return F.col("month_ref").cast("timestamp_ntz").alias("month_ref")
