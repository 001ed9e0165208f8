"""Profitability analytics by user, plan, usage segment and month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.analytics.usage import usage_segments
from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, CostModel
from marginkit.functions.dates import (
    first_of_month,
    timestamp_literal,
    month_of,
    calendar_months_between,
)
from marginkit.functions.money import (
    CASH_TYPE,
    ESTIMATE_TYPE,
    USER_MONTH_AMOUNT_TYPE,
    margin_pct,
    safe_divide,
    total,
)
from marginkit.operators.calendar import (
    fill_idle_periods,
    for_each_month,
    cumulative_total,
    trim_to_active,
)
from marginkit.operators.combine import union_all
from marginkit.operators.skew import (
    get_slice_count,
    spread,
    estimate_tasks_for_aggregates,
)
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.monthly import PROFIT_COLUMNS, user_month_totals, with_profit
from marginkit.views.subscriptions import UNATTRIBUTED, with_attributed_plan

# Maps each aggregate output column to the user-month column that it sums.
_SUM_SOURCE_COLUMNS = {
    "subscription_revenue": "subscription_revenue",
    "ad_revenue": "estimated_ad_revenue",
    "total_revenue": "total_revenue",
    "revenue": "total_revenue",
    "ai_cost": "estimated_ai_cost",
    "baseline_cost": "baseline_cost",
    "total_cost": "total_cost",
    "cost": "total_cost",
    "profit": "estimated_profit",
}


def current_profitability(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    months: int = 3,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Build the main report of revenue, cost, profit and margin per account for recent months.

    Covers the month of `as_of`, the preceding `months - 1` months, and any later month that has
    events. Rows are sorted by month and then profit, both descending. The date filter is pushed
    down to the event tables to prune older files.
    """
    tables = open_tables(spark, source)
    totals = user_month_totals(tables.between(since=first_of_month(as_of, 1 - months)))
    column_types = {**PROFIT_COLUMNS, "total_revenue": USER_MONTH_AMOUNT_TYPE}
    return (
        with_profit(totals, costs)
        .withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
        )
        .join(tables.rows("user_account", "username", "email"), USER)
        .select(
            "month_ref",
            USER,
            "username",
            "email",
            "subscription_revenue",
            "estimated_ad_revenue",
            "total_revenue",
            "estimated_ai_cost",
            "baseline_cost",
            "estimated_profit",
            margin_pct("estimated_profit", "total_revenue").alias("profit_margin_pct"),
        )
        .transform(in_report_order)
    )


def in_report_order(report: DataFrame) -> DataFrame:
    """Sort the report by month and then profit, both descending, breaking ties by user ID."""
    return report.orderBy(F.desc("month_ref"), F.desc("estimated_profit"), USER)


def revenue_and_cost_per_user(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute lifetime revenue, cost and profit for each user with any activity."""
    return (
        with_profit(user_month_totals(open_tables(spark, source)), costs)
        .where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.count("*").alias("active_months"),
            F.min("month_ref").alias("first_month"),
            F.max("month_ref").alias("last_month"),
            *_sum_expressions("subscription_revenue", "ad_revenue", "total_revenue"),
            *_sum_expressions("ai_cost", "baseline_cost", "total_cost", "profit"),
        )
    )


def revenue_and_cost_per_plan(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute monthly revenue (including ads), cost and profit per plan.

    Each user-month is attributed to exactly one plan, or to `Unattributed`, so the plan totals
    reconcile with `monthly_user_profitability`.
    """
    tables = open_tables(spark, source)
    return (
        _profit_with_plan(user_month_totals(tables), tables, costs)
        .groupBy("month_ref", "plan_name")
        .agg(
            F.count("*").alias("users"),
            *_sum_expressions(
                "subscription_revenue",
                "ad_revenue",
                "ai_cost",
                "baseline_cost",
                "profit",
            ),
        )
        .withColumns(
            {
                "revenue_per_user": safe_divide(
                    F.expr("subscription_revenue + ad_revenue"), "users"
                ),
                "cost_per_user": safe_divide(
                    F.expr("ai_cost + baseline_cost"), "users"
                ),
            }
        )
    )


def top_loss_making_users(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 10,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Return the `k` users with the largest losses per plan and month.

    Users are first ranked within hash buckets of each plan to avoid skew from the free plan.
    Buckets match the upstream aggregation's partitions, so each task emits only its local top `k`
    per plan and month.
    """
    tables = open_tables(spark, source)
    totals = user_month_totals(tables)
    group_keys = ["month_ref", "plan_name"]
    bucket = F.pmod(
        F.hash(USER), estimate_tasks_for_aggregates(totals) or get_slice_count(spark)
    )
    loss_window = Window.partitionBy(*group_keys).orderBy("estimated_profit", USER)
    return (
        _profit_with_plan(totals, tables, costs)
        .where(F.col(USER).isNotNull() & (F.col("estimated_profit") < 0))
        .withColumn(
            "rank_in_share",
            F.row_number().over(loss_window.partitionBy(*group_keys, bucket)),
        )
        .where(F.col("rank_in_share") <= k)
        .select(
            *group_keys,
            F.row_number().over(loss_window).alias("loss_rank"),
            USER,
            F.col("total_revenue").cast(ESTIMATE_TYPE),
            F.col("estimated_ai_cost").cast(USER_MONTH_AMOUNT_TYPE),
            F.col("estimated_profit").cast(USER_MONTH_AMOUNT_TYPE),
        )
        .where(F.col("loss_rank") <= k)
    )


def profitability_per_segment(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute lifetime revenue, cost, margin and loss-making user counts per usage segment."""
    tables = open_tables(spark, source)
    lifetime_totals = revenue_and_cost_per_user(spark, tables, costs=costs)
    return (
        usage_segments(spark, tables)
        .join(
            lifetime_totals.withColumnRenamed("profit", "estimated_profit"),
            USER,
            "left",
        )
        .groupBy("usage_segment")
        .agg(
            F.count("*").alias("users"),
            F.count("active_months").alias("active_users"),
            F.count_if(F.col("estimated_profit") < 0).alias("loss_making_users"),
            *_sum_expressions("revenue", "cost", "profit"),
        )
        .withColumn("profit_margin_pct", margin_pct("profit", "revenue"))
    )


def monthly_company_profit(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute monthly and cumulative company profit from the first to the last active month.

    Unlike the per-user metrics, this includes the fixed cost and charges the baseline cost for
    every account created to date, whether active or not.
    """
    tables = open_tables(spark, source)
    user_months = with_profit(user_month_totals(tables), costs).selectExpr(
        "month_ref", "total_revenue", "estimated_ai_cost", "1 AS active_users"
    )
    signups = tables.rows("user_account", "created_date").select(
        month_of("created_date").alias("month_ref"), F.lit(1).alias("signups")
    )
    baseline_cost = F.col("accounts") * F.lit(costs.baseline_cost_per_month)
    profit = F.expr("revenue - ai_cost - baseline_cost - fixed_cost")
    return (
        union_all([user_months, signups])
        .groupBy("month_ref")
        .agg(
            total("signups").alias("signups"),
            total("active_users").alias("active_users"),
            *_sum_expressions("revenue", "ai_cost"),
        )
        .transform(fill_idle_periods, "month_ref", "month")
        .withColumn("accounts", cumulative_total("signups", "month_ref"))
        .transform(trim_to_active, "month_ref", F.col("active_users") > 0)
        .select(
            "month_ref",
            "accounts",
            "revenue",
            "ai_cost",
            baseline_cost.cast(ESTIMATE_TYPE).alias("baseline_cost"),
            F.lit(costs.fixed_cost_per_month).cast(ESTIMATE_TYPE).alias("fixed_cost"),
        )
        .withColumn("profit", profit.cast(ESTIMATE_TYPE))
        .withColumn(
            "cumulative_profit",
            cumulative_total("profit", "month_ref").cast(ESTIMATE_TYPE),
        )
    )


def cohort_lifetime_value(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Compute cumulative profit per account for each sign-up cohort and month.

    Inactive accounts are included, so `value_per_account` is the break-even customer acquisition
    cost as of that month. Months run from the sign-up month through the month of `as_of`.
    """
    tables = open_tables(spark, source)
    accounts = tables.rows("user_account").select(
        USER, month_of("created_date").alias("cohort")
    )
    totals = user_month_totals(tables)
    num_tasks = estimate_tasks_for_aggregates(totals)
    cohort_totals = (
        with_profit(spread(totals, num_tasks, USER), costs)
        .join(spread(accounts, num_tasks, USER), USER)
        .groupBy("cohort", "month_ref")
        .agg(*_sum_expressions("revenue", "profit"))
    )
    cumulative_profit = F.sum("profit").over(
        Window.partitionBy("cohort").orderBy("month_ref")
    )
    return (
        accounts.groupBy("cohort")
        .agg(F.count("*").alias("accounts"))
        .transform(for_each_month, "cohort", timestamp_literal(as_of), "month_ref")
        .join(cohort_totals, ["cohort", "month_ref"], "left")
        .fillna(0, ["revenue", "profit"])
        .select(
            F.col("cohort").alias("signup_month"),
            calendar_months_between("cohort", "month_ref").alias("months_since"),
            "accounts",
            "revenue",
            "profit",
            safe_divide(cumulative_profit, "accounts").alias("value_per_account"),
        )
    )


def _profit_with_plan(totals: DataFrame, tables: Tables, costs: CostModel) -> DataFrame:
    attributed_totals = with_attributed_plan(totals, tables)
    return with_profit(attributed_totals, costs).fillna({"plan_name": UNATTRIBUTED})


def _sum_expressions(*names: str) -> list[Column]:
    def get_output_type(name: str) -> str:
        return CASH_TYPE if name == "subscription_revenue" else ESTIMATE_TYPE

    return [
        total(_SUM_SOURCE_COLUMNS[name]).cast(get_output_type(name)).alias(name)
        for name in names
    ]
