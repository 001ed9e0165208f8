"""The 44 data quality checks, by group and combined. Each returns a name and a violation count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit import views
from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.money import total
from marginkit.operators.combine import union_all
from marginkit.operators.covering import count_covering_pairs
from marginkit.operators.overlaps import count_overlaps
from marginkit.operators.skew import spread, estimate_tasks_for_input
from marginkit.quality.offenders import (
    free_periods,
    live_periods,
    paid_periods,
    user_has_multiple_subscriptions,
)
from marginkit.quality.row_checks import (
    AD_CHECKS,
    CATALOG_CHECKS,
    FOREIGN_KEY_CHECKS,
    PAYMENT_CHECKS,
    REQUEST_CHECKS,
    VALUE_CHECKS,
    unpivot_check_counts,
    count_violations,
    count_violations_by_user,
    build_overdue_renewal_check,
)
from marginkit.session import run_concurrently
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.monthly import USER_MONTH, with_event_summaries
from marginkit.views.subscriptions import as_events


def orphan_and_null_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the 15 checks for orphaned and null foreign keys. A null key counts as both."""
    return count_violations(open_tables(spark, source), FOREIGN_KEY_CHECKS)


def value_and_date_checks(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the 11 checks for negative values, out-of-order dates and invalid currency codes."""
    checks = (*VALUE_CHECKS, build_overdue_renewal_check(as_of))
    return count_violations(open_tables(spark, source), checks)


def catalog_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the five checks on entitlements, prices and subscriptions to disabled plans or prices."""
    tables = open_tables(spark, source)
    return count_violations(tables, CATALOG_CHECKS).union(
        _check_duplicate_prices(tables)
    )


def view_consistency_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the five completeness, key uniqueness and reconciliation checks on the monthly views."""
    tables = with_event_summaries(open_tables(spark, source))
    return check_views(
        profitability=views.monthly_user_profitability(spark, tables),
        subscription_revenue=views.monthly_subscription_revenue_by_user(spark, tables),
        ad_revenue=views.monthly_ad_revenue_by_user(spark, tables),
        ai_cost=views.monthly_ai_cost_by_user(spark, tables),
        revenue_by_plan=views.monthly_revenue_by_plan(spark, tables),
    )


def check_views(
    *,
    profitability: DataFrame,
    subscription_revenue: DataFrame,
    ad_revenue: DataFrame,
    ai_cost: DataFrame,
    revenue_by_plan: DataFrame,
) -> DataFrame:
    """Run the view checks on the given DataFrames, such as stored copies that may be corrupt.

    The four user-level views are checked in a single aggregation. A null user ID never matches,
    so each month in which a source view has one counts as a missing key.
    """
    is_miscalculated = """round(estimated_profit, 4) != round(
        subscription_revenue + estimated_ad_revenue - (estimated_ai_cost + baseline_cost), 4)"""
    tagged_views = [
        profitability.selectExpr(
            *USER_MONTH, "'profit' AS view", f"{is_miscalculated} AS wrong"
        ),
        ai_cost.selectExpr(*USER_MONTH, "'cost' AS view"),
        subscription_revenue.selectExpr(*USER_MONTH, "'revenue' AS view"),
        ad_revenue.selectExpr(*USER_MONTH, "'revenue' AS view"),
    ]
    is_missing = F.expr(f"cost + revenue > 0 AND (profit = 0 OR {USER} IS NULL)")
    combined_df = union_all(tagged_views)
    user_checks_df = (
        spread(combined_df, estimate_tasks_for_input(combined_df), *USER_MONTH)
        .groupBy(*USER_MONTH)
        .agg(
            *[
                F.count_if(F.col("view") == v).alias(v)
                for v in ("profit", "cost", "revenue")
            ],
            F.count_if("wrong").alias("wrong"),
        )
        .agg(
            F.count_if(is_missing).alias(
                "vw_monthly_user_profitability_missing_source_keys"
            ),
            F.count_if(F.col("cost") > 1).alias(
                "vw_monthly_ai_cost_by_user_duplicate_grain"
            ),
            F.count_if(F.col("profit") > 1).alias(
                "vw_monthly_user_profitability_duplicate_grain"
            ),
            total("wrong").alias("vw_monthly_user_profitability_math_mismatch"),
        )
    )
    plan_check_df = _check_duplicate_keys(
        "vw_monthly_revenue_by_plan_duplicate_grain",
        revenue_by_plan.select(
            "month_ref", "plan_name", "billing_interval", "currency_code"
        ),
    )
    return unpivot_check_counts(user_checks_df).union(plan_check_df)


def all_quality_checks(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the violation count for each of the 44 checks, including those that pass."""
    tables = open_tables(spark, source)
    fk_checks = [check for check in FOREIGN_KEY_CHECKS if check not in AD_CHECKS]
    row_checks = (
        *fk_checks,
        *VALUE_CHECKS,
        *CATALOG_CHECKS,
        *PAYMENT_CHECKS,
        *REQUEST_CHECKS,
    )
    ads = as_events(tables, "ad_impression")
    requests = as_events(tables, "ai_request")
    live = live_periods(tables)
    paid = paid_periods(tables)
    free = free_periods(tables)
    multi_subscription_count_df = (
        user_has_multiple_subscriptions(spark, tables).groupBy().count()
    )
    # Build the plans concurrently, since several sample their input for hot keys during planning.
    plan_builders = [
        lambda: count_violations(
            tables, (*row_checks, build_overdue_renewal_check(as_of))
        ),
        lambda: _check_duplicate_prices(tables),
        lambda: _to_check_result(
            "user_has_multiple_subscriptions", multi_subscription_count_df
        ),
        lambda: _to_check_result(
            "overlapping_active_subscriptions_per_user", count_overlaps(live)
        ),
        lambda: _to_check_result(
            "ad_events_for_paid_users", count_covering_pairs(ads, paid)
        ),
        lambda: _to_check_result(
            "ai_requests_for_free_users", count_covering_pairs(requests, free)
        ),
        lambda: _run_summary_checks(with_event_summaries(tables)),
    ]
    return union_all(
        run_concurrently(spark, lambda build_plan: build_plan(), plan_builders)
    )


def quality_report(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the failed checks, sorted by name. The result is empty if all checks pass."""
    results_df = all_quality_checks(spark, source, as_of=as_of)
    return results_df.where("offending_rows > 0").orderBy("check_name")


def _run_summary_checks(tables: Tables) -> DataFrame:
    view_checks_df = view_consistency_checks(tables.spark, tables)
    return view_checks_df.union(count_violations_by_user(tables, AD_CHECKS))


def _check_duplicate_prices(tables: Tables) -> DataFrame:
    keys_df = (
        tables.rows("plan_price")
        .where("is_enabled")
        .select("plan_id", "billing_interval")
    )
    return _check_duplicate_keys("multiple_enabled_plan_price_per_interval", keys_df)


def _check_duplicate_keys(check_name: str, keys_df: DataFrame) -> DataFrame:
    """Return a check result counting the distinct keys that occur more than once in `keys_df`."""
    counts_df = keys_df.groupBy(*keys_df.columns).count()
    return _to_check_result(check_name, counts_df.agg(F.count_if(F.col("count") > 1)))


def _to_check_result(check_name: str, count_df: DataFrame) -> DataFrame:
    return unpivot_check_counts(count_df.toDF(check_name))
