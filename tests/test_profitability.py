"""Test the views and the profitability report against hand-calculated results."""

from datetime import date
from decimal import Decimal

from marginkit import CostModel, analytics, open_tables, views
from marginkit.views.publish import publish_tables, publish_views
from tests.compare import assert_same_rows
from tests.datasets import CLEAN_AS_OF, at


def parse_decimals(text: str) -> tuple:
    return tuple(None if token == "null" else Decimal(token) for token in text.split())


def test_report_rows_and_order(spark, clean):
    report = analytics.current_profitability(spark, clean, as_of=CLEAN_AS_OF)
    assert [tuple(row) for row in report.drop("username", "email").collect()] == [
        # Months after the as-of date are included.
        (date(2024, 4, 1), 4, *parse_decimals("0 0.004 0.004 0 0.1 -0.096 -2400")),
        # Rounding each request's cost would give 0.1536.
        (
            date(2024, 3, 1),
            1,
            *parse_decimals("13.99 0 13.99 0.1535 0.1 13.7365 98.19"),
        ),
        # A click generates no revenue but marks the month as active.
        (date(2024, 3, 1), 3, *parse_decimals("0 0.012 0.012 0 0.1 -0.088 -733.33")),
        (date(2024, 3, 1), 4, *parse_decimals("0 0 0 0 0.1 -0.1 null")),
        # A cost of 0.01005 rounds up.
        (date(2024, 2, 1), 2, *parse_decimals("0 0 0 0.0101 0.1 -0.1101 null")),
        # A yearly payment is recognized in full when paid, even if the subscription is canceled.
        (date(2024, 1, 1), 2, *parse_decimals("129.99 0 129.99 0 0.1 129.89 99.92")),
    ]


def test_cost_model_and_lookback_months_are_configurable(spark, clean):
    costs = CostModel(
        cost_per_request=Decimal("1"),
        cost_per_character=Decimal("0"),
        baseline_cost_per_month=Decimal("2"),
        revenue_per_thousand_impressions=Decimal("1000"),
    )
    report = analytics.current_profitability(
        spark, clean, as_of=CLEAN_AS_OF, months=1, costs=costs
    )
    assert tuple(row.estimated_profit for row in report.collect()) == parse_decimals(
        "-1 9.99 1 -2"
    )


def test_views_are_queryable_from_sql_and_replace_existing_views(spark, clean, awkward):
    publish_views(spark, awkward)
    publish_views(spark, clean)
    publish_tables(spark, clean)
    assert_same_rows(
        spark.sql("SELECT * FROM vw_monthly_revenue_by_plan"),
        [
            (at("2024-01-01"), "Pro", "yearly", "USD", Decimal("129.99"), 1),
            (at("2024-03-01"), "Pro", "monthly", "USD", Decimal("13.99"), 1),
        ],
    )
    counts = {
        "vw_subscription_enriched": 5,
        "vw_monthly_ai_cost_by_user": 2,
        "vw_monthly_ad_revenue_by_user": 4,
        "vw_monthly_user_profitability": 7,
        "subscription JOIN plan_price USING (plan_price_id) JOIN plan USING (plan_id)": 5,
    }
    assert {
        source: spark.sql(f"SELECT * FROM {source}").count() for source in counts
    } == counts


def test_jobs_accept_dataframes_in_place_of_a_folder(spark, clean):
    requests = open_tables(spark, clean).raw("ai_request")
    assert_same_rows(
        views.monthly_ai_cost_by_user(spark, {"ai_request": requests.union(requests)}),
        views.monthly_ai_cost_by_user(spark, clean),
    )
