"""Test reports on small boundary-case datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from marginkit import analytics
from tests.compare import assert_same_rows
from tests.datasets import MICROSECOND, at, clean_tables, make_records

DECEMBER = date(2023, 12, 1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
FREE, MONTHLY, YEARLY = 1, 2, 3


@pytest.fixture
def subscribed(export):
    """Return a factory exporting clean tables with custom (user, price, start, end) subscriptions."""

    def build_export(*periods, **tables):
        rows = [
            (subscription_id, user_id, price_id, at(start), at(end), None, "active")
            for subscription_id, (user_id, price_id, start, end) in enumerate(
                periods, start=1
            )
        ]
        tables["user_subscription"] = make_records("user_subscription", rows)
        return export(clean_tables() | tables)

    return build_export


def test_yearly_payment_accrues_monthly_with_remainder_in_last_month(spark, clean):
    rows = {
        row[0]: row[3:]
        for row in analytics.accrued_revenue_by_plan(spark, clean).collect()
    }
    expected = {
        JANUARY: ("129.99", "10.83", "119.16"),
        MARCH: ("13.99", "24.82", "97.50"),
        date(2024, 12, 1): ("0", "10.86", "0"),
    }
    assert len(rows) == 12
    assert all(
        rows[month] == tuple(map(Decimal, amounts))
        for month, amounts in expected.items()
    )


def test_survival_merges_adjacent_periods_and_censors_at_as_of_date(spark, subscribed):
    export_dir = subscribed(
        (1, MONTHLY, "2024-03-01", "2024-03-11"),
        (1, MONTHLY, "2024-03-11", "2024-03-21"),
        (2, MONTHLY, "2024-03-01", "2024-03-11"),
        (2, MONTHLY, "2024-03-11 00:00:00.000001", "2024-03-22"),
        (3, MONTHLY, "2024-03-12", "2024-04-01"),
        (4, FREE, "2024-03-01", "2024-03-02"),
    )
    assert_same_rows(
        analytics.paid_tenure_survival(spark, export_dir, as_of=APRIL),
        [("Pro", 10, 4, 2, 0, 0.5), ("Pro", 20, 2, 1, 1, 0.25)],
    )


def test_recurring_revenue_includes_period_start_and_excludes_end(spark, subscribed):
    export_dir = subscribed(
        (1, MONTHLY, "2024-01-01", "2024-02-01"),
        (1, YEARLY, "2024-02-01", "2024-03-01"),
        (2, YEARLY, "2024-01-01 00:00:01", "2025-01-01"),
        (2, MONTHLY, "2024-02-15", "2024-03-15"),
    )
    monthly_arr = Decimal("167.88")
    yearly_arr = Decimal("129.99")
    arr_delta = Decimal("37.89")
    assert_same_rows(
        analytics.recurring_revenue_movements(spark, export_dir, as_of=MARCH),
        [
            (JANUARY, 1, monthly_arr, monthly_arr, 0, 0, 0),
            (FEBRUARY, 2, 2 * yearly_arr, yearly_arr, 0, arr_delta, 0),
            (MARCH, 1, monthly_arr, 0, arr_delta, 0, yearly_arr),
        ],
    )


def test_retention_counts_clicks_but_not_failed_payments(spark, clean):
    assert_same_rows(
        analytics.retention_by_plan(spark, clean, as_of=APRIL),
        [
            *[
                (JANUARY, "Pro", n, 1, retained, float(retained))
                for n, retained in enumerate([1, 1, 0, 0])
            ],
            (MARCH, "Free", 0, 2, 2, 1.0),
            (MARCH, "Free", 1, 2, 1, 0.5),
            (MARCH, "Pro", 0, 2, 1, 0.5),
            (MARCH, "Pro", 1, 2, 0, 0.0),
        ],
    )


@pytest.mark.parametrize("late, steps", [(0, (2, 2, 61)), (1, (1, 1, 91))])
def test_funnel_allows_consecutive_steps_with_equal_timestamps(
    spark, export, late, steps
):
    tables = clean_tables()
    created_at = tables["payment"][1]["payment_date"] + late * MICROSECOND
    tables["document_metadata"][1]["created_date"] = created_at
    assert_same_rows(
        analytics.conversion_funnel(spark, export(tables)), [(DECEMBER, 5, 2, *steps)]
    )


def test_rolling_active_users_expire_after_7_and_30_days(spark, export):
    events = [
        (1, 1, "click", at("2024-03-01 23:59:59")),
        (2, 2, "click", at("2024-03-31")),
    ]
    export_dir = export({"ad_impression": make_records("ad_impression", events)})
    rows = {
        row[0].day: row[1:4]
        for row in analytics.rolling_active_users(spark, export_dir).collect()
    }
    expected = {1: (1, 1, 1), 7: (0, 1, 1), 8: (0, 0, 1), 30: (0, 0, 1), 31: (1, 1, 1)}
    assert {day: rows[day] for day in expected} == expected


def test_lifetime_value_accumulates_from_signup_month(spark, clean):
    rows = sorted(
        analytics.cohort_lifetime_value(spark, clean, as_of=FEBRUARY).collect()
    )
    # One impression, then a yearly payment, then a request; each month has a baseline cost of 0.10.
    assert [5 * row.value_per_account for row in rows] == pytest.approx(
        [-0.096, 129.794, 129.6839]
    )


def test_churn_by_ai_usage_is_evaluated_at_month_start(spark, clean):
    assert_same_rows(
        analytics.churn_by_ai_usage(spark, clean, as_of=APRIL),
        [
            ("Pro", 0, 2, 1, 0, 0.5),
            ("Pro", 1, 1, 0, Decimal("0.01005"), 0.0),
            ("Pro", 2, 1, 1, Decimal("0.1535"), 1.0),
        ],
    )


def test_open_ended_free_periods_count_in_every_month(spark, subscribed):
    export_dir = subscribed(
        (3, FREE, "2024-03-31", "9999-12-31"),
        (3, FREE, "2024-04-01", "2024-05-01"),
        (4, FREE, "2024-03-01", "2024-04-01"),
        (5, FREE, "9999-12-01", "9999-12-31 23:59:59"),
    )
    report_df = analytics.expected_ad_revenue(spark, export_dir)
    assert report_df.count() == 1 + (9999 - 2024) * 12 + 10
    assert_same_rows(
        report_df.where("free_users != 1 OR actual_revenue > 0").select(
            report_df.columns[:3]
        ),
        [(DECEMBER, 0, 0), (MARCH, 2, 1), (APRIL, 1, 0), (date(9999, 12, 1), 2, 0)],
    )


def test_sensitivity_is_one_when_doubling_price_squares_renewal_rate(spark, subscribed):
    prices = clean_tables()["plan_price"]
    new_price = {
        "plan_price_id": 4,
        "price": Decimal("27.98"),
        "effective_date": at("2024-03-01"),
    }
    export_dir = subscribed(
        (1, MONTHLY, "2024-01-01", "2024-02-01"),
        (2, MONTHLY, "2024-01-01", "2024-02-29 23:59:59"),
        *[
            (user_id, MONTHLY, "2024-02-01", "2024-03-01")
            for user_id in (1, 3, 4, 5, 5)
        ],
        (3, YEARLY, "2024-03-01", "2026-01-01"),
        (4, MONTHLY, "2024-03-01 00:00:01", "2024-04-01"),
        plan_price=[*prices, prices[1] | new_price],
    )
    (change,) = analytics.price_change_impact(spark, export_dir, as_of=APRIL).collect()
    assert change[6:] == (2, 1, 4, 1, 0.5, 0.25, pytest.approx(1))
