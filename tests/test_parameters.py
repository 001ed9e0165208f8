"""Test jobs on hand-calculated cases, using parameters their SQL definitions do not cover."""

from datetime import date, timedelta
from decimal import Decimal

from marginkit import analytics
from marginkit.analytics.ai_costs import SizeTier
from marginkit.analytics.pricing import Tariff
from tests.compare import assert_same_rows
from tests.datasets import CLEAN_AS_OF, at, clean_tables, make_records

JANUARY, FEBRUARY, MARCH, APRIL, MAY = [date(2024, month, 1) for month in range(1, 6)]


def test_billing_schedule_is_anchored_to_start_date_and_stops_at_end_date(
    spark, export
):
    tables = clean_tables()
    period = {
        "plan_start_date": at("2024-01-31 09:00"),
        "plan_end_date": at("2024-04-30 09:00"),
    }
    folder = export(
        tables | {"user_subscription": [tables["user_subscription"][0] | period]}
    )
    due_dates = [(at(f"2024-{day} 09:00"),) for day in ("01-31", "02-29", "03-31")]
    for as_of, num_due in [
        (date(2024, 1, 31), 0),
        (date(2024, 3, 31), 2),
        (date(2025, 1, 1), 3),
    ]:
        schedule = analytics.expand_billing_schedule(spark, folder, as_of=as_of)
        assert_same_rows(schedule.select("due_date"), due_dates[:num_due])


def test_credits_roll_over_up_to_the_cap(spark, export):
    times = [at("2024-01-05")] + [at("2024-04-05")] * 9 + [at("2024-05-05")]
    requests = make_records(
        "ai_request", [(i, 1, 1, "rewrite", 0, t) for i, t in enumerate(times)]
    )
    folder = export({"ai_request": requests})
    assert_same_rows(
        analytics.credit_rollover_balances(spark, folder, monthly_credits=3, cap=7),
        [
            (1, JANUARY, 1, 3, 0, 2, 0),
            (1, FEBRUARY, 0, 5, 0, 5, 0),
            (1, MARCH, 0, 7, 0, 7, 1),
            (1, APRIL, 9, 7, 2, 0, 3),
            (1, MAY, 1, 3, 0, 2, 0),
        ],
    )


def test_pricing_scenarios_accept_custom_tariff(spark, clean):
    tariff = Tariff("trial", Decimal("0.11"), 1, Decimal("0.025"))
    result = analytics.pricing_scenarios(spark, clean, scenarios=[tariff])
    assert_same_rows(
        result.select("month_ref", "overage_requests", "revenue", "loss_making_users"),
        [
            (JANUARY, 0, Decimal("0.11"), 0),
            (FEBRUARY, 0, Decimal("0.11"), 1),
            (MARCH, 1, Decimal("0.135"), 1),
        ],
    )


def test_allowance_covers_first_requests_of_month(spark, clean):
    assert_same_rows(
        analytics.allowance_break_even(spark, clean, allowances=[1]),
        [(1, 2, 1, Decimal("0.0301"), 1, Decimal("0.13345"), 0.11505, 0.13345)],
    )


def test_size_tier_upper_bound_is_inclusive(spark, clean):
    tiers = [
        SizeTier("short", 1005, Decimal("1")),
        SizeTier("long", None, Decimal("2.5")),
    ]
    result = analytics.tiered_ai_cost(spark, clean, tiers=tiers)
    assert_same_rows(
        result.select("month_ref", "size_tier", "tiered_cost"),
        [(FEBRUARY, "short", 1), (MARCH, "short", 1), (MARCH, "long", Decimal("2.5"))],
    )


def test_quota_overage_accepts_custom_feature_names(spark, export):
    tables = clean_tables()
    for entitlement in tables["plan_feature"]:
        entitlement["daily_limit"] = 0
    assert analytics.quota_overage(spark, export(tables)).count() == 2
    for feature in tables["feature"]:
        feature["feature_name"] = feature["feature_name"].replace("assist_", "ai_")
    folder = export(tables)
    assert analytics.quota_overage(spark, folder).collect() == []
    assert_same_rows(
        analytics.quota_overage(
            spark, folder, feature_names={"feedback": "ai_feedback"}
        ),
        [(1, 2, "feedback", "day", date(2024, 3, 2), 1, 0, 1)],
    )


def test_renewal_horizon_end_is_exclusive(spark, clean):
    for days, num_due in [(17, 0), (18, 3)]:
        renewals = analytics.renewals_due(
            spark, clean, as_of=CLEAN_AS_OF, days=days
        ).collect()
        assert [row.days_until_renewal for row in renewals] == [17] * num_due


def test_duplicate_charges_flags_repeat_charge_but_ignores_redelivered_row(
    spark, export
):
    first = clean_tables()["payment"][0]
    second = first | {
        "payment_id": 9,
        "payment_date": first["payment_date"] + timedelta(days=2),
    }
    folder = export({"payment": [first, first, second]})
    assert analytics.duplicate_charges(spark, folder).collect() == []
    duplicates_df = analytics.duplicate_charges(spark, folder, within=timedelta(days=2))
    assert_same_rows(
        duplicates_df.select("payment_id", "previous_payment_id"), [(9, 1)]
    )


def test_smaller_sample_is_prefix_of_larger_sample_with_same_seed(spark, realistic):
    def sample(k, seed):
        return sorted(
            analytics.top_k_random_requests(spark, realistic, k=k, seed=seed).collect()
        )

    assert sample(5, 1) == sample(50, 1)[:5] != sample(5, 2)
