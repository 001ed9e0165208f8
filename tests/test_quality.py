"""Test that each data quality check passes on clean tables and detects an injected error."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginkit import quality, views
from marginkit.quality.report import check_views
from marginkit.sources.tables import open_tables
from marginkit.views.monthly import with_event_summaries
from tests.compare import assert_same_rows
from tests.datasets import CLEAN_AS_OF, MICROSECOND, at, clean_tables

VIOLATION_QUERIES = [
    quality.required_value_violations,
    quality.primary_key_violations,
    quality.unique_value_violations,
    quality.foreign_key_violations,
    quality.check_rule_violations,
    quality.enum_and_width_violations,
]
# Maps each orphan check to the (table, column) of its foreign key.
FOREIGN_KEY_CHECKS = {
    "orphan_plan_price_plan_id": ("plan_price", "plan_id"),
    "orphan_subscription_user_account_id": ("user_subscription", "user_account_id"),
    "orphan_subscription_plan_price_id": ("user_subscription", "plan_price_id"),
    "orphan_payment_subscription_id": ("payment", "subscription_id"),
    "orphan_document_metadata_user_account_id": (
        "document_metadata",
        "user_account_id",
    ),
    "orphan_document_metadata_document_setting_id": (
        "document_metadata",
        "document_setting_id",
    ),
    "orphan_ai_request_user_account_id": ("ai_request", "user_account_id"),
    "orphan_ai_request_document_metadata_id": ("ai_request", "document_metadata_id"),
    "orphan_ad_impression_user_account_id": ("ad_impression", "user_account_id"),
}


@pytest.fixture
def failures(spark, export):
    """Return a function that duplicates every event in the tables and reports failed checks."""

    def get_failed_checks(tables):
        duplicated = {
            name: tables[name] * 2
            for name in ("payment", "ai_request", "ad_impression")
        }
        rows = quality.quality_report(
            spark, export(tables | duplicated), as_of=CLEAN_AS_OF
        ).collect()
        assert rows == sorted(rows)
        return dict(rows)

    return get_failed_checks


def test_clean_tables_pass_all_44_checks(spark, clean):
    counts = dict(quality.all_quality_checks(spark, clean, as_of=CLEAN_AS_OF).collect())
    assert len(counts) == 44 and not any(counts.values())


@pytest.mark.parametrize("listing", VIOLATION_QUERIES)
def test_clean_tables_have_no_constraint_violations(spark, clean, listing):
    assert listing(spark, clean).collect() == []


def test_detects_orphaned_foreign_keys(failures):
    tables = clean_tables()
    for table, column in FOREIGN_KEY_CHECKS.values():
        tables[table][0][column] = 999
    # The second request now references a document owned by a different user.
    assert failures(tables) == dict.fromkeys(
        [*FOREIGN_KEY_CHECKS, "ai_request_user_document_owner_mismatch"], 1
    )


def test_null_foreign_keys_fail_null_and_orphan_checks(failures):
    tables = clean_tables()
    for table, column in FOREIGN_KEY_CHECKS.values():
        tables[table][0][column] = None
    null_checks = [
        "null_plan_price_plan_id",
        "null_subscription_required_columns",
        "null_payment_subscription_id",
        "null_document_metadata_required_columns",
        "null_ai_request_required_columns",
        "null_ad_impression_user_account_id",
        # The null user ID has one active month, which matches no row in the profitability view.
        "vw_monthly_user_profitability_missing_source_keys",
    ]
    assert failures(tables) == dict.fromkeys([*FOREIGN_KEY_CHECKS, *null_checks], 1)


def test_detects_invalid_values_and_dates(failures):
    tables = clean_tables()
    early_date = at("2023-01-01")
    tables["plan_price"][0].update(price=Decimal(-1), currency_code="usd")
    tables["payment"][0].update(amount=Decimal(-1), currency_code="USD\n")
    tables["ai_request"][0]["context_length"] = -1
    tables["document_metadata"][0].update(word_count=-1, last_modified_date=early_date)
    tables["user_account"][0]["last_login_date"] = early_date
    tables["user_subscription"][2].update(
        plan_end_date=at("2024-03-01"), next_renewal=early_date
    )
    tables["user_subscription"][3]["next_renewal"] = at("2024-03-15") - MICROSECOND
    tables["user_subscription"][4]["next_renewal"] = at("2024-03-15")
    assert failures(tables) == {
        "negative_plan_price": 1,
        "negative_payment_amount": 1,
        "negative_ai_context_length": 1,
        "negative_document_word_count": 1,
        "user_last_login_before_created": 1,
        "document_last_modified_before_created": 1,
        "subscription_end_not_after_start": 1,
        "subscription_renewal_before_start": 1,
        "subscription_renewal_in_the_past": 2,
        "invalid_plan_price_currency_code": 1,
        "invalid_payment_currency_code": 1,
        "payment_currency_mismatch_plan_currency": 1,
    }


def test_detects_inconsistent_catalog(failures):
    tables = clean_tables()
    tables["plan_feature"][0]["monthly_limit"] = -1
    tables["plan_feature"][1].update(is_enabled=False, daily_limit=5)
    tables["plan_price"] += [
        {**tables["plan_price"][2], "plan_price_id": i} for i in (8, 9)
    ]
    tables["plan_price"][1]["is_enabled"] = False
    tables["service_plan"][1]["is_active"] = False
    assert failures(tables) == {
        "plan_feature_negative_limits": 1,
        "plan_feature_disabled_with_limits": 1,
        "multiple_enabled_plan_price_per_interval": 1,
        "subscription_on_disabled_plan_price": 2,
        "subscription_on_inactive_plan": 3,
    }


def test_detects_cross_row_and_cross_table_violations(failures):
    tables = clean_tables()
    subscriptions = tables["user_subscription"]
    free_subscription = {**subscriptions[0], "plan_price_id": 1}
    subscriptions += [{**free_subscription, "subscription_id": i} for i in (8, 9)]
    adjacent_period = {
        "plan_start_date": at("2024-04-01"),
        "plan_end_date": at("2024-05-01"),
    }
    subscriptions += [{**subscriptions[2], "subscription_id": 10, **adjacent_period}]
    tables["payment"][3]["payment_date"] += MICROSECOND
    tables["ai_request"][0]["document_metadata_id"] = 2
    tables["ai_request"][2]["request_time"] = at("2024-01-14")
    tables["ad_impression"][0]["user_account_id"] = 2
    assert failures(tables) == {
        "user_has_multiple_subscriptions": 2,
        "overlapping_active_subscriptions_per_user": 3,
        "payment_outside_subscription_period": 1,
        "ai_request_user_document_owner_mismatch": 1,
        "ai_request_before_document_created": 1,
        "ad_events_for_paid_users": 1,
        "ai_requests_for_free_users": 4,
    }


def test_detects_corrupted_views(spark, clean):
    profit_df = views.monthly_user_profitability(spark, clean)
    cost_df = views.monthly_ai_cost_by_user(spark, clean)
    plan_revenue_df = views.monthly_revenue_by_plan(spark, clean)
    incorrect_profit_df = profit_df.where("user_account_id = 1").withColumn(
        "estimated_profit", F.expr("estimated_profit + 0.0001")
    )
    counts = check_views(
        profitability=profit_df.where("user_account_id < 3").union(incorrect_profit_df),
        subscription_revenue=views.monthly_subscription_revenue_by_user(spark, clean),
        ad_revenue=views.monthly_ad_revenue_by_user(spark, clean),
        ai_cost=cost_df.union(cost_df),
        revenue_by_plan=plan_revenue_df.union(
            plan_revenue_df.where("billing_interval = 'yearly'")
        ),
    )
    assert dict(counts.collect()) == {
        "vw_monthly_user_profitability_missing_source_keys": 4,
        "vw_monthly_user_profitability_duplicate_grain": 1,
        "vw_monthly_user_profitability_math_mismatch": 1,
        "vw_monthly_ai_cost_by_user_duplicate_grain": 2,
        "vw_monthly_revenue_by_plan_duplicate_grain": 1,
    }


def test_summary_views_match_raw_views_without_scanning_events(spark, awkward):
    tables = with_event_summaries(open_tables(spark, awkward))
    since = date(2025, 3, 15)
    profitability = views.monthly_user_profitability
    for view in (
        views.monthly_ai_cost_by_user,
        views.monthly_ad_revenue_by_user,
        profitability,
    ):
        summary_view_df = view(spark, tables)
        assert_same_rows(summary_view_df, view(spark, awkward))
        files = " ".join(summary_view_df.inputFiles())
        assert "ai_request" not in files and "ad_impression" not in files
    assert_same_rows(
        *(profitability(spark, source, since=since) for source in (tables, awkward))
    )
