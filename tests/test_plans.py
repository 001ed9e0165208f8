"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from marginkit import Store, analytics, quality, views, warehouse
from tests.compare import get_physical_plan


def get_table_scan(df, table: str) -> str:
    (scan,) = [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table}.parquet" in line
    ]
    return scan


@pytest.fixture(autouse=True)
def at_scale(settings):
    """Disable automatic broadcast joins to get the plans that large tables would produce."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def test_report_pushes_down_filters_and_prunes_columns(spark, clean):
    report = analytics.current_profitability(spark, clean)
    for table in ("payment", "ai_request", "ad_impression"):
        assert re.search(
            r"GreaterThanOrEqual\(\w+,2025-04-01T00:00\)", get_table_scan(report, table)
        )
    assert "EqualTo(payment_status,succeeded)" in get_table_scan(report, "payment")
    assert "request_type" not in get_table_scan(report, "ai_request")
    assert "password_hash" not in get_table_scan(report, "user_account")


def test_only_plan_catalog_tables_are_broadcast(spark, clean):
    plan = get_physical_plan(views.subscription_enriched(spark, clean))
    assert sorted(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) == [
        "plan_id",
        "plan_price_id",
    ]


def test_loaded_events_are_shuffled_once(spark, clean, target):
    warehouse.write_month_partitioned(spark, clean, target=target)
    plan = get_physical_plan(
        views.monthly_ad_revenue_by_user(spark, Store(spark, target))
    )
    assert plan.count("Exchange") == 1


def test_quality_checks_scan_table_once(spark, clean):
    plan = get_physical_plan(quality.orphan_and_null_checks(spark, clean))
    assert plan.count("/ai_request.parquet") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, clean):
    plan = get_physical_plan(analytics.top_loss_making_users(spark, clean))
    assert re.search("WindowGroupLimit.*Partial", plan)
