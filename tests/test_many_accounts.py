"""Joins and aggregations by account use multiple tasks even with one shuffle partition set."""

import re
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginkit import Store, open_tables, warehouse
from marginkit.analytics import profitability, usage
from marginkit.cli import JOBS
from marginkit.definitions import load_definition
from marginkit.operators import skew
from marginkit.sources.schema import USER_ACCOUNT
from marginkit.sources.scratch import materialize
from marginkit.warehouse.admission import validate_constraints
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    measured,
    get_physical_plan,
)
from tests.datasets import at, clean_tables, make_records, write_export
from tests.test_task_sizes import max_task_shuffle_records

ACCOUNTS, ROWS_PER_TASK = 8_000, 2_000
MAX_TASK_ROWS = ACCOUNTS * 3 // 4


def generate_many_accounts() -> dict[str, list[dict]]:
    """Generate accounts with payments, usage and ads across months, plus some duplicate events."""
    tables = clean_tables()
    for n in range(100, 100 + ACCOUNTS):
        start = at("2024-01-01") + timedelta(minutes=10 * n)
        end = start + timedelta(days=31)
        impression_time = start + timedelta(days=62)
        rows = {
            "user_account": (n, f"u{n}", f"u{n}@example.com", "x", None, start, end),
            "user_subscription": (n, n, 1 + n % 3, start, end, end, "active"),
            "payment": (n, n, Decimal(n) / 100, "USD", start, "succeeded"),
            "document_metadata": (n, n, 1, start, end, n),
            "ai_request": (n, n, n + (n % 50 == 0), "rewrite", n, end),
            "ad_impression": (n, n if n % 4 else None, "impression", impression_time),
        }
        for name, row in rows.items():
            tables[name] += make_records(name, [row])
    for name in ("payment", "ai_request", "ad_impression"):
        tables[name] += tables[name][:200]
    return tables


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("crowd"), generate_many_accounts())


@pytest.fixture(autouse=True)
def one_partition(monkeypatch, settings):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def assert_exact_in_small_tasks(spark, job_name: str, folder: str) -> None:
    with measured(spark) as metrics:
        assert_matches_sql(
            JOBS[job_name](spark, open_tables(spark, folder)),
            load_definition(job_name),
            folder,
        )
    assert max_task_shuffle_records(spark, metrics) < MAX_TASK_ROWS


def test_quality_checks_join_parent_tables_with_bounded_task_size(spark, crowd):
    assert_exact_in_small_tasks(spark, "ai_request_document_mismatches", crowd)


def test_quality_checks_salt_hot_key_to_bound_task_size(spark, export):
    tables = generate_many_accounts()
    requests = tables["ai_request"]
    hot_rows = [
        row | {"document_metadata_id": 1}
        for row in requests
        if row["ai_request_id"] % 3
    ]
    tables["ai_request"] = hot_rows + [
        row for row in requests if not row["ai_request_id"] % 3
    ]
    folder = export(tables)
    job_name = "ai_request_document_mismatches"
    with measured(spark) as metrics:
        assert_matches_sql(
            JOBS[job_name](spark, folder), load_definition(job_name), folder
        )
    assert max_task_shuffle_records(spark, metrics) < ACCOUNTS


def test_load_detects_unique_violations_with_bounded_task_size(spark, export, clean):
    accounts = generate_many_accounts()["user_account"][5:]
    accounts[0]["email"], accounts[2]["username"] = accounts[1]["email"], "u1"
    df = open_tables(spark, export({"user_account": accounts + accounts[:9]})).raw(
        "user_account"
    )

    def get_rejected_ids(existing) -> set[int]:
        with validate_constraints(
            df, USER_ACCOUNT, open_tables(spark, existing)
        ) as validated:
            return {
                row.user_account_id
                for row in validated.where("size(reasons) > 0").collect()
            }

    with measured(spark) as metrics:
        assert get_rejected_ids({"user_account": df.limit(0)}) == {100, 101}
    assert max_task_shuffle_records(spark, metrics) < MAX_TASK_ROWS
    assert get_rejected_ids(clean) == {100, 101, 102}


def test_refresh_writes_large_month_partition_from_multiple_tasks(spark, crowd, target):
    warehouse.refresh_profitability_table(spark, crowd, target=target)
    stored_df = Store(spark, target).read("monthly_user_profitability")
    (max_file_rows,) = (
        stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()
    )
    assert max_file_rows < 1.5 * ROWS_PER_TASK


def test_cohorts_join_monthly_totals_with_bounded_task_size(spark, crowd, monkeypatch):
    totals = materialize(profitability.user_month_totals(open_tables(spark, crowd)))
    monkeypatch.setattr(profitability, "user_month_totals", lambda tables: totals)
    assert_exact_in_small_tasks(spark, "cohort_lifetime_value", crowd)


def test_refresh_has_bounded_task_size_and_stable_checksums(
    spark, crowd, target, monkeypatch
):
    with measured(spark) as metrics:
        warehouse.refresh_profitability_table(spark, crowd, target=target, load="first")
    assert max_task_shuffle_records(spark, metrics) < MAX_TASK_ROWS
    initial_folders = (
        Store(spark, target).snapshot().folders("monthly_user_profitability")
    )
    monkeypatch.undo()
    table = warehouse.refresh_profitability_table(
        spark, crowd, target=target, load="second"
    )
    assert (
        Store(spark, target).snapshot().folders("monthly_user_profitability")
        == initial_folders
    )
    expected_sql = f"""SELECT *, estimated_profit AS previous_profit
        FROM ({load_definition("monthly_user_profitability")}) WHERE user_account_id IS NOT NULL"""
    assert_matches_sql(table, expected_sql, crowd)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_lifetime_value",
        "monthly_user_profitability",
        "revenue_and_cost_per_user",
        "monthly_company_profit",
        "revenue_and_cost_per_plan",
        "top_loss_making_users",
    ],
)
def test_report_on_many_accounts_matches_sql_with_bounded_task_size(spark, crowd, name):
    assert_exact_in_small_tasks(spark, name, crowd)


def test_task_size_is_bounded_when_payments_skew_to_one_account(spark, export):
    tables = generate_many_accounts()
    for subscription in tables["user_subscription"]:
        subscription["user_account_id"] = 1
    assert_exact_in_small_tasks(spark, "monthly_company_profit", export(tables))


def test_segments_aggregate_account_usage_with_bounded_task_size(spark, crowd):
    with measured(spark) as metrics:
        totals = usage.account_usage(open_tables(spark, crowd)).where(
            "user_account_id >= 100"
        )
        assert_same_rows(totals, [(n, 1, n, 1, n) for n in range(100, 100 + ACCOUNTS)])
    assert max_task_shuffle_records(spark, metrics) < MAX_TASK_ROWS
    job_name = "profitability_per_segment"
    assert_matches_sql(JOBS[job_name](spark, crowd), load_definition(job_name), crowd)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_lifetime_value",
        "revenue_and_cost_per_user",
        "top_loss_making_users",
        "monthly_company_profit",
        "monthly_user_profitability",
        "revenue_and_cost_per_plan",
        "profitability_per_segment",
    ],
)
def test_report_partitioned_by_account_matches_sql_on_edge_cases(
    spark, awkward, name, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    result = JOBS[name](spark, awkward)
    assert re.search(
        r"\(user_account_id#\w+, \d+\), REPARTITION_BY_NUM", get_physical_plan(result)
    )
    assert_matches_sql(result, load_definition(name), awkward)
