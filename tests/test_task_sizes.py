"""Test that large tables get enough tasks, even when Spark would choose fewer by byte size."""

from datetime import timedelta

import pytest

from marginkit import Store, open_tables, warehouse
from marginkit.cli import JOBS
from marginkit.definitions import load_definition
from marginkit.operators import skew
from tests.compare import assert_matches_sql, assert_same_rows, measured
from tests.datasets import at, clean_tables, make_records, write_export

EVENTS = 20_000
REPEATS = 500
ROWS_PER_TASK = 2_500
# Task sizes are estimated by sampling, so some tasks exceed the target row count.
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK


def ad_events() -> list[dict]:
    """Generate ad events: 25% for one account, 25% with a null user and 50% for unknown users."""
    start, hour = at("2024-01-01"), timedelta(hours=1)
    user_ids = ([3, None, 100 + n % 400, 100 + n % 400][n % 4] for n in range(EVENTS))
    rows = [
        (n, user_id, "impression", start + n * hour)
        for n, user_id in enumerate(user_ids)
    ]
    return make_records("ad_impression", rows + rows[:REPEATS])


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    tables = clean_tables() | {"ad_impression": ad_events()}
    return write_export(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def max_task_shuffle_records(spark, metrics) -> float:
    """Return the maximum number of shuffle records read by any task in the measured stages."""
    sc = spark.sparkContext
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    get_summary = sc._jsc.sc().statusStore().taskSummary
    summaries = [
        get_summary(stage.stageId(), stage.attemptId(), quantiles)
        for stage in metrics.stages
    ]
    return max(
        x.get().shuffleReadMetrics().readRecords().apply(0)
        for x in summaries
        if x.isDefined()
    )


@pytest.mark.parametrize(
    "name",
    [
        "maintain_live_views",
        "run_end_to_end",
        "setup_warehouse",
        "stream_ingest_ad_events",
        "column_profile",
        "cohort_lifetime_value",
        "monthly_company_profit",
        "monthly_user_profitability",
        "revenue_and_cost_per_plan",
        "revenue_and_cost_per_user",
        "top_loss_making_users",
        "profitability_per_segment",
    ],
)
def test_job_matches_sql_within_task_row_limit(spark, busy, target, name):
    kwargs = {"target": target} if name == "maintain_live_views" else {}
    with measured(spark) as metrics:
        assert_matches_sql(
            JOBS[name](spark, busy, **kwargs), load_definition(name), busy
        )
    assert max_task_shuffle_records(spark, metrics) < MAX_ROWS_PER_TASK


def test_activity_write_and_reload_stay_within_task_row_limit(spark, busy, target):
    tables = open_tables(spark, busy)
    with measured(spark) as metrics:
        with Store(spark, target).transaction() as transaction:
            for name in ("user_account", "document_setting", "ad_impression"):
                transaction.replace(name, tables.rows(name))
        counts = warehouse.reload_activity_tables(
            spark, tables, target=target
        ).collect()
    assert ("ad_impression", EVENTS, EVENTS // 4, EVENTS * 3 // 4) in counts
    assert max_task_shuffle_records(spark, metrics) < MAX_ROWS_PER_TASK


def test_deduplicates_hot_key_within_task_row_limit(spark, export):
    events = ad_events()
    tables = open_tables(
        spark, export({"ad_impression": events + events[1:2] * EVENTS})
    )
    with measured(spark) as metrics:
        assert_same_rows(
            tables.rows("ad_impression"), {tuple(row.values()) for row in events}
        )
    assert max_task_shuffle_records(spark, metrics) < MAX_ROWS_PER_TASK


def test_batch_with_heavily_duplicated_event_is_shuffled_once(spark, export):
    name = "stream_ingest_ad_events"
    events = ad_events()
    export_dir = export(
        clean_tables() | {"ad_impression": events + events[:1] * EVENTS}
    )
    with measured(spark) as metrics:
        result_df = JOBS[name](spark, export_dir)
    assert metrics.rows_shuffled < 1.5 * EVENTS
    assert_matches_sql(result_df, load_definition(name), export_dir)


def test_refresh_and_audit_stay_within_task_row_limit(spark, busy, target):
    with measured(spark) as metrics:
        for load in ("first", "second"):
            result_df = warehouse.refresh_profitability_table(
                spark, busy, target=target, load=load
            )
    assert max_task_shuffle_records(spark, metrics) < MAX_ROWS_PER_TASK
    expected_sql = f"""SELECT *, estimated_profit AS previous_profit
        FROM ({load_definition("monthly_user_profitability")}) WHERE user_account_id IS NOT NULL"""
    assert_matches_sql(result_df, expected_sql, busy)
