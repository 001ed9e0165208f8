"""Streams end at the batch result, whatever the batches, the arrival order and the restarts."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginkit import Store, streaming, warehouse
from marginkit.definitions import load_definition
from marginkit.sources.schema import SPECS
from marginkit.streaming.ai_requests import MonthlyAiCost
from marginkit.warehouse.backup import back_up, restore
from tests.compare import assert_matches_sql, assert_same_rows, measured
from tests.datasets import (
    MICROSECOND,
    at,
    edge_case_tables,
    clean_tables,
    append_export_file,
    make_records,
)

STREAMED_TABLES = {
    "stream_monthly_ai_cost": "ai_request",
    "stream_ai_budget_alerts": "ai_request",
    "stream_ai_sessions": "ai_request",
    "stream_ingest_ad_events": "ad_impression",
    "stream_click_attribution": "ad_impression",
    "stream_daily_revenue_by_plan": "payment",
}
MIDNIGHT = at("2025-02-01")
MINUTE = timedelta(minutes=1)


@pytest.fixture
def feed(spark, export, target):
    """Deliver some rows, run a job until it has caught up, and return its result."""
    folder = export({})

    def run(job, *rows):
        table = STREAMED_TABLES[job.__name__]
        append_export_file(folder, table, make_records(table, rows))
        return job(spark, folder, target=target)

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_overlapping_batches_with_a_stop(
    spark, export, target, stop_before_commit, name
):
    tables = edge_case_tables(4)
    table = STREAMED_TABLES[name]
    job = getattr(streaming, name)
    rows = tables[table]
    folder = export(tables | {table: tables[table][:400]})
    job(spark, folder, target=target)

    append_export_file(folder, table, rows[300:420])
    stop_before_commit()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, folder, target=target)

    append_export_file(folder, table, rows[410:])
    assert_matches_sql(job(spark, folder, target=target), load_definition(name), folder)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_old_files_and_the_ends_of_the_calendar_are_taken_in(
    spark, export, target, name
):
    tables = clean_tables()
    spec = SPECS[STREAMED_TABLES[name]]
    job = getattr(streaming, name)
    folder = export(tables)
    sixty_days_ago = time.time() - 60 * 86_400
    job(spark, folder, target=target)
    moments = [datetime.min, datetime.min + MINUTE, at("9999-12-31 23:59:59")]
    late = [
        row | {spec.key[0]: 100 + n, spec.event_time: moment, "context_length": 60_000}
        for n, (row, moment) in enumerate(product(tables[spec.name], moments))
    ]
    os.utime(
        append_export_file(folder, spec.name, late), (sixty_days_ago, sixty_days_ago)
    )
    assert_matches_sql(job(spark, folder, target=target), load_definition(name), folder)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_a_small_batch_reads_and_writes_little_of_its_month(
    spark, export, target, name
):
    tables = clean_tables()
    spec = SPECS[STREAMED_TABLES[name]]
    job = getattr(streaming, name)
    size, store = 120_000, Store(spark, target)

    def event(n):
        moment = MIDNIGHT + n * timedelta(days=27) / size
        return tables[spec.name][n % 3] | {spec.key[0]: n, spec.event_time: moment}

    def files():
        snapshot = store.snapshot()
        folders = [
            folder for table in snapshot.names for folder in snapshot.folders(table)
        ]
        return {file for folder in folders for file in Path(folder).glob("*.parquet")}

    folder = export(tables | {spec.name: list(map(event, range(size)))})
    job(spark, folder, target=target)
    before = files()
    append_export_file(folder, spec.name, [event(size), event(size + 1)])
    with measured(spark) as work:
        job(spark, folder, target=target)
    assert 0 < work.rows_read < size / 4
    assert before < files()
    assert sum(pq.read_metadata(file).num_rows for file in files() - before) < 10


def test_a_batch_replayed_after_its_commit_adds_nothing(spark, awkward, target):
    class StopsAfterCommit(MonthlyAiCost):
        def _process(self, batch, batch_id):
            super()._process(batch, batch_id)
            raise InterruptedError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        StopsAfterCommit(spark, target).catch_up(awkward)
    result = MonthlyAiCost(spark, target).catch_up(awkward)
    assert_matches_sql(result, load_definition("monthly_ai_cost_by_user"), awkward)


def test_a_stream_makes_up_for_what_a_restore_undid(spark, feed, target, tmp_path):
    def requests_after(i):
        result = feed(
            streaming.stream_monthly_ai_cost, (i, 7, None, "rewrite", 0, MIDNIGHT)
        )
        return result.first().total_requests

    assert requests_after(1) == 1
    backup = back_up(spark, Store(spark, target), str(tmp_path / "backups"))
    assert requests_after(2) == 2
    restore(spark, backup, target)
    assert requests_after(3) == 3


def test_a_running_stream_keeps_its_table_current_and_its_ledger_compact(
    spark, export, target
):
    folder = export({})
    job = MonthlyAiCost(spark, target)
    job.max_pieces = job.retained_batches = 1
    query = job.start(folder, every="1 second", files_per_batch=1)
    try:
        for requests in (1, 2):
            row = (requests, 7, None, "rewrite", 0, MIDNIGHT)
            append_export_file(folder, "ai_request", make_records("ai_request", [row]))
            query.processAllAvailable()
            assert job.present(job.store.snapshot()).first().total_requests == requests
            assert len(job.store.snapshot().folders(job.ledger)) == 1
            assert len(list(Path(target).rglob("month=*"))) == len(
                job.store.snapshot().names
            )
    finally:
        query.stop()


def test_a_late_request_joins_two_sessions_across_a_month_end(feed):
    def request(i, document, minutes):
        return i, 7, document, "rewrite", 0, MIDNIGHT + minutes * MINUTE

    job = streaming.stream_ai_sessions
    assert (
        feed(job, request(1, 1, -500), request(2, 1, -30), request(3, 2, 30)).count()
        == 3
    )
    alone = MIDNIGHT - 500 * MINUTE
    assert_same_rows(
        feed(job, request(4, 1, 0)),
        [
            (7, alone, alone, 1, 1, Decimal("0.01")),
            (7, MIDNIGHT - 30 * MINUTE, MIDNIGHT + 30 * MINUTE, 3, 2, Decimal("0.03")),
        ],
    )


def test_late_requests_move_and_withdraw_an_alert(feed):
    def alerts_after(i, characters, minutes):
        row = (i, 7, None, "rewrite", characters, MIDNIGHT + minutes * MINUTE)
        alerts = feed(streaming.stream_ai_budget_alerts, row).collect()
        return [
            (alert.budget, alert.ai_request_id, alert.requests_so_far)
            for alert in alerts
        ]

    assert alerts_after(1, 99_000, 30) == [(1, 1, 1)]
    assert alerts_after(2, -2_000, 20) == []
    assert alerts_after(3, 100_000, 25) == [(1, 3, 2)]


def test_late_impressions_explain_a_click_in_the_next_month(feed):
    def match_after(i, kind, time):
        (click,) = feed(
            streaming.stream_click_attribution, (i, 7, kind, time)
        ).collect()
        return click.impression_id

    click_time = MIDNIGHT + 5 * MINUTE
    assert match_after(1, "click", click_time) is None
    assert match_after(2, "impression", click_time - 10 * MINUTE - MICROSECOND) is None
    assert match_after(3, "impression", click_time - 10 * MINUTE) == 3
    # This event has the click matched again, but is too far away to bring its impression along.
    assert match_after(4, "impression", click_time + 12 * MINUTE) == 3
    assert match_after(5, "impression", click_time) == 5


def test_ingest_continues_a_loaded_warehouse(spark, export, target):
    folder = export(clean_tables())
    warehouse.setup_warehouse(spark, folder, target=target)
    events = [(8, 3, "click", MIDNIGHT), (9, 99, "hover", MIDNIGHT)]
    append_export_file(folder, "ad_impression", make_records("ad_impression", events))
    streaming.stream_ingest_ad_events(spark, folder, target=target)
    store = Store(spark, target)
    assert sorted(row[0] for row in store.read("ad_impression").collect()) == list(
        range(1, 9)
    )
    (rejected,) = store.read("ad_impression_quarantine").collect()
    assert rejected.reasons == ["enum:event_type", "no_parent:user_account_id"]
