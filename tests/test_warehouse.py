"""Tests for warehouse loads, incremental updates and backups, including reruns and failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginkit import Store, analytics, open_tables, plans, views, warehouse
from marginkit.definitions import load_definition
from marginkit.sources.schema import ACTIVITY_TABLES, EVENT_TABLES, WAREHOUSE_TABLES
from marginkit.sources.tables import SchemaMismatchError
from marginkit.warehouse.backup import back_up, restore
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.datasets import (
    CLEAN_AS_OF,
    at,
    edge_case_tables,
    clean_tables,
    append_export_file,
)
from tests.test_quality import VIOLATION_QUERIES


def read_all_tables(store: Store) -> dict:
    snapshot = store.snapshot()
    return {name: sorted_rows(snapshot.read(name)) for name in snapshot.names}


def reasons(store: Store, table: str) -> list[tuple]:
    return sorted(
        (row[0], row.reasons) for row in store.read(f"{table}_quarantine").collect()
    )


@pytest.fixture(scope="module")
def loaded(spark, realistic, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("loaded"))
    warehouse.setup_warehouse(spark, realistic, target=store.root)
    return store


class TestSetup:
    @pytest.mark.parametrize("listing", VIOLATION_QUERIES)
    def test_loaded_tables_have_no_constraint_violations(self, spark, loaded, listing):
        assert listing(spark, loaded).collect() == []

    def test_current_profitability_lists_only_recent_partitions(self, spark, loaded):
        files = analytics.current_profitability(spark, loaded).inputFiles()
        event_files = [
            file for file in files for spec in EVENT_TABLES if f"/{spec.name}/" in file
        ]
        partitions = {Path(file).parent.name for file in event_files}
        assert min(partitions) == "month=2025-04-01"

    @pytest.mark.parametrize(
        "view", ["monthly_user_profitability", "monthly_revenue_by_plan"]
    )
    def test_month_filter_on_view_prunes_partitions(
        self, spark, settings, clean, target, view
    ):
        warehouse.setup_warehouse(spark, clean, target=target)
        job = getattr(views, view)
        store = Store(spark, target)
        march = date(2024, 3, 1)
        expected = job(spark, clean).where(f"month_ref = '{march}'").collect()
        # Corrupt all other event partitions so that the test fails if they are scanned.
        for spec in EVENT_TABLES:
            for file in Path(target, spec.name).rglob("*.parquet"):
                if file.parent.name != f"month={march}":
                    file.write_bytes(b"")
        assert_same_rows(
            spark.table(f"vw_{view}").where(f"month_ref = '{march}'"), expected
        )
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        assert_same_rows(
            job(spark, store, since=march, until=date(2024, 4, 1)), expected
        )

    def test_quarantine_records_reasons_and_cascades_to_child_rows(
        self, spark, export, target
    ):
        tables = clean_tables()
        store = Store(spark, target)
        tables["plan_price"][2].update(currency_code="EURO", billing_interval="annual")
        accounts = tables["user_account"]
        accounts += [accounts[0], {**accounts[3], "username": "twin", "email": None}]
        counts = warehouse.setup_warehouse(spark, export(tables), target=target)

        assert ("user_account", 7, 1, 2, 4) in sorted_rows(counts)
        assert reasons(store, "user_account") == [
            (4, ["required:email", "unique:primary_key"]),
            (4, ["unique:primary_key"]),
        ]
        bad_currency = ["width:currency_code", "ck_plan_price_currency_code_format"]
        assert reasons(store, "plan_price") == [
            (3, ["enum:billing_interval", *bad_currency])
        ]
        assert reasons(store, "user_subscription") == [
            (2, ["no_parent:plan_price_id"]),
            (4, ["no_parent:user_account_id"]),
        ]
        assert reasons(store, "payment") == [(2, ["no_parent:subscription_id"])]
        assert spark.table("vw_subscription_enriched").count() == 3

    def test_schema_mismatch_fails_the_load(self, spark, export, target):
        export_dir = export(clean_tables())
        (file,) = Path(export_dir, "payment.parquet").iterdir()
        payments = pq.read_table(file).drop_columns("currency_code")
        pq.write_table(
            payments.set_column(2, "amount", payments["amount"].cast("double")), file
        )
        with pytest.raises(
            SchemaMismatchError, match="amount is double.*currency_code is missing"
        ):
            warehouse.setup_warehouse(spark, export_dir, target=target)
        assert not Path(target).exists()
        with pytest.raises(SchemaMismatchError, match="currency_code is missing"):
            analytics.current_profitability(spark, export_dir)


class TestRuns:
    def test_rerun_skips_completed_load_until_export_changes(
        self, spark, export, target, stop_before_commit
    ):
        tables = clean_tables()
        store = Store(spark, target)
        source = export(tables)

        def run_and_verify():
            report = plans.run_end_to_end(
                spark, source, target=target, as_of=CLEAN_AS_OF
            ).collect()
            expected = analytics.current_profitability(spark, source, as_of=CLEAN_AS_OF)
            assert report == expected.collect()

        stop_before_commit()
        with pytest.raises(InterruptedError):
            run_and_verify()
        assert store.snapshot().names == []

        stop_before_commit(commits_allowed=1)
        with pytest.raises(InterruptedError):
            run_and_verify()
        first_load = store.snapshot()
        assert "quality_report" not in first_load

        run_and_verify()
        assert store.snapshot().folders("payment") == first_load.folders("payment")
        assert store.read("quality_report").collect() == []

        append_export_file(
            source, "payment", [{**tables["payment"][0], "payment_id": 9}]
        )
        run_and_verify()
        assert store.read("payment").count() == 5

    def test_revalidation_overwrites_both_reports(self, spark, awkward, clean, target):
        assert plans.validate_and_report(spark, awkward, target=target).count() > 30
        summary = plans.validate_and_report(
            spark, clean, target=target, as_of=CLEAN_AS_OF
        )
        monthly_counts = [
            ("2024-01", 1),
            ("2024-02", 1),
            ("2024-03", 3),
            ("2024-04", 1),
        ]
        assert_same_rows(summary.select("item", "row_count"), monthly_counts)


def test_activity_table_reload_is_atomic(
    spark, clean, export, target, stop_before_commit
):
    warehouse.setup_warehouse(spark, clean, target=target)
    store = Store(spark, target)
    tables = clean_tables()
    before = store.snapshot()
    tables["document_metadata"][0]["document_setting_id"] = None
    tables["ad_impression"][0]["user_account_id"] = 999
    tables["ad_impression"][1]["event_type"] = "hover"
    tables["ad_impression"] = tables["ad_impression"][:3] * 2
    activity_export = export({spec.name: tables[spec.name] for spec in ACTIVITY_TABLES})

    stop_before_commit()
    with pytest.raises(InterruptedError):
        warehouse.reload_activity_tables(spark, activity_export, target=target)
    assert_same_rows(
        warehouse.reload_activity_tables(spark, activity_export, target=target),
        [
            ("document_metadata", 2, 1, 1),
            ("ai_request", 3, 1, 2),
            ("ad_impression", 7, 2, 1),
        ],
    )
    assert_same_rows(
        warehouse.reload_activity_tables(spark, activity_export, target=target),
        [
            ("document_metadata", 1, 1, 1),
            ("ai_request", 1, 1, 2),
            ("ad_impression", 2, 2, 1),
        ],
    )
    assert reasons(store, "ai_request") == [
        (i, ["no_parent:document_metadata_id"]) for i in (1, 2)
    ]
    other_tables = [
        spec.name for spec in WAREHOUSE_TABLES if spec not in ACTIVITY_TABLES
    ]
    assert store.snapshot().fingerprint(other_tables) == before.fingerprint(
        other_tables
    )


def test_overlapping_payment_batches_are_deduplicated(
    spark, export, target, stop_before_commit
):
    tables = edge_case_tables(2)
    store = Store(spark, target)
    first_batch = export(tables | {"payment": tables["payment"][:700]})
    second_batch = export(tables | {"payment": tables["payment"][400:]})
    warehouse.append_payments(spark, first_batch, target=target)
    initial_folders = store.snapshot().folders("payment")
    stop_before_commit()
    with pytest.raises(InterruptedError):
        warehouse.append_payments(spark, second_batch, target=target)
    for batch in (second_batch, first_batch, second_batch):
        outcomes = warehouse.append_payments(spark, batch, target=target)
        assert_matches_sql(outcomes, load_definition("append_payments"), export(tables))
    assert set(initial_folders) < set(store.snapshot().folders("payment"))


def test_event_with_null_timestamp_is_quarantined_once(spark, export, target):
    tables = clean_tables()
    tables["payment"][0]["payment_date"] = None
    warehouse.setup_warehouse(spark, export(tables), target=target)
    outcomes = warehouse.append_payments(spark, export(tables), target=target)
    assert_same_rows(
        outcomes.groupBy("outcome").sum("payments"),
        [("loaded", 3), ("required:payment_date", 1)],
    )


class TestChanges:
    def test_merge_handles_out_of_order_and_replayed_batches(
        self, spark, export, target
    ):
        tables = edge_case_tables(2)
        changes = sorted(
            tables["subscription_change"], key=lambda change: change["changed_at"]
        )
        for batch in (
            changes[500:],
            changes[:200],
            [],
            changes[100:600],
            changes[:200],
        ):
            source = export(tables | {"subscription_change": batch})
            current = warehouse.merge_subscription_changes(spark, source, target=target)
        assert_matches_sql(
            current, load_definition("merge_subscription_changes"), export(tables)
        )
        invalid_ids = {
            change["change_id"]
            for change in changes
            if change["subscription_id"] is None or change["change_type"] == "UPDATE"
        }
        quarantined = reasons(Store(spark, target), "subscription_change")
        assert [change_id for change_id, _ in quarantined] == sorted(invalid_ids)

    def test_late_arriving_update_does_not_restore_deleted_row(
        self, spark, export, target
    ):
        tables = clean_tables()
        store = Store(spark, target)
        delete = dict(change_id=1, change_type="delete", changed_at=at("2024-05-02"))
        update = dict(change_id=2, change_type="update", changed_at=at("2024-05-01"))
        january_folders = []
        for change in (
            {"subscription_id": 1} | delete,
            tables["user_subscription"][0] | update,
        ):
            source = export(tables | {"subscription_change": [change]})
            current = warehouse.merge_subscription_changes(spark, source, target=target)
            assert sorted(row.subscription_id for row in current.collect()) == [
                2,
                3,
                4,
                5,
            ]
            january_folders += store.snapshot().folders(
                "user_subscription", [date(2024, 1, 1)]
            )
        assert january_folders[0] == january_folders[1]


def test_refreshed_table_matches_view_after_each_load(
    spark, export, target, stop_before_commit
):
    tables, previous_profits = edge_case_tables(3), {}

    def export_partial_events(fraction):
        """Export all tables, keeping only the given fraction of events, lowest IDs first.

        Event times are not ordered by ID, so most events arrive late.
        """
        events = {}
        for spec in EVENT_TABLES:
            rows = sorted(tables[spec.name], key=lambda row: row[spec.key[0]])
            events[spec.name] = rows[: int(len(rows) * fraction)]
        return export(tables | events)

    for source in map(export_partial_events, (0.3, 0.35, 1)):
        stop_before_commit()
        with pytest.raises(InterruptedError):
            warehouse.refresh_profitability_table(spark, source, target=target)
        view = views.monthly_user_profitability(spark, source).where(
            "user_account_id IS NOT NULL"
        )
        rows = view.collect()
        for _ in range(2):
            stored = warehouse.refresh_profitability_table(spark, source, target=target)
            assert_same_rows(
                stored, [(*row, previous_profits.get(row[:2])) for row in rows]
            )
        previous_profits = {row[:2]: row.estimated_profit for row in rows}


class TestRefresh:
    def test_named_empty_load_updates_previous_profit_but_replay_does_not(
        self, spark, clean, target
    ):
        def refresh(load):
            df = warehouse.refresh_profitability_table(
                spark, clean, target=target, load=load
            )
            return [(row.previous_profit, row.estimated_profit) for row in df.collect()]

        assert [previous for previous, _ in refresh("first") + refresh("first")] == [
            None
        ] * 14
        assert [previous == current for previous, current in refresh("second")] == [
            True
        ] * 7

    def test_recomputes_profit_for_late_low_ids_and_updated_rows(
        self, spark, export, target
    ):
        tables = clean_tables()
        store = Store(spark, target)
        warehouse.refresh_profitability_table(spark, export(tables), target=target)
        april = store.snapshot().folders(
            "monthly_user_profitability", [date(2024, 4, 1)]
        )
        tables["ai_request"].append(tables["ai_request"][0] | {"ai_request_id": 0})
        tables["ad_impression"][4]["impression_date"] = at("2024-02-02")
        tables["user_subscription"][1]["user_account_id"] = 5
        updated_export = export(tables)
        stored = warehouse.refresh_profitability_table(
            spark, updated_export, target=target
        )
        view = views.monthly_user_profitability(spark, updated_export)
        assert_same_rows(stored.drop("previous_profit"), view)
        assert (
            store.snapshot().folders("monthly_user_profitability", [date(2024, 4, 1)])
            == april
        )


def test_events_are_partitioned_by_month_and_sorted_by_owner_and_time(
    spark, awkward, target
):
    warehouse.write_month_partitioned(spark, awkward, target=target)
    for spec in EVENT_TABLES:
        stored = Store(spark, target).read(spec.name)
        assert_same_rows(stored, open_tables(spark, awkward).raw(spec.name).distinct())
        for file in Path(target, spec.name).rglob("*.parquet"):
            rows = [
                (r[spec.owner], r[spec.event_time])
                for r in pq.read_table(file).to_pylist()
            ]
            assert rows == sorted(rows, key=lambda row: (row[0] is not None, *row))
            assert {f"month={event_time:%Y-%m}-01" for _, event_time in rows} == {
                file.parent.name
            }


class TestBackup:
    def test_round_trip_preserves_raw_tables(self, spark, awkward, tmp_path, target):
        store = Store(spark, target)
        source = open_tables(spark, awkward)
        with store.transaction() as transaction:
            transaction.replace("stale", spark.range(1))
        restore(spark, back_up(spark, awkward, str(tmp_path)), target)
        assert store.snapshot().names == sorted(spec.name for spec in WAREHOUSE_TABLES)
        for name in store.snapshot().names:
            assert store.read(name).dtypes == source.raw(name).dtypes
            assert_same_rows(store.read(name), source.raw(name))
            assert all(target in file for file in store.read(name).inputFiles())
        # Duplicate rows are restored too, so reports must still deduplicate them.
        assert_same_rows(
            *[views.monthly_ai_cost_by_user(spark, s) for s in (store, awkward)]
        )

    def test_preserves_partition_layout_and_earlier_backups(
        self, spark, awkward, tmp_path
    ):
        original = Store(spark, tmp_path / "original")
        restored = Store(spark, tmp_path / "copy")
        warehouse.append_payments(spark, awkward, target=original.root)
        backups = [
            back_up(spark, original, str(tmp_path / "backups")) for _ in range(2)
        ]
        assert backups[0] < backups[1]
        restore(spark, backups[0], restored.root)
        assert read_all_tables(restored) == read_all_tables(original)
        assert restored.snapshot().months("payment") == original.snapshot().months(
            "payment"
        )

    def test_restore_rejects_incomplete_backup(
        self, spark, clean, tmp_path, stop_before_commit
    ):
        stop_before_commit()
        with pytest.raises(InterruptedError):
            back_up(spark, clean, str(tmp_path))
        (incomplete_backup,) = tmp_path.iterdir()
        for backup in (incomplete_backup, tmp_path / "absent"):
            with pytest.raises(FileNotFoundError):
                restore(spark, str(backup), str(tmp_path / "target"))
        assert not (tmp_path / "target").exists()
