"""Tests that incremental loads, CDC events and renewals update a warehouse and its views."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from marginkit import Store, open_tables, warehouse
from marginkit.definitions import load_definition
from marginkit.sources.schema import WAREHOUSE_TABLES
from marginkit.warehouse.accounts import look_up_account
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb, measured
from tests.datasets import CLEAN_AS_OF, at, edge_case_tables, clean_tables
from tests.test_quality import VIOLATION_QUERIES

TABLE_NAMES = [spec.name for spec in WAREHOUSE_TABLES]


def expected_delivery_log(batches, export_dir):
    """Compute the expected load log by inserting each batch row by row."""
    check_types = ("required_value", "check_rule", "enum_and_width")
    violation_queries = [
        f"SELECT table_name, row_key FROM ({load_definition(f'{k}_violations')})"
        for k in check_types
    ]
    invalid_keys = set(
        connect_duckdb(export_dir).sql(" UNION ".join(violation_queries)).fetchall()
    )
    stored = {name: [] for name in TABLE_NAMES}
    seen_keys = set()
    log = []

    def get_row_key(spec, row):
        return spec.name, ":".join(str(row[name]) for name in spec.key)

    def get_unique_keys(spec, row):
        rules = [rule for rule in spec.unique if row.get(rule.among, True)]
        unique_keys = {
            (rule.name, *[row[name] for name in rule.columns]) for rule in rules
        }
        return {value for value in unique_keys if None not in value}

    for batch_number, batch in enumerate(batches, start=1):
        for spec in WAREHOUSE_TABLES:
            rows_by_key = {get_row_key(spec, row): row for row in batch[spec.name]}
            new_rows = {
                key: row for key, row in rows_by_key.items() if key not in seen_keys
            }
            seen_keys.update(new_rows)
            all_rows = [*new_rows.values(), *stored[spec.name]]
            unique_key_counts = Counter(
                value for row in all_rows for value in get_unique_keys(spec, row)
            )
            parent_keys = {
                (c, row[c])
                for c, parent in spec.parents.items()
                for row in stored[parent]
            }
            counts = [0] * 4
            for key, row in new_rows.items():
                is_duplicate = any(
                    unique_key_counts[value] > 1 for value in get_unique_keys(spec, row)
                )
                is_orphan = any(
                    (name, row[name]) not in parent_keys for name in spec.parents
                )
                outcome = [key in invalid_keys, is_duplicate, is_orphan, True].index(
                    True
                )
                counts[outcome] += 1
                stored[spec.name] += [row] if outcome == 3 else []
            log.append((batch_number, spec.name, *counts, len(stored[spec.name])))
    return log


class TestLiveViews:
    def test_maintenance_is_order_independent_and_idempotent(
        self, spark, export, target, stop_before_commit
    ):
        tables = edge_case_tables(2)
        store = Store(spark, target)
        changes = sorted(
            tables["subscription_change"], key=lambda change: change["changed_at"]
        )
        newer_batch, older_batch = (
            export({"subscription_change": c}) for c in (changes[300:], changes[:400])
        )
        warehouse.setup_warehouse(spark, export(tables), target=target)
        stop_before_commit()
        with pytest.raises(InterruptedError):
            warehouse.maintain_live_views(spark, newer_batch, target=target)
        for batch in (newer_batch, older_batch):
            current = warehouse.maintain_live_views(spark, batch, target=target)
        assert_matches_sql(
            current, load_definition("maintain_live_views"), export(tables)
        )
        assert all(query(spark, store).isEmpty() for query in VIOLATION_QUERIES)
        before = store.snapshot()
        warehouse.maintain_live_views(spark, newer_batch, target=target)
        assert store.snapshot().fingerprint(before.names) == before.fingerprint(
            before.names
        )

    def test_views_reflect_changes_until_setup_is_rerun(self, spark, export, target):
        tables = clean_tables()
        account_update = tables["user_subscription"][0] | {
            "user_account_id": 4,
            "change_type": "update",
        }
        deletes = [{"subscription_id": n, "change_type": "delete"} for n in (2, 3)]
        tables["subscription_change"] = [
            change | {"change_id": n, "changed_at": at("2024-05-01")}
            for n, change in enumerate([account_update, *deletes], start=1)
        ]
        export_dir = export(tables)

        def get_paying_account_ids():
            df = spark.table("vw_monthly_user_profitability").where(
                "subscription_revenue > 0"
            )
            return sorted(row.user_account_id for row in df.collect())

        for _ in range(2):
            warehouse.setup_warehouse(spark, export_dir, target=target)
            assert get_paying_account_ids() == [1, 2]
            current = warehouse.maintain_live_views(spark, export_dir, target=target)
            assert get_paying_account_ids() == [2, 4]
            assert_same_rows(
                current.select("subscription_id", "last_change_id", "refused_changes"),
                [(1, 1, 0), (2, None, 1), (4, None, 0), (5, None, 0)],
            )


def test_renewal_billing_is_idempotent(spark, export, target, stop_before_commit):
    tables = clean_tables()
    store = Store(spark, target)
    tables["user_subscription"][0]["next_renewal"] = at("2024-03-31 09:00")
    tables["user_subscription"][3]["next_renewal"] = at("2024-03-14")
    price_increase = {
        "plan_price_id": 4,
        "price": Decimal("15.00"),
        "effective_date": at("2024-05-01"),
    }
    tables["plan_price"].append(tables["plan_price"][1] | price_increase)
    export_dir = export(tables)
    date_range = {"as_of": CLEAN_AS_OF, "until": date(2024, 6, 1)}
    stop_before_commit()
    with pytest.raises(InterruptedError):
        warehouse.run_renewal_billing(spark, export_dir, target=target, **date_range)
    for _ in range(2):
        assert (
            warehouse.run_renewal_billing(
                spark, export_dir, target=target, **date_range
            ).count()
            == 5
        )
        pending_payments = store.read("payment").where("payment_status = 'pending'")
        renewals = (
            store.read("user_subscription")
            .where("subscription_id > 5")
            .where("plan_status = 'active' AND next_renewal = plan_end_date")
            .join(pending_payments, "subscription_id", "left")
        )
        assert_same_rows(
            renewals.select(
                "user_account_id", "plan_start_date", "payment_id", "amount"
            ),
            [
                (1, at("2024-03-31 09:00"), 5, Decimal("13.99")),
                (1, at("2024-04-30 09:00"), 6, Decimal("13.99")),
                (1, at("2024-05-31 09:00"), 7, Decimal("15.00")),
                (3, at("2024-04-01"), None, None),
                (3, at("2024-05-01"), None, None),
            ],
        )
        assert (
            store.read("user_subscription").count(),
            store.read("payment").count(),
        ) == (10, 7)


def test_account_lookup_matches_overview_counts_without_full_scan(spark, large, target):
    overview = warehouse.account_lookup_store(spark, large, target=target)
    account = (
        overview.where("ai_requests > 0 AND ad_events > 0").orderBy("ad_events").first()
    )
    with measured(spark) as metrics:
        account_tables = look_up_account(Store(spark, target), account.user_account_id)
        assert [len(df.collect()) for df in account_tables.values()] == [
            1,
            *account[2:6],
        ]
    tables = open_tables(spark, large)
    assert metrics.rows_read < 0.03 * sum(
        tables.raw(name).count() for name in account_tables
    )
