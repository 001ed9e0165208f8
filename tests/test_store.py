"""Test that store transactions are atomic and scratch tables are staged in the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from marginkit import Store
from marginkit.sources.scratch import get_shared_folder, materialize, staged
from marginkit.sources.store import Layout
from marginkit.warehouse.layout import compact
from tests.compare import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def days(spark):
    return spark.range(90).selectExpr(
        "date_add(DATE '2025-01-01', int(id)) AS day", "id"
    )


@pytest.fixture
def store(spark, target, days):
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.replace("days", days, Layout("day"))
    return store


def test_changes_are_not_visible_until_commit(store, days):
    before = store.snapshot()
    with store.transaction() as transaction:
        transaction.append("days", days)
        transaction.notes["mark"] = 7
        assert (transaction.read("days").count(), store.read("days").count()) == (
            180,
            90,
        )
    assert (store.read("days").count(), store.snapshot().notes) == (180, {"mark": 7})
    assert before.read("days").count() == 90


def test_failed_transaction_rolls_back(store, days):
    with pytest.raises(
        ValueError, match="has columns"
    ), store.transaction() as transaction:
        transaction.replace("other", days)
        transaction.append("days", days.drop("id"))
    assert store.snapshot().names == ["days"]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_writer:
        slow_writer.drop("days")
        with store.transaction() as fast_writer:
            fast_writer.notes["writer"] = "faster"
    assert store.snapshot().names == ["days"]


def test_month_partitions_are_read_and_overwritten_independently(store, days):
    before = store.snapshot()
    assert all(
        "month=2025-02-01" in file
        for file in before.read("days", [FEBRUARY]).inputFiles()
    )
    with store.transaction() as transaction:
        transaction.replace_months(
            "days", days.where("id = 40"), before.months("days", FEBRUARY)
        )
    assert store.snapshot().folders("days", [JANUARY]) == before.folders(
        "days", [JANUARY]
    )
    assert_same_rows(store.read("days"), days.where("id < 31 OR id = 40"))


def test_compaction_preserves_rows_and_existing_files(store, days):
    with store.transaction() as transaction:
        transaction.append("days", days.where("id = 0"))
    files = set(Path(store.root).rglob("*.parquet"))
    rows = store.read("days").collect()
    with store.transaction() as transaction:
        assert compact(transaction, max_pieces=1) == ["days"]
    assert len(store.snapshot().folders("days")) == 3
    assert_same_rows(store.read("days"), rows)
    assert files < set(Path(store.root).rglob("*.parquet"))


def test_expire_deletes_only_own_folders_unreferenced_by_retained_snapshots(
    spark, store, days
):
    reopened_store = Store(spark, store.root)
    snapshots = [store.snapshot()]
    for _ in range(3):
        with reopened_store.transaction() as transaction:
            transaction.replace_months("days", days.where("id = 0"), [JANUARY])
        snapshots.append(reopened_store.snapshot())
    reopened_store.expire(retained=2)
    intact = [
        all(Path(folder).exists() for folder in snap.folders("days"))
        for snap in snapshots
    ]
    assert intact == [True, False, True, True]


def test_materialize_writes_to_shared_folder(spark, days):
    folder = get_shared_folder(spark).removeprefix("file:")
    files = materialize(days).inputFiles()
    assert files and all(folder in file for file in files)


def test_staged_files_are_deleted_on_context_exit(days):
    with staged(days) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 90 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///t"}, sparkContext=context
    )
    assert get_shared_folder(configured) == "hdfs:///t"
