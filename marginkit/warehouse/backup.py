"""Back up and restore tables.

A backup is a standalone store. Its manifest is written last, so an interrupted backup is never
mistaken for a complete one.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from marginkit.session import run_concurrently
from marginkit.sources.schema import WAREHOUSE_TABLES
from marginkit.sources.scratch import create_scratch_folder
from marginkit.sources.store import STREAM_CHECKPOINTS, Snapshot, Store, Transaction
from marginkit.sources.tables import HAS_DUPLICATES, Source, open_tables
from marginkit.warehouse.profiles import column_profile


def back_up(spark: SparkSession, source: Source, backup_dir: str) -> str:
    """Copy the source unchanged into a new timestamped subdirectory and return its path.

    Copies every table of a store, or the eleven warehouse tables of any other source.
    """
    backup_store = Store(
        spark, f"{backup_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S_%fZ}"
    )
    with backup_store.transaction() as transaction:
        if isinstance(source, Store):
            _copy_snapshot(source.snapshot(), transaction)
        else:
            tables = open_tables(spark, source)
            tables.verify(WAREHOUSE_TABLES)
            transaction.notes[HAS_DUPLICATES] = tables.has_repeats
            table_names = [spec.name for spec in WAREHOUSE_TABLES]
            run_concurrently(
                spark,
                lambda name: transaction.replace(name, tables.raw(name)),
                table_names,
            )
    return backup_store.root


def restore(spark: SparkSession, backup_path: str, target: str) -> None:
    """Replace the entire contents of the store at `target` with the backup's tables.

    The files are copied, so the target does not depend on the backup afterwards.
    """
    with Store(spark, target).transaction() as transaction:
        _copy_snapshot(Store(spark, backup_path).snapshot(), transaction)


def backup_and_restore(
    spark: SparkSession,
    source: Source,
    *,
    backups: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run a restore test: back up under `backups`, restore into `target`, and profile the result.

    If no data was lost, the result equals the `column_profile` of the source.
    """
    restored_store = Store(spark, target)
    restore(
        spark,
        back_up(spark, source, backups or create_scratch_folder(spark)),
        restored_store.root,
    )
    return column_profile(spark, restored_store)


def _copy_snapshot(snapshot: Snapshot, transaction: Transaction) -> None:
    if not snapshot.names:
        raise FileNotFoundError(f"{snapshot.root} holds no published tables")
    # Open every table first to fail on a missing folder before anything is written.
    tables = {name: snapshot.read(name) for name in snapshot.names}
    for name in transaction.names:
        transaction.drop(name)
    # Stream checkpoints may be ahead of the copy, so omit them and let streams reprocess all files.
    transaction.notes = {
        key: value for key, value in snapshot.notes.items() if key != STREAM_CHECKPOINTS
    }
    run_concurrently(
        transaction.spark,
        lambda n: transaction.replace(n, tables[n], snapshot.layout(n)),
        tables,
    )
