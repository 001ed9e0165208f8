"""Base classes for streaming jobs: exactly-once results from at-least-once, out-of-order input.

Duplicates can arrive arbitrarily far apart and late events must not be dropped, so a watermark
could never evict state. These jobs therefore keep no Spark streaming state. Each micro-batch is
deduplicated against the ids already stored for its event dates, and only new events update the
result. Ids and results are committed in one transaction, so replaying a batch after a restart is
idempotent.

Batch writes are append-only. Deltas are appended to journals, which are merged on read and
permanently merged when a month's small folders are compacted.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginkit.functions.dates import day_of
from marginkit.sources.schema import TableSpec
from marginkit.sources.store import (
    STREAM_CHECKPOINTS,
    Layout,
    Snapshot,
    Store,
    Transaction,
)
from marginkit.sources.tables import Export
from marginkit.warehouse.admission import EVENT_DAY, filter_new_rows
from marginkit.warehouse.layout import CompactionReducer, compact

# Limits how much work has to be redone after an interruption.
FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Incrementally updates table `name` in the store at `target` from a file stream."""

    name: str
    events: TableSpec
    # Each batch adds a folder to every month it writes; above this threshold, they are compacted.
    max_pieces = 64
    # Results stay readable for this many batches; folders compacted by this run are then deleted.
    retained_batches = 100

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.store = Store(spark, target)

    @abstractmethod
    def declare(self, transaction: Transaction) -> None:
        """Create the job's tables if they do not exist."""

    @abstractmethod
    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Process one micro-batch, which may contain previously processed rows."""

    @abstractmethod
    def present(self, snapshot: Snapshot) -> DataFrame:
        """Build the job's result from its stored tables."""

    def folds(self) -> dict[str, CompactionReducer]:
        """Return the compaction reducer for each journal, keyed by table name."""
        return {}

    def start(
        self,
        source: str | PathLike,
        *,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start a streaming query over an export's new files.

        `every` is the trigger interval, such as `1 minute`. Without it, the query processes all
        available files and stops. The checkpoint is stored alongside the tables, so the job resumes
        regardless of where it is restarted.
        """
        with self.store.transaction() as transaction:
            self.declare(transaction)
            checkpoints = transaction.notes.setdefault(STREAM_CHECKPOINTS, {})
            checkpoint = checkpoints.setdefault(
                self.name, f"_checkpoints/{uuid4().hex}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            Export(self.spark, source)
            .stream(self.events.name, files_per_batch)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.store.root}/{checkpoint}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, source: str | PathLike, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all available files and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.present(self.store.snapshot())

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.transaction() as transaction:
            self.apply(transaction, batch)
            compact(transaction, self.max_pieces, self.folds())
        self.store.expire(self.retained_batches)


@dataclass(frozen=True)
class Journal:
    """An append-only table of deltas. Entries are summed per key; keys with count 0 are dropped.

    Attributes:
        key: Names and types of the key columns.
        values: Names and types of the value columns. The first is the count.
    """

    name: str
    key: Mapping[str, str]
    values: Mapping[str, str]
    layout: Layout

    def fold(self, entries: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self.values.items()
        ]
        return (
            entries.groupBy(*self.key)
            .agg(*sums)
            .where(F.col(next(iter(self.values))) != 0)
        )

    def record(
        self,
        transaction: Transaction,
        added: DataFrame,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Append the net delta per key; rows in both `added` and `withdrawn` cancel out."""
        entries = added.select(*self.key, *self.values)
        if withdrawn is not None:
            entries = entries.union(
                withdrawn.select(*self.key, *[-F.col(name) for name in self.values])
            )
        transaction.append(self.name, self.fold(entries))


class DerivedTable(StreamJob):
    """A table maintained incrementally from its own ledger of deduplicated events."""

    # The first journal holds the result; any others hold intermediate state.
    journals: Sequence[Journal]
    # Event columns the job needs in addition to the id and event time.
    ledger_columns: Sequence[str]

    @property
    def name(self) -> str:
        return self.journals[0].name

    @property
    def ledger(self) -> str:
        return f"{self.name}_ledger"

    @abstractmethod
    def update(self, transaction: Transaction, new_events: DataFrame) -> None:
        """Update the journals with `new_events`, which have already been appended to the ledger."""

    def declare(self, transaction: Transaction) -> None:
        ledger_layout = Layout(
            self.events.event_time, [self.events.event_time, *self.events.key]
        )
        transaction.declare(
            self.ledger, self._ledger_schema() | {EVENT_DAY: "date"}, ledger_layout
        )
        for journal in self.journals:
            transaction.declare(
                journal.name, {**journal.key, **journal.values}, journal.layout
            )

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        new_events = filter_new_rows(
            batch.select(*self._ledger_schema()), self.events, transaction, self.ledger
        )
        ledger_rows = new_events.withColumn(EVENT_DAY, day_of(self.events.event_time))
        appended = transaction.append(self.ledger, ledger_rows)
        if appended.folders(self.ledger):
            self.update(transaction, appended.read(self.ledger))

    def present(self, snapshot: Snapshot) -> DataFrame:
        return self.journals[0].fold(snapshot.read(self.name))

    def folds(self) -> dict[str, CompactionReducer]:
        return {journal.name: journal.fold for journal in self.journals}

    def _ledger_schema(self) -> dict[str, str]:
        column_names = [*self.events.key, self.events.event_time, *self.ledger_columns]
        return {name: self.events.columns[name] for name in column_names}
