"""A Parquet table store with atomic multi-table transactions.

Every write goes to a new subfolder. A transaction commits by publishing a small versioned manifest
that lists the subfolders of each table, and readers use the latest manifest. A job that fails
before committing therefore leaves the tables unchanged, and no file is ever overwritten.

    <root>/_manifests/0000000007.json
    <root>/user_account/write=<id>/table=user_account/part-*.parquet
    <root>/payment/write=<id>/table=payment/month=2025-05-01/part-*.parquet
    <root>/payment/write=<id>/table=payment_quarantine/month=2025-05-01/part-*.parquet

A store supports only one writer at a time.
"""

import hashlib
import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import chain
from os import PathLike
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.dates import first_of_month, month_of
from marginkit.sources.files import Location
from marginkit.sources.literals import create_literal_df
from marginkit.sources.scratch import create_scratch_folder

# Key in `notes` for the checkpoint folder of each stream that writes to the store.
STREAM_CHECKPOINTS = "stream_checkpoints"
# Sentinel month for rows with a null timestamp, such as some quarantined rows.
NO_MONTH = date.min

_MANIFESTS = "_manifests"
_WRITE, _TABLE, _MONTH = "write", "table", "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Filters on the sort columns skip whole Parquet pages, so this is the smallest unit they read.
_PAGE_ROWS = 2_000


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table's files.

    Attributes:
        by_month_of: Time column used to partition the table by calendar month.
        order_by: Columns to cluster and sort by, within each month if partitioned, so that
            lookups can use Parquet statistics to skip most files and pages.
    """

    by_month_of: str | None = None
    order_by: Sequence[str] = ()


UNPARTITIONED = Layout()


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table. Folders are relative to the store's root."""

    columns: dict[str, str]
    layout: Layout
    folders: list[str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


def month_of_folder(folder: str) -> date:
    """Parse the month from a partition path, returning `NO_MONTH` for the null partition."""
    month = folder.rpartition(f"/{_MONTH}=")[2]
    return NO_MONTH if month == _NULL_PARTITION else date.fromisoformat(month)


class Snapshot:
    """A point-in-time view of a store's tables.

    Attributes:
        notes: Small JSON metadata values committed with the tables, such as load watermarks.
    """

    def __init__(self, store: "Store", entries: dict[str, _ManifestEntry], notes: dict):
        self.store = store
        self.spark = store.spark
        self.root = store.root
        self.notes = notes
        self._entries = entries

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def layout(self, name: str) -> Layout:
        return self._entry(name).layout

    def months(self, name: str, since: date = date.min) -> list[date]:
        """Return a table's non-empty month partitions, from the month of `since` onward."""
        stored_months = set(map(month_of_folder, self._entry(name).folders))
        return sorted(
            month for month in stored_months if month >= first_of_month(since)
        )

    def folders(self, name: str, months: Collection[date] | None = None) -> list[str]:
        """Return a table's folders, filtered to `months` if it is partitioned by month."""
        entry = self._entry(name)
        return [
            f"{self.root}/{folder}"
            for folder in entry.folders
            if months is None
            or not entry.layout.by_month_of
            or month_of_folder(folder) in months
        ]

    def read(self, name: str, months: Collection[date] | None = None) -> DataFrame:
        """Read a table, pruning partitions outside `months` before any files are listed."""
        schema = self._entry(name).ddl
        folders = self.folders(name, months)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_with_month(
        self, name: str, months: Collection[date], month_col: str
    ) -> DataFrame:
        """Read `months`, exposing the partition value as `month_col` for partition pruning."""
        entry = self._entry(name)
        folders = self.folders(name, months)
        if not folders:
            return create_literal_df(self.spark, [], f"{entry.ddl}, {month_col} date")
        schema = f"{entry.ddl}, `{_WRITE}` string, `{_TABLE}` string, {_MONTH} date"
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*folders).select(
            *entry.columns, F.col(_MONTH).alias(month_col)
        )

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a hash that changes with every write to any of the given tables."""
        folders = [
            self._entries[name].folders if name in self else None for name in names
        ]
        return hashlib.sha256(json.dumps(folders).encode()).hexdigest()

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return self._entries[name]


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit.

    Each write returns a snapshot of only the rows it wrote. Different tables may be written
    from different threads.
    """

    def __init__(self, store: "Store", entries: dict[str, _ManifestEntry], notes: dict):
        super().__init__(store, entries, notes)
        self.written: set[str] = set()

    def declare(
        self, name: str, columns: Mapping[str, str], layout: Layout = UNPARTITIONED
    ) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self._entries.setdefault(name, _ManifestEntry(dict(columns), layout, []))

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if present, without deleting its files."""
        self._entries.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> Snapshot:
        """Create or replace a table with the contents of `rows`."""
        self.drop(name)
        self.declare(name, dict(rows.dtypes), layout)
        return self.append(name, rows)

    def append(
        self, name: str, rows: DataFrame, num_tasks: int | None = None
    ) -> Snapshot:
        """Append `rows` to a table without rewriting existing files. See `deal` for `num_tasks`."""
        columns = self._entry(name).columns
        if dict(rows.dtypes) != columns:
            raise ValueError(f"{name} has columns {columns}, not {dict(rows.dtypes)}")
        layout = self.layout(name)
        folder = f"{_new_folder(name)}/{_TABLE}={name}"
        _write_parquet(
            _repartition_for_write(rows.select(*columns), layout, num_tasks),
            layout,
            f"{self.root}/{folder}",
        )
        return Snapshot(self.store, {name: self._enlist(name, folder)}, {})

    def deal(
        self,
        names: Sequence[str],
        rows: DataFrame,
        target_table: Column,
        post_shuffle: Callable[[DataFrame], DataFrame],
        num_tasks: int | None = None,
    ) -> None:
        """Append each row to its `target_table`, one of `names`, with one shuffle and one write.

        The first table's layout applies to all of them. `post_shuffle` transforms the rows after
        the shuffle, where grouping by all columns needs no further shuffle. If the layout is
        partitioned or sorted, `num_tasks` sets the number of shuffle partitions.
        """
        layout = self.layout(names[0])
        folder = _new_folder(names[0])
        rows = post_shuffle(_repartition_for_write(rows, layout, num_tasks)).withColumn(
            _TABLE, target_table
        )
        _write_parquet(rows, layout, f"{self.root}/{folder}", _TABLE)
        for name in names:
            self._enlist(name, f"{folder}/{_TABLE}={name}")

    def replace_months(
        self,
        name: str,
        rows: DataFrame,
        months: Collection[date],
        num_tasks: int | None = None,
    ) -> Snapshot:
        """Replace only the given month partitions, or all of an unpartitioned table, with `rows`."""
        entry = self._entry(name)
        replaced = set(self.folders(name, months))
        remaining = [
            folder
            for folder in entry.folders
            if f"{self.root}/{folder}" not in replaced
        ]
        self._entries[name] = replace(entry, folders=remaining)
        return self.append(name, rows, num_tasks)

    def manifest(self) -> str:
        """Serialize the current state as a JSON manifest."""
        tables = {name: asdict(self._entries[name]) for name in self.names}
        return json.dumps({"tables": tables, "notes": self.notes}, indent=1)

    def _enlist(self, name: str, folder: str) -> _ManifestEntry:
        """Register the data in `folder` with a table and return an entry for only that data."""
        entry = self._entry(name)
        children = Location(self.spark, f"{self.root}/{folder}").children()
        if entry.layout.by_month_of:
            new_folders = [
                f"{folder}/{child}" for child in children if child.startswith(_MONTH)
            ]
        else:
            new_folders = [folder] if children else []
        self.written.update(f"{self.root}/{folder}" for folder in new_folders)
        self._entries[name] = replace(entry, folders=entry.folders + new_folders)
        return replace(entry, folders=new_folders)


def _new_folder(name: str) -> str:
    return f"{name}/{_WRITE}={uuid4().hex}"


def _repartition_for_write(
    rows: DataFrame, layout: Layout, num_tasks: int | None = None
) -> DataFrame:
    """Repartition so each task writes few months, while large months and hot keys span tasks."""
    count_args = [num_tasks] if num_tasks else []
    if not layout.by_month_of:
        return (
            rows.repartitionByRange(*count_args, *layout.order_by)
            if layout.order_by
            else rows
        )
    rows = rows.withColumn(_MONTH, month_of(layout.by_month_of))
    if not (layout.order_by or num_tasks):
        return rows.hint("rebalance", _MONTH)
    range_cols = layout.order_by or [F.xxhash64(*rows.columns)]
    return rows.repartitionByRange(*count_args, _MONTH, *range_cols)


def _write_parquet(
    rows: DataFrame, layout: Layout, path: str, *outer_partition_cols: str
) -> None:
    partition_cols = [*outer_partition_cols, *([_MONTH] if layout.by_month_of else [])]
    if layout.order_by:
        rows = rows.sortWithinPartitions(*partition_cols, *layout.order_by)
    options = {"parquet.page.row.count.limit": _PAGE_ROWS} if layout.order_by else {}
    rows.write.options(**options).parquet(path, partitionBy=partition_cols or None)


class Store:
    """A table store at `root`, or by default in a scratch folder deleted by application exit."""

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark)).rstrip("/")
        self._version = 0
        # Folders written by this instance: those still referenced and, for each of the rest, the
        # first manifest version known not to reference it.
        self._in_use: set[str] = set()
        self._unused_since: dict[str, int] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is isolated from later transactions."""
        return Snapshot(self, *self._load(self._latest_version()))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on exit, unless it raises or another writer commits first."""
        version = self._latest_version()
        transaction = Transaction(self, *self._load(version))
        base_manifest = transaction.manifest()
        yield transaction
        if transaction.manifest() != base_manifest:
            self._manifest(version + 1).publish_text(transaction.manifest())
            tracked = self._in_use | transaction.written
            self._in_use = tracked.intersection(
                chain(*map(transaction.folders, transaction.names))
            )
            self._unused_since |= dict.fromkeys(tracked - self._in_use, version + 1)

    def expire(self, retained: int) -> None:
        """Delete folders this instance wrote that none of the latest `retained` snapshots use.

        Older snapshots may become unreadable. Folders written by other runs are never deleted.
        """
        cutoff = self._latest_version() - max(retained, 1) + 1
        for folder in [
            folder for folder, since in self._unused_since.items() if since <= cutoff
        ]:
            Location(self.spark, folder).remove()
            del self._unused_since[folder]

    def _latest_version(self) -> int:
        """Return the latest manifest version.

        Streams create many manifests, so list them once and then only probe for newer versions.
        """
        if not self._version:
            files = Location(self.spark, f"{self.root}/{_MANIFESTS}").children()
            versions = [
                name.removesuffix(".json") for name in files if name.endswith(".json")
            ]
            self._version = max(map(int, versions), default=0)
        while self._manifest(self._version + 1).exists():
            self._version += 1
        return self._version

    def _load(self, version: int) -> tuple[dict[str, _ManifestEntry], dict]:
        if version == 0:
            return {}, {}
        manifest = json.loads(self._manifest(version).read_text())
        entries = {
            name: _ManifestEntry(
                table["columns"], Layout(**table["layout"]), table["folders"]
            )
            for name, table in manifest["tables"].items()
        }
        return entries, manifest["notes"]

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/{_MANIFESTS}/{version:010d}.json")
