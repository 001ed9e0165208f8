"""Read the declared tables from a raw export, a warehouse or caller-supplied DataFrames."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from copy import copy
from datetime import date
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.dates import timestamp_literal, month_of
from marginkit.operators.grouping import TASK_COLUMN
from marginkit.operators.repeats import deduplicate_with_task_ids
from marginkit.operators.skew import Sample
from marginkit.session import run_concurrently
from marginkit.sources.files import Location
from marginkit.sources.schema import SPECS, TableSpec
from marginkit.sources.store import Snapshot, Store

# Key in a store's `notes` that marks its event tables as raw copies that may contain duplicates.
HAS_DUPLICATES = "has_repeats"

# (stored, declared) type pairs that the Parquet reader converts losslessly.
_SAFE_WIDENINGS = {("int", "bigint")}
# By default a stream silently skips files over a week older than the newest, such as backfills.
_UNLIMITED_FILE_AGE = "10000000d"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a file or has a different type."""


class Tables(ABC):
    """Base class for reading a job's input tables by name."""

    # Whether event tables may contain duplicates.
    has_repeats = True

    def __init__(self, spark: SparkSession):
        self.spark = spark
        # Precomputed totals per user and month for some event tables.
        self.summaries: Mapping[str, DataFrame] = {}
        self._since: date | None = None
        self._until: date | None = None
        self._samples: dict[str, Sample] = {}

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether the table exists in this source."""

    @abstractmethod
    def _scan(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema. Events outside the time bounds may be pruned."""

    @abstractmethod
    def _stored_types(self, spec: TableSpec) -> dict[str, str]:
        """Return the table's actual column names and types."""

    def between(self, since: date | None = None, until: date | None = None) -> "Tables":
        """Return these tables with events filtered to the range [`since`, `until`)."""
        if not (since or until):
            return self
        bounded = copy(self)
        bounded._since = max(filter(None, (since, self._since)), default=None)
        bounded._until = min(filter(None, (until, self._until)), default=None)
        bounded._samples, bounded.summaries = {}, {}
        return bounded

    def with_summaries(self, summaries: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy whose monthly views are built from `summaries` instead of the events."""
        summarised = copy(self)
        summarised.summaries = summaries
        return summarised

    def raw(self, name: str) -> DataFrame:
        """Read a table without deduplicating it."""
        return self._in_bounds(SPECS[name], self._scan(SPECS[name]))

    def by_month(self, name: str) -> DataFrame:
        """Read a raw event table, adding each event's month as `month_ref`."""
        return self.raw(name).withColumn("month_ref", month_of(SPECS[name].event_time))

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Return deduplicated rows with the primary key and `columns`, or all columns by default.

        Deduplication requires a shuffle, so selecting columns reduces its size. Heavily duplicated
        rows are combined before the shuffle, and filters on the result are still pushed down.
        """
        spec = SPECS[name]
        df = self.raw(name)
        if columns:
            df = df.selectExpr(
                *sorted({*spec.key, *columns}, key=list(spec.columns).index)
            )
        return self.once(name, df)

    def sample(self, name: str) -> Sample:
        """Return the cached sample of a table's foreign keys and event IDs, shared by all steps."""
        if name not in self._samples:
            spec = SPECS[name]
            keys_df = self.raw(name).select(
                *spec.parents, *(spec.key if spec.event_time else ())
            )
            self._samples.setdefault(name, Sample(keys_df, name))
        return self._samples[name]

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate redelivered events in a DataFrame derived from `raw(name)`."""
        return self.dealt_once(name, df).drop(TASK_COLUMN)

    def dealt_once(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate like `once`, but keep `TASK_COLUMN`, if added, for use by `reduce_by`."""
        spec = SPECS[name]
        if not (spec.event_time and self.has_repeats):
            return df
        if not set(spec.key) <= set(df.columns):
            return df.distinct()
        has_owner = spec.owner in spec.parents and spec.owner in df.columns
        return deduplicate_with_task_ids(
            df, spec.key, self.sample(name), spec.owner if has_owner else None
        )

    def verify(self, specs: Sequence[TableSpec]) -> None:
        """Raise an error unless each table exists with all its declared columns and types.

        Reading with an explicit schema does not catch this, as missing columns are read as nulls.
        """
        mismatches = [
            f"{spec.name}.{name} is {actual.get(name, 'missing')}, expected {dtype}"
            for spec, actual in zip(
                specs, run_concurrently(self.spark, self._stored_types, specs)
            )
            for name, dtype in spec.columns.items()
            if actual.get(name) != dtype
            and (actual.get(name), dtype) not in _SAFE_WIDENINGS
        ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    def fingerprint(self, specs: Sequence[TableSpec]) -> str | None:
        """Return a hash that changes whenever the given tables do, or None if unsupported."""
        return None

    def _in_bounds(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.event_time and self._since:
            df = df.where(F.col(spec.event_time) >= timestamp_literal(self._since))
        if spec.event_time and self._until:
            df = df.where(F.col(spec.event_time) < timestamp_literal(self._until))
        return df


class Export(Tables):
    """A folder containing each raw table as a file or subfolder named `<table>.parquet`.

    A table's files are listed once, so all steps of a job see the same rows. Reading a table that
    lacks a declared column raises an error, since the column would otherwise be read as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        super().__init__(spark)
        self.folder = fspath(folder).rstrip("/")
        self._scans: dict[str, DataFrame] = {}
        self._types: dict[str, dict[str, str]] = {}

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream a table's existing and newly arriving files, regardless of file age."""
        spec, path = SPECS[name], self.path(name)
        if Location(self.spark, path).is_file():
            # The file stream source accepts a folder or a glob, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return reader.schema(spec.ddl).parquet(path).select(*spec.columns)

    def fingerprint(self, specs: Sequence[TableSpec]) -> str:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.path(spec.name) for spec in specs])
        (digest,) = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return str(digest)

    def _scan(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._scans:
            path = self.path(spec.name)
            actual = self._types.get(spec.name) or self.spark.read.parquet(path).columns
            if missing := [
                f"{spec.name}.{c} is missing" for c in spec.columns if c not in actual
            ]:
                raise SchemaMismatchError("; ".join(missing))
            df = self.spark.read.schema(spec.ddl).parquet(path)
            self._scans.setdefault(spec.name, df.selectExpr(*spec.columns))
        return self._scans[spec.name]

    def _stored_types(self, spec: TableSpec) -> dict[str, str]:
        merged_df = self.spark.read.parquet(self.path(spec.name), mergeSchema=True)
        return self._types.setdefault(spec.name, dict(merged_df.dtypes))


class Warehouse(Tables):
    """Tables backed by a store snapshot. Events are deduplicated on load, so reads can skip it."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(snapshot.spark)
        self.has_repeats = snapshot.notes.get(HAS_DUPLICATES, False)
        self._snapshot = snapshot

    def __contains__(self, name: str) -> bool:
        return name in self._snapshot

    def by_month(self, name: str) -> DataFrame:
        """Read events with the partition value as `month_ref`, enabling partition pruning."""
        spec = SPECS[name]
        if (months := self._months(spec)) is None:
            return super().by_month(name)
        return self._in_bounds(
            spec, self._snapshot.read_with_month(name, months, "month_ref")
        )

    def _scan(self, spec: TableSpec) -> DataFrame:
        return self._snapshot.read(spec.name, self._months(spec)).select(*spec.columns)

    def _months(self, spec: TableSpec) -> list[date] | None:
        """Return the months within the time bounds, or None if not partitioned by event month."""
        if (
            not spec.event_time
            or self._snapshot.layout(spec.name).by_month_of != spec.event_time
        ):
            return None
        months = self._snapshot.months(spec.name, self._since or date.min)
        return [month for month in months if not self._until or month < self._until]

    def _stored_types(self, spec: TableSpec) -> dict[str, str]:
        return dict(self._snapshot.read(spec.name).dtypes)


class DataFrameTables(Tables):
    """Tables backed by DataFrames from any source, such as a catalog or JDBC, keyed by name."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dataframes

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def _scan(self, spec: TableSpec) -> DataFrame:
        cast_cols = [F.col(name).cast(dtype) for name, dtype in spec.columns.items()]
        return self._frames[spec.name].select(*cast_cols)

    def _stored_types(self, spec: TableSpec) -> dict[str, str]:
        return dict(self._frames[spec.name].dtypes)


# Input types that a job accepts. A path refers to a raw export folder.
Source = str | PathLike | Store | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a `Tables` instance for any supported source."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Store):
        return Warehouse(source.snapshot())
    if isinstance(source, Mapping):
        return DataFrameTables(spark, source)
    return Export(spark, source)
