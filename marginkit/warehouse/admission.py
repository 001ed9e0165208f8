"""Validate incoming rows against warehouse constraints and quarantine the invalid ones.

Cross-row constraints are first evaluated on distinct values, to find orphaned foreign keys and
conflicting unique keys. Those sets are small, so the full rows are shuffled only once, into the
table's layout. Duplicates are removed in that shuffle, and a single write stores both the valid
and the rejected rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marginkit.functions.columns import matching_names
from marginkit.functions.dates import day_of
from marginkit.functions.money import total
from marginkit.operators.combine import with_membership_flag, union_all
from marginkit.operators.days import Days
from marginkit.operators.grouping import TASK_COLUMN, reduce_by
from marginkit.operators.repeats import deduplicate_with_task_ids, deduplicate_hot_rows
from marginkit.operators.skew import (
    Sample,
    estimate_tasks_for_input,
    estimate_tasks_for_rows,
)
from marginkit.quality import constraints
from marginkit.sources.schema import USER, TableSpec, UniqueConstraint
from marginkit.sources.scratch import staged
from marginkit.sources.store import (
    NO_MONTH,
    UNPARTITIONED,
    Layout,
    Snapshot,
    Transaction,
)
from marginkit.sources.tables import Tables

# Array column of rejection reasons; empty for a valid row.
REASONS = "reasons"
# Quarantine column holding the row's delivery number, if any.
DELIVERY = "delivery"
# Optional date column on time-sorted event tables that lets scans skip other days.
EVENT_DAY = "event_day"

# Audit tables. Each is invalidated when a table it describes is replaced.
DELIVERY_LOG = "delivery_log"
LAST_CHANGES = "subscription_last_change"
RENEWAL_LOG = "renewal_log"
_SUBSCRIPTION_AUDIT_TABLES = (
    LAST_CHANGES,
    RENEWAL_LOG,
    "subscription_change_quarantine",
)

_ENTITY_LAYOUTS = {
    "user_account": Layout(order_by=[USER]),
    "user_subscription": Layout("plan_start_date", [USER, "subscription_id"]),
    "document_metadata": Layout(order_by=[USER, "document_metadata_id"]),
}


class IngestResult(NamedTuple):
    """Ingestion row counts by outcome. A rejected row counts under the first applicable cause."""

    rows_read: int
    rows_repeated: int
    bad_value: int
    not_unique: int
    no_parent: int
    inserted: int


def quarantine_of(spec: TableSpec) -> str:
    """Return the name of the quarantine table for `spec`."""
    return f"{spec.name}_quarantine"


def get_layout(spec: TableSpec) -> Layout:
    """Return the table's storage layout.

    Growing tables are clustered by owner; events and subscriptions are also partitioned by month.
    """
    if spec.event_time is None:
        return _ENTITY_LAYOUTS.get(spec.name, UNPARTITIONED)
    return Layout(spec.event_time, [spec.owner, spec.event_time, *spec.key])


def is_orphaned(foreign_key: str) -> Column:
    """Return whether the foreign key is null or has no parent. Only valid in `screened` rules."""
    return F.col(foreign_key).isNull() | F.col(f"_lacks_{foreign_key}")


def foreign_key_rules(spec: TableSpec) -> dict[str, Column]:
    """Return a referential integrity rule for each foreign key."""
    return {f"no_parent:{name}": is_orphaned(name) for name in spec.parents}


def row_rules(spec: TableSpec) -> dict[str, Column]:
    """Return rules for all declared constraints that do not depend on the table's other rows."""
    column_rules = {
        "required": constraints.missing_values(spec),
        "enum": constraints.invalid_enum_values(spec),
        "width": constraints.overlong_values(spec),
    }
    rules = {
        f"{kind}:{c}": is_invalid
        for kind, checks in column_rules.items()
        for c, is_invalid in checks.items()
    }
    return rules | constraints.failed_checks(spec) | foreign_key_rules(spec)


@contextmanager
def screened(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    rules: Mapping[str, Column],
    unique: Sequence[UniqueConstraint] = (),
) -> Iterator[DataFrame]:
    """Yield the rows with a `reasons` column listing the violated rules, in the order given.

    A rule is a condition that is true for an invalid row, and may use `is_orphaned`. A row violates
    a `unique` constraint if it shares the key with a different row, either in `rows` or in its own
    table in `parents`.
    """
    violation_dfs = (
        [_find_missing_parent_ids(rows, spec, parents)] if spec.parents else []
    )
    if unique:
        violation_dfs.append(
            _find_unique_conflicts(rows, spec, parents.raw(spec.name), unique)
        )
    with staged(union_all(violation_dfs)) as violations_df:
        flagged_df = rows
        for name in spec.parents:
            missing_ids_df = violations_df.where(F.col("foreign_key") == name).select(
                "id"
            )
            flagged_df = with_membership_flag(
                flagged_df, F.col(name), missing_ids_df, f"_lacks_{name}"
            )
        for rule in sorted(unique, key=lambda rule: rule.name):
            conflicts_df = violations_df.where(F.col("rule_name") == rule.name).select(
                "value"
            )
            flag_col = f"_shares_{rule.name}"
            flagged_df = with_membership_flag(
                flagged_df, constraints.unique_key(rule), conflicts_df, flag_col
            )
            rules = {**rules, f"unique:{rule.name}": F.col(flag_col)}
        yield flagged_df.select(*rows.columns, matching_names(rules).alias(REASONS))


def validate_constraints(
    rows: DataFrame, spec: TableSpec, stored_tables: Tables
) -> AbstractContextManager[DataFrame]:
    """Validate rows against every constraint declared for their table."""
    # Events with the same key are duplicates, so distinct events cannot conflict.
    unique = (
        []
        if spec.event_time
        else [UniqueConstraint("primary_key", tuple(spec.key)), *spec.unique]
    )
    return screened(rows, spec, stored_tables, row_rules(spec), unique)


def append_or_quarantine(
    transaction: Transaction,
    spec: TableSpec,
    rows: DataFrame,
    delivery_number: int | None = None,
    *,
    like: DataFrame,
) -> IngestResult:
    """Deduplicate validated rows, append the valid ones to their table and quarantine the rest.

    Args:
        like: The rows before validation, which are cheaper to count.
    """
    create_with_quarantine(transaction, spec)
    # Each task writes its own files, so use an exact row count for potentially large inputs.
    num_tasks = (
        estimate_tasks_for_rows(like.sparkSession, like.count())
        if estimate_tasks_for_input(like)
        else None
    )
    reasons = F.col(REASONS)
    observation = Observation()
    is_valid = F.size(reasons) == 0
    outcome = (
        F.when(is_valid, "inserted")
        .when(
            F.exists(reasons, lambda reason: ~reason.rlike("^(unique|no_parent):")),
            "bad_value",
        )
        .when(
            F.exists(reasons, lambda reason: reason.startswith("unique:")), "not_unique"
        )
        .otherwise("no_parent")
    )
    metrics = [
        total("count").alias("rows_read"),
        total(F.col("count") - 1).alias("rows_repeated"),
        *[F.count_if(outcome == name).alias(name) for name in IngestResult._fields[2:]],
    ]

    def deduplicate_and_observe(clustered_df: DataFrame) -> DataFrame:
        distinct_df = (
            clustered_df.groupBy(*clustered_df.columns)
            .count()
            .observe(observation, *metrics)
        )
        return distinct_df.drop("count").withColumn(
            DELIVERY, F.lit(delivery_number).cast("int")
        )

    target_table = F.when(is_valid, spec.name).otherwise(quarantine_of(spec))
    transaction.deal(
        [spec.name, quarantine_of(spec)],
        rows,
        target_table,
        deduplicate_and_observe,
        num_tasks,
    )
    return IngestResult(**observation.get)


def create_with_quarantine(transaction: Transaction, spec: TableSpec) -> None:
    """Create an empty table and its quarantine table if they do not exist."""
    transaction.declare(spec.name, spec.columns, get_layout(spec))
    columns = {**spec.columns, REASONS: "array<string>", DELIVERY: "int"}
    transaction.declare(quarantine_of(spec), columns, transaction.layout(spec.name))


def reset_table(transaction: Transaction, spec: TableSpec) -> None:
    """Recreate a table and its quarantine as empty tables, and drop the related audit tables."""
    audit_tables = (
        _SUBSCRIPTION_AUDIT_TABLES if spec.name == "user_subscription" else ()
    )
    for name in (spec.name, quarantine_of(spec), DELIVERY_LOG, *audit_tables):
        transaction.drop(name)
    create_with_quarantine(transaction, spec)


def filter_new_rows(
    rows: DataFrame, spec: TableSpec, snapshot: Snapshot, *table_names: str
) -> DataFrame:
    """Return the distinct rows not found in any of the given tables; events are compared by id."""
    stored_df = _read_duplicate_candidates(rows, spec, snapshot, table_names)
    return (
        rows.distinct()
        if stored_df is None
        else _anti_join_stored(rows.distinct(), stored_df)
    )


@contextmanager
def newcomers(
    rows: DataFrame, spec: TableSpec, snapshot: Snapshot
) -> Iterator[DataFrame]:
    """Stage the rows that are in neither their table nor its quarantine; events are compared by id.

    Duplicates may remain, since `append_or_quarantine` removes them in a shuffle it needs anyway.
    """

    def deduplicate_hot_keys(df: DataFrame) -> DataFrame:
        return deduplicate_hot_rows(
            df, spec.key, Sample(df.select(*spec.key), spec.name)
        )

    stored_df = _read_duplicate_candidates(
        rows, spec, snapshot, [spec.name, quarantine_of(spec)]
    )
    all_new = stored_df is None or stored_df.isEmpty()
    with staged(
        rows if all_new else _anti_join_stored(deduplicate_hot_keys(rows), stored_df)
    ) as new_df:
        yield deduplicate_hot_keys(new_df) if all_new else new_df


def _read_duplicate_candidates(
    rows: DataFrame, spec: TableSpec, snapshot: Snapshot, table_names: Sequence[str]
) -> DataFrame | None:
    """Return the stored rows (ids for events) that `rows` may duplicate; None if none are stored."""
    table_names = [
        name for name in table_names if name in snapshot and snapshot.folders(name)
    ]
    if not table_names:
        return None
    if spec.event_time:
        return _read_event_ids_in_range(rows, spec, snapshot, table_names)
    return union_all(snapshot.read(name).select(*spec.columns) for name in table_names)


def _anti_join_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming rows that match no stored row on the columns of `stored_df`.

    The stored rows are first semi-joined to the incoming hashes, so a small batch is joined with a
    small table and the stored rows need not be sorted.
    """
    # Struct equality is null-safe, unlike column equality. Numeric hashes sort much faster.
    row_hash = F.xxhash64(*stored_df.columns)
    row_struct = F.struct(*stored_df.columns)
    hashed_df, existing_df = (
        df.withColumn("_hash", row_hash) for df in (incoming_df, stored_df)
    )
    existing_df = existing_df.select("_hash", row_struct.alias("_row")).join(
        hashed_df.select("_hash"), "_hash", "semi"
    )
    return (
        hashed_df.withColumn("_row", row_struct)
        .join(existing_df, existing_df.columns, "left_anti")
        .drop(*existing_df.columns)
    )


def _read_event_ids_in_range(
    events_df: DataFrame,
    spec: TableSpec,
    snapshot: Snapshot,
    table_names: Sequence[str],
) -> DataFrame:
    """Read the stored event ids within the batch's days and id range.

    A duplicate has the same timestamp as its original, so other days can be skipped.
    """
    (key_col,), time_col = spec.key, spec.event_time
    event_dates, min_id, max_id = events_df.agg(
        F.collect_set(day_of(time_col)), F.min(key_col), F.max(key_col)
    ).first()
    days = Days(event_dates)
    id_filter = F.col(key_col).between(min_id, max_id) | F.col(key_col).isNull()

    def read_ids(table_name: str) -> DataFrame:
        stored_df = snapshot.read(table_name, [NO_MONTH, *days.months])
        day_col = EVENT_DAY if EVENT_DAY in stored_df.columns else time_col
        return stored_df.where(
            id_filter & (days.touch(day_col) | F.col(day_col).isNull())
        ).select(key_col)

    return union_all(map(read_ids, table_names))


def _find_missing_parent_ids(
    rows: DataFrame, spec: TableSpec, parents: Tables
) -> DataFrame:
    """Return the distinct (`id`, `foreign_key`) pairs that have no match in their parent table."""

    def unpivot_ids(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.unpivot([], list(key_cols), "foreign_key", "id")

    parent_ids_df = union_all(
        unpivot_ids(parents.rows(parent), [name])
        for name, parent in spec.parents.items()
    )
    referenced_ids_df = (
        unpivot_ids(rows, spec.parents).where("id IS NOT NULL").distinct()
    )
    # Use a left join: an anti join could be pushed below the distinct that deduplicates hot keys.
    joined_df = referenced_ids_df.join(
        parent_ids_df.withColumn("is_known", F.lit(True)), ["id", "foreign_key"], "left"
    )
    return joined_df.where("is_known IS NULL").drop("is_known")


def _find_unique_conflicts(
    rows: DataFrame,
    spec: TableSpec,
    stored_df: DataFrame,
    rules: Sequence[UniqueConstraint],
) -> DataFrame:
    """Return each `rule_name` and `value` shared by different rows, at least one of them incoming."""
    deduped_df = deduplicate_with_task_ids(
        rows, spec.key, Sample(rows.select(*spec.key), spec.name)
    )
    new_keys_df = constraints.stack_unique_keys(
        deduped_df,
        rules,
        *([F.col(TASK_COLUMN)] if TASK_COLUMN in deduped_df.columns else []),
    )
    # The join sorts fastest with the high-cardinality key first.
    join_keys = ["value", "rule_name"]
    existing_keys_df = constraints.stack_unique_keys(stored_df, rules).join(
        new_keys_df, join_keys, "left_semi"
    )
    key_counts_df = reduce_by(
        [df.withColumn("count", F.lit(1)) for df in (new_keys_df, existing_keys_df)],
        join_keys,
        total,
    )
    return key_counts_df.where("count > 1").drop("count")
