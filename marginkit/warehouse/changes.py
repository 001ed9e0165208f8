"""Apply the subscription change feed (CDC) to the current table and build its version history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.columns import any_of, matching_names
from marginkit.functions.dates import month_of
from marginkit.operators.combine import with_membership_flag, union_all
from marginkit.operators.sliced_window import Lead, RunningTotal, SlicedWindow
from marginkit.quality.constraints import invalid_enum_values
from marginkit.session import run_concurrently
from marginkit.sources.schema import (
    SUBSCRIPTION_CHANGE,
    USER,
    USER_SUBSCRIPTION,
    WAREHOUSE_TABLES,
)
from marginkit.sources.scratch import staged
from marginkit.sources.store import NO_MONTH, Layout, Snapshot, Store, Transaction
from marginkit.sources.tables import Source, Warehouse, open_tables
from marginkit.views.publish import publish_views
from marginkit.views.subscriptions import END, START
from marginkit.warehouse.admission import (
    LAST_CHANGES,
    REASONS,
    get_layout,
    quarantine_of,
    row_rules,
    screened,
    filter_new_rows,
)
from marginkit.warehouse.loading import load_all_tables

HISTORY_TABLE = "subscription_history"

_TABLE = USER_SUBSCRIPTION.name
_QUARANTINE = quarantine_of(SUBSCRIPTION_CHANGE)
_KEY = "subscription_id"
_VALUES = [name for name in USER_SUBSCRIPTION.columns if name != _KEY]
# Both are null for an initial row, so it sorts before every change.
_ORDER = ["changed_at", "change_id"]


def merge_subscription_changes(
    spark: SparkSession, source: Source, *, target: str
) -> DataFrame:
    """Merge the source's changes, as one batch, into `user_subscription` of the store at `target`.

    If the table does not exist, it is initialized from the source. The latest change to each
    subscription is applied, with ties broken by the highest change id, so the merge is idempotent
    and independent of batch order. Changes with a null subscription id or an unknown type are
    quarantined. No other constraint is checked; `maintain_live_views` checks them all. Returns the
    current subscriptions, each with the id of its last change.
    """
    tables = open_tables(spark, source)
    with Store(spark, target).transaction() as transaction:
        if _TABLE not in transaction:
            transaction.replace(
                _TABLE, tables.rows(_TABLE), get_layout(USER_SUBSCRIPTION)
            )
        changes_df = _exclude_quarantined(
            transaction, tables.raw(SUBSCRIPTION_CHANGE.name)
        )
        _apply_changes(
            transaction,
            changes_df.withColumn(REASONS, matching_names(_invalid_change_rules())),
        )
    return transaction.read(_TABLE).join(_last_change_ids(transaction), _KEY, "left")


def maintain_live_views(
    spark: SparkSession, source: Source, *, target: str
) -> DataFrame:
    """Merge the source's changes, as one batch, into a loaded warehouse, enforcing its constraints.

    An empty store is first initialized from the source's tables.

    A change is rejected if it is malformed, would write a row that fails load validation, or would
    delete a subscription that has a payment. Rejected changes are never retried. The rest are
    merged as in `merge_subscription_changes`, and the views are then republished. Returns the
    subscriptions in the views, each with its last change id and its number of rejected changes.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    tables.verify([SUBSCRIPTION_CHANGE])
    change_type = F.col("change_type")
    is_upsert = change_type.isin("insert", "update")
    is_delete = change_type == "delete"
    rules = {
        name: is_upsert & is_invalid
        for name, is_invalid in row_rules(USER_SUBSCRIPTION).items()
    }
    rules |= _invalid_change_rules() | {"has_payment": is_delete & F.col("is_paid")}
    with store.transaction() as transaction:
        if not transaction.names:
            tables.verify(WAREHOUSE_TABLES)
            load_all_tables(transaction, tables)
        warehouse = Warehouse(transaction)
        incoming_df = tables.raw(SUBSCRIPTION_CHANGE.name)
        payments_df = warehouse.raw("payment").join(
            incoming_df.where(is_delete), _KEY, "left_semi"
        )
        with (
            staged(_exclude_quarantined(transaction, incoming_df)) as changes_df,
            staged(payments_df.select(_KEY).distinct()) as paid_ids_df,
        ):
            changes_df = with_membership_flag(
                changes_df, F.col(_KEY), paid_ids_df, "is_paid"
            )
            with screened(
                changes_df, USER_SUBSCRIPTION, warehouse, rules
            ) as validated_df:
                _apply_changes(transaction, validated_df.drop("is_paid"))
    publish_views(spark, store)
    rejected_counts_df = (
        transaction.read(_QUARANTINE)
        .groupBy(_KEY)
        .count()
        .toDF(_KEY, "refused_changes")
    )
    return (
        spark.table("vw_subscription_enriched")
        .select(
            _KEY,
            USER,
            "plan_price_id",
            "plan_name",
            "plan_status",
            START,
            END,
            "next_renewal",
        )
        .join(_last_change_ids(transaction), _KEY, "left")
        .join(rejected_counts_df, _KEY, "left")
        .fillna({"refused_changes": 0})
    )


def subscription_version_history(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Write and return every subscription version with its validity interval (SCD Type 2).

    A version is valid until the next change. A delete closes a version without opening a new one.
    """
    tables = open_tables(spark, source)
    subscriptions_df = tables.rows(USER_SUBSCRIPTION.name)
    raw_entries_df = _entries(subscriptions_df, tables.raw(SUBSCRIPTION_CHANGE.name))
    versions_df = SlicedWindow(raw_entries_df, [_KEY], _ORDER).scan(
        _entries(subscriptions_df, tables.rows(SUBSCRIPTION_CHANGE.name)),
        version_number=RunningTotal(F.when(F.col("is_delete"), 0).otherwise(1)),
        valid_to=Lead("changed_at"),
    )
    history_df = versions_df.where("NOT is_delete").select(
        _KEY,
        F.col("version_number").cast("int"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *_VALUES,
    )
    with Store(spark, target).transaction() as transaction:
        transaction.replace(HISTORY_TABLE, history_df)
    return transaction.read(HISTORY_TABLE)


def _invalid_change_rules() -> dict[str, Column]:
    return {
        "required:subscription_id": F.col(_KEY).isNull(),
        "enum:change_type": invalid_enum_values(SUBSCRIPTION_CHANGE)["change_type"],
    }


def _change_entries(changes_df: DataFrame) -> DataFrame:
    is_delete = (F.col("change_type") == "delete").alias("is_delete")
    return changes_df.where(~any_of(_invalid_change_rules().values())).select(
        _KEY, *_ORDER, is_delete, *_VALUES
    )


def _entries(subscriptions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union the valid changes and the initial subscription rows under a common schema."""
    initial_df = subscriptions_df.withColumn("is_delete", F.lit(False))
    return union_all([_change_entries(changes_df), initial_df])


def _exclude_quarantined(transaction: Transaction, changes_df: DataFrame) -> DataFrame:
    return filter_new_rows(changes_df, SUBSCRIPTION_CHANGE, transaction, _QUARANTINE)


def _last_change_ids(snapshot: Snapshot) -> DataFrame:
    last_change_id = F.max(F.struct(*_ORDER))["change_id"].alias("last_change_id")
    return snapshot.read(LAST_CHANGES).groupBy(_KEY).agg(last_change_id)


def _apply_changes(transaction: Transaction, validated_df: DataFrame) -> None:
    """Quarantine invalid changes and apply the latest valid change for each subscription.

    Every applied change is logged, including deletes, so a late-arriving older change is ignored.
    """
    columns = SUBSCRIPTION_CHANGE.columns
    layout = Layout("changed_at")
    transaction.declare(_QUARANTINE, {**columns, REASONS: "array<string>"}, layout)
    transaction.declare(
        LAST_CHANGES, {name: columns[name] for name in (_KEY, *_ORDER)}, layout
    )
    is_valid = F.size(REASONS) == 0
    with staged(validated_df) as changes_df:
        transaction.append(_QUARANTINE, changes_df.where(~is_valid))
        entries_df = _change_entries(changes_df.where(is_valid))
        applied_df = transaction.read(LAST_CHANGES).join(entries_df, _KEY, "left_semi")
        # A replayed change ties with its log record, which takes precedence, so it is not reapplied.
        sort_key = F.struct(*_ORDER, "is_record", "is_delete", *_VALUES)
        latest_changes_df = (
            union_all([entries_df, applied_df.withColumn("is_record", F.lit(True))])
            .groupBy(_KEY)
            .agg(F.max(sort_key).alias("newest"))
            .select(_KEY, "newest.*")
            .where("is_record IS NULL")
        )
        with staged(latest_changes_df) as latest_changes_df:
            _rewrite_affected_partitions(transaction, latest_changes_df)


def _rewrite_affected_partitions(
    transaction: Transaction, latest_changes_df: DataFrame
) -> None:
    """Rewrite only the month partitions that contain, or will contain, a changed subscription."""
    upserts_df = latest_changes_df.where("NOT is_delete").select(_KEY, *_VALUES)
    replaced_df = transaction.read(_TABLE).join(latest_changes_df, _KEY, "left_semi")
    month_rows = (
        replaced_df.unionByName(upserts_df).select(month_of(START)).distinct().collect()
    )
    months = [month or NO_MONTH for (month,) in month_rows]
    unchanged_df = transaction.read(_TABLE, months).join(
        latest_changes_df, _KEY, "left_anti"
    )
    writes = [
        lambda: transaction.replace_months(
            _TABLE, unchanged_df.unionByName(upserts_df), months
        ),
        lambda: transaction.append(
            LAST_CHANGES, latest_changes_df.select(_KEY, *_ORDER)
        ),
    ]
    run_concurrently(transaction.spark, lambda write: write(), writes)
