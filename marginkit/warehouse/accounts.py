"""Copies of the warehouse tables, clustered by account for point lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.dates import timestamp_literal
from marginkit.session import run_concurrently
from marginkit.sources.schema import SPECS, USER
from marginkit.sources.store import Layout, Snapshot, Store
from marginkit.sources.tables import Source, open_tables
from marginkit.views.subscriptions import END, START

# Maps each table of account-owned rows to its count column in the overview.
_COUNT_COLUMNS = {
    "user_subscription": "subscriptions",
    "document_metadata": "documents",
    "ai_request": "ai_requests",
    "ad_impression": "ad_events",
}
# The copies use distinct names so they can share a store with the warehouse.
_LOOKUP_TABLES = {
    name: f"{name}_by_account" for name in ("user_account", *_COUNT_COLUMNS)
}


def account_lookup_store(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the lookup tables for `look_up_account` and return an overview of each account.

    Each table is globally sorted by account, and a high-volume account spans multiple files. The
    overview has each account's record counts and last modified document. From its active
    subscriptions, it reports the latest in effect at `as_of` and the next renewal on or after then.
    """
    tables = open_tables(spark, source)
    with Store(spark, target).transaction() as transaction:

        def write_lookup_table(name: str) -> None:
            sort_columns = list(dict.fromkeys([USER, *SPECS[name].key]))
            transaction.replace(
                _LOOKUP_TABLES[name], tables.rows(name), Layout(order_by=sort_columns)
            )

        run_concurrently(spark, write_lookup_table, _LOOKUP_TABLES)
    return _build_account_overview(transaction, as_of)


def look_up_account(store: Store, account_id: int) -> dict[str, DataFrame]:
    """Return an account's row, subscriptions, documents, AI requests and ad events by table name.

    Parquet statistics let each read skip the pages that do not contain the account.
    """
    snapshot = store.snapshot()
    account_filter = F.col(USER) == account_id
    return {
        name: snapshot.read(lookup_table).where(account_filter)
        for name, lookup_table in _LOOKUP_TABLES.items()
    }


def _build_account_overview(snapshot: Snapshot, as_of: date) -> DataFrame:
    as_of_ts = timestamp_literal(as_of)
    is_active = F.col("plan_status") == "active"
    is_current = is_active & (F.col(START) <= as_of_ts) & (as_of_ts < F.col(END))
    current_subscription_id = F.max(
        F.when(is_current, F.struct(START, "subscription_id"))
    )["subscription_id"]
    next_renewal = F.min(
        F.when(is_active & (F.col("next_renewal") >= as_of_ts), F.col("next_renewal"))
    )
    latest_document = F.max(F.struct("last_modified_date", "document_metadata_id"))
    extra_aggregates = {
        "subscriptions": [
            current_subscription_id.alias("current_subscription_id"),
            next_renewal.alias("next_renewal"),
        ],
        "documents": [
            latest_document["document_metadata_id"].alias("last_document_id")
        ],
    }
    overview = snapshot.read(_LOOKUP_TABLES["user_account"])
    for name, count_column in _COUNT_COLUMNS.items():
        aggregates = [
            F.count("*").alias(count_column),
            *extra_aggregates.get(count_column, []),
        ]
        account_stats = (
            snapshot.read(_LOOKUP_TABLES[name]).groupBy(USER).agg(*aggregates)
        )
        overview = overview.join(account_stats, USER, "left").fillna({count_column: 0})
    detail_columns = ["current_subscription_id", "next_renewal", "last_document_id"]
    return overview.select(USER, "username", *_COUNT_COLUMNS.values(), *detail_columns)
