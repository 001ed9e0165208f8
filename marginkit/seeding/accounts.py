"""Generate synthetic accounts, subscriptions and payments at any scale, for load tests.

Every value is a function of the seed and the account ID, so the tables are built without a
shuffle and are identical on any cluster.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    SEGMENT_PERCENTILES,
    SEGMENTS,
    TIER_PERCENTILES,
    TIERS,
)
from marginkit.functions.columns import first_match
from marginkit.functions.dates import timestamp_literal, plus_days, plus_months
from marginkit.functions.draws import KeyedRandom
from marginkit.operators.combine import broadcast_if_small
from marginkit.operators.sliced_window import RowNumber, SlicedWindow
from marginkit.seeding.catalog import (
    BILLING_PREREQUISITES,
    CATALOG,
    TIER_PRODUCTS,
    enabled_prices,
    require_prerequisites,
)
from marginkit.session import run_concurrently
from marginkit.sources.literals import create_literal_df
from marginkit.sources.schema import SPECS, USER, WAREHOUSE_TABLES
from marginkit.sources.store import Store, Transaction
from marginkit.sources.tables import DataFrameTables, Source, Tables, open_tables
from marginkit.views.subscriptions import (
    END,
    START,
    months_per_billing_cycle,
    plan_subscriptions,
)
from marginkit.warehouse.admission import reset_table
from marginkit.warehouse.profiles import count_rows

log = logging.getLogger(__name__)

# Distributions for the generated accounts. Ranges are inclusive, in days before `as_of`.
TELEPHONE_SHARE = 0.70
ACCOUNT_AGE_DAYS = (20, 539)
MONTHLY_PERIOD_AGE_DAYS = (1, 25)
YEARLY_PERIOD_AGE_DAYS = (10, 364)
FREE_STATUSES = {"active": 0.97, "canceled": 0.03}
PAID_STATUSES = {"active": 0.85, "canceled": 0.1395, "past_due": 0.0105}
PAYMENT_STATUSES = {"succeeded": 0.92, "pending": 0.08}
PAST_DUE_PAYMENT_STATUSES = {"failed": 0.40, "succeeded": 0.552, "pending": 0.048}

_ACCOUNTS_PER_TASK = 2_000_000


def assign_user_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket accounts, in ID order, into usage segments and plan tiers by assumed percentiles."""
    accounts = open_tables(spark, source).rows("user_account", USER)
    ranked_df = SlicedWindow(accounts, [], [USER]).scan(
        accounts, account_rank=RowNumber()
    )
    size = accounts.count()
    return ranked_df.withColumns(
        {
            "usage_segment": _bucket_by_percentile(
                "account_rank", size, SEGMENT_PERCENTILES, SEGMENTS
            ),
            "plan_tier": _bucket_by_percentile(
                "account_rank", size, TIER_PERCENTILES, TIERS
            ),
        }
    )


def rebuild_users_and_billing(
    store: Store,
    size: int,
    *,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    catalog: Mapping[str, Sequence[tuple]] = CATALOG,
) -> dict[str, int]:
    """Overwrite a warehouse with the catalog and `size` accounts, each with one subscription.

    The activity tables are truncated, and the whole rebuild is atomic. Returns the number of rows
    written to each table.
    """
    spark = store.spark
    table_dfs = {
        name: create_literal_df(spark, rows, SPECS[name].ddl)
        for name, rows in catalog.items()
    }
    num_partitions = max(
        size // _ACCOUNTS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    ids_df = spark.range(1, size + 1, numPartitions=num_partitions).toDF(USER)
    table_dfs["user_account"] = _generate_accounts(ids_df, seed, as_of)
    tables = DataFrameTables(spark, table_dfs)
    require_prerequisites(tables, BILLING_PREREQUISITES)
    table_dfs["user_subscription"] = _generate_subscriptions(
        ids_df, size, tables, seed, as_of
    )
    table_dfs["payment"] = _generate_payments(
        table_dfs["user_subscription"], size, seed
    )
    with store.transaction() as transaction:
        for spec in WAREHOUSE_TABLES:
            reset_table(transaction, spec)
        coalesced_dfs = {name: table_dfs[name].coalesce(1) for name in catalog}
        return write_generated_tables(transaction, table_dfs | coalesced_dfs)


def seed_users_and_billing(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build a synthetic warehouse at `target` with the same number of accounts as the source.

    Returns each generated account with its subscription and, for paid plans, its payment status.
    """
    store = Store(spark, target)
    size = open_tables(spark, source).rows("user_account").count()
    rebuild_users_and_billing(store, size, seed=seed, as_of=as_of)
    tables = open_tables(spark, store)
    return (
        tables.rows("user_account")
        .join(plan_subscriptions(tables), USER)
        .join(
            tables.rows("payment", "subscription_id", "payment_status"),
            "subscription_id",
            "left",
        )
        .select(
            USER,
            "username",
            "email",
            "telephone",
            "created_date",
            "plan_name",
            "billing_interval",
            "price",
            START,
            END,
            "plan_status",
            "payment_status",
        )
    )


def write_generated_tables(
    transaction: Transaction, table_dfs: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite each table with its DataFrame's declared columns; log and return the row counts."""

    def write_table(name: str) -> None:
        reset_table(transaction, SPECS[name])
        transaction.append(
            name, DataFrameTables(transaction.spark, table_dfs).raw(name)
        )

    run_concurrently(transaction.spark, write_table, table_dfs)
    counts_df = count_rows(
        [SPECS[name] for name in table_dfs], rows=lambda s: transaction.read(s.name)
    )
    row_counts = dict(sorted(counts_df.collect()))
    log.info("rows written to %s: %s", transaction.root, row_counts)
    return row_counts


def _bucket_by_percentile(
    rank_col: str, size: int, percentiles: Sequence[int], labels: Sequence[str]
) -> Column:
    return first_match(
        [F.col(rank_col) <= percent * size // 100 for percent in percentiles], labels
    )


def _generate_accounts(ids_df: DataFrame, seed: int, as_of: date) -> DataFrame:
    rng = KeyedRandom(seed, USER)
    as_of_ts = timestamp_literal(as_of)
    created_at = plus_days(as_of_ts, -rng.integer("account age", *ACCOUNT_AGE_DAYS))
    has_telephone = rng.chance("telephone", TELEPHONE_SHARE)
    return ids_df.withColumns(
        {
            "username": F.format_string("user_%05d", USER),
            "email": F.format_string("user_%05d@example.com", USER),
            # A placeholder; generated accounts have no password.
            "password_hash": F.format_string(
                "hash_%s", F.md5(F.col(USER).cast("string"))
            ),
            "telephone": F.when(has_telephone, F.format_string("+1555%07d", USER)),
            "created_date": created_at,
            "last_login_date": rng.moment("last login", created_at, as_of_ts),
        }
    )


def _generate_subscriptions(
    ids_df: DataFrame, size: int, catalog: Tables, seed: int, as_of: date
) -> DataFrame:
    rng = KeyedRandom(seed, USER)
    plans, intervals = zip(*[TIER_PRODUCTS[tier] for tier in TIERS])
    product_cols = {
        "plan_name": _bucket_by_percentile(USER, size, TIER_PERCENTILES, plans),
        "billing_interval": _bucket_by_percentile(
            USER, size, TIER_PERCENTILES, intervals
        ),
    }
    age_days = first_match(
        [months_per_billing_cycle() == 1],
        [
            rng.integer("period age", *bounds)
            for bounds in (MONTHLY_PERIOD_AGE_DAYS, YEARLY_PERIOD_AGE_DAYS)
        ],
    )
    status = first_match(
        [F.col("plan_name") == "Free"],
        [
            rng.choice("plan status", weights)
            for weights in (FREE_STATUSES, PAID_STATUSES)
        ],
    )
    period_end = plus_months(START, months_per_billing_cycle())
    return (
        ids_df.withColumns(product_cols)
        .join(broadcast_if_small(enabled_prices(catalog)), list(product_cols))
        .withColumns(
            {
                "subscription_id": F.col(USER),
                START: plus_days(timestamp_literal(as_of), -age_days),
            }
        )
        .withColumns(
            {END: period_end, "next_renewal": period_end, "plan_status": status}
        )
    )


def _generate_payments(subscriptions: DataFrame, size: int, seed: int) -> DataFrame:
    """Generate a payment at the start of each paid period. Free accounts have the lowest IDs."""
    rng = KeyedRandom(seed, "subscription_id")
    status = first_match(
        [F.col("plan_status") == "past_due"],
        [
            rng.choice("payment status", weights)
            for weights in (PAST_DUE_PAYMENT_STATUSES, PAYMENT_STATUSES)
        ],
    )
    num_free_accounts = TIER_PERCENTILES[0] * size // 100
    return subscriptions.where(
        F.col("subscription_id") > num_free_accounts
    ).withColumns(
        {
            "payment_id": F.col("subscription_id") - num_free_accounts,
            "amount": F.col("price"),
            "payment_date": F.col(START),
            "payment_status": status,
        }
    )
