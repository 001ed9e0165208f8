"""Renewal billing job: create billing periods and payments for subscriptions due to renew."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.columns import sequence_from_one
from marginkit.functions.dates import (
    timestamp_literal,
    calendar_months_between,
    plus_months,
)
from marginkit.operators.combine import broadcast_if_small, union_all
from marginkit.operators.sliced_window import RowNumber, SlicedWindow
from marginkit.session import run_concurrently
from marginkit.sources.schema import PAYMENT, USER, USER_SUBSCRIPTION, TableSpec
from marginkit.sources.scratch import staged
from marginkit.sources.store import Store, Transaction
from marginkit.sources.tables import DataFrameTables, Source, Tables, open_tables
from marginkit.views.subscriptions import (
    END,
    START,
    latest_subscription,
    months_per_billing_cycle,
    of_known_users,
    plan_subscriptions,
)
from marginkit.warehouse.admission import (
    LAST_CHANGES,
    RENEWAL_LOG,
    get_layout,
    quarantine_of,
)

HORIZON_MONTHS = 3

_SOURCE_TABLES = ("user_account", "plan_price", "service_plan")
_PERIOD_KEY = [USER, "period_number"]
_RENEWAL_COLUMNS = {
    USER: "bigint",
    "period_number": "int",
    "renewed_subscription_id": "bigint",
    START: "timestamp_ntz",
    END: "timestamp_ntz",
    "plan_price_id": "bigint",
    "amount": "decimal(10,2)",
    "currency_code": "string",
}


def run_renewal_billing(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Renew subscriptions due in [`as_of`, `until`), a three-month range by default.

    A user's latest subscription renews if it is active, on a plan still on sale, and not overdue.
    Each new period uses the enabled price in effect at its start, and is skipped if there is none.
    A price above 0 creates a pending payment. Periods and payments are appended atomically to the
    store at `target`, whose billing tables are initialised from the source if they are missing.

    The job is idempotent because due renewals are derived from the stored subscriptions. Returns
    all renewals that start in the range. They appear in the views once those are republished.
    """
    tables = open_tables(spark, source)
    as_of_ts = timestamp_literal(as_of)
    horizon = (
        timestamp_literal(until)
        if until
        else plus_months(as_of_ts, F.lit(HORIZON_MONTHS))
    )
    with Store(spark, target).transaction() as transaction:
        missing_specs = [
            spec
            for spec in (USER_SUBSCRIPTION, PAYMENT)
            if spec.name not in transaction
        ]
        run_concurrently(
            spark,
            lambda spec: transaction.replace(
                spec.name, tables.rows(spec.name), get_layout(spec)
            ),
            missing_specs,
        )
        transaction.declare(RENEWAL_LOG, _RENEWAL_COLUMNS)
        input_dfs = {name: tables.rows(name) for name in _SOURCE_TABLES}
        input_dfs[USER_SUBSCRIPTION.name] = transaction.read(USER_SUBSCRIPTION.name)
        with staged(
            _find_due_periods(DataFrameTables(spark, input_dfs), as_of_ts, horizon)
        ) as due_df:
            if not due_df.isEmpty():
                _append_renewals(transaction, due_df)
    return transaction.read(RENEWAL_LOG).where(
        (F.col(START) >= as_of_ts) & (F.col(START) < horizon)
    )


def _find_due_periods(tables: Tables, as_of_ts: Column, horizon: Column) -> DataFrame:
    """Return the billing periods due before `horizon`, with their prices.

    Dates are anchored to the renewal date, so 31 August is followed by 30 September and 31 October.
    """
    product_key = ["plan_id", "billing_interval"]
    next_renewal = F.col("next_renewal")
    price_window = Window.partitionBy(*product_key).orderBy(
        "effective_date", "plan_price_id"
    )
    enabled_prices_df = (
        tables.rows("plan_price")
        .where("is_enabled")
        .withColumn("superseded_date", F.lead("effective_date").over(price_window))
    )
    latest = latest_subscription(
        *product_key, "plan_status", "is_active", "next_renewal"
    )
    num_periods = (
        F.floor(
            calendar_months_between(next_renewal, horizon) / months_per_billing_cycle()
        )
        + 1
    ).cast("int")
    start, end = (
        plus_months(
            next_renewal, (F.col("period_number") - offset) * months_per_billing_cycle()
        )
        for offset in (1, 0)
    )
    return (
        plan_subscriptions(tables)
        .groupBy(USER)
        .agg(latest.alias("latest"))
        .select(USER, "latest.*")
        .where("plan_status = 'active' AND is_active")
        .where((next_renewal > F.col(START)) & (next_renewal >= as_of_ts))
        .transform(of_known_users, tables)
        .withColumn("period_number", F.explode(sequence_from_one(num_periods)))
        .withColumns(
            {
                START: start,
                END: end,
                "renewed_subscription_id": F.col("subscription_id"),
            }
        )
        .where(F.col(START) < horizon)
        .join(broadcast_if_small(enabled_prices_df), product_key)
        .where(
            f"effective_date <= {START} AND coalesce({START} < superseded_date, true)"
        )
        .withColumn("amount", F.expr("if(price > 0, price, NULL)"))
        .withColumn("currency_code", F.expr("if(price > 0, currency_code, NULL)"))
        .select(*_RENEWAL_COLUMNS)
    )


def _append_renewals(transaction: Transaction, due_df: DataFrame) -> None:
    numbered_df = SlicedWindow(due_df, [], _PERIOD_KEY).scan(due_df, number=RowNumber())
    renewals_df = numbered_df.withColumns(
        {
            "subscription_id": F.col("number")
            + _get_max_used_id(transaction, USER_SUBSCRIPTION),
            "next_renewal": F.col(END),
            "plan_status": F.lit("active"),
            "payment_id": F.col("number") + _get_max_used_id(transaction, PAYMENT),
            "payment_date": F.col(START),
            "payment_status": F.lit("pending"),
        }
    )
    inserts = {
        USER_SUBSCRIPTION.name: renewals_df.select(*USER_SUBSCRIPTION.columns),
        PAYMENT.name: renewals_df.where("amount IS NOT NULL").select(*PAYMENT.columns),
        RENEWAL_LOG: due_df,
    }
    run_concurrently(
        transaction.spark, lambda name: transaction.append(name, inserts[name]), inserts
    )


def _get_max_used_id(transaction: Transaction, spec: TableSpec) -> int:
    """Return the highest id in use for a table, or 0 if there is none.

    Includes ids of quarantined and deleted rows, and ids referenced by orphaned payments.
    """
    billing_specs = (USER_SUBSCRIPTION, PAYMENT)
    table_names = [
        *(table.name for table in billing_specs),
        *map(quarantine_of, billing_specs),
        LAST_CHANGES,
    ]
    combined_df = union_all(
        transaction.read(name) for name in table_names if name in transaction
    )
    return combined_df.agg(F.max(*spec.key)).first()[0] or 0
