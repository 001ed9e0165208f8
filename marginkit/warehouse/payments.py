"""Append payments from potentially overlapping batches with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.columns import any_of
from marginkit.functions.dates import month_of
from marginkit.functions.money import CASH_TYPE
from marginkit.operators.combine import union_all
from marginkit.quality.constraints import (
    failed_checks,
    missing_values,
    invalid_enum_values,
)
from marginkit.sources.schema import PAYMENT
from marginkit.sources.store import Store
from marginkit.sources.tables import Source, open_tables
from marginkit.warehouse.admission import (
    REASONS,
    append_or_quarantine,
    is_orphaned,
    newcomers,
    quarantine_of,
    screened,
)


def append_payments(spark: SparkSession, source: Source, *, target: str) -> DataFrame:
    """Append the source's payments, as one batch, to the store at `target`.

    A payment whose id is already stored or quarantined is skipped, so replaying a batch or retrying
    an interrupted run is idempotent. New payments are validated against the source's subscriptions
    and the table's rules. Returns the count and amount of all stored payments by month and outcome,
    which is `loaded` or the first quarantine reason.
    """
    tables = open_tables(spark, source)
    tables.verify([PAYMENT])
    checks = failed_checks(PAYMENT)
    rules = {
        "no_subscription": is_orphaned("subscription_id"),
        "negative_amount": checks["amount_positive"],
        "bad_currency": checks["ck_payment_currency_code_format"],
        "bad_status": invalid_enum_values(PAYMENT)["payment_status"],
        "missing_value": any_of(missing_values(PAYMENT).values()),
    }
    incoming_df = tables.raw(PAYMENT.name)
    output_tables = (PAYMENT.name, quarantine_of(PAYMENT))
    with (
        Store(spark, target).transaction() as transaction,
        newcomers(incoming_df, PAYMENT, transaction) as new_df,
        screened(new_df, PAYMENT, tables, rules) as validated_df,
    ):
        append_or_quarantine(transaction, PAYMENT, validated_df, like=new_df)
    return (
        union_all(map(transaction.read, output_tables))
        .groupBy(
            month_of("payment_date").alias("month_ref"),
            F.coalesce(F.get(REASONS, 0), F.lit("loaded")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").cast(CASH_TYPE).alias("amount"),
        )
    )
