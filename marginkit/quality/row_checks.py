"""Row-level data quality checks, evaluated on each row and the parent rows it references.

Checks are declared as SQL conditions. All checks on a table share a single scan and one join per
parent table, regardless of the number of checks.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions.columns import any_of, matching_names
from marginkit.functions.money import total
from marginkit.operators.combine import union_all
from marginkit.quality.constraints import join_parent
from marginkit.sources.schema import SPECS, USER, WAREHOUSE_TABLES
from marginkit.sources.tables import Tables


class RowCheck(NamedTuple):
    """A check that a row of `table` fails when the SQL condition `offends` is true.

    `parents` lists the tables to left-join, each on a foreign key of `table` or of an earlier
    parent. The condition may qualify columns by table name.
    """

    name: str
    table: str
    offends: str
    parents: tuple[str, ...] = ()


def _build_foreign_key_checks(table: str, label: str) -> list[RowCheck]:
    """Build one orphan check per foreign key, plus a single null check covering all of them."""
    parents = SPECS[table].parents
    orphan_checks = [
        RowCheck(
            f"orphan_{label}_{column}", table, f"{parent}.{column} IS NULL", (parent,)
        )
        for column, parent in parents.items()
    ]
    suffix = "required_columns" if len(parents) > 1 else next(iter(parents))
    any_null = " OR ".join(f"{table}.{column} IS NULL" for column in parents)
    return [*orphan_checks, RowCheck(f"null_{label}_{suffix}", table, any_null)]


def _build_constraint_check(check_name: str, constraint: str) -> RowCheck:
    """Build a check for rows that violate a declared constraint."""
    (spec,) = [spec for spec in WAREHOUSE_TABLES if constraint in spec.checks]
    return RowCheck(check_name, spec.name, f"NOT {spec.name}.{constraint}")


# The row checks on ad events only verify that the referenced user exists.
AD_CHECKS = tuple(_build_foreign_key_checks("ad_impression", "ad_impression"))

FOREIGN_KEY_CHECKS = (
    *_build_foreign_key_checks("plan_price", "plan_price"),
    *_build_foreign_key_checks("user_subscription", "subscription"),
    *_build_foreign_key_checks("payment", "payment"),
    *_build_foreign_key_checks("document_metadata", "document_metadata"),
    *_build_foreign_key_checks("ai_request", "ai_request"),
    *AD_CHECKS,
)

VALUE_CHECKS = (
    _build_constraint_check("negative_plan_price", "price_positive"),
    _build_constraint_check("negative_payment_amount", "amount_positive"),
    _build_constraint_check("negative_ai_context_length", "context_length_positive"),
    _build_constraint_check("negative_document_word_count", "word_count_positive"),
    _build_constraint_check(
        "user_last_login_before_created", "ck_user_account_last_login_after_created"
    ),
    _build_constraint_check(
        "document_last_modified_before_created",
        "ck_document_metadata_modified_after_created",
    ),
    _build_constraint_check(
        "subscription_end_not_after_start", "ck_subscription_dates_order"
    ),
    _build_constraint_check(
        "subscription_renewal_before_start", "ck_subscription_renewal_after_start"
    ),
    _build_constraint_check(
        "invalid_plan_price_currency_code", "ck_plan_price_currency_code_format"
    ),
    _build_constraint_check(
        "invalid_payment_currency_code", "ck_payment_currency_code_format"
    ),
)

CATALOG_CHECKS = (
    _build_constraint_check(
        "plan_feature_negative_limits", "ck_plan_feature_limits_nonnegative"
    ),
    _build_constraint_check(
        "plan_feature_disabled_with_limits", "ck_plan_feature_disabled_has_no_limits"
    ),
    RowCheck(
        "subscription_on_disabled_plan_price",
        "user_subscription",
        "NOT plan_price.is_enabled",
        ("plan_price",),
    ),
    RowCheck(
        "subscription_on_inactive_plan",
        "user_subscription",
        "NOT service_plan.is_active",
        ("plan_price", "service_plan"),
    ),
)

PAYMENT_CHECKS = (
    RowCheck(
        "payment_outside_subscription_period",
        "payment",
        "payment_date NOT BETWEEN plan_start_date AND plan_end_date",
        ("user_subscription",),
    ),
    RowCheck(
        "payment_currency_mismatch_plan_currency",
        "payment",
        "payment.currency_code != plan_price.currency_code",
        ("user_subscription", "plan_price"),
    ),
)

REQUEST_CHECKS = (
    RowCheck(
        "ai_request_user_document_owner_mismatch",
        "ai_request",
        "ai_request.user_account_id != document_metadata.user_account_id",
        ("document_metadata",),
    ),
    RowCheck(
        "ai_request_before_document_created",
        "ai_request",
        "request_time < document_metadata.created_date",
        ("document_metadata",),
    ),
)


def build_overdue_renewal_check(as_of: date) -> RowCheck:
    """Build a check for subscriptions of any status whose next renewal is before `as_of`."""
    is_overdue = f"next_renewal < TIMESTAMP_NTZ '{as_of:%Y-%m-%d}'"
    return RowCheck("subscription_renewal_in_the_past", "user_subscription", is_overdue)


def unpivot_check_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot a single row with one column per check into (`check_name`, `offending_rows`) rows."""
    return counts_df.unpivot([], counts_df.columns, "check_name", "offending_rows")


def count_violations(tables: Tables, checks: Iterable[RowCheck]) -> DataFrame:
    """Return the violation count for each check, including zeros. Duplicate events count once."""
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)

    def count_for_table(table: str, checks: list[RowCheck]) -> DataFrame:
        flags_df = _find_violating_rows(tables, checks).select(
            *[f"{table}.{column}" for column in SPECS[table].key],
            *[F.expr(check.offends).alias(check.name) for check in checks],
        )
        return tables.once(table, flags_df).agg(
            *[F.count_if(c.name).alias(c.name) for c in checks]
        )

    return union_all(
        unpivot_check_counts(count_for_table(table, group))
        for table, group in checks_by_table.items()
    )


def count_violations_by_user(tables: Tables, checks: Sequence[RowCheck]) -> DataFrame:
    """Like `count_violations`, for checks that only use the user ID of one summarised event table.

    Each user is checked once and weighted by event count, so no raw events are read or shuffled.
    """
    table = checks[0].table
    users = (
        tables.summaries[table]
        .groupBy(USER)
        .agg(F.sum("events").alias("events"))
        .alias(table)
    )
    accounts = tables.rows("user_account").alias("user_account")
    joined_df = users.join(
        accounts, F.expr(f"{table}.{USER} = user_account.{USER}"), "left"
    )
    count_exprs = [
        total(F.when(F.expr(c.offends), F.col("events"))).alias(c.name) for c in checks
    ]
    return unpivot_check_counts(joined_df.agg(*count_exprs))


def list_violations(
    tables: Tables, checks: Sequence[RowCheck], *select_exprs: str
) -> DataFrame:
    """Return `check_name` and the given SQL expressions per row and failed check of one table."""
    failed_checks = matching_names(
        {check.name: F.expr(check.offends) for check in checks}
    )
    violations_df = _find_violating_rows(tables, checks).select(
        F.explode(failed_checks).alias("check_name"), *map(F.expr, select_exprs)
    )
    return tables.once(checks[0].table, violations_df)


def _find_violating_rows(tables: Tables, checks: Sequence[RowCheck]) -> DataFrame:
    """Return the raw rows that fail any of the checks on their table, joined to their parents.

    Each declared constraint is included as a boolean column.
    """
    spec = SPECS[checks[0].table]
    constraints = {name: F.expr(condition) for name, condition in spec.checks.items()}
    df = tables.raw(spec.name).withColumns(constraints).alias(spec.name)
    foreign_keys = _foreign_keys(spec.name)
    for parent in dict.fromkeys(parent for check in checks for parent in check.parents):
        df = join_parent(
            df, foreign_keys[parent], tables, parent, tables.sample(spec.name)
        )
        foreign_keys = _foreign_keys(parent) | foreign_keys
    return df.where(any_of(F.expr(check.offends) for check in checks))


def _foreign_keys(table: str) -> dict[str, str]:
    """Map each parent of `table` to the qualified foreign key column that references it."""
    return {
        parent: f"{table}.{column}" for column, parent in SPECS[table].parents.items()
    }
