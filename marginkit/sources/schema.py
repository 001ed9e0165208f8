"""The data model: every table's columns, keys and constraints.

Parquet does not enforce these constraints. `marginkit.quality` reports the rows that violate them,
and `marginkit.warehouse` excludes those rows from the loaded tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

USER = "user_account_id"

# `$` would also accept a trailing newline; `\z` does not.
VALID_CURRENCY = r"currency_code RLIKE r'\A[A-Z]{3}\z'"


@dataclass(frozen=True)
class UniqueConstraint:
    """A unique constraint on `columns` for rows matching `among`. Nulls are treated as distinct."""

    name: str
    columns: tuple[str, ...]
    among: str = "true"


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table.

    Attributes:
        columns: Column names and Spark types, in order.
        key_length: Number of leading columns that form the primary key.
        optional: Nullable columns.
        parents: Referenced table for each foreign key column. The referenced key has the same name.
        allowed: Allowed values for each enum column.
        widths: Maximum length, in characters, of each length-limited string column.
        checks: Check constraints, as named SQL conditions that must not evaluate to false.
        unique: Unique constraints other than the primary key.
        event_time: Event time column, set only for event tables. Events are delivered at least
            once, and rows with the same key are exact duplicates.
        owner: Main lookup column of an event table.
        is_catalog: Whether the table holds product reference data, which does not grow with usage.
    """

    name: str
    columns: Mapping[str, str]
    key_length: int = 1
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[UniqueConstraint, ...] = ()
    event_time: str | None = None
    owner: str | None = None
    is_catalog: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def key(self) -> list[str]:
        return list(self.columns)[: self.key_length]

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


def _build_unique_constraints(*columns: str) -> tuple[UniqueConstraint, ...]:
    return tuple(UniqueConstraint(name, (name,)) for name in columns)


USER_ACCOUNT = TableSpec(
    "user_account",
    {
        "user_account_id": "bigint",
        "username": "string",
        "email": "string",
        "password_hash": "string",
        "telephone": "string",
        "created_date": "timestamp_ntz",
        "last_login_date": "timestamp_ntz",
    },
    optional=("telephone",),
    widths={"username": 50, "email": 50, "password_hash": 255, "telephone": 20},
    checks={
        "ck_user_account_last_login_after_created": "last_login_date >= created_date"
    },
    unique=_build_unique_constraints("username", "email", "telephone"),
)

SERVICE_PLAN = TableSpec(
    "service_plan",
    {"plan_id": "bigint", "plan_name": "string", "is_active": "boolean"},
    widths={"plan_name": 50},
    unique=_build_unique_constraints("plan_name"),
    is_catalog=True,
)

PLAN_PRICE = TableSpec(
    "plan_price",
    {
        "plan_price_id": "bigint",
        "plan_id": "bigint",
        "price": "decimal(10,2)",
        "billing_interval": "string",
        "currency_code": "string",
        "effective_date": "timestamp_ntz",
        "is_enabled": "boolean",
    },
    parents={"plan_id": "service_plan"},
    allowed={"billing_interval": ("monthly", "yearly")},
    widths={"currency_code": 3},
    checks={
        "price_positive": "price >= 0",
        "ck_plan_price_currency_code_format": VALID_CURRENCY,
    },
    unique=(
        UniqueConstraint(
            "ux_plan_price_one_active_per_interval",
            ("plan_id", "billing_interval"),
            among="is_enabled",
        ),
    ),
    is_catalog=True,
)

FEATURE = TableSpec(
    "feature",
    {"feature_id": "bigint", "feature_name": "string", "feature_description": "string"},
    optional=("feature_description",),
    widths={"feature_name": 50},
    unique=_build_unique_constraints("feature_name"),
    is_catalog=True,
)

PLAN_FEATURE = TableSpec(
    "plan_feature",
    {
        "plan_id": "bigint",
        "feature_id": "bigint",
        "is_enabled": "boolean",
        "daily_limit": "int",
        "monthly_limit": "int",
    },
    key_length=2,
    optional=("daily_limit", "monthly_limit"),
    parents={"plan_id": "service_plan", "feature_id": "feature"},
    checks={
        "ck_plan_feature_limits_nonnegative": "least(daily_limit, monthly_limit) >= 0",
        "ck_plan_feature_disabled_has_no_limits": (
            "is_enabled OR coalesce(daily_limit, monthly_limit) IS NULL"
        ),
    },
    is_catalog=True,
)

USER_SUBSCRIPTION = TableSpec(
    "user_subscription",
    {
        "subscription_id": "bigint",
        "user_account_id": "bigint",
        "plan_price_id": "bigint",
        "plan_start_date": "timestamp_ntz",
        "plan_end_date": "timestamp_ntz",
        "next_renewal": "timestamp_ntz",
        "plan_status": "string",
    },
    parents={"user_account_id": "user_account", "plan_price_id": "plan_price"},
    allowed={"plan_status": ("active", "canceled", "past_due")},
    checks={
        "ck_subscription_dates_order": "plan_end_date > plan_start_date",
        "ck_subscription_renewal_after_start": "next_renewal >= plan_start_date",
    },
)

PAYMENT = TableSpec(
    "payment",
    {
        "payment_id": "bigint",
        "subscription_id": "bigint",
        "amount": "decimal(10,2)",
        "currency_code": "string",
        "payment_date": "timestamp_ntz",
        "payment_status": "string",
    },
    parents={"subscription_id": "user_subscription"},
    allowed={"payment_status": ("succeeded", "failed", "pending")},
    widths={"currency_code": 3},
    checks={
        "amount_positive": "amount >= 0",
        "ck_payment_currency_code_format": VALID_CURRENCY,
    },
    event_time="payment_date",
    owner="subscription_id",
)

DOCUMENT_SETTING = TableSpec(
    "document_setting",
    {
        "document_setting_id": "bigint",
        "document_type": "string",
        "target_audience": "string",
        "tone": "string",
    },
    allowed={
        "document_type": (
            "general",
            "social_media_post",
            "creative_writing",
            "article",
            "report",
            "email",
        ),
        "tone": ("formal", "informal", "neutral", "friendly", "professional"),
    },
    widths={"target_audience": 50},
    is_catalog=True,
)

DOCUMENT_METADATA = TableSpec(
    "document_metadata",
    {
        "document_metadata_id": "bigint",
        "user_account_id": "bigint",
        "document_setting_id": "bigint",
        "created_date": "timestamp_ntz",
        "last_modified_date": "timestamp_ntz",
        "word_count": "int",
    },
    optional=("word_count",),
    parents={
        "user_account_id": "user_account",
        "document_setting_id": "document_setting",
    },
    checks={
        "word_count_positive": "word_count >= 0",
        "ck_document_metadata_modified_after_created": "last_modified_date >= created_date",
    },
)

AI_REQUEST = TableSpec(
    "ai_request",
    {
        "ai_request_id": "bigint",
        "user_account_id": "bigint",
        "document_metadata_id": "bigint",
        "request_type": "string",
        "context_length": "int",
        "request_time": "timestamp_ntz",
    },
    parents={
        "user_account_id": "user_account",
        "document_metadata_id": "document_metadata",
    },
    allowed={"request_type": ("feedback", "suggestion", "rewrite")},
    checks={"context_length_positive": "context_length >= 0"},
    event_time="request_time",
    owner="user_account_id",
)

AD_IMPRESSION = TableSpec(
    "ad_impression",
    {
        "ad_impression_id": "bigint",
        "user_account_id": "bigint",
        "event_type": "string",
        "impression_date": "timestamp_ntz",
    },
    parents={"user_account_id": "user_account"},
    allowed={"event_type": ("impression", "click")},
    event_time="impression_date",
    owner="user_account_id",
)

SUBSCRIPTION_CHANGE = TableSpec(
    "subscription_change",
    {
        "change_id": "bigint",
        "subscription_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **USER_SUBSCRIPTION.columns,
    },
    optional=tuple(USER_SUBSCRIPTION.columns)[1:],
    allowed={"change_type": ("insert", "update", "delete")},
    event_time="changed_at",
    owner="subscription_id",
)

# Warehouse tables in dependency order, parents first. The change feed is an input only.
WAREHOUSE_TABLES = (
    USER_ACCOUNT,
    SERVICE_PLAN,
    PLAN_PRICE,
    FEATURE,
    PLAN_FEATURE,
    USER_SUBSCRIPTION,
    PAYMENT,
    DOCUMENT_SETTING,
    DOCUMENT_METADATA,
    AI_REQUEST,
    AD_IMPRESSION,
)
EVENT_TABLES = (PAYMENT, AI_REQUEST, AD_IMPRESSION)
ACTIVITY_TABLES = (DOCUMENT_METADATA, AI_REQUEST, AD_IMPRESSION)

SPECS = {spec.name: spec for spec in (*WAREHOUSE_TABLES, SUBSCRIPTION_CHANGE)}
