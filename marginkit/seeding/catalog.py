"""The seed product catalog for generated datasets, and the prerequisite checks for a rebuild."""

from collections.abc import Collection
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.operators.combine import broadcast_if_small, union_all
from marginkit.sources.tables import Source, Tables, open_tables

# The plan and billing interval that each tier subscribes to.
TIER_PRODUCTS = {
    "free": ("Free", "monthly"),
    "pro_monthly": ("Pro", "monthly"),
    "pro_yearly": ("Pro", "yearly"),
}

_FREE, _PRO = 1, 2
_PRICE_START_DATE = datetime(2024, 1, 1)

# Plan, price in USD and billing interval.
_PRICES = [
    (_FREE, Decimal("0.00"), "monthly"),
    (_PRO, Decimal("13.99"), "monthly"),
    (_PRO, Decimal("129.99"), "yearly"),
]

# Feature names and descriptions. The Pro plan includes all features, without limits.
_FEATURES = {
    "spelling_and_grammar_checking": "Marks mistakes while the user types.",
    "limited_grading_suggestion_system": "Grades a text and gives a few tips each day.",
    "unlimited_grading_suggestion_system": "Grades a text and gives any number of tips.",
    "document_setup": "Tunes the other tools to a kind of text, its readers and its tone.",
    "ad_free_experience": "Shows no ads.",
    "priority_customer_support": "Puts support requests first in line.",
    "assist_feedback": "Lets the assistant comment on a text.",
    "assist_suggestion": "Lets the assistant propose how to go on.",
}
# Free plan features and their daily limits.
_FREE_FEATURES = {
    "spelling_and_grammar_checking": None,
    "limited_grading_suggestion_system": 5,
}

# Writing presets: document type, audience and tone.
_SETTINGS = [
    ("general", "general_public", "neutral"),
    ("general", "students", "formal"),
    ("social_media_post", "followers", "informal"),
    ("social_media_post", "brand_customers", "friendly"),
    ("creative_writing", "fiction_readers", "informal"),
    ("creative_writing", "young_adults", "friendly"),
    ("article", "professionals", "professional"),
    ("article", "blog_readers", "friendly"),
    ("report", "executives", "formal"),
    ("report", "team_members", "neutral"),
    ("email", "clients", "professional"),
    ("email", "internal_team", "friendly"),
]

# The rows of each catalog table, with values in schema column order.
CATALOG = {
    "service_plan": [(_FREE, "Free", True), (_PRO, "Pro", True)],
    "plan_price": [
        (i, *price, "USD", _PRICE_START_DATE, True)
        for i, price in enumerate(_PRICES, 1)
    ],
    "feature": [(i, *feature) for i, feature in enumerate(_FEATURES.items(), 1)],
    "plan_feature": [
        entitlement
        for i, name in enumerate(_FEATURES, 1)
        for entitlement in (
            (_FREE, i, name in _FREE_FEATURES, _FREE_FEATURES.get(name), None),
            (_PRO, i, True, None, None),
        )
    ],
    "document_setting": [(i, *setting) for i, setting in enumerate(_SETTINGS, 1)],
}

_PRICE_PREREQUISITES = {
    f"{plan.lower()}_{interval}_price": (plan, interval)
    for plan, interval in TIER_PRODUCTS.values()
}
_TABLE_PREREQUISITES = {
    "users": "user_account",
    "document_settings": "document_setting",
}
BILLING_PREREQUISITES = ("free_plan", *_PRICE_PREREQUISITES)
ACTIVITY_PREREQUISITES = tuple(_TABLE_PREREQUISITES)


class MissingPrerequisiteError(RuntimeError):
    """Raised when a rebuild cannot start because required rows are missing."""


def enabled_prices(tables: Tables) -> DataFrame:
    """Return the enabled prices joined to their plans."""
    plans = broadcast_if_small(tables.rows("service_plan"))
    return tables.rows("plan_price").where("is_enabled").join(plans, "plan_id")


def check_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the plan, prices, accounts and settings required for a rebuild exist."""
    return _check_prerequisites(
        open_tables(spark, source), BILLING_PREREQUISITES + ACTIVITY_PREREQUISITES
    )


def require_prerequisites(tables: Tables, prerequisites: Collection[str]) -> None:
    """Raise `MissingPrerequisiteError` unless all the named prerequisites are met."""
    if (
        unmet := _check_prerequisites(tables, prerequisites)
        .where("NOT is_met")
        .collect()
    ):
        names = sorted(row.prerequisite for row in unmet)
        raise MissingPrerequisiteError(f"cannot rebuild without: {', '.join(names)}")


def _check_prerequisites(tables: Tables, prerequisites: Collection[str]) -> DataFrame:
    counts_df = union_all(
        _get_prerequisite_rows(tables, name).selectExpr(
            f"'{name}' AS prerequisite", "count(*) AS matching_rows"
        )
        for name in prerequisites
    )
    return counts_df.withColumn("is_met", F.col("matching_rows") > 0)


def _get_prerequisite_rows(tables: Tables, prerequisite: str) -> DataFrame:
    if prerequisite in _TABLE_PREREQUISITES:
        return tables.rows(_TABLE_PREREQUISITES[prerequisite])
    if prerequisite == "free_plan":
        return tables.rows("service_plan").where(F.col("plan_name") == "Free")
    plan, interval = _PRICE_PREREQUISITES[prerequisite]
    matches_product = (F.col("plan_name") == plan) & (
        F.col("billing_interval") == interval
    )
    return enabled_prices(tables).where(matches_product)
