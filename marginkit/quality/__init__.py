"""Constraint violations and data-quality checks."""

from marginkit.quality.constraints import (
    check_rule_violations,
    enum_and_width_violations,
    foreign_key_violations,
    primary_key_violations,
    required_value_violations,
    unique_value_violations,
)
from marginkit.quality.offenders import (
    ad_events_for_paid_users,
    ai_request_document_mismatches,
    ai_requests_for_free_users,
    overlapping_active_subscriptions_per_user,
    payment_subscription_mismatches,
    user_has_multiple_subscriptions,
)
from marginkit.quality.report import (
    all_quality_checks,
    catalog_checks,
    orphan_and_null_checks,
    quality_report,
    value_and_date_checks,
    view_consistency_checks,
)

__all__ = [
    "ad_events_for_paid_users",
    "ai_request_document_mismatches",
    "ai_requests_for_free_users",
    "all_quality_checks",
    "catalog_checks",
    "check_rule_violations",
    "enum_and_width_violations",
    "foreign_key_violations",
    "orphan_and_null_checks",
    "overlapping_active_subscriptions_per_user",
    "payment_subscription_mismatches",
    "primary_key_violations",
    "quality_report",
    "required_value_violations",
    "unique_value_violations",
    "user_has_multiple_subscriptions",
    "value_and_date_checks",
    "view_consistency_checks",
]
