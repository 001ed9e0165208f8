"""Reports on profit, billing, subscriptions, usage and pricing."""

from marginkit.analytics.accounts import linked_accounts
from marginkit.analytics.ads import expected_ad_revenue
from marginkit.analytics.ai_costs import (
    ai_cost_by_document_setting,
    ai_cost_concentration,
    ai_usage_by_type,
    tiered_ai_cost,
    top_k_random_requests,
)
from marginkit.analytics.billing import (
    accrued_revenue_by_plan,
    billing_reconciliation,
    duplicate_charges,
    expand_billing_schedule,
    failed_payment_recovery,
    price_as_of,
)
from marginkit.analytics.entitlements import quota_overage, user_entitlements
from marginkit.analytics.price_changes import price_change_impact
from marginkit.analytics.pricing import (
    allowance_break_even,
    credit_rollover_balances,
    pricing_scenarios,
)
from marginkit.analytics.profitability import (
    cohort_lifetime_value,
    current_profitability,
    monthly_company_profit,
    profitability_per_segment,
    revenue_and_cost_per_plan,
    revenue_and_cost_per_user,
    top_loss_making_users,
)
from marginkit.analytics.retention import (
    churn_by_ai_usage,
    churn_by_plan,
    conversion_funnel,
    paid_tenure_survival,
    retention_by_plan,
)
from marginkit.analytics.sketches import (
    approx_active_users,
    approx_context_length_quantiles,
    approx_heavy_users,
)
from marginkit.analytics.subscriptions import (
    plan_mix,
    recurring_revenue_movements,
    renewals_due,
    subscription_transitions,
)
from marginkit.analytics.usage import (
    latest_event_per_key,
    rolling_active_users,
    usage_distribution,
    usage_segments,
)

__all__ = [
    "accrued_revenue_by_plan",
    "ai_cost_by_document_setting",
    "ai_cost_concentration",
    "ai_usage_by_type",
    "allowance_break_even",
    "approx_active_users",
    "approx_context_length_quantiles",
    "approx_heavy_users",
    "billing_reconciliation",
    "churn_by_ai_usage",
    "churn_by_plan",
    "cohort_lifetime_value",
    "conversion_funnel",
    "credit_rollover_balances",
    "current_profitability",
    "duplicate_charges",
    "expand_billing_schedule",
    "expected_ad_revenue",
    "failed_payment_recovery",
    "latest_event_per_key",
    "linked_accounts",
    "monthly_company_profit",
    "paid_tenure_survival",
    "plan_mix",
    "price_as_of",
    "price_change_impact",
    "pricing_scenarios",
    "profitability_per_segment",
    "quota_overage",
    "recurring_revenue_movements",
    "renewals_due",
    "retention_by_plan",
    "revenue_and_cost_per_plan",
    "revenue_and_cost_per_user",
    "rolling_active_users",
    "subscription_transitions",
    "tiered_ai_cost",
    "top_k_random_requests",
    "top_loss_making_users",
    "usage_distribution",
    "usage_segments",
    "user_entitlements",
]
