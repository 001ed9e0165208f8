"""Jobs that load, update and back up the warehouse tables."""

from marginkit.warehouse.accounts import account_lookup_store
from marginkit.warehouse.backup import backup_and_restore
from marginkit.warehouse.changes import (
    maintain_live_views,
    merge_subscription_changes,
    subscription_version_history,
)
from marginkit.warehouse.layout import write_month_partitioned
from marginkit.warehouse.loading import reload_activity_tables, setup_warehouse
from marginkit.warehouse.payments import append_payments
from marginkit.warehouse.profiles import column_profile, table_row_counts
from marginkit.warehouse.refresh import refresh_profitability_table
from marginkit.warehouse.renewals import run_renewal_billing

__all__ = [
    "account_lookup_store",
    "append_payments",
    "backup_and_restore",
    "column_profile",
    "maintain_live_views",
    "merge_subscription_changes",
    "refresh_profitability_table",
    "reload_activity_tables",
    "run_renewal_billing",
    "setup_warehouse",
    "subscription_version_history",
    "table_row_counts",
    "write_month_partitioned",
]
