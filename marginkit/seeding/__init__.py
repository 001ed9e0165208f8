"""Reproducible synthetic datasets of any size, for load tests."""

from marginkit.seeding.accounts import assign_user_profile, seed_users_and_billing
from marginkit.seeding.activity import seed_activity
from marginkit.seeding.catalog import check_prerequisites

__all__ = [
    "assign_user_profile",
    "check_prerequisites",
    "seed_activity",
    "seed_users_and_billing",
]
