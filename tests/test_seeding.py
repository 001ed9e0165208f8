"""Test that seeded datasets have the expected distributions, pass checks and are reproducible."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginkit import Store, quality, seeding
from marginkit.seeding.accounts import rebuild_users_and_billing
from marginkit.seeding.catalog import CATALOG, MissingPrerequisiteError
from marginkit.sources.schema import ACTIVITY_TABLES, WAREHOUSE_TABLES
from tests.compare import sorted_rows
from tests.datasets import at, clean_tables
from tests.test_quality import VIOLATION_QUERIES

NOW = at("2025-06-20")


def assert_proportion(mask: pd.Series, probability: float) -> None:
    """Assert that the count of true values is within four standard deviations of its expectation."""
    stddev = math.sqrt(len(mask) * probability * (1 - probability))
    assert mask.sum() == pytest.approx(len(mask) * probability, abs=4 * stddev + 1)


def min_max(values: pd.Series) -> tuple:
    return values.min(), values.max()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("seeded"))
    rebuild_users_and_billing(store, 10_000)
    seeding.seed_activity(spark, store, target=store.root)
    return store


def test_seeded_tables_pass_all_checks_and_constraints(spark, store):
    for check in (quality.quality_report, *VIOLATION_QUERIES):
        assert check(spark, store).collect() == []


def test_ids_are_contiguous_from_one(store):
    for spec in WAREHOUSE_TABLES:
        if spec.key_length == 1:
            stats_df = store.read(spec.name).agg(
                F.min(*spec.key), F.max(*spec.key), F.count("*")
            )
            min_id, max_id, row_count = stats_df.first()
            assert (min_id, max_id) == (1, row_count)


def test_accounts_and_billing_match_expected_distributions(spark, large):
    users = (
        seeding.seed_users_and_billing(spark, large)
        .toPandas()
        .set_index("user_account_id")
    )
    products = users.groupby(["plan_name", "billing_interval", users.price.astype(str)])
    num_users = len(users)
    assert {product: min_max(rows.index) for product, rows in products} == {
        ("Free", "monthly", "0.00"): (1, num_users * 80 // 100),
        ("Pro", "monthly", "13.99"): (num_users * 80 // 100 + 1, num_users * 95 // 100),
        ("Pro", "yearly", "129.99"): (num_users * 95 // 100 + 1, num_users),
    }
    assert (
        users.email[42]
        == users.username[42] + "@example.com"
        == "user_00042@example.com"
    )
    assert min_max((NOW - users.created_date) / timedelta(1)) == (20, 539)
    ages = (NOW - users.plan_start_date) / timedelta(1)
    yearly = users.billing_interval == "yearly"
    assert min_max(ages[~yearly]) == (1, 25) and ages[yearly].between(10, 364).all()
    for rows, months in [(users[yearly], 12), (users[~yearly], 1)]:
        assert (
            rows.plan_end_date == rows.plan_start_date + pd.DateOffset(months=months)
        ).all()

    free = users[users.plan_name == "Free"]
    paid = users[users.plan_name == "Pro"]
    past_due = paid.plan_status == "past_due"
    assert_proportion(users.telephone.notna(), 0.70)
    assert_proportion(free.plan_status == "active", 0.97)
    assert_proportion(paid.plan_status == "active", 0.85)
    assert_proportion(past_due, 0.0105)
    assert_proportion(paid.payment_status[past_due] == "failed", 0.40)
    assert_proportion(paid.payment_status[~past_due] == "succeeded", 0.92)
    assert free.payment_status.isna().all() and "failed" not in set(
        paid.payment_status[~past_due]
    )


def test_activity_matches_expected_distributions(store):
    documents, requests, ads = [
        store.read(spec.name).toPandas() for spec in ACTIVITY_TABLES
    ]
    segments = [
        ((1, 5_000), (1, 2), (200, 1_499)),
        ((5_001, 8_500), (3, 5), (800, 3_999)),
        ((8_501, 10_000), (6, 10), (2_000, 10_999)),
    ]
    for user_id_range, document_count_range, word_count_range in segments:
        segment_rows = documents[documents.user_account_id.between(*user_id_range)]
        assert (
            min_max(segment_rows.user_account_id.value_counts()) == document_count_range
        )
        assert segment_rows.word_count.between(*word_count_range).all()
    assert min_max((NOW - documents.created_date) / timedelta(1)) == (1, 180)
    assert min_max(
        (documents.last_modified_date - documents.created_date) / timedelta(1)
    ) == (1, 12)
    assert set(documents.document_setting_id) == set(range(1, 13))

    assert min_max(requests.user_account_id) == (8_001, 10_000)
    paid_segments = [
        ((8_001, 8_500), (1, 4), (1_000, 9_999)),
        ((8_501, 10_000), (3, 8), (6_000, 23_999)),
    ]
    for user_id_range, request_count_range, context_length_range in paid_segments:
        segment_rows = requests[requests.user_account_id.between(*user_id_range)]
        assert (
            min_max(segment_rows.document_metadata_id.value_counts())
            == request_count_range
        )
        assert segment_rows.context_length.between(*context_length_range).all()
    assert requests.request_time.max() <= NOW
    assert_proportion(requests.request_type == "feedback", 0.34)
    assert_proportion(requests.request_type == "suggestion", 0.4422)

    assert ads.user_account_id.max() <= 8_000
    assert min_max(ads.user_account_id.value_counts()) == (40, 60)
    assert ads.impression_date.between(NOW - timedelta(30), NOW).all()
    assert_proportion(pd.Series(range(1, 8_001)).isin(ads.user_account_id), 0.65)
    assert_proportion(ads.event_type == "click", 0.04)


def test_output_depends_on_seed_but_not_partition_count(spark, settings):
    def generate_tables(seed, num_partitions):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        store = Store(spark)
        rebuild_users_and_billing(store, 300, seed=seed)
        seeding.seed_activity(spark, store, target=store.root, seed=seed)
        return [sorted_rows(store.read(spec.name)) for spec in WAREHOUSE_TABLES]

    assert (
        generate_tables(1, "2") == generate_tables(1, "23") != generate_tables(2, "2")
    )


def test_rebuilding_accounts_truncates_activity_tables(spark, target):
    store = Store(spark, target)
    rebuild_users_and_billing(store, 50)
    before = store.snapshot()
    totals_df = seeding.seed_activity(spark, store, target=target)
    assert (
        totals_df.groupBy().sum("requests").first()[0]
        == store.read("ai_request").count()
        > 0
    )
    assert store.snapshot().folders("payment") == before.folders("payment")
    assert rebuild_users_and_billing(store, 20) == {
        "service_plan": 2,
        "plan_price": 3,
        "feature": 8,
        "plan_feature": 16,
        "document_setting": 12,
        "user_account": 20,
        "user_subscription": 20,
        "payment": 4,
    }
    assert [store.read(spec.name).count() for spec in ACTIVITY_TABLES] == [0, 0, 0]


def test_seeding_raises_on_missing_prerequisites(spark, export, target):
    store = Store(spark, target)
    without_yearly = CATALOG | {"plan_price": CATALOG["plan_price"][:2]}
    with pytest.raises(MissingPrerequisiteError, match="pro_yearly_price"):
        rebuild_users_and_billing(store, 10, catalog=without_yearly)
    without_settings = export(clean_tables() | {"document_setting": []})
    with pytest.raises(MissingPrerequisiteError, match="document_settings"):
        seeding.seed_activity(spark, without_settings, target=target)
    assert store.snapshot().names == []
