"""Evaluate models on held-out labels or against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginkit import models, open_tables
from marginkit.definitions import load_definition, with_definitions
from marginkit.functions.dates import timestamp_literal
from marginkit.models.recommendation import FEE_FACTORS, Priorities
from marginkit.sources.schema import SPECS
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.datasets import at, clean_tables, make_records

_ACCOUNT_STATUS_SQL = """
-- uses: subscription_enriched, costed_requests
WITH periods AS (
    SELECT user_account_id, lower(plan_name) != 'free' AS paid, plan_start_date AS since,
           since < '2025-04-01' AND plan_end_date >= '2025-04-01' AS april,
           since < '2025-05-01' AND plan_end_date >= '2025-05-01' AS may,
           since < '2025-06-01' AND plan_end_date >= '2025-06-01' AS june
    FROM subscription_enriched
)"""
# Maps each model to its cutoff date and the SQL for its expected users and ground-truth labels.
PREDICTIONS = {
    "churn_prediction": (
        date(2025, 4, 1),
        """SELECT user_account_id, NOT bool_or(paid AND june) AS churned
           FROM periods GROUP BY 1 HAVING bool_or(paid AND april)""",
    ),
    "upgrade_propensity": (
        date(2025, 4, 1),
        """SELECT user_account_id,
                  bool_or(paid AND since >= '2025-04-01' AND since < '2025-06-01') AS upgraded
           FROM periods GROUP BY 1 HAVING bool_or(april) AND NOT bool_or(paid AND april)""",
    ),
    "ai_cost_forecast": (
        date(2025, 5, 1),
        """SELECT user_account_id, CAST(greatest(sum(cost), 0) AS DECIMAL(20, 5)) AS actual_cost
           FROM (SELECT DISTINCT user_account_id FROM periods WHERE paid AND may)
           LEFT JOIN (FROM costed_requests WHERE month_ref = '2025-05-01') USING (user_account_id)
           GROUP BY 1""",
    ),
}


def collect_labels_and_predictions(result):
    return np.array([row[1:] for row in result.collect()], dtype=float).T


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    u_statistic = ranks @ labels - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


class TestPredictions:
    def test_churn_meets_auc_threshold_and_is_calibrated(self, spark, large):
        churned, probability = collect_labels_and_predictions(
            models.churn_prediction(spark, large)
        )
        assert area_under_roc(churned, probability) >= 0.68
        assert probability.mean() == pytest.approx(churned.mean(), abs=0.06)

    def test_upgrade_propensity_meets_auc_threshold(self, spark, large):
        upgraded, probability = collect_labels_and_predictions(
            models.upgrade_propensity(spark, large)
        )
        assert area_under_roc(upgraded, probability) >= 0.58

    def test_cost_forecast_beats_mean_baseline(self, spark, large):
        costs = collect_labels_and_predictions(models.ai_cost_forecast(spark, large))
        actual, predicted = np.log1p(costs)
        assert np.mean((actual - predicted) ** 2) <= 0.7 * actual.var()

    @pytest.mark.parametrize("name", PREDICTIONS)
    @pytest.mark.parametrize("tables", ["awkward", "empty"])
    def test_users_and_labels_match_sql(self, spark, request, tables, name):
        folder = request.getfixturevalue(tables)
        result = getattr(models, name)(spark, folder)
        sql = with_definitions(_ACCOUNT_STATUS_SQL + PREDICTIONS[name][1])
        assert_matches_sql(result.select(result.columns[:2]), sql, folder)
        upper_bound = 1e9 if name == "ai_cost_forecast" else 1
        assert all(0 <= row[2] <= upper_bound for row in result.collect())

    @pytest.mark.parametrize("name", PREDICTIONS)
    def test_no_leakage_from_data_on_or_after_cutoff(self, spark, realistic, name):
        tables = open_tables(spark, realistic)
        cutoff = timestamp_literal(PREDICTIONS[name][0])
        history = {}
        for table, spec in SPECS.items():
            df = tables.raw(table)
            for time_column in {spec.event_time, "plan_start_date"} & set(df.columns):
                df = df.where(F.col(time_column) < cutoff)
            mutable_columns = ("plan_status", "last_login_date", "last_modified_date")
            history[table] = df.withColumns(dict.fromkeys(mutable_columns, F.lit(None)))
        history["document_metadata"] = history["document_metadata"].where(
            F.col("created_date") < cutoff
        )
        with_future, without_future = [
            {row[0]: row[2] for row in getattr(models, name)(spark, source).collect()}
            for source in (realistic, history)
        ]
        assert with_future == pytest.approx(without_future, abs=1e-6)

    def test_scores_user_without_history(self, spark, export):
        tables = clean_tables()
        period = {
            "plan_start_date": at("2025-03-20"),
            "plan_end_date": at("2025-04-20"),
        }
        tables["user_subscription"] = [tables["user_subscription"][0] | period]
        assert_same_rows(
            models.churn_prediction(spark, export(tables)), [(1, True, 0.0)]
        )

    def test_trains_on_three_year_old_history(self, spark, export):
        tables = clean_tables()
        tables["user_subscription"] = [
            row
            | {
                "plan_start_date": at(f"{year}-03-20"),
                "plan_end_date": at(f"{year}-04-20"),
            }
            for row, year in zip(tables["user_subscription"], (2025, 2022))
        ]
        assert_same_rows(
            models.churn_prediction(spark, export(tables)), [(1, True, 1.0)]
        )


class TestClusters:
    def test_clusters_are_compact_converged_and_labeled_by_usage(
        self, spark, realistic
    ):
        rows = models.usage_clusters(spark, realistic).collect()
        points = np.log1p([row[1:5] for row in rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        labels = np.array(
            [("light", "moderate", "heavy").index(row[5]) for row in rows]
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(3)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (np.diff(centroids.sum(axis=1)) > 0).all()
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()

    @pytest.mark.parametrize(
        "words, segments",
        [
            ([], ["light"] * 5),
            ([-9], ["moderate"] + ["light"] * 4),
            ([900, 9], ["heavy", "moderate"] + ["light"] * 3),
        ],
    )
    def test_few_distinct_points_use_lowest_segment_labels(
        self, spark, export, words, segments
    ):
        tables = clean_tables() | {"ai_request": []}
        documents = [
            d | {"word_count": n} for d, n in zip(tables["document_metadata"], words)
        ]
        result = models.usage_clusters(
            spark, export(tables | {"document_metadata": documents})
        )
        rows = sorted(result.collect())
        assert [row.usage_segment for row in rows] == segments
        assert min(row.total_words for row in rows) == 0


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_plan_mix_forecast_matches_reference_markov_chain(spark, request, tables):
    folder = request.getfixturevalue(tables)
    histories = connect_duckdb(folder).sql(
        f"""SELECT list(coalesce(plan_name, '(none)') ORDER BY snapshot)
            FROM ({load_definition("account_snapshots")})
            WHERE snapshot >= created_date GROUP BY user_account_id"""
    )
    histories = [history for (history,) in histories.fetchall()]
    transitions = Counter(
        pair for history in histories for pair in zip(history, history[1:])
    )
    outgoing = Counter(state for history in histories for state in history[:-1])
    states = {state for history in histories for state in history}

    def transition_prob(src, dst):
        return transitions[src, dst] / outgoing[src] if outgoing[src] else src == dst

    users, expected = Counter(history[-1] for history in histories), []
    for month in range(25):
        expected += [(month, state, float(users[state])) for state in states]
        users = {
            dst: sum(users[src] * transition_prob(src, dst) for src in states)
            for dst in states
        }
    assert_same_rows(models.plan_mix_forecast(spark, folder), expected)


class TestRecommendation:
    # Monthly request count per account. All are billed 13.99 a month, and the last one churns.
    REQUESTS = {1: 0, 2: 4, 3: 30, 4: 400, 5: 0}

    @pytest.fixture
    def market(self, export):
        start = at("2025-04-01")
        end_dates = {5: at("2025-06-01")}
        subscriptions = [
            (
                user,
                user,
                2,
                start,
                end_dates.get(user, at("2025-07-01")),
                None,
                "active",
            )
            for user in self.REQUESTS
        ]
        events = [
            (user, start + timedelta(days))
            for user, requests in self.REQUESTS.items()
            for days in (3, 33) * requests
        ]
        tables = {
            "user_subscription": subscriptions,
            # Three of the fourteen charges that are due have been paid.
            "payment": [(1, 1, Decimal("41.97"), "USD", start, "succeeded")],
            "ai_request": [
                (i, u, None, "rewrite", 4_000, t) for i, (u, t) in enumerate(events)
            ],
        }
        return export(
            clean_tables()
            | {name: make_records(name, rows) for name, rows in tables.items()}
        )

    def test_candidate_metrics_match_monthly_simulation(self, spark, market):
        priorities = Priorities(observed_months=2)
        candidates = models.subscription_model_candidates(
            spark, market, priorities=priorities
        ).collect()
        assert sorted(row.menu_rank for row in candidates) == list(
            range(1, len(candidates) + 1)
        )
        assert len({row[2:7] for row in candidates}) == len(candidates) > 100
        assert sum(row.standard_requests is None for row in candidates) == len(
            FEE_FACTORS
        )
        for row in candidates:
            profit = retention = 0.0
            for requests in self.REQUESTS.values():
                extra_fees = [0] if row.standard_requests is None else []
                tiers = (row.standard_requests, 0), (row.ai_requests, row.ai_surcharge)
                for quota, surcharge in tiers:
                    if quota is not None:
                        extra_fees.append(
                            surcharge + row.overage_price * max(requests - quota, 0)
                        )
                bill = 13.99 * row.fee_factor + min(extra_fees)
                churn_rate = (0 if requests else 1 / 4) * (bill / 13.99) ** 1.5
                survival_prob = 1.0
                for _ in range(12):
                    profit += survival_prob * (bill * 3 / 14 - 0.05 * requests) - 0.10
                    survival_prob *= 1 - churn_rate
                retention += survival_prob / len(self.REQUESTS)
            assert float(row.profit) == pytest.approx(profit, abs=0.01)
            assert row.retention == pytest.approx(retention, abs=1e-6)

    def test_best_candidate_matches_tier_totals_and_meets_baseline(
        self, spark, realistic
    ):
        tiers = models.recommend_subscription_model(spark, realistic).collect()
        best_df = models.subscription_model_candidates(spark, realistic).where(
            "menu_rank = 1"
        )
        for candidate in best_df.collect():
            paid_tiers = [
                t for t in tiers if t.plan_id == candidate.plan_id and t.tier != "free"
            ]
            assert (
                candidate.score >= 0
                and candidate.retention >= 0.95 * candidate.retention_today
            )
            assert abs(sum(t.profit for t in paid_tiers) - candidate.profit) <= Decimal(
                "0.02"
            )
            assert all(
                t.monthly_fee > 0 and "assist_rewrite" in t.features for t in paid_tiers
            )
        assert (tiers[0].plan_name, tiers[0].tier, tiers[0].monthly_fee) == (
            "Free",
            "free",
            0,
        )

    def test_priority_weights_change_recommendation(self, spark, market):
        def get_standard_tier(*weights):
            priorities = Priorities(*weights, price_sensitivity=0.2, observed_months=2)
            return models.recommend_subscription_model(
                spark, market, priorities=priorities
            ).first()

        profit_tier = get_standard_tier(1, 0, 0)
        access_tier = get_standard_tier(0, 1, 0)
        assert (
            get_standard_tier(0, 0, 1).monthly_fee
            < Decimal("13.99")
            < profit_tier.monthly_fee
        )
        assert (profit_tier.included_requests, access_tier.included_request_share) == (
            0,
            1,
        )

    def test_recommendation_matches_hand_calculated_values(self, spark, export):
        """In 2022, a Pro user churned after three months (one with usage), a Lite user after four."""
        start = at("2022-01-01")
        end = at("2022-03-02")
        request_time = at("2022-02-10")
        tables = clean_tables()
        tables["service_plan"] += make_records(
            "service_plan", [(3, "Lite", True), (4, "Old", False)]
        )
        for plan_id in (3, 4):
            price = {"plan_price_id": plan_id + 1, "plan_id": plan_id}
            tables["plan_price"].append(tables["plan_price"][1] | price)
        for entitlement in tables["plan_feature"]:
            entitlement["daily_limit"] = 25
        overrides = {
            "user_subscription": [
                (1, 1, 2, start, end, None, "active"),
                (2, 2, 4, start, at("2022-05-01"), None, "canceled"),
                (3, 3, 5, start, end, None, "active"),
            ],
            "payment": [
                (n, n, Decimal("99.00"), "USD", start, "succeeded") for n in (1, 2, 3)
            ],
            "ai_request": [
                (n, 1, None, "feedback", 9_000, request_time) for n in range(100)
            ],
        }
        folder = export(
            tables
            | {name: make_records(name, rows) for name, rows in overrides.items()}
        )
        profit_only = Priorities(1, 0, 0, price_sensitivity=0)
        pro, lite = models.recommend_subscription_model(
            spark, folder, priorities=profit_only
        ).collect()

        # The average of 33 requests a month, priced at three times the 0.10 unit cost, totals less
        # than the maximum surcharge of 10.00. The user stays metered and pays 30.00 in peak overage.
        assert (pro.tier, pro.users, pro.included_requests) == ("standard", 1, 0)
        assert (pro.fee_factor, pro.overage_price) == (1.1, Decimal("0.30"))
        assert float(pro.average_bill) == pytest.approx(13.99 * 1.1 + 10, abs=0.02)
        assert (pro.included_request_share_today, pro.added_features) == (0.25, "")
        assert lite.added_features == "assist_feedback, assist_suggestion"
        assert lite.retention_today == pytest.approx(
            (1 - (1 + 20 / 3) / 24) ** 12, abs=1e-6
        )

    def test_returns_no_tiers_without_subscribers(self, spark, empty):
        assert models.recommend_subscription_model(spark, empty).collect() == []
