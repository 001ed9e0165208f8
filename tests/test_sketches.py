"""Test that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from marginkit import Store, analytics
from marginkit.analytics.sketches import SKETCH_TABLE, estimate_active_users
from tests.compare import connect_duckdb

EVENTS_CTE = """
WITH events AS (
    FROM (SELECT 'ai' AS activity, request_time AS t, user_account_id AS who FROM ai_request
          UNION ALL SELECT 'ads', impression_date, user_account_id FROM ad_impression)
    WHERE who IS NOT NULL
)"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_within_error_bounds(spark, folder, target):
    exact = connect_duckdb(folder).sql(f"""{EVENTS_CTE}
            SELECT kind, period, count(DISTINCT who)
            FROM (SELECT *, unnest([strftime(t, '%Y-%m'), year(t) || '-Q' || quarter(t), 'all'])
                                AS period
                  FROM (SELECT *, unnest([activity, 'any']) AS kind FROM events))
            GROUP BY ALL""")
    expected = pytest.approx(
        {row[:2]: row[2] for row in exact.fetchall()}, rel=0.05, abs=2
    )
    result_df = analytics.approx_active_users(spark, folder, target=target)
    from_store_df = estimate_active_users(Store(spark, target).read(SKETCH_TABLE))
    for estimates_df in (result_df, from_store_df):
        assert {row[:2]: row[2] for row in estimates_df.collect()} == expected


def test_approx_context_length_quantiles_within_error_bounds(spark, folder):
    groups = connect_duckdb(folder).sql(
        """SELECT CAST(date_trunc('month', request_time) AS DATE), request_type,
                  list(context_length ORDER BY context_length)
           FROM ai_request GROUP BY ALL"""
    )
    groups = {row[:2]: row[2] for row in groups.fetchall()}
    rows = analytics.approx_context_length_quantiles(spark, folder).collect()
    assert {row[:2]: row.request_rows for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        lengths = groups[row[:2]]
        for quantile, estimate in zip((0.50, 0.85, 0.95, 0.99), row[3:], strict=True):
            assert estimate in lengths
            assert (
                bisect_right(lengths, estimate) >= (quantile - 0.005) * len(lengths) - 1
            )
            assert (
                bisect_left(lengths, estimate) <= (quantile + 0.005) * len(lengths) + 1
            )


def test_approx_heavy_users_within_error_bounds(spark, folder):
    counts = connect_duckdb(folder).sql(f"""{EVENTS_CTE}
            SELECT activity, CAST(date_trunc('month', t) AS DATE) AS month, who, count(*) AS n,
                   sum(n) OVER (PARTITION BY activity, month)
            FROM events GROUP BY 1, 2, 3""")
    exact = {row[:3]: row[3:] for row in counts.fetchall()}
    estimates = {
        row[:3]: row[3:]
        for row in analytics.approx_heavy_users(spark, folder).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert total == exact[key][1]
        assert exact[key][0] >= 0.005 * total >= abs(estimate - exact[key][0])


def test_detects_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(200_000, numPartitions=8).selectExpr(
        "id AS ai_request_id",
        "id AS ad_impression_id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS user_account_id",
        *[
            f"TIMESTAMP_NTZ '2025-01-05' AS {name}"
            for name in ("request_time", "impression_date")
        ],
        *[f"1 AS {name}" for name in ("document_metadata_id", "context_length")],
        *[f"'any' AS {name}" for name in ("request_type", "event_type")],
    )
    result_df = analytics.approx_heavy_users(
        spark, {"ai_request": events, "ad_impression": events}
    )
    heavy_users = [
        (row.user_account_id, row.estimated_rows) for row in result_df.collect()
    ]
    assert heavy_users == [(-1, pytest.approx(2_000, abs=1_000))] * 2
