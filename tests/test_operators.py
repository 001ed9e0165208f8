"""Test the skew-tolerant operators against brute-force results and check partition balance."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginkit.operators.calendar import fill_idle_periods, for_each_month
from marginkit.operators.combine import broadcast_if_small, lookup, rows_in_groups
from marginkit.operators.components import connected_components
from marginkit.operators.covering import (
    count_covering_pairs,
    join_covering_periods,
    join_latest_covering_period,
)
from marginkit.operators.overlaps import count_overlaps, find_overlapping_pairs
from marginkit.operators.ranking import assign_ids, exact_percentiles, hash_sample
from marginkit.operators.sessions import sessionize
from marginkit.operators.skew import find_hot_key_boundaries
from marginkit.operators.sliced_window import (
    PrecedingMax,
    Lead,
    Lag,
    RowNumber,
    RunningTotal,
    SlicedWindow,
)
from marginkit.operators.timeline import Events, Periods
from marginkit.sources.literals import create_literal_df
from tests.compare import assert_same_rows, measured, get_physical_plan
from tests.datasets import MICROSECOND, at

# Disable AQE and automatic broadcast joins so that only the operator can mitigate skew.
NO_AUTO_TUNING_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame where a third of the keys are 0, a third are null and most times tie."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "if(id % 5 = 0, nullif(id % 11, 0), 7) AS time",
        "id",
        "nullif(pmod(hash(id), 100), 3) - 50 AS value",
    )


def max_task_row_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class TestSlicedWindow:
    @staticmethod
    def assert_equals_plain_window(df, like, keys):
        window = Window.partitionBy(*keys).orderBy("time", "id")
        amount = F.coalesce("value", F.lit(0))
        actual = SlicedWindow(like, keys, ["time", "id"]).scan(
            df,
            number=RowNumber(),
            total=RunningTotal(amount),
            highest=PrecedingMax(F.when(F.col("id") % 997 == 0, F.col("value"))),
            previous=Lag("value"),
            next=Lead("value"),
        )
        expected = df.select(
            "*",
            F.row_number().over(window),
            F.sum(amount).over(window),
            F.max(F.when(F.col("id") % 997 == 0, F.col("value"))).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lag("value").over(window),
            F.lead("value").over(window),
        )
        assert_same_rows(actual, expected)

    @pytest.mark.parametrize("keys", [["key"], []])
    @pytest.mark.parametrize("size", [0, 7, 6_000])
    def test_matches_plain_window(self, spark, keys, size):
        df = make_skewed_df(spark, size)
        self.assert_equals_plain_window(df, df, keys)

    def test_matches_plain_window_with_unrepresentative_sample(self, spark):
        df = make_skewed_df(spark, 6_000)
        self.assert_equals_plain_window(df.where("id < 40 OR id > 5900"), df, ["key"])

    def test_matches_plain_window_with_many_slice_boundaries(self, spark, settings):
        settings({"spark.sql.shuffle.partitions": "2000"})
        df = make_skewed_df(spark)
        assert (
            sum(map(len, find_hot_key_boundaries(df, ["key"], ["id"]).values())) > 900
        )
        self.assert_equals_plain_window(df, df, ["key"])

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_distributes_hot_key_when_input_is_partitioned_by_key(
        self, spark, settings, keys
    ):
        settings(NO_AUTO_TUNING_SETTINGS)
        df = make_skewed_df(spark)
        window = SlicedWindow(df, keys, ["time", "id"])
        assert (
            max_task_row_fraction(window.scan(df.repartition("key"), n=RowNumber()))
            < 0.15
        )


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_lookup_matches_plain_join(self, spark, settings, how):
        settings(NO_AUTO_TUNING_SETTINGS)
        df = make_skewed_df(spark, 3_000)
        parent_df = spark.range(600).selectExpr("id % 300 AS key", "id AS label")
        assert_same_rows(
            lookup(df, parent_df, "key", how), df.join(parent_df, "key", how)
        )

    def test_lookup_distributes_hot_keys_null_keys_and_duplicate_rows(
        self, spark, settings
    ):
        settings(NO_AUTO_TUNING_SETTINGS)
        df = make_skewed_df(spark).select("key")
        parent_df = spark.range(500)
        assert (
            max_task_row_fraction(df.join(parent_df, F.expr("key = id"), "left")) > 0.33
        )
        assert (
            max_task_row_fraction(lookup(df, parent_df, "key", "left", parent_key="id"))
            < 0.15
        )

    def test_group_aggregates_are_joined_to_rows_without_skew(self, spark, settings):
        settings(NO_AUTO_TUNING_SETTINGS)
        df = make_skewed_df(spark, 2_400).select("key", "id")
        window = Window.partitionBy("key")
        actual = rows_in_groups(df, ["key"], lowest=F.min("id"))
        expected = df.select(
            "*", F.count("*").over(window).alias("n"), F.min("id").over(window)
        )
        assert_same_rows(actual, expected.where("key IS NOT NULL AND n > 1"))
        assert max_task_row_fraction(actual) < 0.15

    def test_only_small_inputs_are_broadcast(self, spark, settings):
        settings(NO_AUTO_TUNING_SETTINGS)

        def is_broadcast(num_rows):
            joined = spark.range(10).join(
                broadcast_if_small(spark.range(num_rows)), "id"
            )
            return "Broadcast" in get_physical_plan(joined)

        assert is_broadcast(100)
        assert not is_broadcast(10**9)


@pytest.fixture(scope="module", params=[30, 600], ids=["sparse", "crowded"])
def timeline(spark, request):
    """Return events and periods (possibly empty, reversed or open-ended) as lists and tables."""
    rng = random.Random(request.param)

    def random_time():
        midnight = at("2025-01-20") + timedelta(days=rng.randrange(25))
        return midnight - rng.randrange(2) * MICROSECOND

    def random_key():
        return rng.choice([1, 1, 1, 1, 2, 3, None])

    events = [(random_key(), i, random_time()) for i in range(300)] + [
        (1, 300, at("2031-01-01"))
    ]
    periods = [
        (random_key(), i, random_time(), random_time(), i % 5 or None)
        for i in range(request.param)
    ]
    periods += [
        (1, -1, at("2024-12-01"), at("9999-12-31"), 9),
        (1, -2, *[events[0][2]] * 2, 8),
    ]
    bounds_ddl = "since timestamp_ntz, until timestamp_ntz"
    events_df = create_literal_df(
        spark, events, "who int, event int, time timestamp_ntz"
    )
    periods_df = create_literal_df(
        spark, periods, f"who int, period int, {bounds_ddl}, plan int"
    )
    return (
        [event for event in events if event[0]],
        [period for period in periods if period[0]],
        Events(events_df, "event", "time"),
        Periods(periods_df, "who", "period", "since", "until"),
    )


class TestIntervals:
    @staticmethod
    def covering(event, periods):
        return [p for p in periods if p[0] == event[0] and p[2] <= event[2] <= p[3]]

    def test_covering_pairs_and_count_match_brute_force(self, timeline):
        events, periods, *tables = timeline
        expected = [(e[1], p[1]) for e in events for p in self.covering(e, periods)]
        assert_same_rows(
            join_covering_periods(*tables).select("event", "period"), expected
        )
        assert count_covering_pairs(*tables).first().pairs == len(expected)

    def test_latest_covering_period(self, timeline):
        events, periods, *tables = timeline
        expected = [
            (*event, max(matches, key=lambda p: (p[2], p[1]))[4])
            for event in events
            if (matches := self.covering(event, periods))
        ]
        assert_same_rows(join_latest_covering_period(*tables, "plan"), expected)

    def test_overlapping_pairs_and_count_match_brute_force(self, timeline):
        _, periods, _, table = timeline
        expected = [
            (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
            for a, b in combinations(sorted(periods, key=lambda p: p[1]), 2)
            if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
        ]
        assert_same_rows(find_overlapping_pairs(table), expected)
        assert count_overlaps(table).first().pairs == len(expected)

    def test_counts_and_latest_period_avoid_pairwise_join(self, spark):
        """Use nested periods on one key, so a pairwise join would be too large to finish."""
        n = 200_000
        midpoint = "TIMESTAMP_NTZ '2025-01-15'"
        start, end = [
            f"{midpoint} {sign} make_dt_interval(0, 0, 0, id)" for sign in "-+"
        ]
        ids = spark.range(1, n + 1)
        nested_df = ids.selectExpr(
            "1 AS who", "id", f"{start} AS since", f"{end} AS until"
        )
        reversed_df = nested_df.selectExpr("who", "-id", "until", "since")
        periods = Periods(nested_df.union(reversed_df), "who", "id", "since", "until")
        events = Events(
            ids.selectExpr("1 AS who", "id AS event", f"{end} AS t"), "event", "t"
        )
        assert count_overlaps(periods).first().pairs == n * (n - 1)
        assert count_covering_pairs(events, periods).first().pairs == n * (n + 1) // 2
        assert (
            join_latest_covering_period(events, periods, "id")
            .where("id = event")
            .count()
            == n
        )


def test_open_ended_periods_are_not_exploded_by_month(spark):
    periods = spark.range(1_001).selectExpr(
        "id",
        "id % 500 AS key",
        "make_timestamp_ntz(if(id = 1000, 9999, 2020 + id % 7), 1, 1, 0, 0, 0) AS start",
        "if(id < 100, start + INTERVAL 1 YEAR, TIMESTAMP_NTZ '9999-12-31') AS end",
    )
    events = spark.range(1_500).selectExpr(
        "id AS event",
        "id % 500 AS key",
        "make_timestamp_ntz(if(id % 4 = 0, 9999, 2019 + id % 9), 6, 1, 0, 0, 0) AS time",
    )
    timeline = Events(events, "event", "time"), Periods(
        periods, "key", "id", "start", "end"
    )
    expected_pairs = events.join(periods, "key").where("time BETWEEN start AND end")
    with measured(spark) as metrics:
        actual = join_covering_periods(*timeline).select("event", "id").collect()
    assert 0 < metrics.rows_shuffled < 10_000
    assert_same_rows(actual, expected_pairs.select("event", "id"))
    assert_same_rows(
        join_latest_covering_period(*timeline, "id").select("event", "id"),
        expected_pairs.groupBy("event").agg(F.max(F.struct("start", "id"))["id"]),
    )


def test_gap_equal_to_timeout_continues_session(spark):
    gap = timedelta(minutes=30)
    noon = at("2025-01-31 12:00")
    intervals = [
        (1, noon, noon + 10 * gap),
        (1, noon + 3 * gap, noon + 3 * gap),
        (1, noon + 11 * gap, noon + 11 * gap),
        (1, noon + 12 * gap + MICROSECOND, noon + 13 * gap),
        (2, noon, noon),
    ]
    df = create_literal_df(
        spark, intervals, "who int, since timestamp_ntz, until timestamp_ntz"
    )
    assert_same_rows(
        sessionize(df, "who", "since", "until", gap),
        [(1, noon, noon + 11 * gap)] * 3 + intervals[3:],
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    chain = random.Random(0).sample(range(-1_000, 0), 1_000)
    star = list(range(500))
    pairs = [(2**40 + 2 * i, 2**40 + 2 * i + 1) for i in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *[(0, leaf) for leaf in star],
        *pairs,
        *pairs,
        (7_000, 7_000),
    ]
    labels = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    components = defaultdict(list)
    for node, component in labels.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in nodes for component, nodes in components.items())


class TestRanking:
    @pytest.mark.parametrize("supplied", [[], [5, 2**40]])
    def test_new_ids_are_consecutive_after_max_supplied_id(self, spark, supplied):
        rows = [(-1, i) for i in supplied] + [(n, None) for n in reversed(range(900))]
        actual = assign_ids(
            create_literal_df(spark, rows, "n int, id bigint"), "id", ["n"]
        )
        next_id = max(supplied, default=0) + 1
        expected = [(-1, i, False) for i in supplied] + [
            (n, next_id + n, True) for n in range(900)
        ]
        assert_same_rows(actual, expected)

    def test_percentiles_use_nearest_rank(self, spark):
        df = spark.range(1, 1001).selectExpr("greatest(id, 400) AS v")
        assert exact_percentiles(df, "v", [1, 40, 50, 85, 100]) == [
            400,
            400,
            500,
            850,
            1000,
        ]
        assert exact_percentiles(df.limit(0), "v", [50]) == [None]

    @pytest.mark.parametrize("distinct, size", [(5_000, 20), (60, 20), (60, 100)])
    def test_hash_sample_is_exact_regardless_of_duplicates(self, spark, distinct, size):
        df = spark.range(5_000).selectExpr(f"id % {distinct} AS id")
        ranked = sorted(
            range(distinct), key=lambda i: hashlib.md5(f"x:{i}".encode()).hexdigest()
        )
        assert_same_rows(hash_sample(df, "id", "x:", size), enumerate(ranked[:size], 1))


def test_explodes_month_ranges_and_fills_missing_months(spark):
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    ranges = [(november, january), (january, december), (None, january)]
    exploded = for_each_month(
        create_literal_df(spark, ranges, "a date, b date"), "a", "b", "month"
    )
    assert_same_rows(exploded.select("month"), [(november,), (december,), (january,)])
    report = create_literal_df(
        spark, [(november, 4), (january, 5)], "month date, n int"
    )
    assert_same_rows(
        fill_idle_periods(report, "month", "month"),
        [(november, 4), (december, 0), (january, 5)],
    )
