"""Tests for date, money and random column expressions."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marginkit.functions import dates
from marginkit.functions.draws import KeyedRandom
from marginkit.functions.money import margin_pct
from marginkit.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.datasets import MICROSECOND, at


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_adding_months_keeps_the_time_and_clamps_the_day(spark):
    start = dates.timestamp_literal(at("2024-01-31 02:30"))
    assert evaluate_expression(spark, dates.plus_months(start, F.lit(1))) == at(
        "2024-02-29 02:30"
    )
    assert evaluate_expression(spark, dates.plus_months(start, F.lit(2))) == at(
        "2024-03-31 02:30"
    )


def test_whole_days_ignore_daylight_saving(spark):
    start = at("2024-03-09 02:30")
    end = at("2024-03-10 02:30")
    assert (
        evaluate_expression(
            spark,
            dates.whole_days_between(
                dates.timestamp_literal(start), dates.timestamp_literal(end)
            ),
        )
        == 1
    )
    partial_day = dates.whole_days_between(
        dates.timestamp_literal(start), dates.timestamp_literal(end - MICROSECOND)
    )
    assert evaluate_expression(spark, partial_day) == 0


def test_month_boundary_is_midnight_on_first_day(spark):
    midnight = at("2025-03-01")
    month_starts = [
        dates.ceil_to_month(dates.timestamp_literal(midnight + n * MICROSECOND))
        for n in (-1, 0, 1)
    ]
    assert evaluate_expression(spark, F.array(*month_starts)) == [
        date(2025, 3, 1)
    ] * 2 + [date(2025, 4, 1)]
    assert dates.first_of_month(date(2025, 1, 31), -2) == date(2024, 11, 1)


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    width = timedelta(minutes=10)
    timestamps = [at("1970-01-01") + n * width - MICROSECOND for n in (-1, 0, 1, 2)]
    buckets = evaluate_expression(
        spark,
        F.array(
            *[dates.time_bucket(dates.timestamp_literal(t), width) for t in timestamps]
        ),
    )
    assert buckets == list(range(buckets[0], buckets[0] + 4))


def test_margin_is_rounded_once_with_ties_away_from_zero(spark):
    rng = random.Random(0)
    unscaled = [(1, 20_000), (-1, 20_000), (1, -20_000), (10**14 - 1, 2 * 10**18)]
    unscaled += [
        (rng.randrange(-(10**8), 10**8), rng.randrange(1, 10**6)) for _ in range(500)
    ]
    amounts = [(Decimal(p).scaleb(-4), Decimal(r).scaleb(-4)) for p, r in unscaled]
    df = create_literal_df(
        spark, [*amounts, (Decimal(1), Decimal(0))], "p dec(20,4), r dec(20,4)"
    )
    expected = [
        ((100 * p / r).quantize(Decimal("0.01"), ROUND_HALF_UP),) for p, r in amounts
    ]
    assert_same_rows(df.select(margin_pct("p", "r")), [*expected, (None,)])


def test_keyed_random_is_uniform_independent_and_partition_invariant(spark):
    def make_random_df(seed, partitions):
        rng = KeyedRandom(seed, "id")
        ids = spark.range(6_000, numPartitions=partitions)
        return ids.select(
            "id", rng.integer("a", 1, 6).alias("a"), rng.fraction("b").alias("b")
        )

    assert (
        make_random_df(1, 1).collect()
        == make_random_df(1, 7).collect()
        != make_random_df(2, 1).collect()
    )
    value_counts = dict(make_random_df(1, 1).groupBy("a").count().collect())
    assert (
        sorted(value_counts) == [1, 2, 3, 4, 5, 6] and min(value_counts.values()) > 850
    )
    assert abs(make_random_df(1, 1).corr("a", "b")) < 0.06
