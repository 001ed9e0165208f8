"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from marginkit.llm import definitions, jaccard, queries
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    make_documents_df,
    prose,
    text,
    words,
)


def assert_matches_brute_force(spark, texts, settings=jaccard.JoinSettings()):
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in map(words, texts)
    ]

    def are_linked(a, b):
        return shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        )

    result_df = jaccard.near_duplicate_classes(
        make_documents_df(spark, texts), settings
    )
    assert collect_by_id(result_df, "n_links", "class_id") == brute_force_components(
        range(len(texts)), are_linked
    )


def test_handles_threshold_boundary_chains_duplicates_and_edge_cases(spark):
    base = prose(1, 104)
    other = prose(2, 104)
    chain = prose(3, 500)
    at_threshold = [text(base), text(base[:84])]
    below_threshold = [text(other), text(other[:83])]
    sliding_windows = [text(chain[start : start + 100]) for start in range(0, 400, 8)]
    assert_matches_brute_force(
        spark,
        [
            *at_threshold * 3,
            *below_threshold,
            *sliding_windows,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )


def test_splits_large_buckets_without_losing_links(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, base = random.Random(0), prose(1, 120)

    def make_near_duplicate():
        edit_positions = rng.sample(range(len(base)), rng.randint(1, 2))
        return text(
            f"{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base)
        )

    partial_overlaps = [text(base[:60], prose(seed, 60)) for seed in range(2, 60)]
    texts = [
        *(make_near_duplicate() for _ in range(150)),
        *[text(base)] * 100,
        *partial_overlaps,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, jaccard.JoinSettings(bucket_size=16))


def test_drop_near_duplicates_preserves_columns_and_null_id_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "false AS kept", "*", "5 AS class_id"
    )
    result_df = jaccard.drop_near_duplicates(docs_df)
    expected = [(False, *row, 5) for row in rows if row[0] != 2]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("splits", [2, 6])
def test_run_count_meets_target_recall_in_simulation(splits):
    rng, num_pairs = np.random.default_rng(0), 100_000
    num_runs = jaccard.runs_for_recall(jaccard.JoinSettings(recall=0.99), splits)
    first_success = rng.geometric((rng.binomial(128, 0.8, num_pairs) / 128) ** splits)
    assert (
        np.mean(first_success < num_runs) - 0.001
        < 0.99
        < np.mean(first_success <= num_runs) + 0.001
    )


def test_rejects_recall_of_one():
    with pytest.raises(ValueError):
        jaccard.JoinSettings(recall=1)


def test_jaccard_join_matches_reference_sql(spark, realistic):
    result_df = queries.jaccard_join(spark, realistic)
    assert_matches_sql(result_df, definitions.JACCARD_JOIN_SQL, realistic)
