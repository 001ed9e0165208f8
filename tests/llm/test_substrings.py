"""Tests that seed-and-extend deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from marginkit.llm import definitions, queries, substrings
from tests.compare import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose, text, words


def expected_retained_words(texts, size):
    seen, retained = set(), {}
    for doc_id, doc_words in enumerate(map(words, texts)):
        windows = [
            tuple(doc_words[pos : pos + size])
            for pos in range(len(doc_words) - size + 1)
        ]
        removed = {
            pos + n
            for pos, window in enumerate(windows)
            if window in seen
            for n in range(size)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ], len(removed)
        seen.update(windows)
    return retained


def assert_matches_brute_force(spark, texts, size, anchor_words):
    result = substrings.remove_repeats(
        make_documents_df(spark, texts), size, anchor_words
    )
    actual = {row.doc_id: (words(row.text), row.n_removed) for row in result.collect()}
    assert actual == expected_retained_words(texts, size)


@pytest.mark.parametrize("size, anchor_words", [(9, 3), (6, 6), (7, 1)])
def test_matches_brute_force_when_every_anchor_is_a_hot_key(
    spark, settings, size, anchor_words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(size)
    texts = [text(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, size, anchor_words)


def test_matches_brute_force_on_long_periodic_and_edge_case_texts(spark):
    long_passage = prose(1, 3_000)
    common = prose(2, 45)
    suffix = prose(3, 10)
    edited = [
        word + "!" if pos % 700 == 0 else word for pos, word in enumerate(long_passage)
    ]
    texts = [
        text(long_passage),
        text(long_passage[900:1_300]),
        text(prose(4, 1_000), edited),
        text(long_passage[5:54]),
    ]
    # The first document with the common words has a different suffix from the two later ones.
    texts += [
        text(prose(5, 60), common, prose(6, 60)),
        text(common, suffix),
        text(common, suffix),
    ]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 50, 20
    )


def test_find_repeats_returns_maximal_spans_with_source_id(spark):
    passage = prose(1, 2_500)
    docs = make_documents_df(
        spark, [(7, text(passage)), (9, text(prose(2, 10), passage, prose(3, 10)))]
    )
    assert substrings.find_repeats(docs).collect() == [(9, 10, 2_510, 7)]


def test_handles_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "x\ty\n\na  b\nc d"), (2, "a b d")]
    rows += [(None, "a b c"), (3, None)]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS doc", "2 AS row", "3 AS bounds"
    )
    result = substrings.remove_repeats(docs, 3, 2)
    assert result.columns == [*docs.columns, "n_removed"]
    expected = [(*row, 1, 2, 3, 0) for row in rows]
    expected[2] = (2, "x\ty\n\nd", 1, 2, 3, 3)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_substring_dedup_matches_sql_definition(spark, realistic):
    result = queries.substring_dedup(spark, realistic)
    assert_matches_sql(result, definitions.SUBSTRING_DEDUP_SQL, realistic)
