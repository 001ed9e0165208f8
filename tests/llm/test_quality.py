"""Test document statistics against plain Python, and boosted tree constraints and accuracy."""

from collections import Counter

import numpy as np

from marginkit.llm import boosting, quality, queries
from marginkit.sources.literals import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    text,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 50 or 100 * len(repeated_positions) > 50 * len(doc_words),
    )


def test_edge_case_texts_and_thresholds_without_valid_labels(spark):
    repeated_words = prose(1, 15) * 2
    texts = [*EDGE_CASE_TEXTS, "a\n\n\na\na\r\n \n ", "a b c", "a b c"]
    texts += [text(prose(2, 49)), text(prose(2, 50))]
    texts += [text(repeated_words, prose(3, 30)), text(repeated_words, prose(3, 29))]
    labels = create_literal_df(
        spark, [(1, None), (None, 1), (2, 7)], "doc_id bigint, quality int"
    )
    docs = make_documents_df(spark, texts).selectExpr("*", "'old' AS n_words")
    statistics = quality.with_statistics(docs)
    scored = quality.score_quality(
        statistics, quality.train_quality_model(statistics, labels)
    )
    expected = enumerate(map(base_statistics, texts))
    assert collect_by_id(scored, *BASE_COLUMNS, "kept") == {
        n: (*doc_stats, not doc_stats[-1]) for n, doc_stats in expected
    }


def test_handles_duplicate_rows_and_empty_input(spark):
    labels = create_literal_df(spark, [(1, 0), (1, 1)], "doc_id bigint, quality int")
    for rows in ([], [(1, "a"), (1, "a"), (None, "b")]):
        statistics = quality.with_statistics(make_documents_df(spark, rows))
        scored = quality.score_quality(
            statistics, quality.train_quality_model(statistics, labels)
        )
        assert len(scored.collect()) == len(rows)


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4_000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + np.sin(9 * features[:, 1])
        + np.sin(9 * features[:, 2])
    )
    forest = boosting.fit_forest(
        features, (signal > 0).astype(int), np.array([1, -1, 0])
    )
    baseline = forest.probabilities(features)
    deltas = [
        forest.probabilities(features + 0.1 * axis) - baseline for axis in np.eye(3)
    ]
    assert deltas[0].min() >= 0 and deltas[1].max() <= 0
    assert deltas[2].min() < -0.1 and deltas[2].max() > 0.1


def test_trees_learn_a_feature_interaction():
    features = np.random.default_rng(1).random((6_000, 2))
    labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.6)
    forest = boosting.fit_forest(
        features[:4_000], labels[:4_000].astype(int), np.array([1, -1])
    )
    assert (
        np.mean((forest.probabilities(features[4_000:]) > 0.5) == labels[4_000:]) > 0.97
    )


def test_document_quality_statistics_and_held_out_accuracy(spark, large):
    result = queries.document_quality(spark, large)
    texts = collect_by_id(spark.read.parquet(f"{large}/documents.parquet"), "text")
    assert collect_by_id(result, *BASE_COLUMNS) == {
        doc_id: base_statistics(text) for doc_id, text in texts.items()
    }
    labels = spark.read.parquet(f"{large}/labels.parquet")
    held_out_rows = (
        result.where("held_out AND NOT base_failed").join(labels, "doc_id").collect()
    )
    assert np.mean([row.kept for row in held_out_rows if row.quality == 1]) > 0.97
    assert np.mean([row.kept for row in held_out_rows if row.quality == 0]) < 0.1
