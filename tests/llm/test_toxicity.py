"""Tests for toxicity scoring on synthetic toxic text and held-out documents."""

import numpy as np
import pytest

from marginkit.llm import queries, toxicity
from marginkit.sources.literals import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    rant,
    text,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [text((prose if n % 4 else rant)(n, 100 + n)) for n in range(240)]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (None, 1),
        (240, None),
        (241, 0),
    ]
    return toxicity.train(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        make_labels_df(spark, labels),
    )


def test_toxic_windows_compress_better_with_toxic_dictionary(model):
    toxic_savings, clean_savings = model.dictionaries.savings(
        [b" what a quizzwax you are ", b" what a day "]
    )
    assert toxic_savings >= 4 and clean_savings == 0


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_passage = prose(1_000, 20_000)
    texts = [
        text(long_passage),
        text(long_passage, rant(1_001, 400)),
        text(rant(1_002, 80)).upper(),
    ]
    docs = make_documents_df(spark, texts)
    scores = collect_by_id(
        docs.withColumn("score", toxicity.score("text", model)), "score"
    )
    assert 0 <= scores[0] < toxicity.TOXIC_SCORE < min(scores[1], scores[2]) <= 1


def test_preserves_edge_case_rows_duplicates_and_extra_columns(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")]
    docs = make_documents_df(
        spark, [*clean_rows, (None, text(rant(1, 90)))]
    ).selectExpr("*", "1.0D AS score")
    assert toxicity.drop_toxic(docs, model).collect() == [
        (*row, 1.0) for row in clean_rows
    ]


def test_training_on_toxic_near_duplicates_does_not_flag_their_clean_words(spark):
    near_duplicates = [text(rant(0, 200), prose(n, 2)) for n in range(60)]
    texts = [
        *near_duplicates,
        *(text((prose if n % 4 else rant)(n, 200)) for n in range(60, 260)),
    ]
    labels = make_labels_df(spark, [(n, int(n < 60 or n % 4 == 0)) for n in range(260)])
    model = toxicity.train(make_documents_df(spark, texts), labels)
    retained = toxicity.drop_toxic(
        make_documents_df(spark, [text(prose(0, 200)), texts[0]]), model
    )
    assert [row.doc_id for row in retained.collect()] == [0]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs = make_documents_df(spark, [text(rant(1, 90)), ""])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train(docs, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_held_out_precision_and_recall(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    scored = queries.document_toxicity(spark, large)
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.predicted]) > 0.9
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
