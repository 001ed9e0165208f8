"""Tests for language identification: lattice results against brute force, and held-out accuracy."""

import base64
from collections import Counter
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginkit.llm import language, queries
from marginkit.sources.literals import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    text,
)


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    pieces = [b"ab", b"ba", b"abab", b"aab", b"xy"]
    path.write_bytes(
        b"".join(b"%b %d\n" % (base64.b64encode(p), n) for n, p in enumerate(pieces))
    )
    return str(path)


@pytest.fixture(scope="module")
def model(spark, rank_file):
    rows = [(1, text(prose(1, 80, "ab")), "ab"), (2, text(prose(2, 80, "xy")), "xy")]
    rows += [(3, None, "ab"), (4, "no language given", None), (None, "abab", "ab")]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    return language.train(docs_df, rank_file)


def segmentations(data, pieces):
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(data[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations(rank_file):
    vocabulary = language.Vocabulary(rank_file)
    spans = [b"abababaab", b"b", b"xyab"]
    pieces = vocabulary.pieces.to_pylist()
    weights = np.random.default_rng(0).random(len(pieces))
    offsets = np.cumsum([0, *map(len, spans)])
    data = np.frombuffer(b"".join(spans), np.uint8)
    lattice = language.Lattice(vocabulary, data, offsets[:-1], offsets[1:])

    totals = []
    expected_counts = np.zeros(len(pieces))
    for frequency, span in enumerate(spans, start=1):
        paths = [(path, prod(weights[path])) for path in segmentations(span, pieces)]
        totals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, frequency * weight / totals[-1])
    assert lattice.forward(weights[:, None])[lattice.last, 0] == pytest.approx(totals)
    assert lattice.expected_uses(weights, np.array([1, 2, 3])) == pytest.approx(
        expected_counts
    )


def test_prediction_uses_full_text(spark, model):
    mostly_xy = text(prose(3, 500, "ab"), prose(4, 5_000, "xy"))
    predictions_df = language.identify_language(
        make_documents_df(spark, ["BABA", mostly_xy, "ab" + "xy" * 9_000]), model
    )
    assert collect_by_id(predictions_df, "lang_pred") == {0: "ab", 1: "xy", 2: "xy"}


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "ab")])
    rows = language.identify_language(
        docs_df.withColumn("score", F.lit("old")), model
    ).collect()
    undetermined = Counter(
        row.text for row in rows if row.lang_pred == "und" and row.score == 0
    )
    assert undetermined == Counter([None, "", " \t\n\r ", "12345 !!! ###"])
    assert sum(0.5 <= row.score <= 1 for row in rows) == len(EDGE_CASE_TEXTS) + 2 - 4
    assert (
        language.identify_language(make_documents_df(spark, []), model).collect() == []
    )


def test_predicts_undetermined_without_training_data(spark, rank_file):
    docs_df = make_documents_df(spark, ["ab"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions_df = language.identify_language(
        docs_df, language.train(docs_df, rank_file)
    )
    assert collect_by_id(predictions_df, "lang_pred", "score") == {0: ("und", 0)}


def test_held_out_accuracy(spark, realistic):
    labels = collect_by_id(spark.read.parquet(f"{realistic}/documents.parquet"), "lang")
    predictions = collect_by_id(
        queries.document_languages(spark, realistic).where("held_out"), "lang_pred"
    )
    assert len(predictions) > len(labels) / 5
    assert (
        np.mean([lang == labels[doc_id] for doc_id, lang in predictions.items()])
        >= 0.98
    )
