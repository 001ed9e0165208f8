"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marginkit.llm.corpus import read_table, materialize_and_release_shuffles
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, prose, rant, text

CLEAN_DOCS = {n: text(prose(n, 200)) for n in range(150)}
TOXIC_DOCS = {n: text(rant(n, 200)) for n in range(150, 200)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]}\n{text(prose(201, 60))}",
    202: f"{CLEAN_DOCS[2]} and more",
    203: text(prose(203, 100), prose(3, 200)[50:110]),
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, start=300))


def write_corpus(corpus_dir, texts):
    schema = pa.schema(
        dict(doc_id="int64", text="string", n_chars="int64", n_removed="int64")
    )
    rows = [dict(zip(schema.names, (n, t, len(t or ""), -1))) for n, t in texts.items()]
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    labels = {
        "doc_id": [*CLEAN_DOCS, *TOXIC_DOCS],
        "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture
def corpus(tmp_path):
    return write_corpus(
        tmp_path, CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS | EDGE_CASE_DOCS
    )


def test_each_stage_applies_expected_changes(spark, corpus):
    expected_changes = {
        "toxicity": (TOXIC_DOCS, {}),
        "line_dedup": ([200], {201: text(prose(201, 60))}),
        "jaccard_join": ([202], {}),
        "substring_dedup": ([], {203: text(prose(203, 100)) + " "}),
    }
    docs, texts = (
        read_table(spark, corpus, "documents"),
        CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS | EDGE_CASE_DOCS,
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, (dropped, edited) = (
            materialize_and_release_shuffles(stage(spark, docs, corpus)),
            expected_changes[name],
        )
        texts = {n: t for n, t in (texts | edited).items() if n not in dropped}
        assert docs.dtypes == input_dtypes
        expected = {n: (t, len(t or ""), -1) for n, t in texts.items()}
        assert collect_by_id(docs, "text", "n_chars", "n_removed") == expected
    chunks = corpus_pipeline.pack(spark, docs, corpus).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
