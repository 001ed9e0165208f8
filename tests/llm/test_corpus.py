"""Tests for corpus utilities: word hashes, holdout splits, sampling, Bloom filters and cleanup."""

from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginkit.llm import corpus, sieve
from marginkit.llm.words import Words
from marginkit.sources.scratch import get_shared_folder
from tests.compare import get_physical_plan
from tests.llm.samples import words


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.text("ab\0é \n\v\x1c\xa0") | st.text(), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words(pa.array(texts))
    expected = [word for text in texts for word in words(text)]
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    hashes = actual.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_holdout_selects_one_quarter_by_id_checksum(spark):
    held_out = spark.range(-50, 50).toDF("doc_id").where(corpus.is_held_out()).collect()
    assert held_out == [(n,) for n in range(-50, 50) if crc32(str(n).encode()) % 4 == 2]


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(5_000).selectExpr("id AS doc_id", "id % 3 AS toxic")
    first_df, second_df = (
        corpus.sample_labels(labels_df.repartition(n), "toxic", 100) for n in (1, 7)
    )
    assert first_df.collect() == second_df.collect() and first_df.count() == 100


@pytest.mark.parametrize("capacity, most", [(10**6, 1_010), (10, 100_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, capacity, most
):
    monkeypatch.setattr(sieve, "_CAPACITY", capacity)
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.where("id IS NULL OR id % 100 = 0")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, keys_df, "id")
    assert unmatched_df.intersect(keys_df).isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most
    assert "hashpartitioning(id" not in get_physical_plan(unmatched_df)


def test_tidy_removes_intermediate_files_and_keeps_result(spark):
    @corpus.tidy
    def run_step():
        return corpus.materialize_and_release_shuffles(
            corpus.materialize_and_release_shuffles(spark.range(9)).where("id < 5")
        )

    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    result_df = run_step()
    assert (
        len(set(scratch_dir.iterdir()) - paths_before) == 1 and result_df.count() == 5
    )
