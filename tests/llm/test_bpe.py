"""Tests that the streaming BPE codec matches the tokenizers library while using bounded state."""

import hashlib
from itertools import islice, repeat

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginkit.llm import bpe, queries
from marginkit.llm.corpus import resolve_tokenizer_path
from marginkit.sources.literals import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

FRAGMENTS = [*"a \n'lé日😀1=", "the", "'s", "'ll", "<|endoftext|>", "<|"]
RUNS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 70, 300])
)
TEXTS = st.lists(RUNS | st.text(max_size=5), max_size=12).map("".join)


@pytest.fixture(scope="module")
def file():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(file):
    return bpe.Codec(file)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def chunks(values, size):
    return [values[start : start + size] for start in range(0, len(values), size)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, size=st.sampled_from([1, 3, 50, 10_000]))
def test_encode_stream_matches_reference_for_any_chunk_size(codec, library, text, size):
    ids = np.frombuffer(b"".join(codec.encode_stream(chunks(text, size))), np.int32)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)), size=st.integers(1, 4)
)
def test_decode_stream_matches_reference_for_arbitrary_ids(codec, library, ids, size):
    decoded = "".join(codec.decode_stream(chunks(np.array(ids, int), size)))
    assert decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "chunk", ["internationalisation", " " * 20, "=" * 20, "9" * 20]
)
def test_lookahead_bounds_buffering_of_infinite_word(codec, library, chunk):
    chars_read = chars_emitted = 0

    def generate_chunks():
        nonlocal chars_read
        for part in repeat(chunk):
            chars_read += len(part)
            yield part

    for ids in islice(codec.encode_stream(generate_chunks()), 100):
        chars_emitted += len(library.decode(np.frombuffer(ids, np.int32).tolist()))
        assert chars_read - chars_emitted < 2 * codec.lookahead


def test_lookahead_equals_longest_merge_chain():
    # The "ab" merge depends on "bc", which depends on "cd", which depends on "de".
    assert bpe.compute_lookahead(["de", "cd", "bc", "ab"]) == 4
    assert bpe.compute_lookahead(["ab", "bc", "cd", "de"]) == 1
    with pytest.raises(ValueError, match="out of order"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_round_trip_preserves_edge_case_rows(spark, file, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS ids", "7 AS row")
    result = bpe.decode(bpe.encode(docs_df, file), file).collect()
    assert [(row.doc_id, row.text, row.row) for row in result] == [
        (*row, 7) for row in rows
    ]
    for row in result:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_handles_null_ids_and_empty_input(spark, file):
    ids_df = create_literal_df(
        spark, [(0, None), (1, [None, 64, -5])], "n int, ids array<int>"
    )
    assert collect_by_id(bpe.decode(ids_df, file), "decoded") == {0: "", 1: "a"}
    assert bpe.round_trip(make_documents_df(spark, []), file).collect() == []


def test_round_trip_digests_match_reference(spark, realistic, library):
    expected = {}
    for row in pq.read_table(f"{realistic}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected[row["doc_id"]] = len(ids), *(
            hashlib.sha256(t.encode()).hexdigest() for t in texts
        )
    result_df = queries.bpe_round_trip(spark, realistic)
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
