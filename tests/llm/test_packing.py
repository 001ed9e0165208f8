"""Tests that sequence packing places every token exactly once and nearly fills each sequence."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginkit.llm import packing, queries, tokens
from marginkit.llm.corpus import resolve_tokenizer_path
from marginkit.llm.tokens import tokenize_and_chunk
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose


def assert_matches_histogram(layouts, histogram, window):
    packed_counts = Counter()
    for lengths, repeats in layouts:
        assert 0 < sum(lengths) <= window and repeats > 0
        packed_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed_counts == Counter(histogram)


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20) | st.integers(1, 10**11)))
def test_plan_covers_any_histogram(histogram):
    assert_matches_histogram(packing.plan_layouts(histogram, 30), histogram, 30)


def test_least_squares_outperforms_greedy_packing():
    # Greedy longest-first packing would pair the length-5 chunks and need 1,250 sequences.
    layouts = packing.plan_layouts({5: 1_000, 4: 2_000}, 13)
    assert layouts == [packing.Layout((5, 4, 4), 1_000)]


@pytest.mark.parametrize(
    "window, median, copies", [(4_096, 700, 10**6), (4_096, 30, 1), (1_001, 300, 1)]
)
def test_plan_has_high_utilization_and_bounded_size(window, median, copies):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, 50_000).astype(int)
        % window
        + 1
    )
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    layouts = packing.plan_layouts(histogram, window)
    assert_matches_histogram(layouts, histogram, window)
    assert lengths.sum() * copies > 0.985 * window * sum(
        layout.repeats for layout in layouts
    )
    assert len(layouts) < 3 * window


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_chunks_of_edge_case_texts_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, "It's done., Really.. 3.5, é. a,b ,", "<|ENDOFTEXT|>."]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    actual = defaultdict(list)
    chunks = tokenize_and_chunk(
        make_documents_df(spark, texts), resolve_tokenizer_path(name), 64, 2
    )
    for chunk in sorted(chunks.collect()):
        assert chunk.start == len(actual[chunk.doc_id]) and 0 < chunk.length <= 64
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    assert actual == {doc_id: [*ids, 2] for doc_id, ids in enumerate(encoded)}


@pytest.mark.parametrize("bound", ["_CACHED_WORDS", "_CACHED_ID_BYTES"])
def test_token_ids_are_correct_when_word_cache_reaches_limit(monkeypatch, bound):
    monkeypatch.setattr(tokens, bound, 1_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encoder = tokens._Encoder(tokenizer)
    for seed in [*range(40), *range(40)]:
        text = ", ".join(prose(seed, 50) + prose(seed // 2, 10))
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    docs = make_documents_df(spark, [(1, "a " * 7), (1, "a " * 7), (None, "a " * 8)])
    sequences = packing.assemble_sequences(
        packing.pack_pieces(tokenize_and_chunk(docs, tokenizer_path, 12, 2), 12),
        12,
        pad_id=9,
    )
    (token_id,) = (
        Tokenizer.from_file(tokenizer_path).encode("a", add_special_tokens=False).ids
    )
    actual = sorted(
        np.frombuffer(row.ids, "<u4").tolist() for row in sequences.collect()
    )
    assert actual == [
        [token_id] * 7 + [2],
        [token_id] * 7 + [2],
        [token_id] * 8 + [2, 9, 9, 9],
    ]


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    chunks = spark.range(9_000).selectExpr(
        "if(id % 2 = 0, 7, id % 64 + 1) AS length", "id AS run"
    )
    packed = packing.pack_pieces(
        chunks.selectExpr("*", "'old' AS offset"), 64
    ).collect()
    assert sorted(chunk.run for chunk in packed) == list(range(9_000))
    assert max(sequence_lengths(packed)) <= 64


@pytest.mark.parametrize("length", ["0", "65", "int(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(spark.sql(f"SELECT {length} AS length"), 64)


def test_packed_documents_cover_all_tokens_with_high_utilization(spark, realistic):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    texts = collect_by_id(spark.read.parquet(f"{realistic}/documents.parquet"), "text")
    ids_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    chunks = queries.packed_documents(spark, realistic).collect()
    covered = Counter()
    for chunk in sorted(chunks):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        covered[chunk.doc_id] += chunk.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert 0.98 * 4_096 < np.mean(lengths) <= max(lengths) <= 4_096
