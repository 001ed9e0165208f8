"""Tokenize documents with the tokenizers library and split them into chunks that fit a sequence."""

from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marginkit.llm.batches import (
    WorkerLocal,
    runs_to_binary,
    flat_map_texts,
    to_flat_bytes,
    counts_to_offsets,
    expand_run_indices,
)
from marginkit.llm.words import distinct_words, span_hashes

# These limits cap each worker's cache of encoded words at 32 MB.
_CACHED_WORDS = 1 << 20
_CACHED_ID_BYTES = 16 << 20
# Stripped from words before the cache lookup, since they can follow any word.
_PUNCTUATION_MARKS = ".,"
_PROBE_TEXT = "It's 12 o'clock,  naïve\nReader.\t(Yes?) "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the result every `window` tokens.

    Returns one row per chunk with `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as unsigned
    little-endian 32-bit integers. Null or empty text yields only `eos_id`. Every row is treated as
    a separate document, even if its id is null or duplicated.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = WorkerLocal(
        docs.sparkSession, lambda: _Encoder(Tokenizer.from_str(tokenizer_json))
    )

    def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, dict]:
        ids, offsets = encoder.get().encode(texts)
        token_counts = np.diff(offsets) + 1
        text_indices, chunk_numbers = expand_run_indices(-(-token_counts // window))
        lengths = np.minimum(
            token_counts[text_indices] - chunk_numbers * window, window
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        return text_indices, {
            "start": chunk_numbers * window,
            "length": lengths,
            "doc_tokens": token_counts[text_indices],
            "ids": runs_to_binary(ids_with_eos, counts_to_offsets(lengths)),
        }

    chunk_schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_texts(docs.select("doc_id", "text"), chunk_texts, chunk_schema)


class _WordCache:
    """Cache of token ids keyed by 64-bit word hash.

    Entries are never evicted, since the first words seen tend to be the most frequent.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        # Seed with the empty word. `_hashes` is sorted, and `_entries` maps it into `_offsets`.
        self._hashes = _word_hashes(pa.array([""]))
        self._entries = np.zeros(1, np.int32)
        self._ids = np.empty(_CACHED_ID_BYTES, np.uint8)
        self._offsets = np.zeros(2, np.int32)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        hashes = _word_hashes(words)
        order = hashes.argsort()
        positions = np.searchsorted(self._hashes, hashes[order])
        is_miss = self._hashes.take(positions, mode="clip") != hashes[order]
        hits, misses = order[~is_miss], order[is_miss]
        cached_ids = runs_to_binary(self._ids, self._offsets).take(
            self._entries[positions[~is_miss]]
        )
        new_ids = self._encode(words.take(misses))
        if misses.size:
            self._add_if_room(positions[is_miss], hashes[misses], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.append(hits, misses).argsort()
        )

    def _add_if_room(
        self, positions: np.ndarray, hashes: np.ndarray, ids: pa.Array
    ) -> None:
        data, offsets = to_flat_bytes(ids)
        n_words = len(self._hashes)
        used_bytes = int(self._offsets[-1])
        if n_words + len(ids) <= _CACHED_WORDS and used_bytes + len(data) <= len(
            self._ids
        ):
            self._ids[used_bytes : used_bytes + len(data)] = data
            self._offsets = np.append(
                self._offsets, (used_bytes + offsets[1:]).astype(np.int32)
            )
            self._hashes = np.insert(self._hashes, positions, hashes)
            self._entries = np.insert(
                self._entries, positions, n_words + np.arange(len(ids))
            )


class _Encoder:
    """Encodes each distinct word only once if the tokenizer treats words independently."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ids_of = partial(_token_ids, tokenizer)
        self._cache = _WordCache(self._ids_of)
        probe = pa.array([_PROBE_TEXT])
        has_end_of_word_suffix = bool(
            getattr(tokenizer.model, "end_of_word_suffix", None)
        )
        self._is_wordwise = has_end_of_word_suffix and np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        return self._by_words(texts) if self._is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_flat_bytes(self._ids_of(texts))
        return data.view(np.uint32), offsets // 4

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, text_offsets = distinct_words(texts.cast(pa.string()))
        has_punctuation = pc.match_substring_regex(
            words, f"[A-Za-z][{_PUNCTUATION_MARKS}]$"
        )
        stripped_words = pc.if_else(
            has_punctuation, pc.ascii_rtrim(words, _PUNCTUATION_MARKS), words
        ).dictionary_encode()
        ids = self._cache.ids_of(stripped_words.dictionary).take(stripped_words.indices)
        for mark, mark_ids in zip(
            _PUNCTUATION_MARKS, self._ids_of(pa.array(list(_PUNCTUATION_MARKS)))
        ):
            has_mark = pc.and_(has_punctuation, pc.ends_with(words, mark))
            ids = pc.binary_join_element_wise(
                ids, pc.if_else(has_mark, mark_ids, b""), b""
            )
        data, offsets = to_flat_bytes(ids.take(word_indices))
        return data.view(np.uint32), offsets[text_offsets] // 4


def _token_ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    encodings = map(encode, texts.to_numpy(zero_copy_only=False))
    return pa.array(
        [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = to_flat_bytes(pc.binary_join_element_wise(words, "", " "))
    return span_hashes(data, offsets[:-1], offsets[1:])
