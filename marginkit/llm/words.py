"""Vectorised word tokenisation and n-gram hashing for Arrow batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.llm.batches import to_flat_bytes, counts_to_offsets, expand_run_indices

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class Words:
    """Word boundaries for a batch of non-null texts, indexed consecutively across the batch.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a line feed.
        text_offsets: Start offset of each text in `data`, followed by the final end offset.
        starts, ends: Start and end offsets of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        self.data, self.text_offsets = to_flat_bytes(terminated_texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `size`-word window within a text."""
        text_indices, positions = expand_run_indices(
            np.maximum(self.counts - size + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the vocabulary, word indices and per-text offsets.

    Leading or trailing whitespace produces an empty word.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    span_indices, chunk_indices = expand_run_indices(chunk_counts)
    remaining = lengths[span_indices] - 8 * chunk_indices
    chunks = (
        uint64_view[ends[span_indices] - remaining]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + remaining.view(np.uint64) * _GOLDEN_RATIO_64)
    return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `size` hashes."""
    return _reduce_windows(
        hashes, size, lambda left, right: mix64(left * _GOLDEN_RATIO_64 + right)
    )


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `size` values."""
    return _reduce_windows(values, size, np.minimum)


def _reduce_windows(values: np.ndarray, size: int, combine) -> np.ndarray:
    """Reduce sliding windows in O(log size) passes by repeatedly doubling the window size."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
