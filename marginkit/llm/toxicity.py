"""Toxicity scoring by compression distance: toxic text compresses better with a toxic dictionary.

Two zstandard dictionaries are trained, and each window of a few words is compressed with both.
A window's saving is the number of bytes saved by using the toxic dictionary. The fraction of
windows whose saving reaches a threshold, taken over the highest-scoring span of a text, is
calibrated into a probability, so a toxic passage is detected regardless of document length.

Toxic documents consist mostly of non-toxic words, so zstandard's frequency-based trainer produces
two dictionaries that differ only by noise. Entries are instead selected by comparing per-class
counts in Spark. The toxic dictionary holds markers: words and prefixes that indicate toxic text.
The non-toxic (`ordinary`) dictionary holds frequent benign words that resemble those markers. It
is also appended to the toxic dictionary, so these words compress equally well with both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.batches import counts_to_offsets, text_udf
from marginkit.llm.boosting import logistic
from marginkit.llm.corpus import (
    deterministic_uniform,
    sample_labels,
    materialize_and_release_shuffles,
    tidy,
)
from marginkit.llm.words import Words, mix64, window_hashes

TOXIC_SCORE = 0.3
WINDOW_WORDS = 8
WINDOWS_PER_SPAN = 64
# Bytes saved per window. The fraction of windows reaching each threshold is a calibration feature.
SAVING_THRESHOLDS = (1, 2, 4)

# Smoothing term added to a span's window count, so one window cannot dominate a very short text.
_PRIOR_WINDOWS = 4
_CALIBRATION_SHARE = 0.25
_RIDGE_PENALTY = 0.02
# Number of word-trigram MinHash values per text. Texts sharing any value are near-duplicates.
_DEDUP_SAMPLES = 4
_DICTIONARY_ENTRIES = 1_500
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_MAX_ENTRY_LENGTH = 40
# Minimum precision and log-likelihood ratio for an entry to qualify as a toxic marker.
_MIN_MARKER_PRECISION = 0.8
_MIN_MARKER_EVIDENCE = 9.0
# zstandard stores a short input raw unless it compresses well. This padding forces compression.
_ZERO_PADDING = bytes(24)
_ENTRY_SEPARATOR = b"\x01"
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(
        cls, markers: Sequence[str], lookalikes: Sequence[str] = ()
    ) -> "Dictionaries":
        toxic, ordinary = (
            _ENTRY_SEPARATOR.join(map(str.encode, entries)) + 8 * _ENTRY_SEPARATOR
            for entries in (markers, lookalikes)
        )
        return cls(toxic + ordinary, ordinary)

    def savings(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        padded = (window + _ZERO_PADDING for window in windows)
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in padded
            ],
            int,
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum per-span fraction of windows reaching each threshold."""
        windows_by_text = [_windows(words) for words in _normalised_words(texts)]
        savings = self.savings(
            [window for windows in windows_by_text for window in windows]
        )
        cumulative_hits = np.column_stack(
            [counts_to_offsets(savings >= threshold) for threshold in SAVING_THRESHOLDS]
        )
        shares = []
        for start, end in pairwise(
            counts_to_offsets([len(windows) for windows in windows_by_text])
        ):
            size = min(end - start, WINDOWS_PER_SPAN)
            span_hits = (
                cumulative_hits[start + size : end + 1]
                - cumulative_hits[start : end + 1 - size]
            )
            shares.append(span_hits.max(axis=0) / (size + _PRIOR_WINDOWS))
        return np.array(shares)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with `weights` for an intercept and the square roots of a text's `shares`."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            logistic(_design_matrix(self.dictionaries.shares(texts)) @ self.weights)
        )


@tidy
def train(
    docs: DataFrame, labels: DataFrame, max_documents: int = 12_000
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from at most `max_documents` labelled documents.

    Near-duplicates are removed, since otherwise every rare word in a heavily duplicated text would
    qualify as a marker. Scores are calibrated on a 25% holdout, using dictionaries trained on the
    rest; the final dictionaries are trained on the full sample. Without toxic examples, the model
    classifies no text as toxic.
    """
    sampled_labels = F.broadcast(sample_labels(labels, "toxic", max_documents))
    labelled_docs = materialize_and_release_shuffles(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    )
    is_calibration = deterministic_uniform("calibration") < _CALIBRATION_SHARE
    examples = materialize_and_release_shuffles(
        _deduplicate_texts(labelled_docs).withColumn("calibrates", is_calibration)
    )
    vocabulary_udf = text_udf(_vocabularies, "array<string>").asNondeterministic()
    doc_frequencies = materialize_and_release_shuffles(
        examples.select(
            "label", "calibrates", F.explode(vocabulary_udf("text")).alias("word")
        )
        .groupBy("word", "calibrates")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    )
    calibration_dicts = _train_dictionaries(doc_frequencies.where("NOT calibrates"))
    shares_udf = text_udf(
        lambda texts: pa.array(list(calibration_dicts.shares(texts))), "array<double>"
    )
    calibration_rows = (
        examples.where("calibrates")
        .select(shares_udf("text"), "label")
        .take(max_documents)
    )
    return ToxicityModel(
        _train_dictionaries(doc_frequencies), _calibrate(sorted(calibration_rows))
    )


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts get the minimum score."""
    return text_udf(model.scores, "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Keep rows whose `text` scores below the threshold. Each row is scored independently."""
    return docs.where(score("text", model) < threshold)


def _deduplicate_texts(labelled_docs: DataFrame) -> DataFrame:
    """Drop texts sharing a MinHash value with a lower `doc_id`. Sample size bounds each group."""
    minhash_udf = text_udf(_sample_trigram_hashes, "array<bigint>").asNondeterministic()
    duplicates = (
        labelled_docs.select("doc_id", F.explode(minhash_udf("text")).alias("triple"))
        .withColumn("earliest", F.min("doc_id").over(Window.partitionBy("triple")))
        .where("earliest < doc_id")
    )
    return labelled_docs.join(F.broadcast(duplicates), "doc_id", "left_anti")


def _sample_trigram_hashes(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    seeds = np.arange(_DEDUP_SAMPLES, dtype=np.uint64)[:, None]
    trigram_hashes = (
        window_hashes(hashes, 3)
        for hashes in np.split(words.hashes(), words.offsets[1:-1])
    )
    signatures = [
        mix64(hashes + seeds).view(np.int64).min(axis=1) if len(hashes) else []
        for hashes in trigram_hashes
    ]
    return pa.array(signatures, pa.list_(pa.int64()))


def _train_dictionaries(doc_frequencies: DataFrame) -> Dictionaries:
    """Build both dictionaries from the `toxic` and `ordinary` document counts of each `word`."""
    markers = _select_toxic_markers(doc_frequencies)
    marker_only_dicts = Dictionaries.of(markers)

    @F.arrow_udf("bigint")
    def compute_savings(entries: pa.Array) -> pa.Array:
        return pa.array(
            marker_only_dicts.savings(entries.cast(pa.binary()).to_pylist())
        )

    lookalikes = (
        doc_frequencies.groupBy(F.concat(F.lit(" "), "word", F.lit(" ")).alias("entry"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .where((F.col("ordinary") > F.col("toxic")) & (compute_savings("entry") > 0))
        .orderBy(F.desc("ordinary"), "entry")
        .take(_DICTIONARY_ENTRIES)
    )
    return Dictionaries.of(markers, [row["entry"] for row in lookalikes])


def _select_toxic_markers(doc_frequencies: DataFrame) -> list[str]:
    """Select the words and prefixes most strongly associated with toxic text, using a G-test."""
    total_toxic, total_ordinary = doc_frequencies.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not total_toxic:
        return []
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")

    def g_test_term(count: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / (total_toxic + total_ordinary))
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    padded_word = F.concat(F.lit(" "), "word", F.lit(" "))
    prefixes = [F.left(padded_word, F.lit(1 + size)) for size in _PREFIX_LENGTHS]
    candidates = F.array_distinct(F.array(padded_word, *prefixes))
    top_markers = (
        doc_frequencies.select(
            F.explode(candidates).alias("entry"), "toxic", "ordinary"
        )
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .where(toxic >= _MIN_MARKER_PRECISION * (toxic + ordinary))
        .withColumn(
            "evidence",
            g_test_term(toxic, total_toxic) + g_test_term(ordinary, total_ordinary),
        )
        .where(F.col("evidence") >= _MIN_MARKER_EVIDENCE)
        .orderBy(F.desc("evidence"), "entry")
        .take(_DICTIONARY_ENTRIES)
    )
    entries = sorted(row["entry"] for row in top_markers)
    return [
        entry
        for entry, next_entry in pairwise([*entries, ""])
        if not next_entry.startswith(entry)
    ]


def _calibrate(samples: Sequence[tuple[list[float], int]]) -> np.ndarray:
    """Fit a logistic regression with Newton's method, dropping features with negative weights.

    A few non-toxic samples with all-zero features are added, so texts with no evidence of toxicity
    are not classified as toxic.
    """
    shares, labels = zip(*samples, *[([0.0] * len(SAVING_THRESHOLDS), 0)] * 4)
    features = _design_matrix(np.array(shares))
    feature_mask = np.ones(1 + len(SAVING_THRESHOLDS))
    while True:
        weights = np.zeros(len(feature_mask))
        for _ in range(30):
            probs = logistic(features @ weights)
            hessian = (
                features.T * probs * (1 - probs)
            ) @ features + _RIDGE_PENALTY * np.eye(len(feature_mask))
            weights += np.linalg.solve(
                hessian, features.T @ (labels - probs) - _RIDGE_PENALTY * weights
            )
        if weights[1:].min() >= 0:
            return weights
        features[:, 1 + weights[1:].argmin()] = 0


def _design_matrix(shares: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(shares)), np.sqrt(shares)])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor. Both dictionaries use the same settings, tuned for subword matches."""
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=4,
        min_match=5,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalised_words(texts: pa.Array) -> list[list[bytes]]:
    """Tokenise each text into lowercase words, treating ASCII punctuation as whitespace."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [text.translate(_PUNCTUATION_AS_SPACE).split() for text in lowercased]


def _windows(words: list[bytes]) -> list[bytes]:
    starts = range(0, len(words), WINDOW_WORDS)
    return [
        b" %b " % b" ".join(words[start : start + WINDOW_WORDS]) for start in starts
    ]


def _vocabularies(texts: pa.Array) -> pa.Array:
    word_sets = map(set, _normalised_words(texts))
    vocabularies = [
        [word for word in words if len(word) <= _MAX_ENTRY_LENGTH]
        for words in word_sets
    ]
    return pa.array(vocabularies, pa.list_(pa.string()))
