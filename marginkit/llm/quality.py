"""Quality filtering with two heuristic rules and boosted trees over document-level statistics.

Monotonic constraints ensure that more symbols, digits, uppercase letters or repetition never raise
a score. This keeps the model robust to low-quality text that is more extreme than its training data.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.batches import run_sums, text_udf
from marginkit.llm.boosting import Forest, fit_forest
from marginkit.llm.corpus import sample_labels, unwrap_rows
from marginkit.llm.words import Words, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte values counted by each statistic. A code point is counted by its UTF-8 lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, b" \t\n\v\f\r") + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
)
# Feature expressions and their monotonic constraints: increasing (1), decreasing (-1) or none (0).
FEATURES = {
    "n_words": 0,
    "word_chars / greatest(n_words, 1)": 0,
    "n_words / greatest(n_lines, 1)": 0,
    "n_stops / greatest(n_words, 1)": 0,
    "n_short_words / greatest(n_words, 1)": 0,
    "n_letters / greatest(word_chars, 1)": 1,
    "n_symbols / greatest(word_chars, 1)": -1,
    "n_capitals / greatest(word_chars, 1)": -1,
    "n_digits / greatest(word_chars, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_repeat_words / greatest(n_words, 1)": -1,
}
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed per row from `text`. All are 0 for null or empty text.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, `n_dup_lines` counts
    those that duplicate an earlier line, and `n_repeat_words` counts words covered by a trigram
    that occurs more than once in the text.
    """
    stats_udf = text_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    with_counts = docs.select(
        F.struct("*").alias("row"), stats_udf("text").alias("counts")
    )
    return unwrap_rows(
        with_counts, **{name: F.col("counts")[name] for name in STATISTICS}
    )


def train_quality_model(
    statistics: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> Forest:
    """Fit boosted trees to `labels.quality` on a sample of up to `max_documents` labelled documents.

    Documents shorter than `MIN_WORDS` are excluded because they are always rejected. Without labels
    every score is 0.5, so only the heuristic rules reject documents.
    """
    examples = (
        statistics.where(F.col("n_words") >= MIN_WORDS)
        .select("doc_id", _feature_array().alias("features"))
        .join(F.broadcast(sample_labels(labels, "quality", max_documents)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _feature_matrix(examples["features"].combine_chunks())
    return fit_forest(
        features, examples["label"].to_numpy(), np.array(list(FEATURES.values()))
    )


def score_quality(
    statistics: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add `base_failed` (too short or repetitive), the model's `quality_score` and a `kept` flag."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_feature_matrix(features)))

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return statistics.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "quality_score": score(_feature_array()),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score))


def _feature_array() -> Column:
    return F.array(*[F.expr(feature).cast("double") for feature in FEATURES])


def _feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    byte_masks = np.array(
        [np.bincount(list(values), minlength=256) for values in _COUNTED_BYTES.values()]
    )
    counts_per_text = []
    for text_bytes in np.split(words.data, words.text_offsets[1:-1]):
        lines = [line for line in text_bytes.tobytes().split(b"\n") if line.strip()]
        char_counts = byte_masks @ np.bincount(text_bytes, minlength=256)
        counts_per_text.append([*char_counts, len(lines), len(lines) - len(set(lines))])
    columns = [
        words.counts,
        *np.array(counts_per_text).T,
        run_sums(_repeated_window_mask(words), words.offsets),
        run_sums(words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _repeated_window_mask(words: Words) -> np.ndarray:
    text_indices, starts = words.windows(_REPEAT_WINDOW)
    keys = window_hashes(words.hashes(), _REPEAT_WINDOW)[starts] + text_indices.view(
        np.uint64
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated
