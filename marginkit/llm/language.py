"""Language identification using unigram models that marginalize over all segmentations.

Each language has its own probability distribution over a shared vocabulary of subword pieces. The
likelihood of a word is the product of its piece probabilities, summed over all segmentations with
the forward algorithm. Training runs expectation maximization (EM) on Spark, as in the unigram
model of Kudo, "Subword Regularization" (2018), but with a fixed vocabulary.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm.batches import (
    to_flat_bytes,
    counts_to_offsets,
    run_sums,
    expand_run_indices,
    text_udf,
)
from marginkit.llm.corpus import (
    deterministic_uniform,
    materialize_and_release_shuffles,
    tidy,
    unwrap_rows,
)
from marginkit.llm.words import distinct_words, split_words

UNDETERMINED = "und"
# Longer words are scored in chunks of this many bytes, without truncation.
_PART_BYTES = 60
# Per-byte scaling factor that keeps a chunk's probability within the range of a double.
_BYTE_SCALE = 1e4
# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01
# Limit on chunks times languages per lattice, to bound memory usage.
_LATTICE_SIZE = 1 << 17
_SLICE_BYTES = 8 << 20


class Vocabulary:
    """Byte-level trie of subword pieces, loaded from a rank file with one base64 piece per line."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            file_pieces = {
                base64.b64decode(line.split()[0]) for line in file if line.strip()
            }
        pieces = sorted(file_pieces - {b""} | {bytes([byte]) for byte in range(256)})
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece))
        }
        node_ids = {
            path: i
            for i, path in enumerate(
                [*pieces, *sorted(prefixes.difference(pieces)), b""]
            )
        }
        self.pieces = pa.array(pieces)
        self._root = node_ids[b""]
        # A node's id is the index of its incoming transition; complete pieces have the lowest ids.
        self._steps = pd.Index(
            [node_ids[path[:-1]] * 256 + path[-1] for path in node_ids if path]
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (length, span indices, piece ids) for pieces that are prefixes of `data` spans."""
        spans = np.arange(len(starts))
        nodes = np.full(len(starts), self._root)
        length = 0
        while spans.size:
            positions = starts[spans] + length
            nodes = self._steps.get_indexer(nodes * 256 + data[positions])
            length += 1
            is_piece = (nodes >= 0) & (nodes < len(self.pieces))
            yield length, spans[is_piece], nodes[is_piece]
            can_extend = (nodes >= 0) & (positions + 1 < ends[spans])
            spans = spans[can_extend]
            nodes = nodes[can_extend]

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        return (
            probabilities
            * _BYTE_SCALE ** np.minimum(self._sizes(), _PART_BYTES)[:, None]
        )

    def _sizes(self) -> np.ndarray:
        return pc.binary_length(self.pieces).to_numpy()


class Lattice:
    """Segmentation lattice for a batch of byte spans: one node per boundary, one edge per piece."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.sizes = ends - starts
        node_offsets = counts_to_offsets(self.sizes + 1)
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1
        self._edges = []
        for offset in range(self.sizes.max()):
            active_spans = np.flatnonzero(self.sizes > offset)
            suffix_bounds = starts[active_spans] + offset, ends[active_spans]
            for length, match_indices, piece_ids in vocabulary.matches(
                data, *suffix_bounds
            ):
                spans = active_spans[match_indices]
                self._edges.append(
                    (spans, self.first[spans] + offset, length, piece_ids)
                )

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all paths from the span's start to each node, per language."""
        alpha = np.zeros((self.last[-1] + 1, weights.shape[1]))
        alpha[self.first] = 1
        for _, nodes, length, piece_ids in self._edges:
            alpha[nodes + length] += alpha.take(nodes, axis=0) * weights.take(
                piece_ids, axis=0
            )
        return alpha

    def expected_uses(self, weights: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts for one language using the forward-backward algorithm."""
        alpha = self.forward(weights[:, None])[:, 0]
        beta = np.zeros_like(alpha)
        piece_counts = np.zeros_like(weights)
        beta[self.last] = 1
        for spans, nodes, length, piece_ids in reversed(self._edges):
            edge_beta = weights[piece_ids] * beta[nodes + length]
            beta[nodes] += edge_beta
            posterior = alpha[nodes] * edge_beta / alpha[self.last[spans]]
            np.add.at(piece_counts, piece_ids, posterior * span_counts[spans])
        return piece_counts


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    `probabilities` has one row per piece and one column per entry in the sorted `languages`.
    """

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per language, ignoring words without letters."""
        words, word_ids, offsets = distinct_words(texts)
        weights = self.vocabulary.scaled(self.probabilities)
        word_log_probs = np.zeros((len(self.languages), len(words)))
        for word_indices, lattice in _build_lattices(
            self.vocabulary, words, len(self.languages)
        ):
            scaled_log_probs = np.log(lattice.forward(weights)[lattice.last]).T
            for totals, chunk_log_probs in zip(
                word_log_probs, scaled_log_probs - lattice.sizes * np.log(_BYTE_SCALE)
            ):
                np.add.at(totals, word_indices, chunk_log_probs)
        return np.column_stack(
            [run_sums(totals[word_ids], offsets) for totals in word_log_probs]
        )


@tidy
def train(
    docs: DataFrame,
    rank_file: str,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a unigram model for each non-null `lang` on the `text` of its documents.

    Args:
        rank_file: Path to the public vocabulary, in tiktoken format.
        documents_per_language: Languages with more documents are downsampled to about this many.
    """
    labelled_docs = docs.where("lang IS NOT NULL")
    doc_counts = dict(labelled_docs.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    vocabulary = Vocabulary(rank_file)
    uniform_probs = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    if not languages:
        return LanguageModel(vocabulary, languages, priors, uniform_probs)

    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample_fractions = F.lit(
        [documents_per_language / doc_counts[language] for language in languages]
    )
    word_counts = materialize_and_release_shuffles(
        labelled_docs.where(
            deterministic_uniform("language") < sample_fractions[language_index]
        )
        .select(
            language_index.alias("language"),
            F.explode(split_words("text")).alias("word"),
        )
        .groupBy("language", "word")
        .count()
    )
    probabilities = uniform_probs
    for _ in range(iterations):
        piece_counts = (
            _expected_piece_counts(
                word_counts, vocabulary, vocabulary.scaled(probabilities)
            )
            + uniform_probs
        )
        probabilities = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + _SMOOTHING * uniform_probs
    return LanguageModel(vocabulary, languages, priors, probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior `score`.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by language sort order. Rows are scored independently.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            row_indices = _indices_with_letters(texts)
            log_joint = model.log_likelihoods(texts)[row_indices] + np.log(model.priors)
            label_indices[row_indices] = log_joint.argmax(axis=1)
            scores[row_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels[label_indices], pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    prediction = text_udf(predict, "lang string, score double", _SLICE_BYTES)("text")
    scored_docs = docs.select(F.struct("*").alias("row"), prediction.alias("guess"))
    return unwrap_rows(
        scored_docs, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Run one E-step over all words, collecting at most one row per piece and language."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(weights)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                frequencies = language_batch["count"].to_numpy()
                language_weights = weights[:, language].copy()
                for word_indices, lattice in _build_lattices(
                    vocabulary, language_batch["word"], 1
                ):
                    piece_counts[:, language] += lattice.expected_uses(
                        language_weights, frequencies[word_indices]
                    )
        flat_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": piece_counts.ravel()[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(weights.size)
    piece_counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts.reshape(weights.shape)


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, num_languages: int
) -> Iterator[tuple]:
    """Yield (word index per span, lattice) in batches, skipping words without letters.

    Each word is lowercased and prefixed with a space.
    """
    row_indices = _indices_with_letters(words)
    lowercase_words = pc.utf8_lower(words.take(row_indices)).cast(pa.string())
    data, offsets = to_flat_bytes(pc.binary_join_element_wise("", lowercase_words, " "))
    word_indices, chunk_indices = expand_run_indices(
        -(-np.diff(offsets) // _PART_BYTES)
    )
    starts = offsets[word_indices] + chunk_indices * _PART_BYTES
    ends = np.minimum(starts + _PART_BYTES, offsets[word_indices + 1])
    batch_size = max(_LATTICE_SIZE // num_languages, 1)
    for batch_start in range(0, len(starts), batch_size):
        batch_slice = slice(batch_start, batch_start + batch_size)
        yield row_indices[word_indices[batch_slice]], Lattice(
            vocabulary, data, starts[batch_slice], ends[batch_slice]
        )


def _indices_with_letters(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    )
