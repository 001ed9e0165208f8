"""Near-duplicate embedding detection using binary quantisation with error bounds.

The codes follow Gao and Long, "RaBitQ" (SIGMOD 2024). A unit vector is randomly rotated and
quantised to its signs, and its cosine similarity to that code is stored as a correction factor.
The dot product of the code with another vector, divided by the factor, is an unbiased estimate of
their cosine similarity with a known error. Only pairs whose upper confidence bound reaches the
threshold are recomputed exactly, and only their vectors are shuffled for comparison.

Candidate pairs come from random-hyperplane locality-sensitive hashing (LSH). The number of
hyperplanes grows with the row count to keep buckets small, and the number of hash tables is
derived from the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.llm import linking
from marginkit.llm.batches import matrix_to_binary, binary_to_matrix
from marginkit.llm.corpus import materialize_and_release_shuffles, tidy
from marginkit.operators.combine import lookup

# The query vector of a pair is quantised to four bits per component with stochastic rounding.
_MAX_QUANTISATION_LEVEL = 15
_CODE_WORD_BITS = 64


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Probability that a pair exactly at the threshold shares a bucket.
        confidence: Number of standard errors between an estimate and its upper bound.
        bucket_size: Target average number of vectors per bucket.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 4.0
    bucket_size: int = linking.BLOCK_ITEMS
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


@tidy
def near_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` and `kept`.

    `n_links` counts the other vectors found whose double-precision cosine similarity to its
    `embedding` meets the threshold. `component_id` is the smallest id in its connected component,
    and `kept` is true for the vector with that id.

    Vectors that are null, empty or zero, or have a null or non-finite component, have no links.
    Vectors of different lengths are never linked. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the vector that sorts first.
    """
    non_null_df = embeddings.where("vec_id IS NOT NULL")
    num_planes = max(1, ceil(log2(max(non_null_df.count() / settings.bucket_size, 1))))
    collision_probability = (1 - acos(settings.threshold) / pi) ** num_planes
    num_tables = ceil(log(1 - settings.recall) / log(1 - collision_probability))

    vectors_df = non_null_df.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )
    encoded_df = materialize_and_release_shuffles(
        _with_codes(vectors_df, num_tables, num_planes, settings.seed)
    )
    groups_df = linking.group_exact_duplicates(encoded_df)
    distinct_df = encoded_df.drop("fingerprint").join(
        groups_df.drop("fingerprint"), "id"
    )

    bucketed_df = distinct_df.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "vector"
    )
    sizes_df = (
        bucketed_df.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    candidates_df = linking.screen_candidates(
        lookup(bucketed_df, sizes_df, "bucket"),
        partial(_screen_pairs, settings),
        settings.bucket_size,
    )
    linked_df = linking.verify(
        candidates_df.join(distinct_df.drop("buckets"), "id"),
        partial(_verify_pairs, settings),
    )
    return linking.propagate_to_duplicates(encoded_df, groups_df, linked_df).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


class Quantiser:
    """Randomly rotates and quantises fixed-length vectors, padding codes to whole 64-bit words."""

    def __init__(self, length: int, seed: int):
        num_bits = _CODE_WORD_BITS * ceil(length / _CODE_WORD_BITS)
        rng = np.random.default_rng([seed, length])
        q, r = np.linalg.qr(rng.standard_normal((num_bits, length)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(num_bits)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        """Return `signs`, their correction `factor`, and `levels` (offset `low`, scale `step`)."""
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _MAX_QUANTISATION_LEVEL
        levels = ((rotated - low[:, None]) / step[:, None] + self._dither).astype(
            np.uint8
        )
        return {
            "signs": matrix_to_binary(np.packbits(rotated > 0, axis=1)),
            "factor": pa.array(np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])),
            "levels": matrix_to_binary(levels[:, 0::2] << 4 | levels[:, 1::2]),
            "low": pa.array(low),
            "step": pa.array(step),
        }


def estimate_cosines(
    left: pa.RecordBatch, right: pa.RecordBatch, near: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return unbiased pairwise cosine estimates and standard errors for two blocks of codes.

    The errors are upper bounds for pairs whose true cosine similarity is at least `near`.
    """
    signs = (
        np.unpackbits(binary_to_matrix(left["signs"]), axis=1).astype(np.float32) * 2
        - 1
    )
    num_bits = signs.shape[1]
    packed = binary_to_matrix(right["levels"])
    levels = np.stack([packed >> 4, packed & _MAX_QUANTISATION_LEVEL], axis=2).reshape(
        len(right), num_bits
    )
    low, step = (right[name].to_numpy().astype(np.float32) for name in ("low", "step"))
    factor = left["factor"].to_numpy().astype(np.float32)[:, None]
    estimates = (signs / (factor * num_bits**0.5)) @ (levels.T * step + low)
    sign_variance = (1 - factor**2) * (1 - near**2) / (num_bits - 1)
    return estimates, np.sqrt(sign_variance + step**2 / 4) / factor


def _screen_pairs(
    settings: SearchSettings, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    estimates, standard_errors = estimate_cosines(left, right, settings.threshold)
    return estimates + settings.confidence * standard_errors >= settings.threshold


def _verify_pairs(
    settings: SearchSettings, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Check the pairs that pass screening using double-precision cosine similarity."""
    is_match = _screen_pairs(settings, left, right)
    a = _rescale_rows(_vectors_to_matrix(left["vector"]))
    b = _rescale_rows(_vectors_to_matrix(right["vector"]))
    a_sq_norms = (a * a).sum(axis=1)
    b_sq_norms = (b * b).sum(axis=1)
    for row in np.flatnonzero(is_match.any(axis=1)):
        candidates = np.flatnonzero(is_match[row])
        cosines = (
            b[candidates] @ a[row] / np.sqrt(a_sq_norms[row] * b_sq_norms[candidates])
        )
        is_match[row, candidates] = cosines >= settings.threshold
    return is_match


def _with_codes(
    vectors_df: DataFrame, num_tables: int, num_planes: int, seed: int
) -> DataFrame:
    """Add the quantised codes, `bytes`, `fingerprint` and LSH `buckets` of each valid vector."""
    added_schema = (
        "signs binary, factor double, levels binary, low double, step double, "
        "bytes bigint, fingerprint binary, buckets array<bigint>"
    )

    def encode_batch(
        rows: pa.RecordBatch, values: np.ndarray, quantiser: Quantiser
    ) -> pa.RecordBatch:
        scaled = _rescale_rows(values)
        rng = np.random.default_rng(seed)
        normals = rng.standard_normal((values.shape[1], num_tables * num_planes))
        hash_bits = (scaled @ normals > 0).reshape(len(rows), num_tables, num_planes)
        prefixes = values.shape[1] * num_tables + np.arange(num_tables)
        buckets = prefixes << num_planes | hash_bits @ (1 << np.arange(num_planes))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * num_tables
        return pa.record_batch(
            {
                "id": rows["id"],
                "vector": rows["vector"],
                **quantiser.encode(
                    scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                ),
                "bytes": np.full(len(rows), values[0].nbytes),
                "fingerprint": [xxhash.xxh3_128_digest(vector) for vector in values],
                "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantisers = {}
        for batch in batches:
            lengths = batch["vector"].value_lengths()
            for length in lengths.unique().to_pylist():
                if length not in quantisers:
                    quantisers[length] = Quantiser(length, seed)
                rows = batch.filter(pc.equal(lengths, length))
                yield encode_batch(
                    rows, _vectors_to_matrix(rows["vector"]), quantisers[length]
                )

    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (is_finite & F.exists("vector", lambda x: x != 0)).eqNullSafe(True)
    vector_type = vectors_df.schema["vector"].dataType.simpleString()
    encoded_df = vectors_df.where(is_valid).mapInArrow(
        encode_partition, f"id bigint, vector {vector_type}, {added_schema}"
    )
    return encoded_df.unionByName(
        vectors_df.where(~is_valid).select("id"), allowMissingColumns=True
    )


def _vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to prevent overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
