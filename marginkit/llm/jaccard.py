"""Near-duplicate detection using a Chosen Path similarity join on word shingle sets.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE
2018). Each run buckets the sets by a sampled token, then recursively splits oversized buckets by
a newly sampled token. At each split, two sets collide with probability equal to their Jaccard
similarity. Pairs within small buckets are filtered by sketch, then verified exactly.

Each additional split makes a run more likely to miss a similar pair. Runs are repeated until
every set has been through enough of them to reach the target recall at its depth.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, comb, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm import linking
from marginkit.llm.batches import (
    matrix_to_binary,
    runs_to_binary,
    flat_map_texts,
    to_flat_bytes,
    binary_to_matrix,
    counts_to_offsets,
)
from marginkit.llm.corpus import (
    document_key,
    keyed_texts,
    materialize_and_release_shuffles,
    tidy,
    with_texts,
)
from marginkit.llm.sieve import hint_shuffle_hash, split_by_bloom_filter
from marginkit.llm.words import Words, mix64, window_hashes
from marginkit.operators.combine import lookup, union_all

# MinHash signature length. Each split uses one of these sampled tokens.
_NUM_SAMPLED_TOKENS = 128
# Number of splits applied to a path per shuffle.
_SPLITS_PER_LEVEL = 2
# Beyond this depth, the extra runs would cost more than comparing the remaining buckets.
_MAX_SPLITS = 10
# Prune a pair if its estimated similarity is this many standard errors below the threshold.
_SKETCH_MARGIN = 4.5
# Number of shared tokens processed per matrix multiplication.
_TOKENS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class JoinSettings:
    """Matching criteria and search parameters for the similarity join.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Probability of finding a pair exactly at the threshold; higher above it.
        bucket_size: Buckets with at most this many sets are not split further.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = linking.BLOCK_ITEMS

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


@tidy
def near_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near duplicates and return `class_id`, `n_links` and `kept` for each `doc_id`.

    `n_links` counts the other documents that meet the threshold, including exact duplicates. Every
    link is verified on the full sets of 64-bit shingle hashes. `class_id` is the smallest id in the
    connected component, and that document is marked `kept`. Words are not normalized.

    Null texts and texts without words never match. Rows with a null id are excluded. Rows that
    share an id are treated as one document, represented by the text with the smallest hash.
    """
    signature_fn = partial(_compute_signatures, shingle_words=settings.shingle_words)
    keyed_docs = docs.where("doc_id IS NOT NULL").select(document_key(), "text")
    variant_signatures = flat_map_texts(
        keyed_docs,
        signature_fn,
        "fingerprint binary, bytes bigint, sketch binary, tokens binary",
    )
    first_variant = F.min(
        F.struct("doc.variant", *variant_signatures.drop("doc").columns)
    ).alias("first")
    signatures = materialize_and_release_shuffles(
        variant_signatures.groupBy("doc.id").agg(first_variant).select("id", "first.*")
    )
    duplicate_groups = linking.group_exact_duplicates(signatures)
    distinct_signatures = signatures.drop("fingerprint").join(
        duplicate_groups.drop("fingerprint"), "id"
    )

    buckets = _distinct_buckets(
        _bucket_to_target_recall(signatures, duplicate_groups.select("id"), settings)
    )
    bucket_members = buckets.join(signatures.select("id", "bytes", "sketch"), "id")
    screen_fn = partial(_screen_pairs, threshold=settings.threshold)
    candidates = materialize_and_release_shuffles(
        linking.screen_candidates(bucket_members, screen_fn, settings.bucket_size)
        .join(distinct_signatures.select("id", "variant", "bytes", "copies"), "id")
        .withColumn("doc", F.struct("id", "variant"))
    )
    texts = with_texts(candidates, keyed_texts(docs)).drop("doc", "variant")
    shingle_fn = partial(_shingle_sets, shingle_words=settings.shingle_words)
    matches = linking.verify(
        materialize_and_release_shuffles(
            flat_map_texts(texts, shingle_fn, "shingles binary")
        ),
        partial(_verify_pairs, threshold=settings.threshold),
    )
    return linking.propagate_to_duplicates(
        signatures, duplicate_groups, matches
    ).selectExpr("id AS doc_id", "class_id", "n_links", "id = class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the rows of documents kept by `near_duplicate_classes`, plus rows with a null id."""
    duplicate_ids = (
        near_duplicate_classes(docs, settings).where("NOT kept").select("doc_id")
    )
    wrapped = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(wrapped, duplicate_ids, "doc_id")
    return (
        candidates.join(hint_shuffle_hash(duplicate_ids), "doc_id", "left_anti")
        .union(unmatched)
        .select("row.*")
    )


def runs_for_recall(settings: JoinSettings, num_splits: int) -> int:
    """Return the number of runs needed to reach the target recall at a depth of `num_splits`.

    Assumes a pair at the threshold, whose number of matching tokens is binomially distributed.
    """
    n, p = _NUM_SAMPLED_TOKENS, settings.threshold
    miss_probs = np.array(
        [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(1, n + 1)]
    )
    miss_probs_per_run = 1 - (np.arange(1, n + 1) / n) ** num_splits
    num_runs = 0
    while miss_probs.sum() > 1 - settings.recall:
        miss_probs = miss_probs * miss_probs_per_run
        num_runs = num_runs + 1
    return num_runs


def _bucket_to_target_recall(
    signatures: DataFrame, ids: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the final `bucket` of each id in each run, excluding singleton buckets.

    A pair can only be separated at a level that both sets reach. The initial runs therefore cover
    all sets, while the extra runs for each deeper level cover only the sets that reached it.
    """
    # At this depth, even sets that share a quarter of their tokens end up in small buckets.
    num_splits = min(log(max(ids.count() / settings.bucket_size, 1), 4), _MAX_SPLITS)
    num_levels = max(2, ceil(num_splits / _SPLITS_PER_LEVEL))
    assignments, completed_runs = [], 0
    for level in range(1, num_levels + 1):
        required_runs = max(
            runs_for_recall(settings, level * _SPLITS_PER_LEVEL), completed_runs + 1
        )
        active_signatures = split_by_bloom_filter(signatures, ids, "id")[0].join(
            hint_shuffle_hash(ids), "id"
        )
        assignments += _split_buckets(
            active_signatures,
            range(completed_runs, required_runs),
            num_levels,
            settings.bucket_size,
        )
        next_level_ids = (
            union_all(assignments)
            .where(f"level = {level} AND NOT is_final")
            .select("id")
        )
        if next_level_ids.isEmpty():
            break
        ids = materialize_and_release_shuffles(next_level_ids.distinct())
        completed_runs = required_runs
    return union_all(assignments).where("is_final").select("id", "bucket")


def _split_buckets(
    signatures: DataFrame, run_ids: range, num_levels: int, bucket_size: int
) -> list[DataFrame]:
    """Repeatedly split oversized buckets and return the bucket assignments for each level reached.

    A bucket that is still oversized at the last level contains highly similar sets. Further splits
    would not shrink it, so it is compared tile by tile.
    """
    paths = signatures.select(
        "id", "tokens", F.explode(F.lit(list(run_ids))).alias("path")
    )
    path_cols = [f"path_{level}" for level in range(num_levels)]
    for path_col in path_cols:
        for _ in range(_SPLITS_PER_LEVEL):
            paths = paths.withColumn("path", _extend_path(F.col("path")))
        paths = paths.withColumn(path_col, F.col("path"))
    active_paths = materialize_and_release_shuffles(paths.select("id", *path_cols))

    assignments = []
    for level, path_col in enumerate(path_cols, start=1):
        members = active_paths.withColumnRenamed(path_col, "bucket")
        sizes = (
            members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        )
        is_final = (F.col("size") <= bucket_size) | F.lit(level == num_levels)
        members_with_size = materialize_and_release_shuffles(
            lookup(members, sizes, "bucket")
        ).withColumn("is_final", is_final)
        assignments.append(
            members_with_size.select(
                "id", "bucket", "is_final", F.lit(level).alias("level")
            )
        )
        active_paths = members_with_size.where("NOT is_final").select(
            "id", *path_cols[level:]
        )
        if active_paths.isEmpty():
            break
    return assignments


def _extend_path(path: Column) -> Column:
    """Extend the path by one split, using the current path hash to select the sampled token."""
    token_index = F.pmod(F.hash(path), F.lit(_NUM_SAMPLED_TOKENS))
    return F.xxhash64(path, F.substring("tokens", 4 * token_index + 1, F.lit(4)))


def _distinct_buckets(assignments: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, returning `bucket`, `size` and `id`."""
    bucket_fingerprints = assignments.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    unique_buckets = bucket_fingerprints.groupBy("size", "members").agg(
        F.min("bucket").alias("bucket")
    )
    return lookup(assignments, unique_buckets, "bucket").select("bucket", "size", "id")


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, num_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if num_words < shingle_words:
            shingle_sets.append(
                window_hashes(word_hashes[start : start + num_words], num_words)
                + np.uint64(num_words)
            )
        else:
            sorted_hashes = np.sort(
                shingle_hashes[start : start + num_words - shingle_words + 1]
            )
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, dict]:
    shingle_sets = _hash_shingles(texts, shingle_words)
    shingles = runs_to_binary(
        np.concatenate(shingle_sets),
        counts_to_offsets([len(hashes) for hashes in shingle_sets]),
    )
    return np.arange(len(texts)), {"shingles": shingles}


def _compute_signatures(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, dict]:
    """Compute each shingle set's `fingerprint`, size in `bytes`, MinHash `tokens` and `sketch`."""
    shingle_sets = _hash_shingles(texts, shingle_words)
    set_sizes = np.array([len(hashes) for hashes in shingle_sets])
    nonempty_rows = np.flatnonzero(set_sizes)
    starts = counts_to_offsets(set_sizes)[nonempty_rows]
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, _NUM_SAMPLED_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    tokens = np.zeros((len(shingle_sets), _NUM_SAMPLED_TOKENS), np.uint32)
    for column, multiplier in enumerate(multipliers):
        tokens[nonempty_rows, column] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in shingle_sets
    ]
    return np.arange(len(shingle_sets)), {
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "bytes": 8 * set_sizes,
        "sketch": matrix_to_binary(tokens.astype(np.uint8)),
        "tokens": matrix_to_binary(tokens),
    }


def _screen_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs that pass both the size and sketch filters."""
    sketch_threshold = threshold - _SKETCH_MARGIN * sqrt(
        threshold * (1 - threshold) / _NUM_SAMPLED_TOKENS
    )
    token_matches = binary_to_matrix(left["sketch"])[:, None] == binary_to_matrix(
        right["sketch"]
    )
    match_counts = np.bitwise_count(token_matches.view(np.uint64)).sum(
        axis=2, dtype=np.uint8
    )
    left_sizes = left["bytes"].to_numpy()[:, None]
    right_sizes = right["bytes"].to_numpy()
    passes_size_filter = (
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        >= threshold
    )
    return passes_size_filter & (match_counts >= sketch_threshold * _NUM_SAMPLED_TOKENS)


def _verify_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

    Intersection sizes are computed by multiplying indicator matrices over the shared tokens.
    """
    set_sizes = [block["bytes"].to_numpy() // 8 for block in (left, right)]
    tokens = [
        to_flat_bytes(block["shingles"])[0].view(np.uint64) for block in (left, right)
    ]
    unique_tokens, counts = np.unique(tokens[0], return_counts=True)
    shared_tokens = (
        unique_tokens[counts > 1]
        if left is right
        else unique_tokens[np.isin(unique_tokens, tokens[1])]
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
        chunk = shared_tokens[start : start + _TOKENS_PER_PRODUCT]
        left_matrix = _indicator_matrix(tokens[0], set_sizes[0], chunk)
        intersection_sizes += (
            left_matrix
            @ (
                left_matrix
                if left is right
                else _indicator_matrix(tokens[1], set_sizes[1], chunk)
            ).T
        )
    return (
        intersection_sizes / (set_sizes[0][:, None] + set_sizes[1] - intersection_sizes)
        >= threshold
    )


def _indicator_matrix(
    tokens: np.ndarray, set_sizes: np.ndarray, query_tokens: np.ndarray
) -> np.ndarray:
    """Build a 0/1 membership matrix of sets by `query_tokens`, which must be sorted."""
    in_range_indices = np.flatnonzero(
        (tokens >= query_tokens[0]) & (tokens <= query_tokens[-1])
    )
    columns = np.searchsorted(query_tokens, tokens[in_range_indices])
    is_match = query_tokens[columns] == tokens[in_range_indices]
    matrix = np.zeros((len(set_sizes), len(query_tokens)), np.float32)
    matrix[
        np.searchsorted(np.cumsum(set_sizes), in_range_indices[is_match], side="right"),
        columns[is_match],
    ] = 1
    return matrix
