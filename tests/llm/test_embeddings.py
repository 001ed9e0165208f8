"""Tests for cosine estimates from binary codes, and near-duplicate search against brute force."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginkit.llm import definitions, embeddings, queries
from marginkit.sources.literals import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.samples import collect_by_id, brute_force_components


def table(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("length", [3, 64, 100])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(length):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((1, length)))
    pair = np.vstack([base, rotate_to_cosine(base, 0.95, rng)])
    trials = []
    for seed in range(500):
        codes = pa.record_batch(embeddings.Quantiser(length, seed).encode(pair))
        trials.append(
            np.ravel(embeddings.estimate_cosines(codes[:1], codes[1:], near=0.95))
        )
    estimates, errors = np.transpose(trials)
    assert estimates.mean() == pytest.approx(0.95, abs=0.006)
    assert estimates.std() < 1.1 * errors.mean() < 0.06
    assert (np.abs(estimates - 0.95) < 4 * errors).all()


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((2_000, 64)))
    rotated = [
        rotate_to_cosine(base[:1_000], 0.950001, rng),
        rotate_to_cosine(base[1_000:], 0.949999, rng),
    ]
    vectors_df = table(spark, enumerate(np.vstack([base, *rotated]).tolist()))
    link_counts = collect_by_id(
        embeddings.near_duplicate_vectors(vectors_df), "n_links"
    )
    assert sum(link_counts[n] for n in range(1_000)) >= 990
    assert not any(link_counts[n] for n in range(1_000, 2_000))


def test_splits_large_bucket_and_counts_each_link_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(2)
    centre = np.tile(normalize_vectors(rng.standard_normal((1, 32))), (120, 1))
    unrelated = normalize_vectors(rng.standard_normal((100, 32)))
    vectors = rng.permutation(
        np.vstack([rotate_to_cosine(centre, 0.972, rng), centre[:80], unrelated])
    )
    cosines = vectors @ vectors.T
    high_recall_settings = embeddings.SearchSettings(
        recall=1 - 1e-7, confidence=6, bucket_size=16
    )
    result_df = embeddings.near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), high_recall_settings
    )
    expected = brute_force_components(
        range(len(vectors)), lambda a, b: cosines[a, b] >= 0.95
    )
    assert collect_by_id(result_df, "n_links", "component_id") == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    valid_rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 0.0])]
    )
    result_df = embeddings.near_duplicate_vectors(
        vectors_df.selectExpr("*", "1 AS id", "2 AS vector")
    )
    expected = {n: (0, n, True) for n in [*range(12), 22]} | {
        20: (1, 20, True),
        21: (1, 20, False),
    }
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == expected
    assert embeddings.near_duplicate_vectors(table(spark, [])).collect() == []


def test_embedding_dedup_matches_reference_sql(spark, realistic, tmp_path):
    originals = np.array(
        pq.read_table(f"{realistic}/embeddings.parquet")["embedding"].to_pylist()
    )
    near_duplicates = rotate_to_cosine(
        normalize_vectors(originals[:50]), 0.99, np.random.default_rng(3)
    )
    vectors = list(
        np.vstack([originals, near_duplicates, originals[:20]]).astype(np.float32)
    )
    arrow_table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert_matches_sql(result_df, definitions.EMBEDDING_DEDUP_SQL, str(tmp_path))
