"""Segment accounts by usage with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.analytics.usage import USAGE_TOTALS, account_usage
from marginkit.assumptions import DEFAULT_SEED, SEGMENTS
from marginkit.functions.columns import first_match
from marginkit.session import run_concurrently
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, open_tables

# K-means only finds a local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 4
_MAX_ITERATIONS = 100


def usage_clusters(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign accounts to light, moderate and heavy segments by k-means, with no fixed proportions.

    The features are the standardised log1p of each of the four usage totals. Clusters are labelled
    in ascending order of the sum of their centroid's coordinates.
    """
    totals = account_usage(open_tables(spark, source))
    usage = materialize(
        totals.withColumns({n: F.greatest(n, F.lit(0)) for n in USAGE_TOTALS})
    )
    feature_cols = _standardised_features(usage)
    if not feature_cols:
        return usage.withColumn("usage_segment", F.lit(SEGMENTS[0]))
    features_df = usage.withColumn("features", array_to_vector(F.array(*feature_cols)))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=len(SEGMENTS), maxIter=_MAX_ITERATIONS, seed=seed + seed_offset
        ).fit(features_df)

    models = run_concurrently(spark, fit_kmeans, range(_NUM_INITIALISATIONS))
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_levels = (
        predictions.groupBy("prediction")
        .agg(F.avg(sum(feature_cols)).alias("level"))
        .collect()
    )
    cluster_conditions = [
        F.col("prediction") == row.prediction
        for row in sorted(cluster_levels, key=lambda row: row.level)
    ]
    segment = first_match(cluster_conditions[:-1], SEGMENTS[: len(cluster_conditions)])
    return predictions.select(*usage.columns, segment.alias("usage_segment"))


def _standardised_features(usage: DataFrame) -> list[Column]:
    """Return z-scores of the log1p usage totals, excluding constant columns."""
    log_totals = [F.log1p(name) for name in USAGE_TOTALS]
    stats = usage.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_totals]
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_totals, stats)
        if has_variance
    ]
