"""K-means segmentation of cards by transaction frequency, mean amount and night-time share."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, log, struct

from tillwatch.functions.numbers import finite
from tillwatch.functions.times import night_flag
from tillwatch.ml.classifier import assemble_features
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.workspace import checkpoint

# K-means can leave a cluster empty. Retry with a new seed, up to this many attempts in total.
_KMEANS_RESTARTS = 20


def build_client_features(transactions: DataFrame) -> DataFrame:
    """Compute ``trx_count``, ``avg_amount`` and ``night_share`` for each card."""
    valid_transactions = deduplicate_transactions(
        transactions,
        "client_id",
        finite("trx_amount").alias("amount"),
        night_flag("trx_datetime").alias("night"),
    ).dropna()
    return valid_transactions.groupBy("client_id").agg(
        count("*").alias("trx_count"),
        avg("amount").alias("avg_amount"),
        avg("night").alias("night_share"),
    )


def with_segment(client_features: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment``: one of ``num_segments`` k-means clusters, numbered by ascending mean amount."""
    standardised = _standardise_features(checkpoint(client_features))
    num_segments = (
        standardised.select("features").distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return standardised.select(*client_features.columns, lit(0).alias("segment"))

    for seed in range(_KMEANS_RESTARTS):
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=2 + seed, tol=1e-2, maxIter=100
        )
        clustered = kmeans.fit(standardised).transform(standardised)
        clusters = (
            clustered.groupBy("prediction")
            .agg(
                avg("avg_amount").alias("amount"),
                F.min("client_id").alias("first_client"),
            )
            .collect()
        )
        if len(clusters) == num_segments:
            clusters.sort(key=lambda cluster: (cluster.amount, cluster.first_client))
            sorted_cluster_ids = lit([cluster.prediction for cluster in clusters])
            segment = array_position(sorted_cluster_ids, col("prediction")) - 1
            return clustered.select(
                *client_features.columns, segment.cast("int").alias("segment")
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_KMEANS_RESTARTS} attempts"
    )


def _standardise_features(client_features: DataFrame) -> DataFrame:
    features = {
        "frequency": log("trx_count"),
        "spend": col("avg_amount"),
        "nightliness": col("night_share"),
    }
    stats = client_features.agg(
        *[struct(avg(x), F.stddev(x), F.min(x) < F.max(x)) for x in features.values()]
    ).first()
    scaled = {
        name: (feature - mean) / stddev if has_variance and stddev else lit(0.0)
        for (name, feature), (mean, stddev, has_variance) in zip(
            features.items(), stats, strict=True
        )
    }
    return assemble_features(client_features.withColumns(scaled), list(features))
