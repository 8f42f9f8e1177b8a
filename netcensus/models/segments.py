"""Clustering of census zones by the shares of the tracked vendors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics.networks import ZONE_PATH
from netcensus.models.boosting import in_training_order
from netcensus.workspace import checkpoint, checkpoint_with_metrics, run_concurrently


def cluster_zones(
    networks: DataFrame,
    vendors: Mapping[str, str],
    num_clusters: int = 5,
    num_restarts: int = 3,
) -> DataFrame:
    """Compute each zone's `share_<vendor>` of one year's networks and assign a k-means `segment`.

    K-means can converge to a poor local optimum, so it is run to convergence from several seeds
    and the model with the lowest training cost is used.
    """
    shares = {
        f"share_{alias}": F.count_if(F.col("vendor") == name) / F.count("*")
        for alias, name in vendors.items()
    }
    zone_shares = networks.groupBy(*ZONE_PATH).agg(
        *[share.alias(name) for name, share in shares.items()]
    )
    zones, metrics = checkpoint_with_metrics(zone_shares, size=F.count("*"))
    if not metrics["size"]:
        return zones.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(shares), outputCol="features")
    features_df = checkpoint(
        assembler.transform(in_training_order(zones, ZONE_PATH, metrics["size"]))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=300, tol=0.0, predictionCol="segment")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        networks.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(features_df).drop("features")
