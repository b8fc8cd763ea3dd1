"""Cluster sites into peer groups."""

from __future__ import annotations

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.labels import in_day_shift
from studyclock.plans import facts
from studyclock.session import checkpoint, create_local_df
from studyclock.sources import Source, Sources
from studyclock.vocabulary import MAIN_MODALITIES

KMEANS_RUNS = 3
MAX_KMEANS_RUNS = 30


def site_segments(
    spark: SparkSession, source: Source, segments: int = 4, min_studies: int = 10
) -> DataFrame:
    """Cluster sites by modality mix and night-shift share, for peer comparison.

    Segments come from k-means and are numbered from 1 in order of their smallest site id. Sites
    with fewer than `min_studies` have too little data for a reliable profile and are excluded.
    """
    features = {
        f"{code.lower()}_share": F.col("modalities") == code for code in MAIN_MODALITIES
    }
    features["night_share"] = ~in_day_shift("created_at")
    profiles_df = checkpoint(
        facts.load_studies(Sources(spark, source))
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("studies"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in features.items()
            ],
        )
        .filter(F.col("studies") >= min_studies)
    )

    if profiles_df.select(*features).distinct().count() <= segments:
        clustered_df = profiles_df.withColumn("cluster", F.xxhash64(*features))
    else:
        features_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(profiles_df)
        clustered_df = _fit_best_kmeans(features_df, segments).transform(features_df)

    sorted_clusters_df = (
        clustered_df.groupBy("cluster")
        .agg(F.min("client_id").alias("first"))
        .orderBy("first")
    )
    segment_mapping = [
        (row.cluster, rank)
        for rank, row in enumerate(sorted_clusters_df.take(segments), start=1)
    ]
    segmented_df = clustered_df.join(
        create_local_df(spark, segment_mapping, "cluster bigint, segment int"),
        "cluster",
    )
    return segmented_df.select(*profiles_df.columns, "segment")


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit several seeds to convergence and return the lowest-cost model with no empty cluster."""
    kmeans = KMeans(
        k=num_clusters, tol=0.0, maxIter=300, initSteps=3, predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(MAX_KMEANS_RUNS))
    valid_models = (
        m
        for m in models
        if sum(size > 0 for size in m.summary.clusterSizes) == num_clusters
    )
    return min(
        islice(valid_models, KMEANS_RUNS), key=lambda model: model.summary.trainingCost
    )
