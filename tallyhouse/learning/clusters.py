"""Cluster customers by purchasing behaviour to cross-check the segments assigned by the source system."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.sales import read_sales
from tallyhouse.reports.customers import compute_rfm_metrics

NUM_CLUSTERS = 4


def behaviour_clusters(
    sales: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and spend.

    Clusters are numbered from 1 by ascending mean spend.
    """
    rfm_df, num_customers = compute_rfm_metrics(sales)
    if not num_customers:
        return rfm_df.withColumn("cluster_id", F.lit(1))
    features_df = rfm_df.withColumn("point", _standardise_features(rfm_df))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-2).fit(
        features_df.select(array_to_vector("point").alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df = features_df.select(
            "*", _nearest_centroid(centroids).alias("nearest")
        )
        cluster_stats = (
            assigned_df.groupBy("nearest.centre")
            .agg(
                F.avg("monetary").alias("spend"),
                F.max(F.struct("nearest.distance", "point")).alias("outlier"),
            )
            .collect()
        )
        outlier = max(cluster.outlier for cluster in cluster_stats)
        if len(cluster_stats) == num_clusters or outlier.distance == 0:
            break
        # k-means can leave a cluster empty when most customers are similar. Reseed it with the farthest point.
        centroids = [
            *(centroids[cluster.centre] for cluster in cluster_stats),
            outlier.point,
        ]
    ids_by_spend = [
        cluster.centre
        for cluster in sorted(
            cluster_stats, key=lambda c: (c.spend, centroids[c.centre])
        )
    ]
    cluster_id = F.array_position(F.lit(ids_by_spend), F.col("nearest.centre")).cast(
        "int"
    )
    return assigned_df.select(*rfm_df.columns, cluster_id.alias("cluster_id"))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with a purchase to one of four clusters based on recency, frequency and spend."""
    return behaviour_clusters(read_sales(spark, data_dir))


def _standardise_features(rfm_df: DataFrame) -> Column:
    features = [F.log1p("recency_days"), F.log("frequency"), F.log("monetary")]
    stats = rfm_df.select(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled = (
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    return F.array(*scaled)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_dist(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col("point")[dim] - value, 2) for dim, value in enumerate(centroid)
        )

    dists = (
        F.struct(squared_dist(c).alias("distance"), F.lit(i).alias("centre"))
        for i, c in enumerate(centroids)
    )
    return F.array_min(F.array(*dists))
