"""Municipality similarity: vulnerability clustering and nearest-neighbour peer search."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt

from cartilha.analytics.rates import load_rates
from cartilha.models.factors import (
    ADULT_SCHOOLING,
    INCOME,
    SPENDING,
    URBAN_SHARE,
    filter_complete_profiles,
    join_rates_with_profiles,
)
from cartilha.operators.neighbours import nearest_neighbours
from cartilha.operators.ordering import top_n
from cartilha.operators.regression import z_score_columns
from cartilha.runtime import run_concurrently, materialize, new_scratch_path
from cartilha.sources.tables import read_table
from cartilha.sources.versioned import VersionedTable

VULNERABILITY_FACTORS = (INCOME, ADULT_SCHOOLING, URBAN_SHARE)
PEER_FACTORS = (INCOME, URBAN_SHARE, ADULT_SCHOOLING, SPENDING)

_POINTS_PER_TASK = 50_000


def group_by_vulnerability(
    municipalities_df: DataFrame,
    centroids_table: VersionedTable,
    num_clusters: int = 4,
    restarts: int = 3,
) -> DataFrame:
    """Cluster municipalities on their standardised rate and factors; group 1 has the lowest rate.

    Writes each cluster's size and centroid, in the original units, to `centroids_table`. Returns
    every municipality with its cluster (`grupo`) and distance from the centroid (`distancia`).
    """
    features = ["taxa", *VULNERABILITY_FACTORS]
    municipalities_df = materialize(municipalities_df)
    points_df = municipalities_df.withColumn(
        "point", array(z_score_columns(municipalities_df, features))
    )
    clustered_df = _assign_clusters(points_df, num_clusters, restarts)

    centroids_df = clustered_df.groupBy("cluster").agg(
        count("*").alias("municipios"),
        *(avg(name).alias(name) for name in features),
        array([avg(col("point")[axis]) for axis in range(len(features))]).alias(
            "centro_padronizado"
        ),
    )
    centroids_table.replace(
        top_n(
            centroids_df, [col(name) for name in features], num_clusters
        ).withColumnRenamed("posicao", "grupo")
    )

    offsets = [
        col("point")[axis] - col("centro_padronizado")[axis]
        for axis in range(len(features))
    ]
    ranked_centroids_df = centroids_table.read().select(
        "cluster", "grupo", "centro_padronizado"
    )
    return clustered_df.join(broadcast(ranked_centroids_df), "cluster").select(
        "id_municipio",
        "taxa",
        "grupo",
        sqrt(sum(offset * offset for offset in offsets)).alias("distancia"),
    )


def find_nearest_peers(profiles_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each municipality's nearest neighbours nationwide, using its standardised factors."""
    complete_df = filter_complete_profiles(profiles_df, PEER_FACTORS)
    peers_df = nearest_neighbours(
        complete_df,
        "id_municipio",
        array(z_score_columns(complete_df, PEER_FACTORS)),
        num_peers,
    )
    return peers_df.withColumnsRenamed({"neighbour": "id_par", "distance": "distancia"})


def cluster_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into four groups by 2024 rate, income, adult schooling and urban share."""
    profiles_df = read_table(spark, data_dir, "municipio_perfil")
    municipalities_df = join_rates_with_profiles(
        load_rates(spark, data_dir), profiles_df, VULNERABILITY_FACTORS
    )
    return group_by_vulnerability(
        municipalities_df, VersionedTable(spark, new_scratch_path(spark, "centres"))
    )


def peer_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's five most similar peers, for a fair comparison of results."""
    return find_nearest_peers(read_table(spark, data_dir, "municipio_perfil"))


def _assign_clusters(
    points_df: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    """Add a `cluster` column from the k-means run with the lowest training cost."""
    num_points = points_df.count()
    if num_points == 0:
        return points_df.withColumn("cluster", lit(0))
    vectors_df = points_df.withColumn("features", array_to_vector(col("point")))
    # Random initialisation depends on partitioning and row order, so make both deterministic.
    partitioned_df = vectors_df.repartition(
        num_points // _POINTS_PER_TASK + 1, "id_municipio"
    )
    training_df = materialize(
        partitioned_df.sortWithinPartitions("id_municipio").select("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # One initialisation step per cluster finds enough centroids even if the first picks only outliers.
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, maxIter=100, tol=0.01, seed=seed
        )
        return kmeans.setPredictionCol("cluster").fit(training_df)

    models = run_concurrently(points_df.sparkSession, fit_kmeans, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors_df
    )
