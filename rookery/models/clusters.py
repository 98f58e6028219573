"""K-means player segmentation, complementing the rule-based segments."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.dates import days_since

FEATURE_COLUMNS = ("tenure_days", "days_since_last_online", "n_active_months")

# Players are binned on a grid with this many cells per standard deviation of each feature.
CELLS_PER_STDDEV = 10


def cluster_players(
    players: DataFrame, run_date: date, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster players by standardised tenure, recency and engagement.

    K-means is fitted on the grid cell means, weighted by player count; each player is then assigned
    to the nearest centroid. Clusters are numbered by ascending tenure. Players with a null in any
    of the three features are excluded.
    """
    features_df = players.select(
        "player_key",
        days_since("joined_date", run_date).alias("tenure_days"),
        days_since("last_online_date", run_date).alias("days_since_last_online"),
        "n_active_months",
    ).dropna(subset=FEATURE_COLUMNS)
    (stats,) = features_df.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in FEATURE_COLUMNS)
    ).collect()
    if not any(stddev for _, stddev in stats):
        return features_df.withColumn("cluster_id", F.lit(1))
    scaled = [
        (F.col(c) - mean) / (stddev or 1.0)
        for c, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]

    grid_cols = [
        F.floor(x * CELLS_PER_STDDEV).alias(f"cell_{c}")
        for x, c in zip(scaled, FEATURE_COLUMNS)
    ]
    grid_cells = features_df.groupBy(*grid_cols).agg(
        F.count("*").alias("players"),
        array_to_vector(F.array(*map(F.avg, scaled))).alias("features"),
    )
    kmeans = KMeans(k=num_clusters, weightCol="players", seed=seed, tol=1e-2)
    model = kmeans.fit(grid_cells.orderBy(*grid_cells.columns[: len(FEATURE_COLUMNS)]))
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            ((x - coord) * (x - coord) for x, coord in zip(scaled, centroid)),
            F.lit(0.0),
        )

    distances = F.array(*map(squared_distance, centroids))
    nearest_cluster = F.array_position(distances, F.array_min(distances))
    return features_df.withColumn("cluster_id", nearest_cluster.cast("int"))
