"""K-means clustering of clients by purchasing behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.reports.clients import client_activity
from assaylake.scratch import materialize
from assaylake.session import run_concurrently

N_CLUSTERS = 5
# A single initialization can waste a cluster on one outlier, such as the walk-in counter.
N_STARTS = 3
# Grid cell width in standard deviations. Clients are binned into cells and k-means is fitted on the
# weighted cells, which bounds its cost regardless of the number of clients.
CELL_WIDTH = 0.05


def cluster_clients(sales: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster clients on standardized RFM features: recency, log sale count and log revenue."""
    activity = client_activity(sales, F.count("*").alias("n_sales"))
    features = [F.log("n_sales"), F.log("revenue"), F.col("recency_days")]
    means, stddevs = activity.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return activity.withColumn("cluster", F.lit(0))
    cells = activity.groupBy(
        *(F.floor(feature / CELL_WIDTH) for feature in scaled)
    ).agg(
        array_to_vector(F.array(*map(F.avg, scaled))).alias("features"),
        F.count("*").alias("weight"),
    )
    client_features = activity.withColumn("features", array_to_vector(F.array(*scaled)))
    return _fit_best_model(cells, k).transform(client_features).drop("features")


def _fit_best_model(cells: DataFrame, k: int) -> KMeansModel:
    estimators = [
        KMeans(
            k=k,
            seed=seed,
            tol=0.01,
            maxIter=40,
            weightCol="weight",
            predictionCol="cluster",
        )
        for seed in range(N_STARTS)
    ]
    training = materialize(cells.select("features", "weight"))
    models = run_concurrently(
        cells.sparkSession, [partial(kmeans.fit, training) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
