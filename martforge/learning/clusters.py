"""Learn customer segments from recency, frequency and spend."""

import warnings
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, log1p

from martforge.errors import ConvergenceError
from martforge.learning.training import feature_vector, save_and_reload_model
from martforge.session import run_concurrently
from martforge.sources.scratch import materialize


def assign_clusters(
    df: DataFrame,
    key_col: str,
    location: str,
    k: int = 5,
    n_init: int = 3,
    max_iter: int = 100,
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on the log-transformed, standardised non-key columns.

    k-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept. With
    fewer than two distinct points, all rows are assigned to cluster 0. Warns if the best run
    reaches ``max_iter`` iterations.
    """
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))
    log_features = [
        log1p(greatest(column, lit(0))) for column in df.drop(key_col).columns
    ]
    features_df = df.select("*", feature_vector(log_features))
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True).fit(
        features_df
    )
    if not scaler.std.numNonzeros():
        return df.withColumn("cluster_id", lit(0))

    kmeans = KMeans(k=k, maxIter=max_iter, tol=5e-3)
    kmeans.setFeaturesCol("point").setPredictionCol("cluster_id")
    scaled_df = scaler.transform(features_df)
    fit_tasks = (
        partial(kmeans.fit, scaled_df, {kmeans.seed: seed}) for seed in range(n_init)
    )
    best = min(
        run_concurrently(df.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    if best.summary.numIter >= max_iter:
        warnings.warn(
            f"the clusters still move after {max_iter} steps", ConvergenceError, 2
        )
    pipeline = save_and_reload_model(
        PipelineModel([scaler, best]), f"{location}/clusters"
    )
    return pipeline.transform(features_df).select(*df.columns, "cluster_id")
