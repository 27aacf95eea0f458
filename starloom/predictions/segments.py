"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model.shops import SOURCE, ShopTables
from starloom.reports.customers import compute_rfm
from starloom.sources.scratch import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "frequency", "amount")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster both shops' customers with k-means on recency, frequency and revenue.

    The features are long-tailed, so they are log-transformed and standardised first.
    """
    log_features = {
        name: F.expr(f"log1p(greatest(double({name}), 0))") for name in RFM_COLUMNS
    }
    customers, metrics = materialize_with_metrics(
        compute_rfm(ShopTables.open(spark, data_dir)).drop(SOURCE),
        count=F.count("*"),
        **{f"mean_{name}": F.avg(value) for name, value in log_features.items()},
        **{
            f"spread_{name}": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if not metrics["count"]:
        return customers.withColumn("segment", F.lit(0))

    standardised = (
        (value - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or 1.0)
        for name, value in log_features.items()
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
