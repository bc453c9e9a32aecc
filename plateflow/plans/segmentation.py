"""Customer segmentation: features from landed orders, scaling, k-means, profiles.

The batch entry point builds features from the orders table, clusters the customers and
replaces the ``customer_segments`` catalog table. The feature rows are cached while the
scaler and k-means make their passes over them, then released.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.customers import FEATURES, customer_features as _features, scaled_features
from plateflow.plans._parallel import spread_for_fitting
from plateflow.sources.catalog import read_table, replace_table
from plateflow.sources.tables import read_by_name, read_source

CUSTOMER_FEATURES_SQL = """
SELECT customer_id, COUNT(*) AS order_count,
       CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg_order_value,
       CAST(DATE '2025-01-01' - MAX(date) AS INTEGER) AS last_order_days
FROM food_orders GROUP BY customer_id
"""

SCALED_CUSTOMER_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM ({CUSTOMER_FEATURES_SQL}) AS x
           WHERE order_count IS NOT NULL AND avg_order_value IS NOT NULL AND last_order_days IS NOT NULL),
s AS (SELECT STDDEV_SAMP(order_count) AS s1, STDDEV_SAMP(avg_order_value) AS s2,
             STDDEV_SAMP(last_order_days) AS s3 FROM f)
SELECT customer_id,
       CASE WHEN s1 > 0 THEN order_count / s1 ELSE 0.0 END AS order_count_scaled,
       CASE WHEN s2 > 0 THEN avg_order_value / s2 ELSE 0.0 END AS avg_order_value_scaled,
       CASE WHEN s3 > 0 THEN last_order_days / s3 ELSE 0.0 END AS last_order_days_scaled
FROM f, s
"""

SEGMENT_COUNT = 5
SEED = 42


def segmentation_pipeline(k: int = SEGMENT_COUNT, seed: int = SEED,
                          features: tuple[str, ...] = FEATURES) -> Pipeline:
    """Assemble the features, divide by their deviation (no centring), k-means."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled_features",
                       withStd=True, withMean=False),
        KMeans(featuresCol="scaled_features", k=k, maxIter=20, tol=1e-4, seed=seed,
               distanceMeasure="euclidean"),
    ])


def segment_customers(features: DataFrame, k: int = SEGMENT_COUNT,
                      seed: int = SEED) -> tuple[DataFrame, PipelineModel]:
    """Cluster customers with complete features; returns raw features plus ``prediction``."""
    complete = spread_for_fitting(features.dropna(subset=list(FEATURES))).persist()
    try:
        model = segmentation_pipeline(k, seed).fit(complete)
        scored = model.transform(complete).select(
            "customer_id", *FEATURES, F.col("prediction").cast("int").alias("prediction"))
        return scored, model
    finally:
        complete.unpersist()


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer order count, mean order value and days since the last order."""
    return _features(read_source(spark, source_dir, "food_orders"))


def scaled_customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer features divided by their standard deviation, as the clustering sees them."""
    return scaled_features(customer_features(spark, source_dir))


def run_segmentation(spark: SparkSession, orders: DataFrame, table: str = "customer_segments",
                     k: int = SEGMENT_COUNT, seed: int = SEED) -> DataFrame:
    """Batch entry point: features, clusters, and a replaced ``table`` in the catalog."""
    scored, _ = segment_customers(_features(orders), k, seed)
    replace_table(scored, table)
    return read_table(spark, table)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five customer segments, written to the ``customer_segments`` table and read back."""
    return run_segmentation(spark, read_by_name(spark, "food_orders", source_dir))


def profile_segments(segments: DataFrame) -> DataFrame:
    """Size of each segment and the mean of each raw feature."""
    return (segments.groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.avg(F.col("order_count").cast("double")).alias("mean_order_count"),
                 F.avg("avg_order_value").alias("mean_order_value"),
                 F.avg(F.col("last_order_days").cast("double")).alias("mean_last_order_days")))


def segment_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment sizes and mean features of the customer segments."""
    return profile_segments(customer_segments(spark, source_dir))
