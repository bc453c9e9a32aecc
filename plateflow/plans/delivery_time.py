"""Delivery-time model: a regression forest on restaurant, location, hour and distance.

Restaurants and locations are numbered by falling frequency in the training rows, and each
is a feature of its own (one-hot); a category never seen in training has none of these
features, so it still gets a prediction. Test rows are orders whose id ends in 0 or 5, a split by key that
does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.forest import CategoryForest
from plateflow.sources.tables import read_source

FEATURE_INPUTS = ("restaurant_id", "delivery_location", "order_time", "distance")
LABEL = "delivery_time"
SEED = 42

DELIVERY_FEATURE_ENCODING_SQL = """
WITH r AS (SELECT restaurant_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, restaurant_id) - 1 AS idx
           FROM deliveries WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id),
l AS (SELECT delivery_location, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, delivery_location) - 1 AS idx
      FROM deliveries WHERE delivery_location IS NOT NULL GROUP BY delivery_location)
SELECT d.order_id, d.restaurant_id,
       CAST(COALESCE(r.idx, (SELECT COUNT(*) FROM r)) AS DOUBLE) AS restaurant_idx,
       d.delivery_location,
       CAST(COALESCE(l.idx, (SELECT COUNT(*) FROM l)) AS DOUBLE) AS location_idx
FROM deliveries AS d
LEFT JOIN r ON d.restaurant_id = r.restaurant_id
LEFT JOIN l ON d.delivery_location = l.delivery_location
"""


def category_indexers() -> list[StringIndexer]:
    """Restaurant and location numbered by falling frequency, ties by ascending text."""
    return [StringIndexer(inputCol="restaurant_id", outputCol="restaurant_idx",
                          stringOrderType="frequencyDesc", handleInvalid="keep"),
            StringIndexer(inputCol="delivery_location", outputCol="location_idx",
                          stringOrderType="frequencyDesc", handleInvalid="keep")]


def delivery_time_pipeline(seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[
        *category_indexers(),
        CategoryForest(categoryCols=["restaurant_idx", "location_idx"], numberCols=["order_time", "distance"],
                       labelCol=LABEL, numTrees=20, maxDepth=5, maxBins=32, seed=seed),
    ])


def scorable(deliveries: DataFrame) -> DataFrame:
    """Rows with every model input present."""
    return deliveries.dropna(subset=list(FEATURE_INPUTS))


def eligible(deliveries: DataFrame) -> DataFrame:
    """Rows with every model input and the label present."""
    return deliveries.dropna(subset=[*FEATURE_INPUTS, LABEL])


def is_test_row() -> F.Column:
    return F.col("order_id").rlike("[05]$")


def split(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = eligible(deliveries)
    return rows.where(~is_test_row()), rows.where(is_test_row())


def train(training: DataFrame, seed: int = SEED) -> PipelineModel:
    return delivery_time_pipeline(seed).fit(training)


def evaluate(model: PipelineModel, training: DataFrame, test: DataFrame) -> DataFrame:
    """One row: training and test counts, RMSE of the model and of the training mean."""
    mean_label = training.select(F.avg(LABEL)).scalar()
    scored = model.transform(test)
    return scored.agg(
        training.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col(LABEL)) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col(LABEL) - mean_label) ** 2)).alias("baseline_rmse"))


def rmse(model: PipelineModel, test: DataFrame) -> float:
    """Root-mean-square error of ``model`` on ``test`` as one number, via MLlib's evaluator."""
    from pyspark.ml.evaluation import RegressionEvaluator
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
    return evaluator.evaluate(model.transform(test))


def delivery_feature_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant and location numbers as the delivery-time model assigns them."""
    deliveries = read_source(spark, source_dir, "deliveries")
    model = Pipeline(stages=category_indexers()).fit(deliveries)
    return model.transform(deliveries).select("order_id", "restaurant_id", "restaurant_idx",
                                              "delivery_location", "location_idx")


def delivery_time_model_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the training rows and report the held-out RMSE next to the mean baseline."""
    training, test = split(read_source(spark, source_dir, "deliveries"))
    return evaluate(train(training), training, test)


def delivery_time_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted delivery time for every held-out delivery."""
    training, test = split(read_source(spark, source_dir, "deliveries"))
    return (train(training).transform(test)
            .select("order_id", LABEL, "prediction"))
