"""Landed restaurant search responses: one raw JSON response object per row.

The fetcher lands responses as Parquet folders partitioned by ``city_id``; reading one city
is then a partition-pruned scan. Parsing only extracts the few fields needed, so long menus
are tokenised but never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.json_objects import with_whole_object

# Fields read from a response; everything else in the object is ignored.
RESPONSE_SCHEMA = "restaurant: STRUCT<R: STRUCT<res_id: STRING>, name: STRING, cuisines: STRING>"


def read_responses(spark: SparkSession, path: str, city_id: int | None = None) -> DataFrame:
    """Read landed responses; with ``city_id`` only that city's folder is scanned."""
    responses = spark.read.parquet(path)
    if city_id is not None:
        responses = responses.where(F.col("city_id") == F.lit(city_id))
    return responses


def restaurant_feed_rows(responses: DataFrame, city_id: int | None = None) -> DataFrame:
    """Flatten responses to ``city_id, fetched_at, restaurant_id, name, cuisines``.

    ``restaurant_id`` is ``restaurant.R.res_id`` as text (a JSON number gives its digits).
    Null, truncated or non-object payloads and missing paths give nulls; the wrapped
    ``{"restaurants": [...]}`` form has no top-level restaurant, so all three are null.
    """
    if city_id is not None:
        responses = responses.where(F.col("city_id") == F.lit(city_id))
    parsed = with_whole_object(responses.select("city_id", "fetched_at", "payload"), "_p", F.col("payload"), RESPONSE_SCHEMA)
    return parsed.select("city_id", "fetched_at", F.col("_p.restaurant.R.res_id").alias("restaurant_id"),
                         F.col("_p.restaurant.name").alias("name"), F.col("_p.restaurant.cuisines").alias("cuisines"))
