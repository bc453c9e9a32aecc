"""Restaurant feed job: landed search responses flattened to restaurant rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.feed import read_responses, restaurant_feed_rows
from plateflow.sources.tables import table_path

RESTAURANT_FEED_SQL = r"""
WITH parsed AS (
  SELECT city_id, fetched_at,
         CASE WHEN regexp_matches(payload, '^\s*\{.*\}\s*$', 's') THEN TRY(json(payload)) END AS j
  FROM restaurant_responses)
SELECT city_id, fetched_at,
       CASE WHEN json_type(j, '$.restaurant.R.res_id') = 'VARCHAR' THEN j ->> '$.restaurant.R.res_id'
            WHEN json_type(j, '$.restaurant.R.res_id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
            THEN CAST(json_extract(j, '$.restaurant.R.res_id') AS VARCHAR) END AS restaurant_id,
       CASE WHEN json_type(j, '$.restaurant.name') <> 'NULL' THEN j ->> '$.restaurant.name' END AS name,
       CASE WHEN json_type(j, '$.restaurant.cuisines') <> 'NULL' THEN j ->> '$.restaurant.cuisines' END AS cuisines
FROM parsed
"""


def restaurant_feed(spark: SparkSession, source_dir: str, city_id: int | None = None) -> DataFrame:
    """Restaurant rows (id, name, cuisines) from every landed response, or one city's."""
    responses = read_responses(spark, table_path(source_dir, "restaurant_responses"), city_id)
    return restaurant_feed_rows(responses)
