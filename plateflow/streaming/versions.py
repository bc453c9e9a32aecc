"""Tables that grow or change batch by batch and are complete at every moment.

A table consists of parts, each a folder of Parquet files. A batch writes the parts that it changes to new
folders and then publishes one small list of all parts. Readers follow the latest list, so a stop at any
point leaves the table as it was before the batch; the batch then runs again under the same number. A batch
whose list is out is complete, and running it again does nothing. Each table belongs to one stream checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from plateflow.sources.paths import is_committed, list_subfolders

#: So many parts of one level are merged into one of the next, so each row is rewritten once per level.
MERGED_AT_ONCE = 8


def _list_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/_versions/{batch_id:012d}"


def is_applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    return is_committed(spark, _list_path(path, batch_id))


def published_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part, below ``path``, by the latest complete list; empty for a new table."""
    for name in reversed(list_subfolders(spark, f"{path.rstrip('/')}/_versions")):
        if is_applied(spark, path, int(name)):
            return json.loads(spark.read.text(_list_path(path, int(name))).first()[0])
    return {}


def publish(spark: SparkSession, path: str, batch_id: int, parts: dict[str, str]) -> None:
    spark.createDataFrame([(json.dumps(parts),)], "parts string").coalesce(1).write.mode("overwrite") \
        .text(_list_path(path, batch_id))


def read_parts(spark: SparkSession, path: str, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{folder}" for folder in folders])


def merge_batch(batch: DataFrame, batch_id: int, path: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch to a table whose rows :func:`read_combined` combines.

    ``combine`` keeps the columns, may be applied again to its own results, and gives the same whatever the
    order and grouping of rows. A batch costs what its own rows cost: they are combined and written as a part.
    Only when eight parts of a level have come together are they merged into one of the next level.
    """
    spark = batch.sparkSession
    if is_applied(spark, path, batch_id):
        return
    parts, level, merged = published_parts(spark, path), 0, [f"data/{batch_id}-0"]
    rows = combine(batch)
    schema = rows.schema
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{merged[0]}")
    while True:
        parts[f"{level}/{batch_id}"] = merged[0]
        same = [part for part in parts if part.startswith(f"{level}/")]
        if len(same) < MERGED_AT_ONCE:
            break
        level, merged = level + 1, [f"data/{batch_id}-{level + 1}"]
        together = combine(read_parts(spark, path, schema, [parts.pop(part) for part in same]))
        together.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{merged[0]}")
    publish(spark, path, batch_id, parts)


def read_combined(spark: SparkSession, path: str, schema: StructType,
                  combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table kept by :func:`merge_batch`, one combined row per key."""
    return combine(read_parts(spark, path, schema, list(published_parts(spark, path).values())))


def replace_parts(rows: DataFrame, batch_id: int, path: str, part: Column, written: list[str]) -> None:
    """Put ``rows`` in place of the parts they belong to; ``written`` names the parts that ``part`` gives.

    Adaptive execution evens out the tasks: small parts are one file, large ones several.
    """
    spark, folder = rows.sparkSession, f"data/{batch_id}"
    (rows.withColumn("_part", part).hint("rebalance", "_part")
     .write.mode("overwrite").partitionBy("_part").parquet(f"{path.rstrip('/')}/{folder}"))
    publish(spark, path, batch_id, published_parts(spark, path) | {p: f"{folder}/_part={p}" for p in written})
