"""Tables of one row per key, kept current while rows land in any order and any number of batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plateflow.operators.order_events import latest_state
from plateflow.streaming.sinks import run
from plateflow.streaming.versions import merge_batch, read_combined


def start_combined_table(rows: DataFrame, combine: Callable[[DataFrame], DataFrame], table_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of ``rows`` into the table at ``table_path``, see :func:`~plateflow.streaming.versions.merge_batch`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_path, combine)
    return run(rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


def start_latest_order_state(orders: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Merge each landed batch of order rows into the current-orders table at ``table_path``."""
    return start_combined_table(orders, latest_state, table_path, checkpoint, trigger)


def read_latest_state(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The latest landed row of every order; ``schema`` is that of the landed rows."""
    return read_combined(spark, table_path, schema, latest_state)


def _earliest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("placed_at").alias("placed_at"), F.min("picked_up_at").alias("picked_up_at"),
                                        F.max("latest").alias("latest"))


_TIMES = "order_id string, placed_at timestamp, picked_up_at timestamp, latest timestamp"


def start_pickup_watch(events: DataFrame, deliveries: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep each order's first event and first pickup from two streams: decoded events and deliveries.

    Both are read as one stream of times per order. An order is one row however often it is sent, and
    either side may come first, however late.
    """
    missing = F.lit(None).cast("timestamp")
    placed = (events.where("order_id is not null and timestamp is not null")
              .select("order_id", F.col("timestamp").alias("placed_at"), missing.alias("picked_up_at"),
                      F.col("timestamp").alias("latest")))
    picked_up = deliveries.select("order_id", missing.alias("placed_at"), "picked_up_at", F.col("picked_up_at").alias("latest"))
    return start_combined_table(placed.unionByName(picked_up), _earliest_times, table_path, checkpoint, trigger)


def read_overdue_orders(spark: SparkSession, table_path: str, limit_seconds: int = 3600) -> DataFrame:
    """Orders not picked up within ``limit_seconds`` of their first event, by the latest time seen in either stream."""
    schema = spark.createDataFrame([], _TIMES).schema
    times = read_combined(spark, table_path, schema, _earliest_times)
    due = F.col("placed_at") + F.make_dt_interval(secs=F.lit(float(limit_seconds)))
    in_time = F.coalesce(F.col("picked_up_at") <= due, F.lit(False))
    return (times.where(~in_time & (due <= times.agg(F.max("latest")).scalar()))
            .select("order_id", "placed_at", "picked_up_at"))
