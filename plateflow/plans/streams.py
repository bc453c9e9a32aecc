"""Streaming jobs run over the landed tables: each reads its table as a file stream,
processes everything available, and returns the resulting table.

In production the same ``start_*`` functions run continuously on Kafka subscriptions or
landing folders; here the stream is driven to the end of its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.functions.events import decode_order_events
from plateflow.plans import delivery_time as dtm
from plateflow.session import new_run_dir
from plateflow.sources.tables import read_source, stream_source
from plateflow.streaming import dispatch, orders, state


LATEST_ORDER_STATE_SQL = """
SELECT order_id, customer_id, restaurant_id, city_id, date, order_ts, amount, status,
       delivery_location, notes, landed_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at DESC) AS rn
      FROM (SELECT DISTINCT * FROM food_orders) AS d) AS r
WHERE rn = 1
"""


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def order_stream_ingest(spark: SparkSession, source_dir: str, topic: str = "order_events") -> DataFrame:
    """Consume order event records from the start, decode them and append them to a table."""
    run_dir = new_run_dir(spark, "order_ingest")
    q = orders.start_order_ingest(stream_source(spark, source_dir, "order_messages"),
                                  f"{run_dir}/events", f"{run_dir}/checkpoint", topic)
    _await(q)
    return spark.read.parquet(f"{run_dir}/events")


def order_window_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-minute order metrics maintained as events stream in, late events kept."""
    run_dir = new_run_dir(spark, "order_windows")
    q = orders.start_window_metrics(stream_source(spark, source_dir, "order_messages"),
                                    f"{run_dir}/windows", f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/windows")


def order_window_metrics_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-minute order metrics emitted per closed window under a 10-minute watermark."""
    run_dir = new_run_dir(spark, "order_windows_watermarked")
    q = orders.start_watermarked_window_metrics(
        stream_source(spark, source_dir, "order_messages"), f"{run_dir}/windows",
        f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/windows")


def late_order_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events arriving more than ten minutes behind the latest event time seen, as a
    stream monitor."""
    run_dir = new_run_dir(spark, "late_events")
    q = orders.start_late_event_monitor(stream_source(spark, source_dir, "order_messages"),
                                        f"{run_dir}/out", f"{run_dir}/checkpoint")
    _await(q)
    return orders.read_late_events(spark, f"{run_dir}/out")


def order_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivery of every distinct order event record, as a streaming job."""
    run_dir = new_run_dir(spark, "order_dedup")
    records = stream_source(spark, source_dir, "order_messages")
    _await(orders.start_event_dedup(records, f"{run_dir}/events", f"{run_dir}/checkpoint"))
    return orders.read_dedup_output(spark, f"{run_dir}/events", records.schema)


def order_fraud_screening(spark: SparkSession, source_dir: str, limit: int = 3) -> DataFrame:
    """Order events with their customer's orders of the last hour, suspicious from ``limit`` on."""
    run_dir = new_run_dir(spark, "fraud_screening")
    _await(orders.start_fraud_screening(stream_source(spark, source_dir, "order_messages"),
                                        f"{run_dir}/screened", f"{run_dir}/checkpoint", limit=limit))
    return orders.read_fraud_screening(spark, f"{run_dir}/screened")


def customer_order_sessions(spark: SparkSession, source_dir: str, gap: str = "1 hour") -> DataFrame:
    """Each customer's sessions of orders placed less than ``gap`` apart, kept while events stream in."""
    run_dir = new_run_dir(spark, "order_sessions")
    _await(orders.start_order_sessions(stream_source(spark, source_dir, "order_messages"),
                                       f"{run_dir}/sessions", f"{run_dir}/checkpoint", gap=gap))
    return spark.read.parquet(f"{run_dir}/sessions")


def overdue_orders(spark: SparkSession, source_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Orders that no driver picked up in time, from order events and deliveries as two streams."""
    run_dir = new_run_dir(spark, "overdue_orders")
    events = decode_order_events(stream_source(spark, source_dir, "order_messages"))
    _await(state.start_pickup_watch(events, stream_source(spark, source_dir, "deliveries"),
                                    f"{run_dir}/times", f"{run_dir}/checkpoint"))
    return state.read_overdue_orders(spark, f"{run_dir}/times", limit_seconds)


def daily_order_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order metrics kept current while order rows land."""
    run_dir = new_run_dir(spark, "daily_orders")
    q = orders.start_daily_order_metrics(stream_source(spark, source_dir, "food_orders"),
                                         f"{run_dir}/metrics", f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/metrics")


def restaurant_delivery_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery time per restaurant kept current while deliveries arrive."""
    run_dir = new_run_dir(spark, "restaurant_delivery")
    q = orders.start_restaurant_delivery_metrics(stream_source(spark, source_dir, "deliveries"),
                                                 f"{run_dir}/metrics", f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/metrics")


def latest_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-orders table: the latest landed row of every order, merged batch by batch."""
    run_dir = new_run_dir(spark, "current_orders")
    rows = stream_source(spark, source_dir, "food_orders")
    _await(state.start_latest_order_state(rows, f"{run_dir}/orders", f"{run_dir}/checkpoint"))
    return state.read_latest_state(spark, f"{run_dir}/orders", rows.schema)


def nearest_driver_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups matched to their nearest drivers as requests stream in."""
    run_dir = new_run_dir(spark, "dispatch")
    q = dispatch.start_nearest_driver_stream(
        stream_source(spark, source_dir, "pickup_requests"),
        read_source(spark, source_dir, "drivers"), f"{run_dir}/matches", f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/matches").drop("batch_id")


def delivery_time_scoring_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries scored by the trained delivery-time forest as they stream in."""
    run_dir = new_run_dir(spark, "delivery_scoring")
    training, _ = dtm.split(read_source(spark, source_dir, "deliveries"))
    dtm.train(training).write().overwrite().save(f"{run_dir}/model")
    q = dispatch.start_scoring_stream(f"{run_dir}/model",
                                      stream_source(spark, source_dir, "deliveries"),
                                      f"{run_dir}/predictions", f"{run_dir}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{run_dir}/predictions")
