"""Streaming jobs over order event records and landed order rows.

Sources are any streaming DataFrame of records: a Kafka subscription
(:func:`plateflow.sources.kafka.read_topic_stream`) or landed files
(:func:`plateflow.sources.tables.stream_source`). Each ``start_*`` function returns the
running :class:`~pyspark.sql.streaming.StreamingQuery`; its checkpoint makes a restart
continue after the last committed batch, without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from plateflow.functions.events import decode_order_events
from plateflow.operators import metrics as m
from plateflow.operators import order_events as oe
from plateflow.sources.files import written_table
from plateflow.sources.paths import path_exists
from plateflow.streaming.sinks import replace_each_batch, run
from plateflow.streaming.state import start_combined_table
from plateflow.streaming.versions import is_applied, published_parts, read_combined, read_parts, replace_parts


def start_order_ingest(records: DataFrame, events_path: str, checkpoint: str,
                       topic: str = "order_events", trigger: dict | None = None) -> StreamingQuery:
    """Decode every record of ``topic`` and append it to the Parquet events table.

    Nothing is filtered, aggregated or deduplicated. The file sink's commit log makes
    each batch's files visible exactly once.
    """
    events = decode_order_events(records, topic)
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("path", events_path).option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def start_window_metrics(records: DataFrame, table_path: str, checkpoint: str,
                         topic: str = "order_events", duration: str = "5 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Five-minute order metrics kept current in ``table_path``, late events included.

    Without a watermark every window stays open, so the state holds one small row per
    window ever seen (about 105,000 a year), and each batch replaces the table with the
    complete, updated result.
    """
    windows = oe.order_window_metrics(decode_order_events(records, topic), duration)
    writer = (windows.writeStream.outputMode("complete")
              .foreachBatch(replace_each_batch(table_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def start_watermarked_window_metrics(records: DataFrame, table_path: str, checkpoint: str,
                                     topic: str = "order_events", duration: str = "5 minutes",
                                     delay: str = "10 minutes",
                                     trigger: dict | None = None) -> StreamingQuery:
    """Five-minute order metrics appended once per window, when the watermark closes it.

    Events later than ``delay`` behind the latest event time are dropped, and the state
    only holds windows that are still open.
    """
    events = decode_order_events(records, topic).withWatermark("timestamp", delay)
    windows = oe.order_window_metrics(events, duration)
    writer = (windows.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def start_aggregate_table(rows: DataFrame, aggregate, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``aggregate(rows)`` current in ``table_path``, replaced after every batch.

    For aggregates with a bounded number of groups (days, restaurants); rows landing late
    update their own group, however old.
    """
    writer = (aggregate(rows).writeStream.outputMode("complete")
              .foreachBatch(replace_each_batch(table_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def start_daily_order_metrics(orders: DataFrame, table_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Orders and revenue per order day, maintained while order rows land."""
    def aggregate(df):
        return (df.groupBy("date")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("amount").cast("decimal(28,2)").alias("total_amount")))
    return start_aggregate_table(orders, aggregate, table_path, checkpoint, trigger)


def start_restaurant_delivery_metrics(deliveries: DataFrame, table_path: str, checkpoint: str,
                                      trigger: dict | None = None) -> StreamingQuery:
    """Mean delivery time per restaurant, maintained while delivery rows arrive."""
    return start_aggregate_table(deliveries, m.restaurant_delivery_metrics, table_path,
                                 checkpoint, trigger)


def start_event_dedup(records: DataFrame, table_path: str, checkpoint: str,
                      topic: str = "order_events", trigger: dict | None = None) -> StreamingQuery:
    """Keep the first delivery of every distinct ``(key, value)`` record of ``topic``.

    Copies are dropped within each batch and when the table is read or its parts are merged, so the
    earliest copy in arrival order wins even if it comes in a later batch.
    """
    return start_combined_table(oe.with_copy_id(records.where(F.col("topic") == F.lit(topic))),
                                oe.first_copies, table_path, checkpoint, trigger)


def read_dedup_output(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The kept records decoded, with their partition and offset; ``schema`` is that of the records."""
    kept = read_combined(spark, table_path, StructType([*schema.fields, StructField("_copy", StringType())]), oe.first_copies)
    return decode_order_events(kept, None, keep=("partition", "offset"))


def _week(moment: Column) -> Column:
    return F.floor(oe.event_day(moment) / 7)


def _weeks_of(events: DataFrame, *moments: Column) -> list[int]:
    """The weeks of ``moments``: a batch has events of few weeks, late ones included."""
    return [r[0] for r in events.select(F.explode(F.array(*map(_week, moments)))).distinct().collect()]


def _screen_batch(batch: DataFrame, batch_id: int, table_path: str, limit: int, seconds: int) -> None:
    spark = batch.sparkSession
    if is_applied(spark, table_path, batch_id):
        return
    new = written_table(oe.identified_events(batch), "screened-events")
    moment = F.col("timestamp")
    later = moment + F.make_dt_interval(secs=F.lit(float(seconds)))
    changed, own = _weeks_of(new, moment, later), _weeks_of(new, moment)
    parts = published_parts(spark, table_path)
    needed = {str(week - back) for week in changed for back in (0, 1)}
    known = (read_parts(spark, table_path, oe.screened_schema(spark), [parts[week] for week in needed if week in parts])
             .select(new.columns).where(_week(moment).isin(changed) | _week(later).isin(changed)))
    rows = oe.screen_orders(known.unionByName(new), limit, seconds).where(_week(moment).isin(changed))
    replace_parts(rows, batch_id, table_path, _week(moment), [str(w) for w in changed if str(w) in parts or w in own])


def start_fraud_screening(records: DataFrame, table_path: str, checkpoint: str, topic: str = "order_events",
                          limit: int = 3, seconds: int = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Keep a screening table of all order events: how many orders its customer placed in the hour up to each.

    The table has one part per week of event time. A batch works out the weeks that its events can change
    anew, from those weeks' rows and the hour before, so a late event corrects the rows after it however
    late it is, and weeks without news stay as they are.
    """
    events = decode_order_events(records, topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _screen_batch(batch, batch_id, table_path, limit, seconds)
    return run(events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


def read_fraud_screening(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parts(spark, table_path, oe.screened_schema(spark), list(published_parts(spark, table_path).values()))


def start_order_sessions(records: DataFrame, table_path: str, checkpoint: str, topic: str = "order_events",
                         gap: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Keep each customer's ordering sessions current in ``table_path``.

    Session windows merge in the stream's state when a late event joins two of them. Without a watermark all
    sessions stay open, so the state grows with the number of events.
    """
    return start_aggregate_table(decode_order_events(records, topic), lambda events: oe.order_sessions(events, gap),
                                 table_path, checkpoint, trigger)


def _late_batch(batch: DataFrame, batch_id: int, out_path: str, topic: str,
                allowed_delay_seconds: float) -> None:
    spark = batch.sparkSession
    seen_path = f"{out_path.rstrip('/')}/_seen"
    prior = None
    if path_exists(spark, seen_path):
        prior = (spark.read.schema("seen TIMESTAMP, batch_id BIGINT").parquet(seen_path)
                 .where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("seen")).first()[0])
    events = decode_order_events(
        batch, topic, keep=("partition", "offset", F.col("timestamp").alias("broker_time")))
    events = (events.withColumnRenamed("timestamp", "event_time")
              .select("partition", "offset", "order_id", "event_time", "broker_time")
              .persist())  # decoded once, used for the report and the batch's maximum
    try:
        late = oe.late_events(events, allowed_delay_seconds, seen_before=prior)
        late.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/late/batch_id={batch_id}")
        events.agg(F.max("event_time").alias("seen")).write.mode("overwrite") \
            .parquet(f"{seen_path}/batch_id={batch_id}")
    finally:
        events.unpersist()


def start_late_event_monitor(records: DataFrame, out_path: str, checkpoint: str,
                             topic: str = "order_events", allowed_delay_seconds: float = 600.0,
                             trigger: dict | None = None) -> StreamingQuery:
    """Report order events arriving more than the allowed delay behind the latest event
    time seen so far, batch by batch.

    Each batch starts from the latest event time of all earlier batches (kept as one row
    per batch under ``<out_path>/_seen``) and ranks its own records in arrival order as
    :func:`plateflow.operators.order_events.late_events` does. With batches in arrival
    order, as a topic delivers them, the report equals the batch job's. A replayed batch
    rewrites its own folders.
    """
    def handle(batch, batch_id):
        _late_batch(batch, batch_id, out_path, topic, allowed_delay_seconds)
    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return run(writer, trigger)


def read_late_events(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path.rstrip('/')}/late").drop("batch_id")
