"""Operators over decoded order events and landed order rows.

These work on batch DataFrames; :mod:`plateflow.streaming` runs the same definitions
incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.session import work_root

# Arrival order of stream records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("broker_time", "partition", "offset")


def order_window_metrics(events: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Order count and mean order value per tumbling event-time window.

    Windows are epoch-aligned and half open; rows without a timestamp are dropped and
    empty windows give no row. ``order_count`` counts non-null ``order_id`` values, while
    every non-null ``order_value`` enters the mean.
    """
    return (events.where(F.col("timestamp").isNotNull())
            .groupBy(F.window("timestamp", duration).alias("w"))
            .agg(F.count("order_id").alias("order_count"),
                 F.avg("order_value").alias("avg_order_value"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_count", "avg_order_value"))


def late_events(events: DataFrame, allowed_delay_seconds: float = 600.0,
                num_ranges: int | None = None, seen_before=None) -> DataFrame:
    """Events whose event time is more than the allowed delay behind the latest event time
    seen among all records that arrived strictly earlier.

    ``events`` has ``event_time`` plus the arrival columns ``broker_time, partition,
    offset``, which order the records uniquely. The running maximum over arrival order is
    computed without a single-partition window: records are range-partitioned by arrival
    order into ``num_ranges`` contiguous, evenly sized ranges; each range takes a running
    maximum within itself, and the maximum of all earlier ranges comes from a table of one
    row per range. A burst of records with the same broker time is split by the range
    sampler like any other, so no range holds more than its share.

    The range assignment is checkpointed (written to the session's checkpoint folder)
    before it is used twice: range bounds come from sampling, and both uses, as well as any
    task retried after a lost executor, must see the same assignment.

    ``seen_before`` is the latest event time of records that arrived before all of
    ``events`` (a stream's earlier batches), or None.
    """
    spark = events.sparkSession
    work_root(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in ARRIVAL_ORDER]
    ranged = (events.where(F.col("event_time").isNotNull())
              .repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_seen_in_range", F.max("event_time").over(before))
    range_max = ranged.groupBy("_range").agg(F.max("event_time").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = range_max.select("_range", F.max("_range_max").over(earlier).alias("_seen_before"))
    # one row per range: its size is bounded by the number of ranges, not by the data
    joined = within.join(F.broadcast(prior), "_range", "left")
    seen = F.greatest("_seen_in_range", "_seen_before")
    if seen_before is not None:
        seen = F.greatest(seen, F.lit(seen_before).cast("timestamp"))
    lag_micros = F.unix_micros(seen) - F.unix_micros(F.col("event_time"))
    return (joined.where(lag_micros > F.lit(int(round(allowed_delay_seconds * 1e6))))
            .select(*events.columns, (lag_micros / F.lit(1e6)).alias("lateness_seconds")))


def copy_id(key: Column, value: Column) -> Column:
    """Identity of a record's bytes: equal exactly when key and value bytes are equal.

    Null and empty bytes are told apart; SHA-256 keeps the identity short for state.
    """
    k = F.coalesce(F.concat(F.lit("k"), F.sha2(key, 256)), F.lit("-"))
    v = F.coalesce(F.concat(F.lit("v"), F.sha2(value, 256)), F.lit("-"))
    return F.concat_ws("|", k, v)


def with_copy_id(records: DataFrame) -> DataFrame:
    return records.withColumn("_copy", copy_id(F.col("key"), F.col("value")))


def first_copies(records: DataFrame) -> DataFrame:
    """The earliest record (arrival order) of each ``_copy``.

    A min-by aggregation: partial results are combined per split before the shuffle, so a
    record redelivered very many times costs one row per split.
    """
    arrival = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    columns = [c for c in records.columns if c != "_copy"]
    return (records.groupBy("_copy").agg(F.min_by(F.struct(*columns), arrival).alias("_r"))
            .select("_r.*", "_copy"))


def first_deliveries(records: DataFrame) -> DataFrame:
    """The earliest copy (arrival order) of every distinct ``(key, value)`` record."""
    return first_copies(with_copy_id(records))


def identified_events(events: DataFrame) -> DataFrame:
    """Distinct ``order_id, customer_id, timestamp`` of the events that have all three."""
    columns = ["order_id", "customer_id", "timestamp"]
    return events.select(*columns).dropna().distinct()


def event_day(moment: Column) -> Column:
    """Number of the UTC day, from 1970-01-01."""
    return F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("long")


def screened_schema(spark: SparkSession) -> StructType:
    return spark.createDataFrame([], "order_id string, customer_id string, timestamp timestamp, "
                                     "orders_last_hour bigint, suspicious boolean").schema


def screen_orders(events: DataFrame, limit: int = 3, seconds: int = 3600) -> DataFrame:
    """How many different orders a customer placed in the ``seconds`` up to each event, its own included.

    ``events`` has ``order_id, customer_id, timestamp``; equal rows count once. ``suspicious`` is true from
    ``limit`` orders on. ``seconds`` is a day at most.

    An order counts from its event until ``seconds`` later, or until its next event takes over. Adding
    these beginnings and subtracting the ends in time order gives every count in one pass. Each day is
    counted for itself, with what reaches into it from the day before, so a customer with very many
    orders is spread over as many tasks as days.
    """
    day, length = 86_400_000_000, seconds * 1_000_000
    moment = F.unix_micros("timestamp")
    same_order = Window.partitionBy("customer_id", "order_id").orderBy("timestamp")
    spans = (events.distinct().withColumn("end", F.least(moment + length, F.coalesce(F.lead(moment).over(same_order), moment + length)))
             .withColumn("day", F.explode(F.sequence(event_day(F.col("timestamp")), F.floor((F.col("end") - 1) / day)))))
    steps = spans.withColumn("step", F.explode(F.array(F.struct(moment.alias("at"), F.lit(1).alias("by")),
                                                       F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))))
    so_far = Window.partitionBy("customer_id", "day").orderBy("step.at").rangeBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("orders_last_hour", F.sum("step.by").over(so_far))
            .where((F.col("step.by") == 1) & (F.col("day") == event_day(F.col("timestamp"))))
            .select("order_id", "customer_id", "timestamp", "orders_last_hour",
                    (F.col("orders_last_hour") >= limit).alias("suspicious")))


def order_sessions(events: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Each customer's sessions: orders that follow each other by less than ``gap``.

    Events need an order, a customer and a time; equal ones count once. Works on streams as well.
    """
    known = events.where("order_id is not null and customer_id is not null and timestamp is not null")
    rows = F.collect_set(F.struct("order_id", "timestamp", "order_value"))
    total = F.aggregate(F.filter("rows", lambda r: r["order_value"].isNotNull()), F.lit(0.0), lambda a, r: a + r["order_value"])
    valued = F.exists("rows", lambda r: r["order_value"].isNotNull())
    return (known.groupBy("customer_id", F.session_window("timestamp", gap)).agg(rows.alias("rows"))
            .select("customer_id", F.array_min("rows.timestamp").alias("session_start"),
                    F.array_max("rows.timestamp").alias("session_end"),
                    F.size(F.array_distinct("rows.order_id")).cast("long").alias("order_count"),
                    F.when(valued, total).alias("total_value")))


def latest_state(rows: DataFrame, key: str = "order_id", version: str = "landed_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``; exact repeats collapse.

    Ties between different rows at the greatest version resolve by comparing the whole
    row, so the result does not depend on input order and re-applying rows is a no-op.
    """
    others = [c for c in rows.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others]))
    return (rows.groupBy(key).agg(latest.alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in [version, *others]])
            .select(*rows.columns))
