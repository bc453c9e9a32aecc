"""Order event jobs over the records of the order event topic, as landed from the broker.

Every job decodes with :func:`plateflow.functions.events.decode_order_events`, so all of
them agree on what an event is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.events import decode_order_events, encode_order_events
from plateflow.operators import order_events as oe
from plateflow.operators import quality
from plateflow.schemas import ORDER_EVENT_DDL
from plateflow.session import new_run_dir
from plateflow.sources.tables import read_source

# Decoding rules shared by the SQL statements below (DuckDB dialect).
_DECODE_SQL = r"""
WITH raw AS (
  SELECT partition, "offset", "timestamp" AS broker_time, key, value,
         CASE WHEN regexp_matches(TRY(decode(value)), '^\s*\{.*\}\s*$', 's')
              THEN TRY(json(TRY(decode(value)))) END AS j
  FROM order_messages WHERE topic = 'order_events'),
fields AS (
  SELECT *, json_extract(j, '$.order_id') AS jo, json_extract(j, '$.customer_id') AS jc,
         json_extract(j, '$.timestamp') AS jt, json_extract(j, '$.order_value') AS jv
  FROM raw),
decoded AS (
  SELECT partition, "offset", broker_time, key, value,
    CASE WHEN json_type(jo) = 'VARCHAR' THEN jo ->> '$' END AS order_id,
    CASE WHEN json_type(jc) = 'VARCHAR' THEN jc ->> '$' END AS customer_id,
    CASE WHEN json_type(jt) = 'VARCHAR'
          AND regexp_matches(jt ->> '$', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(jt ->> '$' AS TIMESTAMPTZ) END AS "timestamp",
    CASE WHEN json_type(jv) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(CAST(jv AS VARCHAR) AS DOUBLE) END AS order_value
  FROM fields)
"""

EVERY_TOPIC_DECODED_SQL = _DECODE_SQL.replace("WHERE topic = 'order_events'", "")

ORDER_EVENT_DECODE_SQL = _DECODE_SQL + """
SELECT order_id, customer_id, "timestamp", order_value FROM decoded
"""

ORDER_WINDOW_METRICS_SQL = _DECODE_SQL + """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       COUNT(order_id) AS order_count, AVG(order_value) AS avg_order_value
FROM decoded WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

ORDER_EVENT_COMPLETENESS_SQL = _DECODE_SQL + """
SELECT COUNT(*) - COUNT(order_id) AS order_id, COUNT(*) - COUNT(customer_id) AS customer_id,
       COUNT(*) - COUNT("timestamp") AS "timestamp", COUNT(*) - COUNT(order_value) AS order_value
FROM decoded
"""

ORDER_VALUE_ANOMALIES_SQL = _DECODE_SQL + """,
stats AS (SELECT AVG(order_value) AS m, STDDEV_SAMP(order_value) AS s FROM decoded WHERE NOT isnan(order_value))
SELECT order_id, customer_id, "timestamp", order_value,
       COALESCE(order_value IS NOT NULL AND NOT isnan(order_value) AND s > 0
                AND (order_value < m - 3 * s OR order_value > m + 3 * s), FALSE) AS is_anomaly
FROM decoded, stats
"""

ORDER_EVENT_VALIDATION_SQL = _DECODE_SQL + """,
flagged AS (SELECT *, order_id IS NULL AND customer_id IS NULL AND "timestamp" IS NULL
                      AND order_value IS NULL AS quarantined FROM decoded),
stats AS (SELECT AVG(order_value) AS m, STDDEV_SAMP(order_value) AS s FROM flagged
          WHERE NOT quarantined AND NOT isnan(order_value))
SELECT partition, "offset", order_id, customer_id, "timestamp", order_value, quarantined,
       COALESCE(NOT quarantined AND order_value IS NOT NULL AND NOT isnan(order_value) AND s > 0
                AND (order_value < m - 3 * s OR order_value > m + 3 * s), FALSE) AS is_anomaly
FROM flagged, stats
"""

LATE_ORDER_EVENTS_SQL = _DECODE_SQL + """,
seen AS (
  SELECT *, MAX("timestamp") OVER (ORDER BY broker_time, partition, "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM decoded WHERE "timestamp" IS NOT NULL)
SELECT partition, "offset", order_id, "timestamp" AS event_time, broker_time,
       (epoch_us(prev_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM seen WHERE epoch_us(prev_max) - epoch_us("timestamp") > 600000000
"""

ORDER_EVENT_DEDUP_SQL = _DECODE_SQL + """
SELECT partition, "offset", order_id, customer_id, "timestamp", order_value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key, value ORDER BY broker_time, partition, "offset") AS rn
  FROM decoded) AS ranked
WHERE rn = 1
"""

ORDER_FRAUD_SCREENING_SQL = _DECODE_SQL + """,
known AS (
  SELECT DISTINCT order_id, customer_id, "timestamp" FROM decoded
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT a.order_id, a.customer_id, a."timestamp", COUNT(DISTINCT b.order_id) AS orders_last_hour,
       COUNT(DISTINCT b.order_id) >= 3 AS suspicious
FROM known AS a JOIN known AS b
  ON a.customer_id = b.customer_id AND b."timestamp" <= a."timestamp"
 AND b."timestamp" > a."timestamp" - INTERVAL 1 HOUR
GROUP BY ALL
"""

CUSTOMER_ORDER_SESSIONS_SQL = _DECODE_SQL + """,
known AS (
  SELECT DISTINCT order_id, customer_id, "timestamp", order_value FROM decoded
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL),
starts AS (
  SELECT *, COALESCE("timestamp" - LAG("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp")
                     >= INTERVAL 1 HOUR, TRUE) AS is_start
  FROM known),
numbered AS (
  SELECT *, SUM(is_start::INT) OVER (PARTITION BY customer_id ORDER BY "timestamp") AS session FROM starts)
SELECT customer_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end,
       COUNT(DISTINCT order_id) AS order_count, SUM(order_value) AS total_value
FROM numbered GROUP BY customer_id, session
"""

OVERDUE_ORDERS_SQL = _DECODE_SQL + """,
placed AS (
  SELECT order_id, MIN("timestamp") AS placed_at FROM decoded
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY order_id),
pickups AS (SELECT order_id, MIN(timezone('UTC', picked_up_at)) AS picked_up_at FROM deliveries GROUP BY order_id),
clock AS (SELECT GREATEST((SELECT MAX("timestamp") FROM decoded WHERE order_id IS NOT NULL),
                          (SELECT MAX(timezone('UTC', picked_up_at)) FROM deliveries)) AS latest)
SELECT order_id, placed_at, picked_up_at
FROM placed LEFT JOIN pickups USING (order_id), clock
WHERE placed_at + INTERVAL 1 HOUR <= latest AND COALESCE(picked_up_at > placed_at + INTERVAL 1 HOUR, TRUE)
"""


def order_event_decode(spark: SparkSession, source_dir: str, topic: str = "order_events") -> DataFrame:
    """Typed order events of one topic, redeliveries included."""
    return decode_order_events(read_source(spark, source_dir, "order_messages"), topic)


def order_event_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows as JSON order event records for the ``order_events`` topic."""
    return encode_order_events(read_source(spark, source_dir, "food_orders"))


def order_window_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and mean order value per five-minute event-time window."""
    return oe.order_window_metrics(order_event_decode(spark, source_dir))


def order_event_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per decoded event column."""
    return quality.null_counts(order_event_decode(spark, source_dir))


def order_value_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded events flagged when their order value is a three-sigma outlier."""
    return quality.flag_anomalies(order_event_decode(spark, source_dir), ["order_value"])


def late_order_events(spark: SparkSession, source_dir: str,
                      allowed_delay_seconds: float = 600.0) -> DataFrame:
    """Events that arrive more than the allowed delay behind the latest event time seen."""
    records = read_source(spark, source_dir, "order_messages")
    events = decode_order_events(
        records, "order_events",
        keep=("partition", "offset", F.col("timestamp").alias("broker_time")))
    events = events.withColumnRenamed("timestamp", "event_time")
    late = oe.late_events(events.select("partition", "offset", "order_id", "event_time",
                                        "broker_time"), allowed_delay_seconds)
    return late.select("partition", "offset", "order_id", "event_time", "broker_time",
                       "lateness_seconds")


def order_event_dedup_batch(records: DataFrame, topic: str = "order_events") -> DataFrame:
    """First delivery of each distinct record of ``topic``, decoded."""
    first = oe.first_deliveries(records.where(F.col("topic") == F.lit(topic)))
    return decode_order_events(first, None, keep=("partition", "offset"))


def validate_order_events(records: DataFrame, topic: str = "order_events",
                          sigmas: float = 3.0) -> DataFrame:
    """Decoded events with ``quarantined`` (nothing decodable) and ``is_anomaly`` flags.

    The anomaly statistics use only decodable records.
    """
    decoded = decode_order_events(records, topic, keep=("partition", "offset", "value"))
    nothing = (F.col("order_id").isNull() & F.col("customer_id").isNull()
               & F.col("timestamp").isNull() & F.col("order_value").isNull())
    flagged = decoded.withColumn("quarantined", nothing)
    usable = flagged.where(~F.col("quarantined"))
    anomaly = quality.outlier_condition(usable, "order_value", sigmas)
    return flagged.withColumn("is_anomaly", ~F.col("quarantined") & anomaly)


def order_event_validation(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                           topic: str = "order_events") -> DataFrame:
    """Validate the order event feed and split it into a validated and a quarantine table.

    Checks the decoded schema against the event schema (failing on a mismatch), writes the
    per-column null counts, the decodable events and the quarantined raw records to
    ``target_dir`` (a fresh folder by default), and returns every record with its flags.
    """
    records = read_source(spark, source_dir, "order_messages")
    checked = validate_order_events(records, topic)
    decoded_schema = checked.select("order_id", "customer_id", "timestamp", "order_value").schema
    quality.require_schemas(spark, {"order_events": checked.select(*decoded_schema.names)},
                            {"order_events": ORDER_EVENT_DDL})
    target = (target_dir or new_run_dir(spark, "order_event_validation")).rstrip("/")
    checked.write.mode("overwrite").parquet(f"{target}/_flagged")
    flagged = spark.read.parquet(f"{target}/_flagged")
    quality.null_counts(flagged.select("order_id", "customer_id", "timestamp", "order_value")) \
        .write.mode("overwrite").parquet(f"{target}/null_counts")
    flagged.where(~F.col("quarantined")).drop("value", "quarantined") \
        .write.mode("overwrite").parquet(f"{target}/validated")
    flagged.where(F.col("quarantined")).select("partition", "offset", "value") \
        .write.mode("overwrite").parquet(f"{target}/quarantine")
    return flagged.drop("value")


def publish_order_events(spark: SparkSession, source_dir: str, bootstrap_servers: str,
                         topic: str = "order_events", **options: str) -> None:
    """Publish the landed orders as JSON order events to a Kafka topic in one batch job."""
    from plateflow.sources.kafka import write_topic
    write_topic(order_event_encode(spark, source_dir).drop("topic"), bootstrap_servers, topic,
                **options)
