"""Kafka topics as stream sources and sinks (needs the spark-sql-kafka package at runtime).

Records have the standard Kafka source columns ``key, value, topic, partition, offset,
timestamp, timestampType``; every decoder in plateflow takes such records, whether they
come from a broker or from landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets`` (``earliest`` by default).

    Security settings (``kafka.security.protocol``, SASL options...) are passed in
    ``options`` from configuration, never written in code.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
                **options: str) -> None:
    """Write ``key, value[, topic]`` rows to Kafka in one batch job."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def topic_stream_writer(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                        topic: str | None = None, **options: str) -> DataStreamWriter:
    """A streaming writer of ``key, value[, topic]`` rows to Kafka; call ``.start()``."""
    writer = (messages.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer
