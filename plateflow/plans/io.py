"""Input and output jobs: Parquet export, catalog tables and event publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.avro import DELIVERY_EVENT_SCHEMA, avro_messages
from plateflow.session import new_run_dir
from plateflow.sources import jdbc
from plateflow.sources.catalog import read_table, replace_table
from plateflow.sources.files import export_parquet
from plateflow.sources.tables import read_source


PARQUET_EXPORT_SQL = "SELECT * FROM food_orders"

CATALOG_TABLE_ROUNDTRIP_SQL = "SELECT * FROM restaurant_snapshots"

def parquet_export(spark: SparkSession, source_dir: str, target_uri: str | None = None,
                   partition_by_date: bool = True) -> DataFrame:
    """Export the landed orders to a Parquet folder (by order date) and read it back."""
    orders = read_source(spark, source_dir, "food_orders")
    target = target_uri or new_run_dir(spark, "food_orders_export")
    return export_parquet(orders, target, ["date"] if partition_by_date else None)


def catalog_table_roundtrip(spark: SparkSession, source_dir: str,
                            name: str = "restaurant_snapshots_copy") -> DataFrame:
    """Save the restaurant snapshots as a catalog table, replacing it, and read it by name."""
    replace_table(read_source(spark, source_dir, "restaurant_snapshots"), name)
    return read_table(spark, name)


def delivery_event_avro(spark: SparkSession, source_dir: str,
                        schema_json: str = DELIVERY_EVENT_SCHEMA,
                        schema_id: int | None = None) -> DataFrame:
    """Delivery rows as Avro-encoded records for the ``delivery_tracking`` topic."""
    deliveries = read_source(spark, source_dir, "deliveries")
    return avro_messages(deliveries, schema_json, "delivery_tracking", schema_id)


def jdbc_roundtrip(spark: SparkSession, source_dir: str, table: str = "deliveries",
                   settings: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Append the deliveries to a database table and read the table back in parallel slices.

    Connection settings come from configuration (see :mod:`plateflow.sources.jdbc`). The
    read is split on ``driver_id`` between its smallest and largest value; rows with a null
    ``driver_id`` come back through the first slice.
    """
    deliveries = read_source(spark, source_dir, "deliveries")
    jdbc.write_table(deliveries, table, settings, mode="append")
    low, high = deliveries.agg(F.min("driver_id"), F.max("driver_id")).first()
    lower, upper = (low or 0), (high or 0) + 1
    return jdbc.read_table(spark, table, settings, partition_column="driver_id",
                           lower_bound=lower, upper_bound=upper, num_partitions=num_partitions)


def publish_delivery_events(spark: SparkSession, source_dir: str, bootstrap_servers: str,
                            schema_json: str = DELIVERY_EVENT_SCHEMA,
                            schema_id: int | None = None, **options: str) -> None:
    """Publish the deliveries as Avro events to the ``delivery_tracking`` Kafka topic."""
    from plateflow.sources.kafka import write_topic
    messages = delivery_event_avro(spark, source_dir, schema_json, schema_id)
    write_topic(messages, bootstrap_servers, **options)
