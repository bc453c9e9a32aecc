"""Dispatch jobs: geodesic delivery distances and nearest-driver matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.geodesic import geodesic_km
from plateflow.operators import matching
from plateflow.sources.tables import read_source


def geodesic_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """WGS-84 distance from restaurant to drop-off for every delivery, next to the recorded one."""
    d = read_source(spark, source_dir, "deliveries")
    km = geodesic_km(F.col("restaurant_lat"), F.col("restaurant_lon"),
                     F.col("dropoff_lat"), F.col("dropoff_lon"))
    return d.select("order_id", F.col("distance").alias("recorded_distance"),
                    km.alias("geodesic_km"))


def nearest_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each waiting pickup with every driver tied at the smallest ellipsoidal distance."""
    return matching.nearest_drivers(read_source(spark, source_dir, "pickup_requests"),
                                    read_source(spark, source_dir, "drivers"), ties="all")


def nearest_driver_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each waiting pickup with one nearest driver, ties going to the lowest driver id."""
    return matching.nearest_drivers(read_source(spark, source_dir, "pickup_requests"),
                                    read_source(spark, source_dir, "drivers"), ties="first")


def driver_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many waiting pickups each driver is nearest to under uncapped matching."""
    return matching.driver_load(nearest_driver(spark, source_dir))


def driver_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each waiting pickup with an available driver of its own, nearest pairs first."""
    available = read_source(spark, source_dir, "drivers").where(F.col("status") == "available")
    return matching.assign_drivers(read_source(spark, source_dir, "pickup_requests"), available)


def nearest_driver_at_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pickup with the driver who was nearest when it was requested, from the position history."""
    return matching.nearest_drivers_at_request(read_source(spark, source_dir, "pickup_requests"),
                                               read_source(spark, source_dir, "driver_pings"))
