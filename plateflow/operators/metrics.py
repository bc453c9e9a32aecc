"""Dashboard metrics over landed orders and deliveries.

All of these are single aggregations: Spark computes a partial aggregate per input split
before the shuffle, so a restaurant or day holding a large share of the rows costs one row
per split in the exchange, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_order_metrics(orders: DataFrame) -> DataFrame:
    """Orders and revenue per order day, in day order with the null day first.

    ``order_count`` counts every row, repeats included; ``total_amount`` sums the non-null
    amounts exactly (decimal) and is null when a day has none.
    """
    return (orders.groupBy("date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .orderBy(F.col("date").asc_nulls_first()))


def restaurant_delivery_metrics(deliveries: DataFrame) -> DataFrame:
    """Mean of the non-null delivery times per restaurant (unordered)."""
    return (deliveries.groupBy("restaurant_id")
            .agg(F.avg("delivery_time").alias("avg_delivery_time")))


def restaurant_delivery_metrics_named(deliveries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per-restaurant delivery metrics labelled with the restaurant's current name and cuisine.

    Both sides are one row per restaurant before the join (the dimension keeps at most one
    current version per key), so the join can neither multiply rows nor meet a hot key.
    """
    metrics = (deliveries.groupBy("restaurant_id")
               .agg(F.count(F.lit(1)).alias("delivery_count"),
                    F.avg("delivery_time").alias("avg_delivery_time")))
    current = (dimension.where(F.col("is_current"))
               .select("restaurant_id", "name", "cuisine"))
    return (metrics.join(current, "restaurant_id", "left")
            .select("restaurant_id", "name", "cuisine", "delivery_count", "avg_delivery_time"))


def daily_distinct_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct customers per order day.

    Each day's sketch is a few kilobytes whatever the number of customers, and sketches
    merge across splits, so the cost does not grow with a day's distinct count.
    """
    return (orders.groupBy("date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers_approx")))


def delivery_time_percentiles_approx(deliveries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per restaurant.

    Uses mergeable quantile summaries (relative rank error ``1/accuracy``), so a restaurant
    with a tenth of all deliveries is summarised per split and merged, never sorted whole.
    """
    timed = deliveries.where(F.col("delivery_time").isNotNull())
    q = F.percentile_approx("delivery_time", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (timed.groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("delivery_count"), q.alias("_q"))
            .select("restaurant_id", "delivery_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def rows_as_json(df: DataFrame, column: str = "value") -> DataFrame:
    """One compact JSON object per row, keys in column order, null fields left out.

    Row order is kept, so a sorted input gives sorted documents. The documents stay
    distributed; a web layer streams them out instead of collecting them in one place.
    """
    return df.select(F.to_json(F.struct(*[_quoted(c) for c in df.columns])).alias(column))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def order_totals_by_level(orders: DataFrame) -> DataFrame:
    """Orders and revenue per day, city and restaurant, with all subtotals and the grand total.

    ``by_date``, ``by_city`` and ``by_restaurant`` tell which columns a row is for; the others are null. The rows
    are summed at the finest level first, so only one row per day and restaurant is repeated for the eight levels.
    """
    finest = (orders.groupBy("date", "city_id", "restaurant_id")
              .agg(F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")))
    levels = [(F.grouping(c) == 0).alias(name)
              for c, name in (("date", "by_date"), ("city_id", "by_city"), ("restaurant_id", "by_restaurant"))]
    return (finest.cube("date", "city_id", "restaurant_id")
            .agg(F.sum("order_count").alias("order_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"), *levels)
            .select("by_date", "by_city", "by_restaurant", "date", "city_id", "restaurant_id", "order_count", "total_amount"))
