"""Operators over landed order rows: customer retention, the order fact table, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.operators.dimensions import label_as_of
from plateflow.operators.order_events import latest_state
from plateflow.sources.files import written_table

#: Restaurants are compared in blocks, one for so many visits.
VISITS_PER_BLOCK = 100_000
DELIVERY_FACTS = ("driver_id", "distance", "delivery_time", "delivered_at")


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    return F.trunc(day, "month")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many of its customers order again in each later month.

    Every later month up to the latest in the table has a row, months without activity
    included. A customer is reduced to its set of months, so the only shuffle that grows with
    the orders is combined per split first, and a very busy customer costs a few bytes per split.
    """
    month = utc_month(F.col("order_ts"))
    latest = orders.select(F.max(month)).scalar()
    passed = lambda first, last: F.months_between(last, first).cast("int")
    active = (orders.where("customer_id is not null and order_ts is not null")
              .groupBy("customer_id").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", passed(F.col("cohort_month"), F.col("month")).alias("months_since"))
              .agg(F.count("*").alias("customers")))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "customers"))).alias("active"))
    rows = cohorts.select("cohort_month", "active", F.explode(
        F.sequence(F.lit(0), passed(F.col("cohort_month"), latest))).alias("months_since"))
    size = F.col("active")[F.lit(0)]
    returned = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0))
    return rows.select("cohort_month", "months_since", size.alias("cohort_size"),
                       returned.alias("active_customers"), (returned / size).alias("retention"))


def delivery_of_order(deliveries: DataFrame) -> DataFrame:
    """The delivery facts of each order: those of its row with the latest ``picked_up_at``.

    Exact repeats count once. Where different rows tie at the latest time, nothing tells which
    is right, and all facts are null.
    """
    others = [F.col(c) for c in deliveries.columns if c not in ("order_id", "picked_up_at")]
    latest_first = -F.unix_micros("picked_up_at")
    # both ends of the order among the rows at the latest time; they are equal when it is one row
    ends = (deliveries.where("order_id is not null").groupBy("order_id")
            .agg(F.min(F.struct(latest_first.alias("at"), F.struct(*others).alias("row"))).alias("low"),
                 F.max(F.struct(F.col("picked_up_at").alias("at"), F.struct(*others).alias("row"))).alias("high")))
    one = F.col("low.row").eqNullSafe(F.col("high.row"))
    return ends.select("order_id", *[F.when(one, F.col(f"high.row.{c}")).alias(c) for c in DELIVERY_FACTS])


def order_facts(orders: DataFrame, dimension: DataFrame, diners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order: its latest landed state with its restaurant, diner and delivery.

    The restaurant's name and cuisine are those valid when the order was placed. Whatever has
    no match is null; orders that only the deliveries know give no row.
    """
    own = ("order_id", "customer_id", "restaurant_id", "city_id", "order_ts", "status", "amount")
    labelled = (label_as_of(latest_state(orders), dimension, "order_ts", keep=own)
                .withColumnsRenamed({"name": "restaurant_name"}))
    return (labelled.join(delivery_of_order(deliveries), "order_id", "left")
            .join(diners.select("customer_id", "signup_at", "marketing_opt_in"), "customer_id", "left")
            .select(*own, "restaurant_name", "cuisine", "signup_at", "marketing_opt_in", *DELIVERY_FACTS))


def reconcile_orders(orders: DataFrame, events: DataFrame, deliveries: DataFrame,
                     tolerance: float = 0.005) -> DataFrame:
    """``order_id, issue`` for every order on which the three systems disagree.

    ``not_landed``: only events or deliveries know it. ``no_event``: no event names it.
    ``no_delivery``: its latest state is delivered, but there is no delivery. ``not_delivered``:
    there is a delivery, but its latest state is another. ``value_differs``: an event's value is
    more than ``tolerance`` away from every amount that the order landed with.

    Each system is reduced to one row per order before the joins, so repeats cost nothing there.
    """
    delivered = F.coalesce(F.col("status") == "delivered", F.lit(False))
    landed = (orders.where("order_id is not null").groupBy("order_id")
              .agg(F.max(F.struct("landed_at", delivered.alias("delivered")))["delivered"].alias("delivered"),
                   F.collect_set(F.col("amount").cast("double")).alias("amounts")))
    named = (events.where("order_id is not null").groupBy("order_id")
             .agg(F.collect_set("order_value").alias("order_values")))
    sent = deliveries.where("order_id is not null").select("order_id", F.lit(True).alias("sent")).distinct()
    known, has_event, has_delivery = (F.col(c).isNotNull() for c in ("delivered", "order_values", "sent"))
    far = F.exists("order_values", lambda v: F.forall("amounts", lambda a: F.abs(v - a) > F.lit(tolerance)))
    issues = F.array(
        F.when(~known, F.lit("not_landed")),
        F.when(known & ~has_event, F.lit("no_event")),
        F.when(F.col("delivered") & ~has_delivery, F.lit("no_delivery")),
        F.when(~F.col("delivered") & has_delivery, F.lit("not_delivered")),
        F.when((F.size("amounts") > 0) & far, F.lit("value_differs")))
    return (landed.join(named, "order_id", "full").join(sent, "order_id", "full")
            .select("order_id", F.explode(F.array_compact(issues)).alias("issue")))


def similar_restaurants(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each restaurant the ``k`` others whose customers overlap most with its own.

    ``similarity`` is the share of customers of either restaurant that both have. Ties go to the lower id;
    restaurants that share no customer give no row.

    Restaurants are dealt into blocks, and a customer's list goes once to each block that holds one of its
    restaurants. All pairs of a restaurant are made, counted and ranked there, so no pair is ever shuffled.
    """
    visits = orders.select("restaurant_id", "customer_id").dropna()
    # numbers in the order of the ids, so that lists and ties need no ids
    numbers = F.broadcast(written_table(visits.select("restaurant_id").distinct().orderBy("restaurant_id")
                                        .withColumn("number", F.monotonically_increasing_id()), "restaurant-numbers"))
    lists = written_table(visits.join(numbers, "restaurant_id").groupBy("customer_id")
                          .agg(F.collect_set("number").alias("visited")).select("visited"), "restaurant-visits")
    sizes = written_table(lists.select(F.explode("visited").alias("number")).groupBy("number")
                          .agg(F.count("*").alias("customers")), "restaurant-sizes")
    blocks = 1 + (sizes.agg(F.sum("customers")).first()[0] or 0) // VISITS_PER_BLOCK
    dealt = (lists.where(F.size("visited") > 1)
             .select("visited", F.explode(F.array_distinct(F.transform("visited", lambda r: r % blocks))).alias("block"))
             .repartition(blocks, "block"))
    shared = (dealt.select("block", "visited", F.explode(F.filter("visited", lambda r: r % blocks == F.col("block"))).alias("number"))
              .select("block", "number", F.explode("visited").alias("other")).where("number <> other")
              .groupBy("block", "number", "other").agg(F.count("*").alias("shared_customers")))
    either = F.col("customers") + F.col("other_customers") - F.col("shared_customers")
    best = Window.partitionBy("block", "number").orderBy(F.desc("similarity"), "other")
    return (shared.join(F.broadcast(sizes), "number").join(F.broadcast(sizes.toDF("other", "other_customers")), "other")
            .withColumn("similarity", F.col("shared_customers") / either)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(numbers, "number").join(numbers.toDF("similar_restaurant_id", "other"), "other")
            .select("restaurant_id", "rank", "similar_restaurant_id", "shared_customers", "similarity"))
