"""Jobs over landed orders and the systems around them: retention, the fact table, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.functions.events import decode_order_events
from plateflow.operators import orders as ops
from plateflow.plans.dimensions import RESTAURANT_DIMENSION_SCD2_SQL, restaurant_dimension_history
from plateflow.plans.events import EVERY_TOPIC_DECODED_SQL
from plateflow.plans.streams import LATEST_ORDER_STATE_SQL
from plateflow.sources.catalog import read_table, replace_table
from plateflow.sources.tables import read_source

CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM food_orders),
firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month),
later AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT MAX(month) FROM months)) + 1)) AS INTEGER)
           AS months_since
  FROM sizes),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, COUNT(*) AS customers
  FROM months JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, later.months_since, cohort_size, COALESCE(customers, 0) AS active_customers,
       COALESCE(customers, 0) / cohort_size AS retention
FROM later LEFT JOIN active USING (cohort_month, months_since)
"""

ORDER_FACTS_SQL = f"""
WITH latest AS ({LATEST_ORDER_STATE_SQL}),
versions AS ({RESTAURANT_DIMENSION_SCD2_SQL}),
last_trips AS (
  SELECT *, RANK() OVER (PARTITION BY order_id ORDER BY picked_up_at DESC) AS place
  FROM (SELECT DISTINCT * FROM deliveries)),
trips AS (
  SELECT order_id, MIN(driver_id) AS driver_id, MIN(distance) AS distance, MIN(delivery_time) AS delivery_time,
         MIN(delivered_at) AS delivered_at
  FROM last_trips WHERE place = 1 GROUP BY order_id HAVING COUNT(*) = 1)
SELECT o.order_id, o.customer_id, o.restaurant_id, o.city_id, o.order_ts, o.status, o.amount,
       v.name AS restaurant_name, v.cuisine, c.signup_at, c.marketing_opt_in,
       t.driver_id, t.distance, t.delivery_time, t.delivered_at
FROM latest AS o
LEFT JOIN versions AS v
  ON o.restaurant_id = v.restaurant_id AND timezone('UTC', v.effective_date) <= o.order_ts
 AND (v.end_date IS NULL OR o.order_ts < timezone('UTC', v.end_date))
LEFT JOIN diners AS c ON o.customer_id = c.customer_id
LEFT JOIN trips AS t ON o.order_id = t.order_id
"""

ORDER_RECONCILIATION_SQL = EVERY_TOPIC_DECODED_SQL + """,
landed AS (
  SELECT order_id, BOOL_OR(status = 'delivered' AND landed_at = last_landed) AS delivered
  FROM (SELECT *, MAX(landed_at) OVER (PARTITION BY order_id) AS last_landed FROM food_orders)
  GROUP BY order_id),
named AS (SELECT DISTINCT order_id, order_value FROM decoded WHERE order_id IS NOT NULL),
sent AS (SELECT DISTINCT order_id FROM deliveries WHERE order_id IS NOT NULL),
gaps AS (
  SELECT order_id, order_value, MIN(ABS(CAST(amount AS DOUBLE) - order_value)) AS gap
  FROM named JOIN food_orders USING (order_id)
  WHERE amount IS NOT NULL AND order_value IS NOT NULL GROUP BY ALL)
SELECT order_id, 'not_landed' AS issue FROM (SELECT order_id FROM named UNION SELECT order_id FROM sent)
WHERE order_id NOT IN (SELECT order_id FROM landed)
UNION ALL SELECT order_id, 'no_event' FROM landed WHERE order_id NOT IN (SELECT order_id FROM named)
UNION ALL SELECT order_id, 'no_delivery' FROM landed WHERE delivered AND order_id NOT IN (SELECT order_id FROM sent)
UNION ALL SELECT order_id, 'not_delivered' FROM landed WHERE NOT delivered AND order_id IN (SELECT order_id FROM sent)
UNION ALL SELECT DISTINCT order_id, 'value_differs' FROM gaps WHERE gap > 0.005
"""

RESTAURANT_RECOMMENDATIONS_SQL = """
WITH visits AS (SELECT DISTINCT restaurant_id, customer_id FROM food_orders),
sizes AS (SELECT restaurant_id, COUNT(*) AS n FROM visits GROUP BY ALL),
shared AS (
  SELECT a.restaurant_id, b.restaurant_id AS similar_restaurant_id, COUNT(*) AS shared_customers
  FROM visits AS a JOIN visits AS b ON a.customer_id = b.customer_id AND a.restaurant_id <> b.restaurant_id
  GROUP BY ALL),
scored AS (
  SELECT shared.*, shared_customers / (s.n + t.n - shared_customers) AS similarity
  FROM shared JOIN sizes AS s USING (restaurant_id) JOIN sizes AS t ON t.restaurant_id = similar_restaurant_id)
SELECT restaurant_id, CAST(rank AS INT) AS rank, similar_restaurant_id, shared_customers, similarity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY restaurant_id ORDER BY similarity DESC, similar_restaurant_id) AS rank
      FROM scored)
WHERE rank <= 10
"""


def restaurant_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each restaurant, the ten others that share most customers with it."""
    return ops.similar_restaurants(read_source(spark, source_dir, "food_orders"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of the customers who first ordered in each month."""
    return ops.customer_retention(read_source(spark, source_dir, "food_orders"))


def order_facts(spark: SparkSession, source_dir: str, table: str = "order_facts") -> DataFrame:
    """Each order's final state with its restaurant, diner and delivery, replacing ``table``."""
    facts = ops.order_facts(read_source(spark, source_dir, "food_orders"),
                            restaurant_dimension_history(spark, source_dir),
                            read_source(spark, source_dir, "diners"),
                            read_source(spark, source_dir, "deliveries"))
    replace_table(facts, table)
    return read_table(spark, table)


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the order service, the event topics or the dispatch system lack or disagree on."""
    return ops.reconcile_orders(read_source(spark, source_dir, "food_orders"),
                                decode_order_events(read_source(spark, source_dir, "order_messages"), None),
                                read_source(spark, source_dir, "deliveries"))
