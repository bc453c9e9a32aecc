"""Dashboard jobs: the order and delivery metrics the web dashboard serves.

Each job reads the landed tables below ``source_dir`` and returns a DataFrame; the SQL
constants next to them state the same results for DuckDB and are used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import metrics, summaries
from plateflow.plans.dimensions import restaurant_dimension_history
from plateflow.schemas import SOURCE_TABLES
from plateflow.session import new_run_dir, separate_session
from plateflow.sources.tables import read_by_name, read_source

DAILY_ORDER_METRICS_SQL = """
SELECT date, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM food_orders GROUP BY date ORDER BY date NULLS FIRST
"""

RESTAURANT_DELIVERY_METRICS_SQL = """
SELECT restaurant_id, AVG(delivery_time) AS avg_delivery_time
FROM deliveries GROUP BY restaurant_id
"""

_OVERVIEW_SQL = """
ordered AS (
  SELECT restaurant_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
  FROM orders GROUP BY restaurant_id),
delivered AS (SELECT restaurant_id, AVG(delivery_time) AS avg_delivery_time FROM deliveries GROUP BY restaurant_id)
SELECT restaurant_id, COALESCE(order_count, 0) AS order_count, total_amount, avg_delivery_time
FROM ordered FULL JOIN delivered USING (restaurant_id)
"""

RESTAURANT_OVERVIEW_SQL = f"WITH {_OVERVIEW_SQL}"
#: The same over the source tables' own names.
RESTAURANT_OVERVIEW_OF_SOURCES_SQL = f"WITH orders AS (SELECT * FROM food_orders), {_OVERVIEW_SQL}"

RESTAURANT_DELIVERY_METRICS_NAMED_SQL = """
WITH snap AS (SELECT DISTINCT restaurant_id, name, cuisine, snapshot_date FROM restaurant_snapshots),
seq AS (
  SELECT *, LAG(snapshot_date) OVER w AS prev_date, LAG(name) OVER w AS prev_name,
         LAG(cuisine) OVER w AS prev_cuisine,
         ROW_NUMBER() OVER (PARTITION BY restaurant_id ORDER BY snapshot_date DESC) AS from_last
  FROM snap WINDOW w AS (PARTITION BY restaurant_id ORDER BY snapshot_date)),
changes AS (
  SELECT restaurant_id, name, cuisine, snapshot_date,
         ROW_NUMBER() OVER (PARTITION BY restaurant_id ORDER BY snapshot_date DESC) AS newest
  FROM seq
  WHERE prev_date IS NULL OR name IS DISTINCT FROM prev_name OR cuisine IS DISTINCT FROM prev_cuisine),
current AS (SELECT restaurant_id, name, cuisine FROM changes WHERE newest = 1),
m AS (SELECT restaurant_id, COUNT(*) AS delivery_count, AVG(delivery_time) AS avg_delivery_time
      FROM deliveries GROUP BY restaurant_id)
SELECT m.restaurant_id, c.name, c.cuisine, m.delivery_count, m.avg_delivery_time
FROM m LEFT JOIN current AS c ON m.restaurant_id = c.restaurant_id
"""

ORDER_TOTALS_BY_LEVEL_SQL = """
SELECT GROUPING(date) = 0 AS by_date, GROUPING(city_id) = 0 AS by_city, GROUPING(restaurant_id) = 0 AS by_restaurant,
       date, city_id, restaurant_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM food_orders GROUP BY CUBE (date, city_id, restaurant_id)
"""


def daily_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per order day, null day first."""
    return metrics.daily_order_metrics(read_by_name(spark, "food_orders", source_dir))


def daily_order_metrics_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily order metrics as one JSON document per day, in day order."""
    return metrics.rows_as_json(daily_order_metrics(spark, source_dir))


def restaurant_delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery time per restaurant."""
    return metrics.restaurant_delivery_metrics(read_by_name(spark, "deliveries", source_dir))


def restaurant_delivery_metrics_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery time per restaurant as one JSON document per restaurant."""
    return metrics.rows_as_json(restaurant_delivery_metrics(spark, source_dir))


def restaurant_delivery_metrics_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery time and count per restaurant with its current name and cuisine."""
    dimension = restaurant_dimension_history(spark, source_dir)
    return metrics.restaurant_delivery_metrics_named(
        read_source(spark, source_dir, "deliveries"), dimension)


def run_sql(spark: SparkSession, source_dir: str, statement: str,
            tables: dict[str, str] | None = None) -> DataFrame:
    """Run a SQL statement over source tables, by default all of them under their own names.

    ``tables`` maps the names that the statement may use to source tables. They are views of a
    session of their own, with the caller's settings, so the caller's views and tables stay as
    they are. The dashboard statements above are valid Spark SQL as well, so
    ``run_sql(spark, d, DAILY_ORDER_METRICS_SQL)`` gives the same rows as the DataFrame job.
    """
    own = separate_session(spark)
    for name, table in (tables or {name: name for name in SOURCE_TABLES}).items():
        read_source(own, source_dir, table).createOrReplaceTempView(name)
    return own.sql(statement)


def dashboard_sql(spark: SparkSession, source_dir: str, statement: str = RESTAURANT_OVERVIEW_SQL,
                  tables: dict[str, str] | None = None) -> DataFrame:
    """Answer a dashboard's SQL text over ``orders`` and ``deliveries``, or over ``tables`` as in :func:`run_sql`.

    The default text gives each restaurant's orders, revenue and mean delivery time.
    """
    return run_sql(spark, source_dir, statement, tables or {"orders": "food_orders", "deliveries": "deliveries"})


def order_totals_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by day, city and restaurant, with every subtotal and the grand total."""
    return metrics.order_totals_by_level(read_source(spark, source_dir, "food_orders"))


def year_ranges(year: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of the year's months and quarters, and of the year."""
    first = [dt.date(year + month // 12, month % 12 + 1, 1) for month in range(13)]
    return [(first[a], first[a + n] - dt.timedelta(days=1)) for n in (1, 3, 12) for a in range(0, 12, n)]


def date_range_metrics_approx(spark: SparkSession, source_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None,
                              summary_path: str | None = None) -> DataFrame:
    """Orders, distinct customers and delivery-time percentiles per range of days, from stored daily summaries.

    Stores the summaries first, by default in a new folder. The ranges are those of 2024 by default.
    """
    path = summary_path or new_run_dir(spark, "daily_summaries")
    summaries.store_summaries(summaries.daily_summaries(read_source(spark, source_dir, "food_orders"),
                                                        read_source(spark, source_dir, "deliveries")), path)
    asked = spark.createDataFrame(ranges or year_ranges(2024), "range_start date, range_end date")
    return summaries.range_metrics(summaries.read_summaries(spark, path), asked)


def daily_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and approximate distinct customers per order day."""
    return metrics.daily_distinct_customers_approx(read_source(spark, source_dir, "food_orders"))


def delivery_time_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile delivery time per restaurant."""
    return metrics.delivery_time_percentiles_approx(read_source(spark, source_dir, "deliveries"))
