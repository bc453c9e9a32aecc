"""Monitoring jobs: resource utilisation and the pipeline metrics log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.timeutil import timestamp_lit
from plateflow.operators import utilization
from plateflow.schemas import SOURCE_TABLES
from plateflow.sources.catalog import append_table, read_table
from plateflow.sources.tables import read_source

HOURLY_UTILIZATION_SQL = """
SELECT namespace, metric_name,
       TIMESTAMPTZ '2024-12-31 00:00:00+00' + to_hours(CAST(floor(
         (epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00')) / 3600000000) AS BIGINT))
         AS period_start,
       COUNT(*) AS sample_count, AVG(value) AS hourly_avg
FROM utilization_samples
WHERE "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2, 3
"""

UNDERUTILIZED_RESOURCES_SQL = f"""
SELECT namespace, metric_name, COUNT(*) AS hours_with_data, AVG(hourly_avg) AS avg_utilization,
       AVG(hourly_avg) < 30 AS underutilized
FROM ({HOURLY_UTILIZATION_SQL}) AS h GROUP BY 1, 2
"""

UNDERUTILIZED_NODES_SQL = """
WITH h AS (
  SELECT namespace, metric_name, resource_id,
         floor((epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00')) / 3600000000) AS period,
         AVG(value) AS hourly_avg
  FROM utilization_samples
  WHERE "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2, 3, 4)
SELECT namespace, metric_name, resource_id, COUNT(*) AS hours_with_data,
       AVG(hourly_avg) AS avg_utilization, AVG(hourly_avg) < 30 AS underutilized
FROM h GROUP BY 1, 2, 3
"""

DEFAULT_AS_OF = "2025-01-01T00:00:00+00:00"


def hourly_utilization(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly mean utilisation per namespace and metric over the day before ``as_of``."""
    return utilization.hourly_utilization(read_source(spark, source_dir, "utilization_samples"),
                                          as_of)


def underutilized_resources(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            threshold: float = 30.0) -> DataFrame:
    """Whether each namespace and metric averaged below ``threshold`` over the last day."""
    return utilization.underutilized(hourly_utilization(spark, source_dir, as_of), threshold)


def underutilized_nodes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        threshold: float = 30.0) -> DataFrame:
    """Whether each single resource averaged below ``threshold`` over the last day."""
    series = (*utilization.SERIES, "resource_id")
    hourly = utilization.hourly_utilization(
        read_source(spark, source_dir, "utilization_samples"), as_of, series=series)
    return utilization.underutilized(hourly, threshold, series)


METRICS_DDL = "timestamp TIMESTAMP, metric_name STRING, metric_value DOUBLE"


def metric_rows(spark: SparkSession, metrics, at: dt.datetime | None = None) -> DataFrame:
    """Long-format metric rows sharing one UTC instant.

    ``metrics`` is a dict of name to number, or a DataFrame of ``metric_name, metric_value``
    rows (so metrics computed by Spark never pass through the driver).
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    if isinstance(metrics, DataFrame):
        values = metrics.select(F.col("metric_name").cast("string"),
                                F.col("metric_value").cast("double"))
    else:
        values = spark.createDataFrame([(str(k), float(v)) for k, v in metrics.items()],
                                       "metric_name STRING, metric_value DOUBLE")
    return values.select(timestamp_lit(at).alias("timestamp"), "metric_name", "metric_value")


def log_metrics(spark: SparkSession, metrics, table: str = "pipeline_metrics",
                fmt: str = "parquet") -> DataFrame:
    """Append a run's metrics to ``table`` (created when absent); return the appended rows.

    Nothing is written when there are no metrics. ``fmt`` may be ``delta`` where installed.
    """
    at = dt.datetime.now(dt.timezone.utc)
    rows = metric_rows(spark, metrics, at)
    if isinstance(metrics, dict) and not metrics:
        return rows
    append_table(rows, table, fmt)
    return read_table(spark, table).where(F.col("timestamp") == timestamp_lit(at))


def table_row_counts(spark: SparkSession, source_dir: str,
                     names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """``<table>_rows`` metrics for the source tables, counted by Spark."""
    counts = [read_source(spark, source_dir, n).agg(F.count(F.lit(1)).alias("metric_value"))
              .select(F.lit(f"{n}_rows").alias("metric_name"), "metric_value") for n in names]
    return reduce(DataFrame.unionByName, counts)


def metrics_log(spark: SparkSession, source_dir: str, table: str = "pipeline_metrics") -> DataFrame:
    """Append this run's source-table row counts to the pipeline metrics log."""
    return log_metrics(spark, table_row_counts(spark, source_dir), table)
