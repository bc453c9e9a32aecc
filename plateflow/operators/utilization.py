"""Resource utilisation over a look-back range: hourly means and under-use flags.

The time range is a literal filter on the sample timestamp, so it reaches the Parquet scan
and skips row groups outside the range. Each hour with data weighs the same in the daily
mean, whatever its number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.timeutil import utc_micros

SERIES = ("namespace", "metric_name")


def hourly_utilization(samples: DataFrame, as_of="2025-01-01 00:00:00",
                       lookback_hours: float = 24, period_seconds: int = 3600,
                       series: tuple[str, ...] = SERIES) -> DataFrame:
    """Mean value per series and period over ``[as_of - lookback, as_of)``.

    Periods are counted from the start of the range. Null and NaN values are skipped;
    readings above 100 are kept. ``as_of`` is UTC.
    """
    end_micros = utc_micros(as_of)
    start_micros = end_micros - int(round(lookback_hours * 3600)) * 1_000_000
    period_micros = period_seconds * 1_000_000
    ts = F.col("timestamp")
    # timestamp_micros of a literal folds to a timestamp literal, so the range is pushed down
    start, end = F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    in_range = samples.where((ts >= start) & (ts < end)
                             & F.col("value").isNotNull() & ~F.isnan("value"))
    index = F.floor((F.unix_micros(ts) - F.lit(start_micros)) / F.lit(period_micros))
    period_start = F.timestamp_micros(F.lit(start_micros) + index * F.lit(period_micros))
    return (in_range.groupBy(*series, period_start.alias("period_start"))
            .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("value").alias("hourly_avg")))


def underutilized(hourly: DataFrame, threshold: float = 30.0,
                  series: tuple[str, ...] = SERIES) -> DataFrame:
    """Per series: hours with data, mean of the hourly means, and whether it is below threshold."""
    return (hourly.groupBy(*series)
            .agg(F.count(F.lit(1)).alias("hours_with_data"),
                 F.avg("hourly_avg").alias("avg_utilization"))
            .withColumn("underutilized", F.col("avg_utilization") < F.lit(threshold)))
