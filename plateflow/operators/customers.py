"""Customer features for segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("order_count", "avg_order_value", "last_order_days")


def customer_features(orders: DataFrame, as_of: dt.date | str = "2025-01-01") -> DataFrame:
    """Per customer: rows ordered, mean non-null amount (double) and days since the last
    order day before ``as_of``. Customers without any amount or date get nulls there.
    """
    as_of_date = F.lit(str(as_of)).cast("date")
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.try_divide(F.sum("amount").cast("double"), F.count("amount"))
                 .alias("avg_order_value"),
                 F.datediff(as_of_date, F.max("date")).alias("last_order_days")))


def scaled_features(features: DataFrame, columns: tuple[str, ...] = FEATURES,
                    key: str = "customer_id") -> DataFrame:
    """Features divided by their sample standard deviation, without centring.

    Only rows with every feature present take part; a feature whose deviation is zero or
    undefined scales to 0. The deviations come from one scalar aggregate.
    """
    complete = features.dropna(subset=list(columns))
    out = [F.col(key)]
    for c in columns:
        std = complete.select(F.stddev_samp(c)).scalar()
        out.append(F.when(std > 0, F.col(c) / std).otherwise(F.lit(0.0)).alias(f"{c}_scaled"))
    return complete.select(*out)
