"""Dashboard metrics, completeness, statistics, outlier flags and schema checks on
hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from plateflow.operators import metrics

ORDERS_DDL = "date DATE, amount DECIMAL(18,2), customer_id STRING"


def test_daily_metrics_order_null_first_and_null_total(spark):
    rows = [(dt.date(2024, 1, 3), Decimal("1.10"), "a"), (None, Decimal("2.00"), "b"),
            (dt.date(2024, 1, 1), None, "c"), (dt.date(2024, 1, 1), None, "c"),
            (dt.date(2024, 1, 2), Decimal("-5.25"), "d"), (dt.date(2024, 1, 2), Decimal("10.00"), "d")]
    out = metrics.daily_order_metrics(spark.createDataFrame(rows, ORDERS_DDL)).collect()
    assert [r.date for r in out] == [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    by_day = {r.date: (r.order_count, r.total_amount) for r in out}
    assert by_day[dt.date(2024, 1, 1)] == (2, None)
    assert by_day[dt.date(2024, 1, 2)] == (2, Decimal("4.75"))
    assert metrics.daily_order_metrics(spark.createDataFrame(rows, ORDERS_DDL)).schema["total_amount"] \
        .dataType.simpleString() == "decimal(28,2)"


def test_daily_metrics_json_keys_and_nulls(spark):
    rows = [(dt.date(2024, 1, 2), Decimal("1234.50"), "a"), (None, None, "b")]
    docs = [r.value for r in metrics.rows_as_json(
        metrics.daily_order_metrics(spark.createDataFrame(rows, ORDERS_DDL))).collect()]
    assert docs == ['{"order_count":1}', '{"date":"2024-01-02","order_count":1,"total_amount":1234.50}']
    assert json.loads(docs[1])["total_amount"] == 1234.5


def test_delivery_mean_skips_null(spark):
    df = spark.createDataFrame([("r", 20.0), ("r", 40.0), ("r", None), ("s", None)],
                               "restaurant_id STRING, delivery_time DOUBLE")
    out = {r.restaurant_id: r.avg_delivery_time
           for r in metrics.restaurant_delivery_metrics(df).collect()}
    assert out == {"r": 30.0, "s": None}


def test_percentiles_are_data_values_near_exact_rank(spark):
    import math
    values = [float(v) for v in range(1, 101)] + [float(v) for v in range(1, 4)]
    df = spark.createDataFrame([("r", v) for v in values[:100]] + [("s", v) for v in values[100:]]
                               + [("s", None)], "restaurant_id STRING, delivery_time DOUBLE")
    out = {r.restaurant_id: r for r in metrics.delivery_time_percentiles_approx(df).collect()}
    for key, vals in (("r", values[:100]), ("s", values[100:])):
        vals = sorted(vals)
        n = len(vals)
        for p, got in ((0.5, out[key].p50), (0.9, out[key].p90)):
            exact_pos = math.ceil(p * n)
            assert got in vals
            assert abs(vals.index(got) + 1 - exact_pos) <= max(1, 0.01 * n)
        assert out[key].delivery_count == n


def test_distinct_customers_estimate(spark):
    rows = [(dt.date(2024, 1, 1), None, f"c{i % 500}") for i in range(3000)]
    rows += [(None, None, None), (None, None, "x")]
    out = {r.date: r for r in metrics.daily_distinct_customers_approx(
        spark.createDataFrame(rows, ORDERS_DDL)).collect()}
    assert out[dt.date(2024, 1, 1)].order_count == 3000
    assert abs(out[dt.date(2024, 1, 1)].customers_approx - 500) <= 50
    assert out[None].customers_approx == 1 and out[None].order_count == 2
