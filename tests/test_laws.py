"""Laws of the jobs whose exact output depends on randomness or approximation, checked on
the landed tables: JSON bodies parse back, estimates stay within their error bounds, codecs
round-trip, and related jobs agree."""

from __future__ import annotations

import json
import math
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plateflow.functions import fernet
from plateflow.functions.events import decode_order_events
from plateflow.plans import dashboard, delivery_time, events, protection
from plateflow.sources.tables import read_source

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_bodies_parse_back(spark, folder):
    src = _dir(folder)
    rows = dashboard.daily_order_metrics(spark, src).collect()
    docs = [json.loads(r.value) for r in dashboard.daily_order_metrics_json(spark, src).collect()]
    assert [(d.get("date"), d["order_count"],
             None if "total_amount" not in d else Decimal(str(d["total_amount"]))) for d in docs] == \
        [(None if r.date is None else r.date.isoformat(), r.order_count, r.total_amount) for r in rows]
    raw = [r.value for r in dashboard.daily_order_metrics_json(spark, src).collect()]
    assert all(" " not in v and "\n" not in v for v in raw)
    amounts = [v for v in raw if "total_amount" in v]
    assert amounts and all(re.search(r'"total_amount":-?\d+\.\d\d}$', v) for v in amounts)
    metrics = {r.restaurant_id: r.avg_delivery_time
               for r in dashboard.restaurant_delivery_metrics(spark, src).collect()}
    parsed = [json.loads(r.value) for r in dashboard.restaurant_delivery_metrics_json(spark, src).collect()]
    assert len(parsed) == len(metrics)
    for d in parsed:
        assert d.get("avg_delivery_time") == pytest.approx(metrics[d.get("restaurant_id")], rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customer_estimates_within_bounds(spark, folder):
    src = _dir(folder)
    exact = {r.date: r.n for r in read_source(spark, src, "food_orders").groupBy("date")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = dashboard.daily_distinct_customers_approx(spark, src).collect()
    errors = [abs(r.customers_approx - exact[r.date]) for r in got]
    tight = sum(e <= max(0.1 * exact[r.date], 1) for e, r in zip(errors, got))
    assert tight >= 0.9 * len(got)
    assert all(e <= max(0.2 * exact[r.date], 2) for e, r in zip(errors, got))


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_within_rank_tolerance(spark, folder):
    src = _dir(folder)
    times = {}
    for r in read_source(spark, src, "deliveries").where("delivery_time is not null") \
            .select("restaurant_id", "delivery_time").collect():
        times.setdefault(r.restaurant_id, []).append(r.delivery_time)
    for r in dashboard.delivery_time_percentiles_approx(spark, src).collect():
        values = sorted(times[r.restaurant_id])
        n = len(values)
        assert r.delivery_count == n and r.p50 <= r.p90
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_events_decode_to_orders(spark, folder):
    src = _dir(folder)
    orders = read_source(spark, src, "food_orders")
    back = decode_order_events(events.order_event_encode(spark, src))
    expected = orders.select("order_id", "customer_id", F.col("order_ts").alias("timestamp"),
                             F.col("amount").cast("double").alias("order_value"))
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_order_notes_decrypt_back(spark):
    src = _dir("odd")
    key = fernet.generate_key()
    enc = protection.encrypt_order_notes(spark, src, key)
    orders = read_source(spark, src, "food_orders")
    assert enc.select(*[c for c in orders.columns if c != "notes"]).exceptAll(
        orders.drop("notes")).isEmpty()
    back = fernet.decrypt_column(enc, "notes", key)
    assert back.exceptAll(orders).isEmpty() and orders.exceptAll(back).isEmpty()


def test_predictions_agree_with_rmse_report(spark):
    src = _dir("sf0.01")
    report = delivery_time.delivery_time_model_rmse(spark, src).collect()[0]
    preds = delivery_time.delivery_time_predictions(spark, src)
    stats = preds.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg((F.col("prediction") - F.col("delivery_time")) ** 2)).alias("rmse")
                      ).collect()[0]
    assert stats.n == report.test_rows
    assert stats.rmse == pytest.approx(report.rmse, rel=1e-9) and stats.rmse < report.baseline_rmse
    assert preds.where("prediction is null").isEmpty()
