"""Metrics from stored daily summaries against exact ones."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from plateflow.plans.dashboard import date_range_metrics_approx, year_ranges
from plateflow.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_stay_within_the_stated_error(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders = read_source(spark, source, "food_orders").select("date", "customer_id").collect()
    deliveries = read_source(spark, source, "deliveries").select(
        F.to_date("picked_up_at").alias("day"), "delivery_time").dropna().collect()
    nothing = (dt.date(2031, 1, 1), dt.date(2031, 1, 31))
    asked = [*year_ranges(2024), nothing, (dt.date(2024, 5, 3), dt.date(2024, 5, 3))]
    rows = {(r.range_start, r.range_end): r for r in date_range_metrics_approx(spark, source, asked).collect()}
    assert set(rows) == set(asked)
    for (start, end), r in rows.items():
        customers = [o.customer_id for o in orders if o.date and start <= o.date <= end]
        times = sorted(d.delivery_time for d in deliveries if start <= d.day <= end)
        assert (r.order_count, r.delivery_count) == (len(customers), len(times))
        exact = len(set(customers))
        assert abs(r.customers_approx - exact) <= max(2, 0.05 * exact)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            if not times:
                assert value is None
                continue
            places = [i + 1 for i, t in enumerate(times) if t == value]
            assert min(abs(i - math.ceil(share * len(times))) for i in places) <= max(1, 0.01 * len(times))
