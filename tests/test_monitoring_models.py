"""Utilisation periods, the metrics log, customer segments and the delivery-time model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa

from plateflow.operators import forest, utilization
from plateflow.plans import delivery_time as dtm
from plateflow.plans import monitoring, segmentation

SAMPLE_DDL = ("namespace STRING, metric_name STRING, resource_id STRING, timestamp TIMESTAMP, "
              "value DOUBLE, unit STRING")
END = dt.datetime(2025, 1, 1)


def test_each_hour_weighs_the_same(spark):
    rows = [("ns", "cpu", "a", END - dt.timedelta(hours=3, minutes=m), 10.0, "%") for m in (5, 10, 15)]
    rows += [("ns", "cpu", "b", END - dt.timedelta(hours=1, minutes=30), 50.0, "%"),
             ("ns", "cpu", "b", END, 1.0, "%"), ("ns", "cpu", "b", END - dt.timedelta(days=2), 1.0, "%"),
             ("ns", "cpu", "b", END - dt.timedelta(minutes=1), None, "%"),
             ("ns", "cpu", "b", END - dt.timedelta(minutes=1), float("nan"), "%")]
    samples = spark.createDataFrame(rows, SAMPLE_DDL)
    hourly = utilization.hourly_utilization(samples, "2025-01-01T00:00:00Z")
    assert sorted((r.period_start, r.sample_count, r.hourly_avg) for r in hourly.collect()) == [
        (dt.datetime(2024, 12, 31, 20), 3, 10.0), (dt.datetime(2024, 12, 31, 22), 1, 50.0)]
    out = utilization.underutilized(hourly, 30.0).collect()[0]
    assert (out.hours_with_data, out.avg_utilization, out.underutilized) == (2, 30.0, False)


def test_time_range_reaches_the_scan(spark, sf_small):
    plan = monitoring.hourly_utilization(spark, sf_small)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def test_metrics_log_appends_with_one_timestamp(spark):
    table = "pipeline_metrics_test"
    first = monitoring.log_metrics(spark, {"rows": 3, "secs": 1.5}, table).collect()
    assert len({r.timestamp for r in first}) == 1 and len(first) == 2
    second = monitoring.log_metrics(spark, {"rows": 3, "secs": 1.5}, table).collect()
    assert len(second) == 2 and {r.timestamp for r in second} != {r.timestamp for r in first}
    assert spark.table(table).count() == 4
    assert monitoring.log_metrics(spark, {}, table).count() == 0
    assert spark.table(table).count() == 4
    assert {r.metric_value for r in first} == {3.0, 1.5}


def test_segments_invariants(spark, sf_mid):
    segs = segmentation.customer_segments(spark, sf_mid)
    rows = segs.collect()
    feats = segmentation.customer_features(spark, sf_mid).dropna().collect()
    assert len(rows) == len(feats) == len({r.customer_id for r in rows})
    assert {r.prediction for r in rows} == set(range(5))
    scaled = {r.customer_id: np.array(r[1:]) for r in
              segmentation.scaled_customer_features(spark, sf_mid).collect()}
    pred = {r.customer_id: r.prediction for r in rows}
    centres = {k: np.mean([scaled[c] for c in scaled if pred[c] == k], axis=0) for k in range(5)}
    nearest = sum(1 for c, v in scaled.items()
                  if min(centres, key=lambda k: np.sum((v - centres[k]) ** 2)) == pred[c])
    assert nearest / len(scaled) >= 0.98
    profiles = segmentation.profile_segments(segs).collect()
    assert sum(p.customer_count for p in profiles) == len(rows) and len(profiles) == 5
    again = {r.customer_id: r.prediction for r in segmentation.customer_segments(spark, sf_mid).collect()}
    assert again == pred


def test_model_beats_mean_and_scores_unseen_categories(spark, sf_mid):
    from plateflow.sources.tables import read_source
    deliveries = read_source(spark, sf_mid, "deliveries")
    training, test = dtm.split(deliveries)
    model = dtm.train(training)
    report = dtm.evaluate(model, training, test).collect()[0]
    assert report.rmse < report.baseline_rmse
    assert report.train_rows + report.test_rows == dtm.eligible(deliveries).count()
    unseen = spark.createDataFrame([("o9", "never-seen", "Nowhere", 18, 3.0, None)],
                                   "order_id STRING, restaurant_id STRING, delivery_location STRING, "
                                   "order_time INT, distance DOUBLE, delivery_time DOUBLE")
    assert model.transform(unseen).collect()[0].prediction > 0
    lo, hi = training.agg({"delivery_time": "min"}).first()[0], training.agg({"delivery_time": "max"}).first()[0]
    preds = [r.prediction for r in model.transform(test).collect()]
    assert all(lo <= p <= hi for p in preds)


def test_chain_kitchen_gets_index_zero(spark, sf_mid):
    enc = dtm.delivery_feature_encoding(spark, sf_mid)
    top = enc.groupBy("restaurant_id").count().orderBy("count", ascending=False).first()[0]
    assert enc.where(enc.restaurant_id == top).first().restaurant_idx == 0.0


def test_planted_segments_are_recovered(spark):
    # made-up customers around five well separated feature centres
    rng = np.random.default_rng(11)
    centres = [(2, 15.0, 300), (40, 15.0, 3), (8, 90.0, 30), (8, 20.0, 120), (120, 60.0, 1)]
    rows = []
    for c, (n, v, d) in enumerate(centres):
        for i in range(60):
            rows.append((f"c{c}-{i}", int(max(1, n + rng.normal(0, 0.5))),
                         float(v + rng.normal(0, 0.5)), int(max(0, d + rng.normal(0, 0.5)))))
    feats = spark.createDataFrame(rows, "customer_id STRING, order_count BIGINT, "
                                        "avg_order_value DOUBLE, last_order_days INT")
    scored, _ = segmentation.segment_customers(feats)
    groups = {}
    for r in scored.collect():
        groups.setdefault(r.customer_id.split("-")[0], set()).add(r.prediction)
    assert all(len(p) == 1 for p in groups.values())
    assert len({next(iter(p)) for p in groups.values()}) == 5


def test_forest_with_very_many_restaurants(spark):
    # made-up deliveries: 60,000 restaurants, one of them slow, and slower over long distances
    rows = spark.range(240_000).selectExpr(
        "string(id) as order_id", "if(id % 4 = 0, 'slow', concat('r', id % 60000)) as restaurant_id", "'here' as delivery_location",
        "int(id % 24) as order_time", "double(id % 7) as distance", "20D + if(id % 4 = 0, 30, 0) + id % 7 as delivery_time")
    training, test = dtm.split(rows)
    model = dtm.train(training)
    report = dtm.evaluate(model, training, test).first()
    assert report.rmse < 0.6 * report.baseline_rmse
    again = dtm.train(training.repartition(3))
    assert again.stages[-1].getOrDefault("trees") == model.stages[-1].getOrDefault("trees")


def test_forest_stores_draws_per_row():
    rows = pa.RecordBatch.from_pydict({"y": np.zeros(3000), "row": np.arange(3000)})
    whole = np.array([list(d) for b in forest._draw(4, 1)([rows]) for d in b["drawn"].to_pylist()])
    parts = [list(d) for b in forest._draw(4, 1)([rows[:7], rows[7:]]) for d in b["drawn"].to_pylist()]
    assert whole.tolist() == parts and whole.shape == (3000, 4)
    assert np.allclose(whole.mean(axis=0), 1, atol=0.1) and not (whole[:, 0] == whole[:, 1]).all()


def test_forest_descent_tells_nodes_apart():
    tree = np.zeros((3, 15))
    tree[0] = [0, 1, -1, 1, 0, -1, -1, *[-1] * 8]
    tree[1, :5] = [2, 0.5, 0, 0.25, 7]
    inputs = np.array([[2, 2, 2, 3, 2], [0.1, 0.4, 0.9, 0.1, np.nan]])
    assert [forest._node_of(tree, inputs, 1, n).tolist() for n in range(4)] == [
        [0] * 5, [1, 1, 1, 2, 1], [3, 3, 4, 2, 4], [7, 8, 10, 2, 10]]
