"""Restaurant dimension: change detection, type 2 merges, upserts, feed snapshots, as-of."""

from __future__ import annotations

import os
import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plateflow.operators import dimensions as dims
from plateflow.plans.dimensions import daily_feed_snapshots, load_dimension

SNAP_DDL = "restaurant_id STRING, name STRING, cuisine STRING, city_id INT, snapshot_date DATE"
D1, D2, D3 = dt.date(2024, 9, 30), dt.date(2024, 10, 31), dt.date(2024, 11, 30)


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAP_DDL)


BASE = [("k", "Keep", "thai", 1, D1), ("r", "Old", "thai", 1, D1), ("n", "Nully", "thai", 1, D1),
        ("a", "Absent", "thai", 1, D1), ("x", "AB", "x", 1, D1)]
NEXT = [("k", "Keep", "thai", 1, D2), ("r", "Old ", "thai", 1, D2), ("n", "Nully", None, 1, D2),
        ("new", "New", "thai", 1, D2), ("x", "AC", "x", 1, D2), ("x", "AC", "x", 1, D2)]
LAST = [("x", "AB", "x", 1, D3), ("a", "Absent", "thai", 1, D3)]


def test_changes_are_exact_and_null_safe(spark):
    out = {(r.snapshot_date, r.restaurant_id): r.change
           for r in dims.snapshot_changes(snaps(spark, BASE + NEXT + LAST)).collect()}
    assert out == {**{(D1, k): "new" for k in "krnax"}, (D2, "r"): "changed",
                   (D2, "n"): "changed", (D2, "new"): "new", (D2, "x"): "changed",
                   (D3, "x"): "changed"}


def _versions(df):
    return sorted(((r.restaurant_id, r.name, r.cuisine, r.is_current, r.effective_date, r.end_date)
                  for r in df.collect()), key=repr)


def test_incremental_merge_equals_history(spark, tmp_path):
    all_rows = snaps(spark, BASE + NEXT + LAST)
    bulk = _versions(dims.scd2_history(all_rows))
    loaded = _versions(load_dimension(spark, all_rows, str(tmp_path / "dim"), "scd2"))
    assert loaded == bulk
    x = sorted((v for v in bulk if v[0] == "x"), key=lambda v: v[4])
    assert [v[1] for v in x] == ["AB", "AC", "AB"]  # A -> B -> A gives three versions
    assert x[0][5] == x[1][4] and x[1][5] == x[2][4] and x[2][5] is None
    assert sum(1 for v in bulk if v[3]) == 6  # one current version per key


def test_merging_last_snapshot_again_changes_nothing(spark):
    dim = dims.scd2_history(snaps(spark, BASE + NEXT))
    again = dims.scd2_merge(dim, snaps(spark, NEXT), dt.datetime(2024, 12, 1))
    assert _versions(again) == _versions(dim)
    up = dims.upsert_merge(dim.where("is_current"), snaps(spark, NEXT), dt.datetime(2024, 12, 1))
    assert _versions(up) == _versions(dim.where("is_current"))


def test_load_resumes_after_stop(spark, tmp_path):
    target = str(tmp_path / "dim")
    load_dimension(spark, snaps(spark, BASE + NEXT), target, "scd2")
    resumed = load_dimension(spark, snaps(spark, BASE + NEXT + LAST), target, "scd2")
    assert _versions(resumed) == _versions(dims.scd2_history(snaps(spark, BASE + NEXT + LAST)))


def test_upsert_keeps_only_current(spark, tmp_path):
    rows = snaps(spark, BASE + NEXT + LAST)
    up = _versions(load_dimension(spark, rows, str(tmp_path / "cur"), "upsert"))
    assert up == _versions(dims.scd2_history(rows).where("is_current"))


@pytest.mark.parametrize("bad", [
    [("k", "A", "x", 1, D1), ("k", "B", "x", 1, D1)],
    [("k", "A", "x", 1, D1), ("k", "A", "x", 2, D1)],
    [(None, "A", "x", 1, D1)],
])
def test_rejects_conflicting_or_null_keys(spark, tmp_path, bad):
    with pytest.raises(PySparkException, match="snapshot rejected"):
        load_dimension(spark, snaps(spark, bad), str(tmp_path / "dim"), "scd2").collect()
    with pytest.raises(PySparkException, match="snapshot rejected"):
        dims.scd2_history(snaps(spark, bad)).collect()


def test_merge_rejects_change_not_after_current(spark):
    dim = dims.scd2_history(snaps(spark, NEXT))
    with pytest.raises(PySparkException, match="not after"):
        dims.scd2_merge(dim, snaps(spark, [("k", "Renamed", "thai", 1, D1)]),
                        dt.datetime(2024, 10, 1)).collect()


def test_feed_snapshots_take_latest_fetch_of_day(spark):
    t = dt.datetime(2024, 12, 1, 8)
    feed = spark.createDataFrame(
        [(1, t, "1", "Old", "thai"), (1, t + dt.timedelta(hours=2), "1", "New", "thai"),
         (1, t + dt.timedelta(hours=2), "1", "New", "thai"), (1, t, None, "x", "y"),
         (1, t + dt.timedelta(days=1), "1", "New", None)],
        "city_id INT, fetched_at TIMESTAMP, restaurant_id STRING, name STRING, cuisines STRING")
    out = sorted((tuple(r) for r in daily_feed_snapshots(feed).collect()), key=repr)
    assert out == [("1", "New", "thai", dt.date(2024, 12, 1)), ("1", "New", None, dt.date(2024, 12, 2))]
    tied = feed.unionByName(spark.createDataFrame(
        [(1, t + dt.timedelta(hours=2), "1", "Other", "thai")], feed.schema))
    with pytest.raises(PySparkException, match="snapshot rejected"):
        daily_feed_snapshots(tied).collect()


def test_as_of_labels(spark):
    dim = dims.scd2_history(snaps(spark, BASE + NEXT))
    orders = spark.createDataFrame(
        [("o1", "r", dt.datetime(2024, 9, 29)), ("o2", "r", dt.datetime(2024, 10, 1)),
         ("o3", "r", dt.datetime(2024, 10, 31)), ("o4", "zz", dt.datetime(2024, 10, 31)),
         ("o4", "zz", dt.datetime(2024, 10, 31))],
        "order_id STRING, restaurant_id STRING, order_ts TIMESTAMP")
    out = sorted((tuple(r) for r in dims.label_as_of(
        orders, dim, "order_ts", keep=("order_id",)).collect()), key=repr)
    assert out == [("o1", None, None), ("o2", "Old", "thai"), ("o3", "Old ", "thai"),
                   ("o4", None, None), ("o4", None, None)]


def test_as_of_join_spreads_a_busy_restaurant(spark):
    orders = spark.range(2000).select(
        F.col("id").alias("order_id"), F.lit("r").alias("restaurant_id"),
        F.timestamp_seconds(F.lit(1_727_740_800) + F.col("id")).alias("order_ts"))  # from 2024-10-01
    # as for tables too large to broadcast or to be coalesced into one partition
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in large}
    for key, value in large.items():
        spark.conf.set(key, value)
    try:
        out = (dims.label_as_of(orders, dims.scd2_history(snaps(spark, BASE)), "order_ts", keep=("order_id",))
               .groupBy(F.spark_partition_id(), "name").count().collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["name"] for r in out} == {"Old"} and sum(r["count"] for r in out) == 2000
    assert max(r["count"] for r in out) < 1500


names = st.sampled_from(["A", "a", "A ", "Á", None])
snapshot_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), names, names),
                         max_size=4, unique_by=lambda r: r[0])


@settings(max_examples=6, deadline=None)
@given(st.lists(snapshot_rows, min_size=1, max_size=4))
def test_merges_agree_and_are_idempotent(spark, tmp_path_factory, seq):
    days = [D1 + dt.timedelta(days=31 * i) for i in range(len(seq))]
    rows = [(k, n or "x", c, 1, day) for day, snap in zip(days, seq) for k, n, c in snap]
    if not rows:
        return
    snapshots = snaps(spark, rows)
    bulk = _versions(dims.scd2_history(snapshots))
    target = str(tmp_path_factory.mktemp("dim"))
    assert _versions(load_dimension(spark, snapshots, target, "scd2")) == bulk
    current = [v for v in bulk if v[3]]
    assert len(current) == len({v[0] for v in bulk})
    last = snaps(spark, [r for r in rows if r[4] == days[-1]])
    merged = dims.scd2_merge(dims.scd2_history(snapshots), last,
                             dt.datetime.combine(days[-1], dt.time()) + dt.timedelta(days=1))
    assert _versions(merged) == bulk


def test_merge_without_instant_uses_now(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    merged = dims.scd2_merge(dims.empty_dimension(spark), snaps(spark, [("k", "A", "x", 1, D1)]))
    stamp = merged.collect()[0].effective_date
    assert before - dt.timedelta(seconds=1) <= stamp <= dt.datetime.now(dt.timezone.utc).replace(
        tzinfo=None) + dt.timedelta(seconds=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_snapshots_in_any_order_give_the_same_history(spark, folder):
    from plateflow.plans.dimensions import late_snapshot_merge, restaurant_dimension_history
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = sorted(restaurant_dimension_history(spark, source).collect(), key=str)
    days = [dt.date(2024, 9, 30), dt.date(2024, 10, 31), dt.date(2024, 11, 30), dt.date(2024, 12, 31)]
    for order in ([1, 3, 0, 2, 1], [2, 0, 3, 1]):  # one of them comes twice
        assert sorted(late_snapshot_merge(spark, source, [days[i] for i in order]).collect(), key=str) == expected
