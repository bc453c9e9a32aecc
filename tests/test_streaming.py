"""Streaming jobs over landed files: several batches, stop and restart from the checkpoint,
and equality with the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plateflow.functions.events import decode_order_events
from plateflow.operators import metrics as m
from plateflow.operators import order_events as oe
from plateflow.operators.matching import nearest_drivers
from plateflow.plans import delivery_time as dtm
from plateflow.plans import streams
from plateflow.plans.events import late_order_events, order_event_dedup_batch
from plateflow.sources.tables import read_source
from plateflow.streaming import dispatch, orders, state, versions
from plateflow.streaming.sinks import run


def _land(df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` separate files, one folder write per part, like a lander."""
    chunked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        (chunked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(os.path.join(folder, f"part{start + i:03d}")))


def _stream(spark, folder: str, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _rounded(df):
    """Doubles rounded to 9 decimals: sums taken in another order differ in the last bits."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])


def _same(a, b):
    a, b = _rounded(a), _rounded(b.select(*a.columns))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ingest_restart_and_windows(spark, sf_mid, tmp_path):
    records = read_source(spark, sf_mid, "order_messages")
    first, second = records.randomSplit([0.5, 0.5], seed=1)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(first, landing, 3)
    _finish(orders.start_order_ingest(_stream(spark, landing, records.schema), f"{out}/events",
                                      f"{out}/ck"))
    _finish(orders.start_window_metrics(_stream(spark, landing, records.schema), f"{out}/windows",
                                        f"{out}/ckw"))
    _land(second, landing, 2, start=3)  # lands while the jobs are stopped
    _finish(orders.start_order_ingest(_stream(spark, landing, records.schema), f"{out}/events",
                                      f"{out}/ck"))
    _finish(orders.start_window_metrics(_stream(spark, landing, records.schema), f"{out}/windows",
                                        f"{out}/ckw"))
    decoded = decode_order_events(records)
    _same(spark.read.parquet(f"{out}/events"), decoded)
    _same(spark.read.parquet(f"{out}/windows"), oe.order_window_metrics(decoded))


@pytest.fixture
def table_jobs(spark, sf_mid):
    """Jobs that keep a table: input tables, start, read, and the result over the whole input."""
    records, food, deliveries = (read_source(spark, sf_mid, t) for t in ("order_messages", "food_orders", "deliveries"))
    return {
        "dedup": ([records], orders.start_event_dedup, lambda at: orders.read_dedup_output(spark, at, records.schema),
                  order_event_dedup_batch(records)),
        "latest": ([food], state.start_latest_order_state, lambda at: state.read_latest_state(spark, at, food.schema),
                   oe.latest_state(food)),
        "fraud": ([records], orders.start_fraud_screening, lambda at: orders.read_fraud_screening(spark, at),
                  oe.screen_orders(oe.identified_events(decode_order_events(records)))),
        "overdue": ([records, deliveries], lambda r, d, *rest: state.start_pickup_watch(decode_order_events(r), d, *rest),
                    lambda at: state.read_overdue_orders(spark, at), streams.overdue_orders(spark, sf_mid)),
        "sessions": ([records], orders.start_order_sessions, lambda at: spark.read.parquet(at),
                     oe.order_sessions(decode_order_events(records))),
    }


@pytest.mark.parametrize("name", ["dedup", "latest", "fraud", "overdue", "sessions"])
def test_tables_survive_a_stop_and_batches_in_any_order(spark, table_jobs, name, tmp_path, monkeypatch):
    inputs, start, read, expected = table_jobs[name]
    landings = [str(tmp_path / f"in{i}") for i in range(len(inputs))]
    for rows, landing in zip(inputs, landings):
        _land(rows, landing, 10)  # by hash, so every batch holds early and late rows
        _land(rows.limit(200), landing, 1, start=10)  # landing again changes nothing
    begin = lambda: start(*[_stream(spark, at, rows.schema) for rows, at in zip(inputs, landings)],
                          str(tmp_path / "t"), str(tmp_path / "ck"))
    if name != "sessions":
        publish, calls = versions.publish, []

        def stopping(*args):  # the batch's rows are written, its list is not
            calls.append(1)
            if len(calls) in (1, 6):
                raise RuntimeError("stopped")
            publish(*args)
        monkeypatch.setattr(versions, "publish", stopping)
        for _ in range(2):
            with pytest.raises(Exception, match="stopped"):
                begin().awaitTermination()
    _finish(begin())
    _same(read(str(tmp_path / "t")), expected)


def test_applied_batch_changes_nothing_when_run_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 2), ("a", 3, 4), ("b", 1, 1)], "order_id string, landed_at int, x int")
    for batch in (0, 0, 1):
        versions.merge_batch(rows, batch, str(tmp_path), oe.latest_state)
    assert len(versions.published_parts(spark, str(tmp_path))) == 2
    assert sorted(map(tuple, versions.read_combined(spark, str(tmp_path), rows.schema, oe.latest_state).collect())) == \
        [("a", 3, 4), ("b", 1, 1)]


def test_metric_tables_after_restart(spark, sf_mid, tmp_path):
    food = read_source(spark, sf_mid, "food_orders")
    deliveries = read_source(spark, sf_mid, "deliveries")
    for rows, starter, expected, name in (
            (food, orders.start_daily_order_metrics,
             m.daily_order_metrics(food), "daily"),
            (deliveries, orders.start_restaurant_delivery_metrics,
             m.restaurant_delivery_metrics(deliveries), "rest")):
        landing, out = str(tmp_path / f"{name}_in"), str(tmp_path / name)
        a, b = rows.randomSplit([0.7, 0.3], seed=2)
        _land(a, landing, 2)
        _finish(starter(_stream(spark, landing, rows.schema), f"{out}/t", f"{out}/ck"))
        _land(b, landing, 2, start=2)
        _finish(starter(_stream(spark, landing, rows.schema), f"{out}/t", f"{out}/ck"))
        _same(spark.read.parquet(f"{out}/t"), expected)


def test_late_monitor_continues_after_a_stop_during_its_first_write(spark, sf_small, tmp_path):
    """Such a stop leaves folders that hold nothing but the writer's temporary folder."""
    records = read_source(spark, sf_small, "order_messages")
    os.makedirs(tmp_path / "late/_seen/_temporary")
    _land(records, str(tmp_path / "records"), 1)
    _finish(orders.start_late_event_monitor(_stream(spark, str(tmp_path / "records"), records.schema),
                                            str(tmp_path / "late"), str(tmp_path / "ck")))
    _same(orders.read_late_events(spark, str(tmp_path / "late")), late_order_events(spark, sf_small))


def test_watermark_drops_late_window(spark, tmp_path):
    schema = "order_id STRING, timestamp TIMESTAMP, order_value DOUBLE"
    landing = str(tmp_path / "in")
    for i, minute in enumerate([1, 30, 31, 2]):
        spark.createDataFrame([(f"o{i}", dt.datetime(2024, 1, 1, 12, minute), 1.0)], schema) \
            .write.mode("append").parquet(os.path.join(landing, f"p{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(landing)
              .withWatermark("timestamp", "10 minutes"))
    windows = oe.order_window_metrics(stream)
    q = run(windows.writeStream.format("memory").queryName("wm").outputMode("append"))
    _finish(q)
    kept = {r.window_start.minute: r.order_count for r in spark.table("wm").collect()}
    # 12:00 closed once the watermark passed 12:20, before the event at 12:02 arrived, which
    # is dropped; 12:30 is still open when the input ends
    assert kept == {0: 1}
    plain = oe.order_window_metrics(
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing))
    q = run(plain.writeStream.format("memory").queryName("nowm").outputMode("complete"))
    _finish(q)
    assert {r.window_start.minute: r.order_count for r in spark.table("nowm").collect()} == \
        {0: 2, 30: 2}


def test_dispatch_and_scoring_streams(spark, sf_mid, tmp_path):
    pickups = read_source(spark, sf_mid, "pickup_requests")
    drivers = read_source(spark, sf_mid, "drivers")
    landing, out = str(tmp_path / "p"), str(tmp_path / "out")
    _land(pickups, landing, 3)
    _finish(dispatch.start_nearest_driver_stream(_stream(spark, landing, pickups.schema), drivers,
                                                 f"{out}/m", f"{out}/ck"))
    _same(spark.read.parquet(f"{out}/m").drop("batch_id"), nearest_drivers(pickups, drivers))

    deliveries = read_source(spark, sf_mid, "deliveries")
    training, _ = dtm.split(deliveries)
    model = dtm.train(training)
    model.write().overwrite().save(f"{out}/model")
    dl = str(tmp_path / "d")
    _land(deliveries, dl, 2)
    _finish(dispatch.start_scoring_stream(f"{out}/model", _stream(spark, dl, deliveries.schema),
                                          f"{out}/pred", f"{out}/ckp"))
    batch = model.transform(dtm.scorable(deliveries)).select("order_id", "restaurant_id", "prediction")
    _same(spark.read.parquet(f"{out}/pred"), batch)


def test_late_event_monitor_across_batches(spark, sf_mid, tmp_path):
    from pyspark.sql import Window
    records = read_source(spark, sf_mid, "order_messages")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ordered = records.withColumn("_b", F.ntile(5).over(
        Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, 4):
        _land(ordered.where(F.col("_b") == i).drop("_b"), landing, 1, start=i)
    _finish(orders.start_late_event_monitor(_stream(spark, landing, records.schema), out,
                                            f"{out}_ck"))
    for i in range(4, 6):  # lands while the monitor is stopped
        _land(ordered.where(F.col("_b") == i).drop("_b"), landing, 1, start=i)
    _finish(orders.start_late_event_monitor(_stream(spark, landing, records.schema), out,
                                            f"{out}_ck"))
    _same(orders.read_late_events(spark, out), late_order_events(spark, sf_mid))
