"""Order event decoding, encoding, windows, lateness and redelivery on hand-made records.

The JSON payloads below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from plateflow.functions.events import decode_order_events, encode_order_events
from plateflow.operators import order_events as oe

RECORD_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestamp_type INT")
T0 = dt.datetime(2024, 1, 1, 12, 0)


def records(spark, payloads, topic="order_events", key=None):
    rows = [(key, None if p is None else p.encode("utf-8"), topic, 0, i, T0, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_DDL)


def decoded(spark, payloads):
    return [tuple(r) for r in decode_order_events(records(spark, payloads)).collect()]


def test_permissive_decoding(spark):
    out = decoded(spark, [
        '{bad', None, '',
        '{"order_id": "o1", "customer_id": "c1", "timestamp": "2024-06-02T14:50:17.406+02:00", "order_value": 10.5}',
        '{"order_id": "o2", "order_value": "23,50", "extra": {"a": [1, 2]}}',
        '{"order_id": "o3", "order_value": "NaN"}',
        '{"order_id": "o4", "timestamp": "yesterday"}',
        '{"order_id": "o5", "timestamp": "2024-06-02T14:50:17"}',
        '{"order_id": "o6", "timestamp": "2024-06-02T14:50:17.123456Z", "order_value": 3}',
        '{"Order_ID": "o7"}',
        '{"order_id": "o8"} trailing',
        '[{"order_id": "o9"}]',
        '{"order_id": "o10", "order_value": null}',
        '{"order_id": 11, "customer_id": true, "order_value": 7}',
        '{"order_id": "o12", "customer_id": {"id": "c"}, "timestamp": 1717000000, "order_value": [1]}',
    ])
    assert out[0] == out[1] == out[2] == (None, None, None, None)
    assert out[3] == ("o1", "c1", dt.datetime(2024, 6, 2, 12, 50, 17, 406000), 10.5)
    assert out[4] == ("o2", None, None, None)
    assert out[5] == ("o3", None, None, None)
    assert out[6] == ("o4", None, None, None)
    assert out[7] == ("o5", None, None, None)
    assert out[8] == ("o6", None, dt.datetime(2024, 6, 2, 14, 50, 17, 123456), 3.0)
    assert out[9] == (None, None, None, None)
    assert out[10] == out[11] == (None, None, None, None)
    assert out[12] == ("o10", None, None, None)
    assert out[13] == (None, None, None, 7.0)
    assert out[14] == ("o12", None, None, None)


def test_topic_filter(spark):
    df = records(spark, ['{"order_id": "a"}']).unionByName(
        records(spark, ['{"order_id": "b"}'], topic="orders"))
    assert [r.order_id for r in decode_order_events(df).collect()] == ["a"]
    assert [r.order_id for r in decode_order_events(df, "orders").collect()] == ["b"]


def test_encode_round_trip(spark):
    from decimal import Decimal
    orders = spark.createDataFrame(
        [("o1", "c1", dt.datetime(2024, 3, 1, 8, 30, 0, 123456), Decimal("12.30")),
         ("o2", None, dt.datetime(2024, 3, 1, 8, 30), None)],
        "order_id STRING, customer_id STRING, order_ts TIMESTAMP, amount DECIMAL(18,2)")
    msgs = encode_order_events(orders)
    assert msgs.columns == ["key", "value", "topic"]
    import json
    payloads = [json.loads(bytes(r.value)) for r in msgs.collect()]
    assert all(list(p) == ["order_id", "customer_id", "timestamp", "order_value"] for p in payloads)
    assert payloads[1]["customer_id"] is None and payloads[1]["order_value"] is None
    back = decode_order_events(msgs).collect()
    assert (back[0].order_id, back[0].timestamp, back[0].order_value) == \
        ("o1", dt.datetime(2024, 3, 1, 8, 30, 0, 123456), 12.3)


def test_window_edges_and_null_order_id(spark):
    events = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 12, 4, 59, 999999), 10.0),
         (None, dt.datetime(2024, 1, 1, 12, 4, 0), 20.0),
         ("b", dt.datetime(2024, 1, 1, 12, 5, 0), None),
         ("c", None, 99.0)],
        "order_id STRING, timestamp TIMESTAMP, order_value DOUBLE")
    out = {r.window_start: r for r in oe.order_window_metrics(events).collect()}
    first, second = out[dt.datetime(2024, 1, 1, 12, 0)], out[dt.datetime(2024, 1, 1, 12, 5)]
    assert (first.order_count, first.avg_order_value) == (1, 15.0)
    assert (second.order_count, second.avg_order_value) == (1, None)
    assert second.window_end == dt.datetime(2024, 1, 1, 12, 10)
    assert len(out) == 2


def _late(spark, rows, num_ranges):
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, order_id STRING, "
                                     "event_time TIMESTAMP, broker_time TIMESTAMP")
    return {(r.partition, r.offset): r.lateness_seconds
            for r in oe.late_events(df, 600.0, num_ranges).collect()}


def test_late_events_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows, t = [], T0
    for i in range(400):
        t += dt.timedelta(seconds=rng.randint(0, 120))
        lag = rng.choice([0, 0, 0, 30, 700, 3600, None])
        event = None if lag is None else t - dt.timedelta(seconds=lag)
        rows.append((i % 3, i, f"o{i}", event, t))
    rows.append((0, 1000, "same-time", t - dt.timedelta(hours=2), t))
    expected, seen = {}, None
    for p, o, _, event, broker in sorted(rows, key=lambda r: (r[4], r[0], r[1])):
        if event is None:
            continue
        if seen is not None and (seen - event).total_seconds() > 600:
            expected[(p, o)] = (seen - event).total_seconds()
        seen = event if seen is None else max(seen, event)
    for n in (1, 3, 8):
        got = _late(spark, rows, n)
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_first_deliveries_keep_earliest_copy(spark):
    rows = [(None, b"v", "order_events", 1, 5, T0 + dt.timedelta(seconds=2), 0),
            (None, b"v", "order_events", 0, 9, T0 + dt.timedelta(seconds=1), 0),
            (b"", b"v", "order_events", 0, 1, T0 + dt.timedelta(seconds=3), 0),
            (None, None, "order_events", 0, 2, T0, 0),
            (None, None, "order_events", 0, 3, T0 + dt.timedelta(seconds=9), 0)]
    out = sorted((r.partition, r.offset) for r in
                 oe.first_deliveries(spark.createDataFrame(rows, RECORD_DDL)).collect())
    assert out == [(0, 1), (0, 2), (0, 9)]


def test_latest_state_is_order_independent(spark):
    ddl = "order_id STRING, status STRING, landed_at TIMESTAMP"
    rows = [("o1", "placed", T0), ("o1", "delivered", T0 + dt.timedelta(hours=1)),
            ("o1", "delivered", T0 + dt.timedelta(hours=1)), ("o2", "a", T0), ("o2", "b", T0)]
    first = oe.latest_state(spark.createDataFrame(rows, ddl)).orderBy("order_id").collect()
    again = oe.latest_state(spark.createDataFrame(rows[::-1] + rows, ddl)).orderBy("order_id").collect()
    assert first == again
    assert [r.status for r in first] == ["delivered", "b"]
    assert first[0].asDict() == {"order_id": "o1", "status": "delivered",
                                 "landed_at": T0 + dt.timedelta(hours=1)}



def test_only_one_complete_json_object_is_accepted(spark):
    """Broken payloads, made up for this test, in both decoders."""
    from plateflow.functions.json_objects import with_whole_object
    good = ['{"order_id":"a"}', ' {"order_id":"a", "more":{"x":[1]}}\n']
    bad = ['{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"} junk}', "{'order_id':'a'}", '{"order_id":"a"',
           '{"order_id":"a"},"complete":1,"x":{}', '["a"]', 'null', '', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r.p and r.p.order_id for r in with_whole_object(rows, "p", rows.t, "order_id: STRING").collect()]
    assert got == ["a"] * len(good) + [None] * len(bad)


def test_each_payload_is_parsed_once(spark, sf_small):
    from plateflow.plans import events, feed
    for job in (events.order_event_decode, events.order_window_metrics, events.order_value_anomalies, feed.restaurant_feed):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        scans = plan.count("Relation [")
        assert 1 <= plan.count("from_json") <= scans, (job.__name__, plan)
