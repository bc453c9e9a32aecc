"""Restaurant search responses flattened to rows, and the long-form completeness report.

The response payloads below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime as dt
from plateflow.sources.feed import restaurant_feed_rows

T = dt.datetime(2024, 12, 1, 9)


def _rows(spark, payloads, city=1):
    df = spark.createDataFrame([(city, T, p) for p in payloads],
                               "city_id INT, fetched_at TIMESTAMP, payload STRING")
    return [(r.restaurant_id, r.name, r.cuisines) for r in restaurant_feed_rows(df).collect()]


def test_feed_shapes(spark):
    out = _rows(spark, [
        '{"restaurant": {"R": {"res_id": 20000028}, "name": "Varras Bakery", "cuisines": "thai", "menu": [1, 2]}}',
        '{"restaurant": {"R": {"res_id": "A-7"}, "name": "Zoë 李", "cuisines": null}}',
        '{"restaurant": {"name": "No Id", "cuisines": "poke"}}',
        '{"restaurant": {"R": {"res_id": 5}}}',
        '{"restaurants": [{"restaurant": {"R": {"res_id": 1}, "name": "x"}}]}',
        '{"restaurant": {"R": {"res_id": 9}, "name": "Cut',
        '[1, 2]',
        None,
        '  {"restaurant": {"R": {"res_id": 10}, "name": " padded "}}  ',
    ])
    assert out == [("20000028", "Varras Bakery", "thai"), ("A-7", "Zoë 李", None),
                   (None, "No Id", "poke"), ("5", None, None), (None, None, None),
                   (None, None, None), (None, None, None), (None, None, None),
                   ("10", " padded ", None)]


def test_feed_city_selection(spark):
    df = spark.createDataFrame(
        [(1, T, '{"restaurant": {"R": {"res_id": 1}}}'), (2, T, '{"restaurant": {"R": {"res_id": 2}}}')],
        "city_id INT, fetched_at TIMESTAMP, payload STRING")
    assert [r.restaurant_id for r in restaurant_feed_rows(df, city_id=2).collect()] == ["2"]
