"""Geodesic distance and nearest-driver matching against brute force."""

from __future__ import annotations

import datetime as dt
import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from plateflow.functions.geodesic import geodesic_km, vincenty_km
from plateflow.operators import matching, nearest
from plateflow.operators.matching import assign_drivers, nearest_drivers, nearest_drivers_at_request

PICKUP_DDL = ("order_id STRING, restaurant_id STRING, restaurant_lat DOUBLE, "
              "restaurant_lon DOUBLE, requested_at TIMESTAMP")
DRIVER_DDL = ("driver_id BIGINT, driver_lat DOUBLE, driver_lon DOUBLE, city_id INT, "
              "vehicle STRING, status STRING, last_ping_at TIMESTAMP")
T = dt.datetime(2024, 12, 1)


def test_known_distances():
    got = vincenty_km([0, 0, 0, 0, 0, 10], [0, 0, 0, 0, 179.5, 20],
                      [0, 0, 1, 90, 0, 10], [0, 1, 0, 0, -179.5, 20])
    assert got == pytest.approx([0, 111.319491, 110.574389, 10001.965729, 111.319491, 0],
                                abs=1e-6)


def test_nearly_opposite_points():
    got = vincenty_km([0, 0, 0, 90, 30, 0.5], [0, 0, 0, 0, 0, 179.7], [0.5, 0.5, 0, -90, -30, 0],
                      [179.7, 179.5, 180, 0, 180, 0])
    assert got == pytest.approx([19944.127421, 19936.288579, 20003.931459, 20003.931459, 20003.931459,
                                 19944.127421], abs=1e-5)


def test_symmetric():
    a = vincenty_km([12.9, -33.9], [77.6, 151.2], [13.1, -33.8], [77.5, 151.0])
    b = vincenty_km([13.1, -33.8], [77.5, 151.0], [12.9, -33.9], [77.6, 151.2])
    assert np.allclose(a, b, rtol=1e-12)


def test_geodesic_column_nulls_invalid_points(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0),
                                (91.0, 0.0, 0.0, 1.0), (0.0, 181.0, 0.0, 1.0),
                                (float("nan"), 0.0, 0.0, 1.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    out = [r[0] for r in df.select(geodesic_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert out[0] == pytest.approx(111.319491, abs=1e-6) and out[1:] == [None] * 4


def _pickups(spark, points):
    return spark.createDataFrame([(f"o{i}", "r", lat, lon, T) for i, (lat, lon) in enumerate(points)],
                                 PICKUP_DDL)


def _drivers(spark, points, start=1):
    return spark.createDataFrame([(start + i, lat, lon, 1, "bike", "available", T)
                                  for i, (lat, lon) in enumerate(points)], DRIVER_DDL)


def _pairs(df):
    return sorted((r.order_id, r.driver_id) for r in df.collect())


def test_ellipsoid_picks_other_driver_than_sphere(spark):
    out = nearest_drivers(_pickups(spark, [(0.0, 0.0)]), _drivers(spark, [(0.0, 1.0), (1.003, 0.0)]))
    rows = out.collect()
    assert [r.driver_id for r in rows] == [2] and rows[0].distance == pytest.approx(110.906, abs=1e-3)


def test_ties_none_and_far_drivers(spark):
    drivers = _drivers(spark, [(10.0, 10.0), (10.0, 10.0), (50.0, 50.0)])
    out = nearest_drivers(_pickups(spark, [(10.01, 10.0), (None, 1.0), (95.0, 0.0)]), drivers)
    assert _pairs(out) == [("o0", 1), ("o0", 2)]
    first = nearest_drivers(_pickups(spark, [(10.01, 10.0)]), drivers, ties="first")
    assert _pairs(first) == [("o0", 1)]
    empty = drivers.where("driver_id < 0")
    assert nearest_drivers(_pickups(spark, [(1.0, 1.0)]), empty).count() == 0
    far = nearest_drivers(_pickups(spark, [(-40.0, -170.0)]), _drivers(spark, [(60.0, 20.0)]))
    assert _pairs(far) == [("o0", 1)]


def test_antimeridian_neighbours(spark):
    out = nearest_drivers(_pickups(spark, [(-17.0, 179.99)]),
                          _drivers(spark, [(-17.0, -179.99), (-17.0, 179.5)]))
    assert _pairs(out) == [("o0", 1)]


def _brute(pickups, drivers):
    exp = set()
    d_lat = np.array([d[0] for d in drivers])
    d_lon = np.array([d[1] for d in drivers])
    for i, (lat, lon) in enumerate(pickups):
        dist = vincenty_km(np.full(len(drivers), lat), np.full(len(drivers), lon), d_lat, d_lon)
        for j in np.flatnonzero(dist == dist.min()):
            exp.add((f"o{i}", int(j) + 1))
    return sorted(exp)


coord = st.tuples(st.floats(-60, 60).map(lambda v: round(v, 3)),
                  st.floats(-179.9, 179.9).map(lambda v: round(v, 3)))


@settings(max_examples=8, deadline=None)
@given(pickups=st.lists(coord, min_size=1, max_size=12),
       drivers=st.lists(coord, min_size=1, max_size=12))
def test_grid_equals_brute_force(spark, pickups, drivers):
    got = _pairs(nearest_drivers(_pickups(spark, pickups), _drivers(spark, drivers)))
    assert got == _brute(pickups, drivers)


def test_city_scale_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    pickups = [(float(12.9 + a), float(77.6 + b)) for a, b in rng.normal(0, 0.05, (60, 2))]
    pickups += pickups[:10]  # shared restaurant coordinates
    drivers = [(float(12.9 + a), float(77.6 + b)) for a, b in rng.normal(0, 0.05, (40, 2))]
    drivers += drivers[:3]  # drivers sharing an exact position
    got = _pairs(nearest_drivers(_pickups(spark, pickups), _drivers(spark, drivers)))
    assert got == _brute(pickups, drivers)


def test_no_cartesian_product_in_plan(spark):
    out = nearest_drivers(_pickups(spark, [(1.0, 1.0)]), _drivers(spark, [(1.0, 1.1)]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def _greedy(pickups, drivers):
    """Shortest pairs first; ``pickups`` are (order, time, lat, lon) and ``drivers`` (id, lat, lon)."""
    pairs = []
    for order, at, lat, lon in pickups:
        dist = vincenty_km(np.full(len(drivers), lat), np.full(len(drivers), lon),
                           np.array([d[1] for d in drivers]), np.array([d[2] for d in drivers]))
        pairs += [(km, at, order, d[0]) for km, d in zip(dist, drivers)]
    taken, out = set(), {}
    for km, _, order, driver in sorted(pairs):
        if order not in out and driver not in taken:
            taken.add(driver)
            out[order] = driver
    return out


@pytest.mark.parametrize("n_pickups, n_drivers", [(150, 40), (40, 150), (60, 60), (0, 5), (5, 0)])
def test_assignment_takes_shortest_pairs_first(spark, n_pickups, n_drivers):
    rng = np.random.default_rng(n_pickups)

    def points(n):  # three towns, where many share a position
        known = [(float(10 + 7 * (k % 3) + a), float(20 + b)) for k, (a, b) in enumerate(rng.normal(0, .1, (40, 2)))]
        return [known[k] for k in rng.integers(0, 40, n)]
    places, spots = points(n_pickups), points(n_drivers)
    rows = [(f"o{i:03}", "r", *at, T + dt.timedelta(minutes=int(rng.integers(0, 9)))) for i, at in enumerate(places)]
    out = assign_drivers(spark.createDataFrame([*rows, ("bad", "r", 95.0, 0.0, T)], PICKUP_DDL), _drivers(spark, spots)).collect()
    expected = _greedy([(r[0], r[4], r[2], r[3]) for r in rows], [(i + 1, *at) for i, at in enumerate(spots)])
    assert len(out) == len({r.driver_id for r in out}) == min(n_pickups, n_drivers)
    assert {r.order_id: r.driver_id for r in out} == expected


def test_drivers_at_request_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 12, 1, 11, 50)
    at = lambda hours: start + dt.timedelta(microseconds=int(rng.integers(0, hours * 3600)) * 10 ** 6 + int(rng.integers(0, 3)))
    place = lambda: (float(rng.choice([12.9, 12.95, 40.0, -12.0]) + rng.integers(0, 5) / 100), float(77.6 + rng.integers(0, 5) / 100))
    pings = [(int(rng.integers(1, 25)), at(5), *place()) for _ in range(500)]
    pings = list({(d, t): (d, t, *p) for d, t, *p in pings}.values())
    pings += pings[:20] + [(1, at(5), None, 77.0), (2, at(5), 95.0, 77.0)]
    pickups = [(f"o{i}", "r", *place(), at(6)) for i in range(150)] + [("none", "r", None, 1.0, start)]
    expected = set()
    for order, _, lat, lon, moment in pickups[:-1]:
        latest = {}
        for d, t, *p in pings:
            if p[0] is not None and p[0] <= 90 and dt.timedelta(0) <= moment - t <= dt.timedelta(minutes=30):
                latest[d] = max(latest.get(d, (t, *p)), (t, *p))
        if latest:
            dist = vincenty_km(*[np.full(len(latest), v) for v in (lat, lon)], *np.array([v[1:] for v in latest.values()]).T)
            expected |= {(order, d, t[0]) for (d, t), km in zip(latest.items(), dist) if km == dist.min()}
    out = nearest_drivers_at_request(spark.createDataFrame(pickups, PICKUP_DDL), spark.createDataFrame(
        pings, "driver_id BIGINT, ping_at TIMESTAMP, driver_lat DOUBLE, driver_lon DOUBLE")).collect()
    assert {(r.order_id, r.driver_id, r.ping_at) for r in out} == expected and len(out) == len(expected)


def test_pings_are_kept_once_however_long_they_hold(spark, monkeypatch):
    """A ping that several requests may use over half an hour is one target, not one per slot of time."""
    kept, search = [], matching.nearest_candidates
    monkeypatch.setattr(matching, "nearest_candidates",
                        lambda points, targets, *rest, **more: kept.append(targets.count()) or search(points, targets, *rest, **more))
    pickups = [(f"o{m}", "r", 12.9, 77.6, T + dt.timedelta(minutes=m)) for m in range(-1, 33, 4)]
    out = nearest_drivers_at_request(spark.createDataFrame(pickups, PICKUP_DDL), spark.createDataFrame(
        [(1, T, 12.9, 77.7)], "driver_id BIGINT, ping_at TIMESTAMP, driver_lat DOUBLE, driver_lon DOUBLE")).collect()
    assert {r.order_id for r in out} == {f"o{m}" for m in range(3, 31, 4)} and kept == [1]


def test_pings_are_written_once_with_all_cube_sizes(spark, monkeypatch):
    """The search holds one row per ping, not one per ping and cube size; repeated pings and those without driver count once."""
    written, write = [], nearest.written_table
    monkeypatch.setattr(nearest, "written_table", lambda df, name: written.append(write(df, name)) or written[-1])
    pings = [(d, T, 12.9, 77.0 + (d or 9) / 10) for d in (1, 2, 3, None)] * 2
    out = nearest_drivers_at_request(_pickups(spark, [(12.9, 77.31), (12.9, 77.89)]), spark.createDataFrame(
        pings, "driver_id BIGINT, ping_at TIMESTAMP, driver_lat DOUBLE, driver_lon DOUBLE")).collect()
    assert {(r.order_id, r.driver_id) for r in out} == {("o0", 3), ("o1", None)} and len(out) == 2
    assert [t.count() for t in written] == [4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_brute_force(spark, folder):
    import os
    from plateflow.plans import dispatch
    from plateflow.sources.tables import read_source
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pickups = read_source(spark, source, "pickup_requests").toPandas()
    drivers = read_source(spark, source, "drivers").toPandas()

    def valid(lat, lon):
        return lat.notna() & lon.notna() & np.isfinite(lat) & np.isfinite(lon) \
            & lat.between(-90, 90) & lon.between(-180, 180)
    pickups = pickups[valid(pickups.restaurant_lat, pickups.restaurant_lon)]
    drivers = drivers[valid(drivers.driver_lat, drivers.driver_lon)]
    expected = set()
    for row in pickups.itertuples():
        dist = vincenty_km(np.full(len(drivers), row.restaurant_lat),
                           np.full(len(drivers), row.restaurant_lon),
                           drivers.driver_lat.to_numpy(), drivers.driver_lon.to_numpy())
        for driver in drivers.driver_id.to_numpy()[dist == dist.min()]:
            expected.add((row.order_id, int(driver)))
    got = {(r.order_id, r.driver_id) for r in dispatch.nearest_driver(spark, source).collect()}
    assert got == expected
    first = {r.order_id: r.driver_id for r in dispatch.nearest_driver_first(spark, source).collect()}
    assert first == {o: min(d for oo, d in expected if oo == o) for o, _ in expected}
    load = {r.driver_id: r.order_count for r in dispatch.driver_order_load(spark, source).collect()}
    assert sum(load.values()) == len(expected)
