"""Similar restaurants against counting by hand, and without a shuffle of all pairs."""

from __future__ import annotations

import random
import re

from plateflow.operators import orders


def test_a_guest_of_very_many_restaurants_adds_no_shuffled_pairs(spark, monkeypatch, capsys):
    monkeypatch.setattr(orders, "VISITS_PER_BLOCK", 50)
    rng = random.Random(5)
    visits = {("everywhere", f"r{i}") for i in range(120)} | {(f"c{i % 60}", f"r{rng.randrange(120)}") for i in range(400)}
    rows = [(r, c) for c, r in sorted(visits)] * 2 + [(None, "c1"), ("r1", None)]
    similar = orders.similar_restaurants(spark.createDataFrame(rows, "restaurant_id string, customer_id string"), k=3)
    guests: dict[str, set] = {}
    for c, r in visits:
        guests.setdefault(r, set()).add(c)
    expected = set()
    for a in guests:
        best = sorted((-len(guests[a] & guests[b]) / len(guests[a] | guests[b]), b) for b in guests if b != a)[:3]
        expected |= {(a, i + 1, b, len(guests[a] & guests[b]), -s) for i, (s, b) in enumerate(best)}
    assert {tuple(r) for r in similar.collect()} == expected
    similar.explain()
    shuffled_by = re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert not any("restaurant_id" in keys or "other" in keys for keys in shuffled_by)


def test_each_visit_is_shuffled_once(spark, monkeypatch, capsys):
    """Repeats go with the shuffle that brings a customer's visits together; ties follow the restaurants' ids."""
    write = orders.written_table
    monkeypatch.setattr(orders, "written_table", lambda frame, name: frame.explain() or write(frame, name))
    rows = [(r, "c1") for r in ("b", "a", "é", "B", "b")] + [("alone", "c2"), ("a", None), (None, None)]
    frame = spark.createDataFrame(rows, "restaurant_id string, customer_id string")
    similar = orders.similar_restaurants(frame)
    ids = ["B", "a", "b", "é"]
    assert sorted(map(tuple, similar.collect())) == [
        (r, i, other, 1, 1.0) for r in ids for i, other in enumerate([x for x in ids if x != r], 1)]
    similar.explain()
    shuffled_by = re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert sum("customer_id" in keys for keys in shuffled_by) == 1
    assert orders.similar_restaurants(frame.limit(0)).count() == 0
