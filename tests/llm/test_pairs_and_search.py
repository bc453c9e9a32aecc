"""Near duplicates and top-k search against brute force; URL rules and licence sentences by example."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from plateflow.llm import licenses, near_duplicates, top_k, url_filter
from plateflow.llm.components import components


def _brute_components(texts, size):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    low = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return low, {i: len(s) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(documents, texts):
    low, sizes = _brute_components(texts, 4)
    rows = near_duplicates.near_duplicates(documents, shingle_words=4).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in rows} == {i: (low[i], sizes[i]) for i in texts}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_nothing_and_without_id(spark, nothing):
    assert near_duplicates.near_duplicates(nothing).count() == 0
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows.collect()) == [(0, None, True), (1, 1, True)]


def test_index_keys_find_every_pair_within_the_distance(spark):
    rng = np.random.default_rng(0)
    pairs = []
    for _ in range(200):
        a = rng.integers(0, 1 << 16, near_duplicates.SYMBOLS, dtype=np.uint16)
        b = a.copy()
        b[rng.choice(near_duplicates.SYMBOLS, near_duplicates.MAX_ERRORS, replace=False)] += 1
        pairs.append((bytearray(a.tobytes()), bytearray(b.tobytes())))
    frame = spark.createDataFrame(pairs, "a binary, b binary")
    rows = frame.select(near_duplicates.index_keys(frame.a).alias("a"), near_duplicates.index_keys(frame.b).alias("b"))
    assert all(set(r.a) & set(r.b) for r in rows.collect())


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(6)
    for size in (0, 3, 100, 5000):
        a = rng.integers(0, 1 << 62, size)
        b = np.concatenate([a[size // 5:], rng.integers(0, 1 << 62, size // 4)])
        bits = [np.unpackbits(near_duplicates.parity_bits(s).view(np.uint8)) for s in (a, b)]
        assert (bits[0] != bits[1]).sum() <= len(np.setxor1d(a, b))


def test_group_of_loosely_similar_texts(spark, monkeypatch):
    """Copies with changes of their own: few are similar to each other, and hardly any other pair meets in full."""
    rng = random.Random(2)
    met, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: met.append(pairs.count()) or confirmed(pairs, *rest))
    source = [f"w{i}" for i in range(150)]
    for size in (60, 240):
        texts = {}
        for i in range(size):
            words = list(source)
            for at in rng.sample(range(150), 5):
                words[at] = rng.choice(["x", "y"])
            texts[i] = " ".join(words)
        rows = near_duplicates.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 4).collect()
        sets = {i: {tuple(t.split()[k:k + 4]) for k in range(147)} for i, t in texts.items()}
        low = dict(zip(texts, texts))
        for _ in range(9):
            for a in texts:
                for b in range(a):
                    if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                        low[a] = low[b] = min(low[a], low[b])
        assert {r.doc_id: r.component_id for r in rows} == low
        to_leaders, among_members = met[-2:]
        # one leader per key at most, and next to no comparisons that grow with the square of the group
        assert to_leaders <= near_duplicates.SYMBOLS * size and among_members <= size


def test_members_of_large_buckets_meet_in_blocks(spark, monkeypatch):
    """Short texts around a common line: blocks of a few members give the links that comparing all pairs gives."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    rng, line = random.Random(5), " ".join(f"w{i}" for i in range(40))
    texts = {i: f"{line} " + " ".join(rng.choice("abc") for _ in range(rng.randrange(4, 16))) for i in range(150)}
    rows = near_duplicates.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == _brute_components(texts, 4)[0]


def test_rows_of_a_large_component_are_not_repeated(spark, monkeypatch):
    """A large linked group beside a few others gives about one row per member, and still meets all of them."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    rows = [(1, node, 100, 0, 0 if node < 400 else node) for node in range(405)] + [(2, node, 100, 0, 7) for node in range(50)]
    members = spark.createDataFrame(rows, "key long, node long, n_shingles long, own long, component long")
    met = near_duplicates._in_blocks(members).collect()
    assert len(met) <= 400 + 5 * 400 / 8
    blocks = defaultdict(set)
    for r in met:
        blocks[r.key, r.low, r.high].add(r.node)
    pairs = {(a, b) for block in blocks.values() for a in block for b in block if a < b}
    assert {key for key, *_ in blocks} == {1} and pairs >= {(a, b) for b in range(400, 405) for a in range(b)}


def test_members_that_fit_nobody_stay_out(spark):
    """Exactly the members whose sizes and own shingles allow a link to another component are compared."""
    rng = random.Random(9)
    rows = [(key, 100 * key + i, n := rng.randrange(80, 130), rng.randrange(n // 4), rng.randrange(3)) for key in range(40) for i in range(4)]
    members = spark.createDataFrame(rows, "key long, node long, n_shingles long, own long, component long")
    kept = {r.node for r in near_duplicates._open_members(members, 80).collect()}
    most = lambda x, y: min(x[2] - x[3], y[2] - y[3])
    able = {x[1] for x in rows for y in rows if x[0] == y[0] and x[4] != y[4] and 100 * most(x, y) >= 80 * (x[2] + y[2] - most(x, y))}
    assert able and kept == able and len(able) < len(rows)


def test_pairs_within_blocks(monkeypatch):
    """Only pairs of one block, of different components and near parities come out, however the work is cut."""
    monkeypatch.setattr(near_duplicates, "PAIRS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    kinds = rng.integers(-2**63, 2**63 - 1, (3, near_duplicates.PARITY_BITS // 64))
    blocks = [[{"node": 100 * b + i, "component": int(rng.integers(4)), "n_shingles": 50, "own": 0, "kind": int(rng.integers(3))}
               for i in range(size)] for b, size in enumerate((9, 1, 2, 14))]
    expected = {(x["node"], y["node"]) for block in blocks for x in block for y in block
                if x["node"] < y["node"] and x["component"] != y["component"] and x["kind"] == y["kind"]}
    number = pa.int64()
    member = pa.struct([*[(c, number) for c in ("node", "component", "n_shingles", "own")], ("parity", pa.list_(number))])
    members = pa.array([[{**x, "parity": kinds[x["kind"]].tolist()} for x in block] for block in blocks], pa.list_(member))
    out = near_duplicates._near_members(80)(iter([pa.RecordBatch.from_arrays([members], ["members"])]))
    found = [(r["a"], r["b"]) for batch in out for r in batch.to_pylist()]
    assert expected and set(found) == expected and len(found) == len(expected)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_top_k_equals_brute_force_with_ties_and_nulls(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(150)] + [(150, None), (None, [1] * 6), (200, [0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, parts array<bigint>")
    got = {}
    for r in top_k.top_k(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    real = {i: np.array(v) for i, v in rows if i is not None and v is not None}
    assert got == {q: [(s, i) for s, i in sorted(((int(real[q] @ v), i) for i, v in real.items() if i != q),
                                                 key=lambda x: (-x[0], x[1]))[:5]] for q in (0, 50, 100, 200)}
    assert top_k.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_of_a_block_are_searched_together(monkeypatch):
    """One pass over a block serves many queries, also with short and empty vectors, zeros and repeated ids."""
    passes, search = [], top_k.best_in_block
    monkeypatch.setattr(top_k, "best_in_block", lambda *block: passes.append(1) or search(*block))
    rng = np.random.default_rng(4)
    ids = [i % 650 for i in range(700)]
    for scale in (1, 10 ** 7):  # the larger products are not exact as floats
        rows = [[int(x) * scale for x in rng.geometric(0.1, 3) * rng.integers(-1, 2, 3)][:i % 4] for i in range(700)]
        passes.clear()
        block = pa.table({"vec_id": pa.array(ids, pa.int64()), "parts": pa.array(rows, pa.list_(pa.int64()))})
        found = top_k._search(5)((), block, block.slice(0, 100)).to_pylist()
        for query, mine in zip(ids, rows[:100]):
            scored = [(-sum(a * b for a, b in zip(mine, other)), i) for i, other in zip(ids, rows) if i != query]
            assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == query] == sorted(scored)[:5]
        assert len(passes) == 2


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.com/de/?x", "http://x.net", "http://x.net/?q", "http://w.org/fr/a#b",
            "http://myexample.com/de/1", "no address", "", None, "http://x.net/a://b.org/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "rule string, action string")
    got = {r.page_id: (r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict)
           for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.com", "/de/", "example.com/de/", "block"),
        2: ("x.net", "", None, "allow"), 3: ("x.net", "/", "net/", "block"), 4: ("w.org", "/fr/a", "org/fr/", "allow"),
        5: ("myexample.com", "/de/1", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("x.net", "/a://b.org/fr/", "net/", "block")}


def test_filter_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    cascade = url_filter.FilterCascade(universe.where("key % 7 = 0"), universe)
    assert universe.where(cascade.has(universe.key) != (universe.key % 7 == 0)).count() == 0


def test_licenses_need_their_sentences_in_order(spark, nothing):
    grant, copy = licenses.SENTENCES["apache-2-grant"], licenses.SENTENCES["apache-2-copy"]
    rows = [(1, f"Hello there. {grant} {copy}\nBye."), (2, f"{copy}\n{grant}"), (3, "RELEASED under the MIT license!\nx"),
            (4, None), (5, ""), (6, "Released under the MIT Licenses.")]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: [], 3: ["MIT"], 4: [], 5: [], 6: []}
    assert licenses.scan_licenses(nothing).count() == 0


APACHE = """Copyright 2020 The Authors
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    https://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def _licenses(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licenses for r in sorted(rows, key=lambda r: r.doc_id)]


def test_licenses_wrapped_over_lines_and_in_comments(spark):
    marks = ["", "# ", " * ", "// ", "dnl ", "REM "]
    texts = ["\n".join(mark + line for line in notice.split("\n")) for notice in (APACHE, GPL, MIT) for mark in marks]
    assert _licenses(spark, texts) == [[x] for x in ("Apache-2.0", "GPL-3.0-or-later", "MIT") for _ in marks]
    assert _licenses(spark, ["Not licensed under the MIT License.", "Licensed under the MIT\nLicense or another", "! " * 50000]) == [[]] * 3


def test_licenses_of_other_standard_notices(spark):
    bsd = """Copyright (c) 2020, Some Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    disclaimer = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL"""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    lgpl = GPL.replace("This program", "This library").replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1")
    reserved = "All rights reserved"
    assert _licenses(spark, [bsd + disclaimer, bsd + names + disclaimer, mpl, mit, lgpl, GPL.replace("GNU General", "GNU Affero General"),
                             "Some words.\nAll rights reserved.\nMore."]) == [
        [reserved, "BSD-2-Clause"], [reserved, "BSD-3-Clause"], ["MPL-2.0"], ["MIT"], ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], [reserved]]
