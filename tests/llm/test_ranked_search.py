"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np

from plateflow.llm import ranked_search as rs


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _plain(documents: list[tuple], queries: dict, k: int) -> dict:
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in queries.items():
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r + 1): (i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])}
    return out


def test_search_equals_scores_of_all_documents(spark, documents, texts, nothing, monkeypatch):
    queries = {1: texts[3], 2: "An. to?TO re-re", 3: None, 4: "?!", 5: "absent", 6: "É é", 7: texts[5][:60] + " " + texts[9]}
    asked = spark.createDataFrame([*queries.items(), (1, texts[3])], "item_id long, text string")
    plain = _plain(list(texts.items()), queries, 10)
    for block_terms in (rs.BLOCK_TERMS, 20):
        monkeypatch.setattr(rs, "BLOCK_TERMS", block_terms)
        found = rs.ranked_search(documents.repartition(3), asked).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == plain and len(found) == len(plain)
    assert rs.ranked_search(nothing, asked).count() == 0
    assert rs.ranked_search(documents, asked.where("false")).count() == 0


def test_reading_stops_early_with_all_ties():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size = int(rng.integers(1, 400))
        lists, totals = [], np.zeros(size, np.int64)
        for _ in range(rng.integers(1, 6)):
            rows = rng.permutation(size)[:rng.integers(1, size + 1)]
            added = np.sort(rng.integers(1, 9, len(rows)) ** 3)[::-1]
            totals[rows] += added
            lists.append((rows, added))
        found, scores = rs.best_by_intervals(lists, size, 5, pace=2)
        kth = max(1, np.sort(totals)[::-1][min(5, size) - 1])
        assert found.tolist() == np.flatnonzero(totals >= kth).tolist()
        assert scores.tolist() == totals[found].tolist()
    assert rs._sums(np.array([0, 0]), np.array([2 ** 60, 1]), 1).tolist() == [2 ** 60 + 1]
