"""Form counts against a plain version, and what the chosen cutoffs promise."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest

from plateflow.llm.quality_rules import FALSE_REJECTION, apply_quality_rules, binomial_tail

_WORD = r"[^\x20\x09-\x0D]+"


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(_WORD, text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(_WORD, line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_counts_equal_a_plain_version(spark, documents, texts, nothing):
    rng = random.Random(8)
    more = {1000 + i: "".join(rng.choice("aab \n\t#é<\r\x85") for _ in range(rng.randint(0, 400))) for i in range(300)}
    more[2000] = "a b c\n" * 30_000
    extra = spark.createDataFrame([(i, t) for i, t in more.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    judged = apply_quality_rules(documents.unionByName(extra, allowMissingColumns=True), labels).collect()
    assert len(judged) == len(texts) + len(more)
    for r in judged:
        plain = _plain((texts | more)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain
        assert r.kept == (not r.base_failed)  # one label proves nothing
    assert apply_quality_rules(nothing, labels).count() == 0


def test_tail_equals_the_exact_sum():
    for k, n, share in [(0, 10, .1), (3, 50, .05), (40, 60, .5), (0, 0, .2)]:
        exact = sum(comb(n, i) * share ** i * (1 - share) ** (n - i) for i in range(k + 1))
        assert binomial_tail(k, n, share) == pytest.approx(exact)


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(9000):
        lang, bad = ("en", "de", None)[i % 100 // 49], rng.random() < .1  # the third language is rare
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(60)]
        if bad:
            words = [w + "$$$" for w in words]
        elif rng.random() < .01:
            words[0] = "$" * 40
        rows.append((i, lang, " ".join(words)))
        labels.append((i, int(not bad)))
    # every second document is labelled; the others show how the cutoffs carry over
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, lang string, text string"),
                                 spark.createDataFrame(labels[::2], "doc_id long, quality int")).collect()
    truth = dict(labels)
    for stratum in ("en", "de", ""):
        unseen = [r for r in judged if r.stratum == stratum and r.doc_id % 2]
        good, bad = ([r.kept for r in unseen if truth[r.doc_id] == q] for q in (1, 0))
        assert good.count(False) <= FALSE_REJECTION * len(good)
        assert all(bad) if stratum == "" else not any(bad)  # too few labels for a proof keep everything


def test_every_label_counts_towards_a_proof(spark):
    # made-up texts of one rare language; most labels belong to documents that are not in the table
    rows = spark.range(4000).selectExpr("id as doc_id", "'fo' as lang", "array_join(transform(sequence(1, 60), "
                                        "i -> concat('w', i, if(id % 10 = 0, '$$$', ''))), ' ') as text")
    labels = spark.range(400_000).selectExpr("id as doc_id", "int(id % 10 > 0) as quality")
    judged = apply_quality_rules(rows, labels)
    assert judged.where("kept").count() == 3600 and judged.where("kept and doc_id % 10 = 0").isEmpty()
