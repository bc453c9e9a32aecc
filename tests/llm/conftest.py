"""Small documents, made up for these tests, with nulls, repeats, clashing columns and long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, node long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["an", "to", "re", "li", "mo", "ka", "su"]) for _ in range(rng.randint(1, 4)))
    out: dict[int, str | None] = {i: " ".join(word() for _ in range(rng.randint(30, 80))) for i in range(60)}
    for i in range(60, 90):  # near and exact copies
        words = out[i % 5].split()
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(len(words))] = word()
        out[i] = " ".join(words)
    out |= {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "one", 95: "Two  words,\n\nthen  more", 96: "é " * 9000}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", None, 1.0, "k", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
