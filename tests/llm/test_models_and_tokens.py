"""Token store and packing by exact round trips; models by held-out results or brute force."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plateflow.llm import decontamination, packing, quality, token_store, toxicity
from plateflow.llm.tokens import TextEncoder, read_tokenizer
from plateflow.session import new_run_dir


def _ids(name, texts, end):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(name))
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for i, t in texts.items()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_plain_tokenizer(name):
    content = read_tokenizer(name)
    rng, plain, encoder = random.Random(7), Tokenizer.from_buffer(content), TextEncoder(content)
    marks = ["\u0130", "a\u0301", "e", "\u0301", ",", ".", "!?", "_", "<", "\u0338", "'s", "'", "ll", " ", " ", " ", "\n", "\n\n",
             "\t", "\u00a0", "\u2028", "\x00", "\x1f", "1", "23", "\u4e2d", "\U0001f600", "\ufb01", "Word", "word",
             "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 12))) for _ in range(6000)] + ["", " x\n", "y" * 99]
    for part in (texts[:3000], texts[3000:]):  # the second batch meets remembered pieces
        bounds, ids = encoder.encode(pa.array(part))
        for text, start, end in zip(part, bounds, bounds[1:]):
            assert ids[start:end].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_store_returns_every_document(spark, documents, texts, nothing):
    path = new_run_dir(spark, "test-store")
    token_store.write_token_store(documents, path, read_tokenizer("byte_bpe_50k.json"), end_id=2)
    got, start = {r.doc_id: r for r in token_store.read_checksums(spark, path, documents).collect()}, 0
    for i, ids in sorted(_ids("byte_bpe_50k.json", texts, 2).items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    unknown = spark.createDataFrame([(10 ** 6,), (None,)], "doc_id long")
    assert token_store.read_checksums(spark, path, unknown).count() == 0
    empty = new_run_dir(spark, "test-store")
    token_store.write_token_store(nothing, empty, read_tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_store.read_checksums(spark, empty, documents).count() == 0


def test_hash_function_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(token_store.hash_slots(keys, *token_store.hash_levels(keys))) == list(range(len(keys)))


@pytest.mark.parametrize("max_tokens", [64, 2048])
def test_packing_holds_every_id_once(documents, texts, nothing, max_tokens):
    tokenizer = read_tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(documents, tokenizer, end_id=1, max_tokens=max_tokens, max_segments=4).collect()
    ids, reached, filled, segments = _ids("word_bpe_49k.json", texts, 1), Counter(), Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
        reached[r.doc_id] += r.length
    assert reached == {i: len(x) for i, x in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        segments[r.sequence_id] += 1
    assert all(n <= max_tokens and n.bit_count() == 1 for n in filled.values())
    assert max(segments.values()) <= 4
    assert packing.pack_documents(nothing, tokenizer, end_id=1).count() == 0


def test_sequences_keep_all_three_limits():
    rng = np.random.default_rng(3)
    for limits in [(512, 16, 200), (512, 4, 512), (64, 64, 10)]:
        tokens = rng.integers(1, min(limits[0], limits[2]) + 1, 700)
        losses = rng.integers(0, tokens + 1)
        sequences, reached = packing.fill_sequences(tokens, losses, limits), np.zeros(700, np.int64)
        for sequence in sequences:
            silent = tokens - losses
            loss = sum(max(0, start + n - silent[i]) - max(0, start - silent[i]) for i, start, n in sequence)
            assert sum(n for _, _, n in sequence) <= limits[0] and len(sequence) <= limits[1] and loss <= limits[2]
            for i, start, n in sequence:
                assert reached[i] == start
                reached[i] += n
        assert (reached == tokens).all()
    full = packing.fill_sequences(np.full(4000, 100), np.full(4000, 100), (2048, 128, 2048))
    assert len(full) == -(-4000 * 100 // 2048)


def test_models_separate_held_out_documents(spark, sf_mid):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    verdicts = [(r.accepted, labels[r.doc_id].quality) for r in quality.document_quality(spark, sf_mid).collect() if r.doc_id in labels]
    assert np.mean([a == (q == 1) for a, q in verdicts if q is not None]) > 0.95
    scores = [(r.predicted, labels[r.doc_id].toxic) for r in toxicity.document_toxicity(spark, sf_mid).collect()
              if r.held_out and r.doc_id in labels and labels[r.doc_id].toxic is not None]
    assert np.mean([p == t for p, t in scores]) > 0.9


def test_models_take_odd_rows_and_no_labels(spark, documents, texts, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores, accepted = (f(documents, labels) for f in (quality.classify_quality, quality.accepted_documents))
    assert scores.count() == len(texts) and accepted.columns == documents.columns
    assert toxicity.score_toxicity(documents, labels).where("score between 0 and 1").count() == len(texts)
    assert quality.classify_quality(nothing, labels).count() == toxicity.score_toxicity(nothing, labels).count() == 0


def test_benchmark_passages_are_found_and_others_are_not(spark, documents, texts, nothing):
    item = "which river did the old miller cross before the winter storm took his bridge the answer is the Tamber"
    changed = item.replace("old miller", "aged miller").replace("storm took", "storms took")
    extra = spark.createDataFrame([(500, f"{texts[1]} {item}. {texts[2]}"), (501, f"{texts[3]}\n{changed}"), (502, texts[7])],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "a passage that no document of these has anywhere")],
                                      "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents.select("doc_id", "text").union(extra), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(500, 1), (501, 1)}
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_short_passage_that_a_third_of_all_documents_hold(spark):
    rng, item = np.random.default_rng(0), "which river did the miller cross it was the Tamber"
    rows = [(i, [f"w{k}" for k in rng.integers(0, 3000, 120)]) for i in range(90)]
    texts = [(i, " ".join([*words[:i], item, *words[i:]] if i % 3 == 0 else words)) for i, words in rows]
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(f"w{k}" for k in range(3000, 3030)))]
                                      + [(k, " ".join(f"w{x}" for x in rng.integers(0, 3000, 40))) for k in range(3, 60)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in range(0, 90, 3)}


def test_long_passages_are_found(spark):
    rng = np.random.default_rng(0)
    passages = [(k, " ".join(f"w{x}" for x in rng.zipf(1.3, 600) % 5000)) for k in range(8)]
    other = [" ".join(f"w{x}" for x in rng.zipf(1.3, 200) % 5000) for _ in range(16)]
    texts = [(k, f"{other[k]} {text} {other[k + 8]}") for k, text in passages] + [(100 + k, text) for k, text in enumerate(other)]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                                    spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.common == 1} == {(k, k) for k in range(8)}
