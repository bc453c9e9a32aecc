"""Toxicity scores learned from confirmed toxic and unlabelled texts (non-negative PU learning).

A linear model over words and word beginnings is trained with the risk estimator

    prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))

which corrects the unlabelled texts for the toxic ones among them and never lets the risk on
clean text fall below zero, so the model cannot gain by memorising its positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.labelled import outside_fold, sample_rows
from plateflow.llm.words import chunks, column, hash_words, split_words
from plateflow.sources.tables import read_source

#: Bounds of the fitting sample; scoring always covers every row.
MAX_POSITIVES, MAX_UNLABELLED = 4000, 8000
#: Words kept for the model: those that tell toxic from unlabelled texts best.
MAX_WORDS = 400
BUCKETS = 1 << 20
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bounds, codes, features)``: word j of text i has the features ``features[:, codes[bounds[i] + j]]``.

    They are hash buckets of the word without the punctuation around it, and of its first five
    characters, which its inflected forms share.
    """
    bounds, codes, vocabulary = split_words(texts)
    bare = pc.ascii_trim(vocabulary, characters=_PUNCTUATION)
    stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, 5), "", "*")
    return bounds, codes, np.stack([hash_words(w) % np.uint64(BUCKETS) for w in (bare, stem)]).astype(np.int64)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        bounds, codes, features = word_features(column(batch, "text"))
        found = [np.unique(features[:, codes[a:b]]).astype(np.int32) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int32()),
                                          "words": pa.array([w.tobytes() for w in found], pa.binary())})


def fit_nonnegative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                       steps: int = 600, rate: float = 0.05, decay: float = 3e-4) -> np.ndarray:
    """Weights of a linear model, the last one the intercept, from 0/1 feature matrices."""
    add = lambda x: np.hstack([x.astype(np.float32), np.ones((len(x), 1), np.float32)])
    positive, unlabelled = add(positive), add(unlabelled)
    weights = np.zeros(positive.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = positive @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = unlabelled.T @ sigmoid(u) / len(u) - prior * (positive.T @ sigmoid(p)) / len(p)
        toxic = -prior * (positive.T @ (1 - sigmoid(p))) / len(p)
        gradient = toxic + clean if clean_risk >= 0 else -clean
        gradient[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _evidence(toxic: tuple[np.ndarray, int], other: tuple[np.ndarray, int]) -> np.ndarray:
    """Log-likelihood ratio of each word being more common in toxic texts; 0 if it is not."""
    pooled = (toxic[0] + other[0]) / (toxic[1] + other[1])
    part = lambda k, p: k * np.log(np.maximum(p, 1e-12) / np.maximum(pooled, 1e-12))
    rest = lambda k, n, p: (n - k) * np.log(np.maximum(1 - p, 1e-12) / np.maximum(1 - pooled, 1e-12))
    rates = [count / n for count, n in (toxic, other)]
    total = sum(part(k, p) + rest(k, n, p) for (k, n), p in zip((toxic, other), rates))
    return np.where(rates[0] > rates[1], total, 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on a bounded sample; returns ``(buckets, weights, intercept)``.

    ``labels(doc_id, toxic)`` gives confirmed toxic documents (1) and, by the share of 1 among
    its non-null rows, the class prior. Texts of the unlabelled side are drawn from all of
    ``documents``. Without any toxic label every text
    gets the prior's lower limit as its score.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null")
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(share, 1e-3), 0.5)
    positives = sample_rows(known.where("toxic = 1"), MAX_POSITIVES)
    others = sample_rows(documents.select("doc_id"), MAX_UNLABELLED, seed=1).withColumn("toxic", F.lit(0))
    sample = documents.select("doc_id", "text").join(F.broadcast(positives.unionByName(others)), "doc_id")
    rows = sample.select("text", "toxic").mapInArrow(_distinct, "toxic int, words binary").distinct().collect()
    sets = {y: [np.frombuffer(r["words"], np.int32) for r in rows if r["toxic"] == y] for y in (0, 1)}
    if not sets[1] or not sets[0]:
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior)))
    gain = _evidence(*[(np.bincount(np.concatenate(sets[y]), minlength=BUCKETS), len(sets[y])) for y in (1, 0)])
    chosen = np.sort(np.argsort(-gain, kind="stable")[:MAX_WORDS])
    chosen = chosen[gain[chosen] > 3 + np.log(np.count_nonzero(gain))]  # more than chance among so many words
    dense = {y: np.stack([np.isin(chosen, s) for s in sets[y]]) for y in (0, 1)}
    weights = fit_nonnegative_pu(dense[1], dense[0], prior)
    return chosen, weights[:-1].astype(float), float(weights[-1])


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """The model's probability, from 0 to 1, that a whole text is toxic; null counts as empty."""
    buckets, weights, intercept = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS)
        table[buckets] = weights
        out, batch = [], pa.RecordBatch.from_arrays([texts], ["text"])
        for part in chunks(iter([batch])):
            bounds, codes, features = word_features(column(part, "text"))
            row, pairs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), []
            for feature in features:
                telling = (table[feature] != 0)[codes]
                pairs.append(row[telling] * BUCKETS + feature[codes[telling]])
            pairs = np.unique(np.concatenate(pairs))
            total = np.bincount(pairs // BUCKETS, table[pairs % BUCKETS], minlength=len(bounds) - 1)
            out.append(1 / (1 + np.exp(-np.clip(total + intercept, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every row of ``documents(doc_id, text, ...)``: ``doc_id, held_out, score, predicted``.

    Labels are learned only outside the fold ``held_out`` of ``crc32(doc_id as text) mod folds``;
    rows without doc_id are in no fold. Null and empty texts get the score of a text without
    telling words. ``predicted`` is 1 from a score of 0.5. Other columns are ignored.
    """
    learn = outside_fold(folds, held_out)
    model = fit_toxicity(documents.where(learn), labels.where(learn))
    return (documents.select("doc_id", F.coalesce(~learn, F.lit(False)).alias("held_out"),
                             toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth's labels."""
    return score_toxicity(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
