"""Document quality by hierarchical empirical Bayes: text evidence over site and section priors.

A logistic model of a text's form gives each document a probability of being good. Sites, and
the sections within them, get posteriors from all their documents, each shrunk towards the
level above by as much as the spread between groups warrants. A document's final score starts
from its section's posterior and adds its own text's evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.labelled import sample_rows
from plateflow.llm.scratch import saved
from plateflow.llm.words import chunks, column, split_words
from plateflow.sources.tables import read_source

#: Bound of the fitting sample; scores and posteriors cover every row.
MAX_LABELLED = 20_000
N_TRAITS = 8


def traits(texts: pa.Array) -> np.ndarray:
    """Per text, eight numbers on its form: length, repetition, symbols, capitals and word length."""
    bounds, codes, written = split_words(texts, lower=False)
    count = lambda pattern: pc.count_substring_regex(written, pattern).to_numpy(False).astype(float)
    per_word = np.stack([pc.utf8_length(written).to_numpy(False).astype(float), count(r"\p{Lu}"),
                         count(r"[^\p{L}\p{M}\p{N}.,;:'\"()?-]"), count(r"\p{N}")], 1)
    lengths = np.diff(bounds)
    row = np.repeat(np.arange(len(lengths)), lengths)
    words = np.maximum(lengths, 1)
    sums = np.stack([np.bincount(row, per_word[codes, k], minlength=len(lengths)) for k in range(4)], 1)
    distinct = np.bincount(np.unique(row * (1 << 32) + codes) >> 32, minlength=len(lengths))
    again = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    repeats = np.bincount(row[1:][again], minlength=len(lengths))
    characters = np.maximum(sums[:, 0], 1)
    return np.stack([np.log1p(lengths), np.log((distinct + 1) / (words + 1)), repeats / words,
                     np.minimum(sums[:, 2] / words, 1), sums[:, 1] / characters, sums[:, 3] / characters,
                     np.log1p(sums[:, 0] / words), (lengths == 0).astype(float)], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Penalised logistic regression by Newton's method; the intercept comes last."""
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge, weights = np.diag([penalty] * x.shape[1] + [1e-3]), np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z.T * np.maximum(p * (1 - p), 1e-9)) @ z + ridge, z.T @ (y - p) - ridge @ weights)
        weights += step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ mean)


def _trait_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values = traits(column(batch, "text"))
        yield pa.RecordBatch.from_pydict({"quality": batch.column("quality").cast(pa.int32()),
                                          "traits": pa.array(list(values), pa.list_(pa.float64()))})


def fit_text_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the text model from at most ``MAX_LABELLED`` rows of ``labels(doc_id, quality)``.

    Without both kinds of labels the text gives no evidence.
    """
    chosen = sample_rows(labels.select("doc_id", "quality").where("quality in (0, 1)"), MAX_LABELLED)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
            .mapInArrow(_trait_rows, "quality int, traits array<double>").collect())
    y = np.array([r["quality"] for r in rows], float)
    if len(set(y)) < 2:
        return np.zeros(N_TRAITS + 1)
    return fit_logistic(np.array([r["traits"] for r in rows]), y)


def text_quality(text: Column, weights: np.ndarray) -> Column:
    """The text model's log-odds that a whole text is good; null counts as empty."""
    @F.arrow_udf("double")
    def odds(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [traits(column(part, "text")) @ weights[:-1] + weights[-1] for part in chunks(iter([batch]))]
        return pa.array(np.clip(np.concatenate(parts), -30, 30) if parts else np.zeros(0))
    return odds(text)


def _group_posteriors(evidence: DataFrame) -> DataFrame:
    """``site, section, prior_odds``: the section's log-odds after shrinking it and its site."""
    groups = evidence.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("probability").alias("good"))
    sites = groups.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sites.agg((F.sum("good") / F.sum("n")).alias("mean")).first()["mean"] or 0.5
    overall = min(max(overall, 1e-6), 1 - 1e-6)

    def strength(level: DataFrame) -> float:
        """Prior documents per group, from the spread of group means beyond chance (moments)."""
        mean = F.col("good") / F.col("n")
        row = level.agg(F.sum(F.col("n") * (mean - overall) ** 2).alias("spread"), F.sum("n").alias("n"),
                        F.sum(F.col("n") ** 2).alias("squares"), F.count("*").alias("k")).first()
        noise = overall * (1 - overall)
        if not row["n"] or row["k"] < 2:
            return 100.0
        between = (row["spread"] - (row["k"] - 1) * noise) / max(row["n"] - row["squares"] / row["n"], 1e-9)
        return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 1e6))

    of_site, of_section = strength(sites), strength(groups)
    sites = sites.select("site", ((F.col("good") + of_site * overall) / (F.col("n") + of_site)).alias("site_mean"))
    mean = (F.col("good") + of_section * F.col("site_mean")) / (F.col("n") + of_section)
    return (groups.join(sites, "site").withColumn("mean", mean)
            .select("site", "section", F.ln(F.col("mean") / (1 - F.col("mean"))).alias("prior_odds")), overall)


def _judge(documents: DataFrame, labels: DataFrame, site: str, section: str, kept: Column) -> DataFrame:
    """``kept`` of every document with ``site, section, probability`` by its text, and ``total`` log-odds.

    Texts are scored once; the scores are saved together with ``kept``.
    """
    weights = fit_text_quality(documents, labels)
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    odds = text_quality(F.col("text"), weights)
    evidence = saved(documents.select(kept, name(site).alias("site"), name(section).alias("section"), odds.alias("odds"))
                     .withColumn("probability", 1 / (1 + F.exp(-F.col("odds")))), "quality-evidence")
    posteriors, overall = _group_posteriors(evidence)
    posteriors = saved(posteriors, "site-posteriors")  # with its size known, Spark can broadcast it if small
    centre = float(np.log(overall / (1 - overall)))
    return (evidence.join(posteriors, ["site", "section"])
            .withColumn("total", F.col("odds") - centre + F.col("prior_odds")))


def classify_quality(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Score every row of ``documents(doc_id, text, site, section, ...)``.

    Returns ``doc_id, site, section, text_score, score, accepted`` for every row, accepted from a score of 0.5
    on. Null sites and sections form groups of their own together with empty ones; null texts count as
    empty; repeated rows are scored each. An empty table gives an empty result.
    """
    return (_judge(documents, labels, site, section, F.col("doc_id"))
            .select("doc_id", "site", "section", F.col("probability").alias("text_score"),
                    (1 / (1 + F.exp(-F.col("total")))).alias("score"), (F.col("total") >= 0).alias("accepted")))


def accepted_documents(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """The rows of ``documents`` that :func:`classify_quality` accepts, with all their columns as they were."""
    return _judge(documents, labels, site, section, F.struct("*").alias("row")).where("total >= 0").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document, from its text, its source and its language."""
    return classify_quality(read_source(spark, source_dir, "documents"),
                            read_source(spark, source_dir, "labels"))
