"""Prepare the documents table for training: filter, deduplicate, decontaminate and pack.

    python corpus_pipeline.py SOURCE_DIR OUT_DIR

Each stage takes ``(spark, docs, source_dir)``, where ``docs`` is what the stage before it kept and
``source_dir`` holds the other tables, and returns the documents it keeps with all their columns.
The last returns training sequences. Null and empty texts count as texts without words, which the quality
stage judges by its labels; null and repeated ids do no harm, and equal rows are near duplicates. A stage without
rows returns none.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.decontamination import find_benchmark_passages
from plateflow.llm.near_duplicates import near_duplicates
from plateflow.llm.packing import pack_documents
from plateflow.llm.quality import accepted_documents
from plateflow.llm.scratch import saved
from plateflow.llm.tokens import read_tokenizer
from plateflow.llm.toxicity import fit_toxicity, toxicity_score
from plateflow.session import build_session
from plateflow.sources.tables import read_source


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that their text, source and language mark as low quality."""
    return accepted_documents(docs, read_source(spark, source_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    model = fit_toxicity(docs, read_source(spark, source_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` with a number of its own as ``doc_id``, and its text.

    Rows are found again by these numbers, as doc_id may be null or repeated. They are written, so they stay
    the same when a step runs again.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered") \
        .withColumn("text", F.col("row.text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = numbered(docs)
    copies = near_duplicates(rows).where("not kept").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = numbered(docs)
    found = find_benchmark_passages(rows, read_source(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return rows.join(saved(found, "contaminated"), "doc_id", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 ids."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = read_source(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, source_dir), f"stage-{number}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
