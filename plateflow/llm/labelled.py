"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(frame: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """At most ``limit`` rows of ``frame(doc_id, ...)``, chosen by a hash of doc_id."""
    return frame.where("doc_id is not null").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(limit)


def outside_fold(folds: int, fold: int) -> Column:
    """True for documents outside one fold of ``crc32(doc_id as text) mod folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != fold
