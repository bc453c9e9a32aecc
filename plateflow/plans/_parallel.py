"""Spreading training data over all cores before iterative model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_fitting(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` round-robin into the default parallelism.

    Model fitting makes many passes over its input, so one shuffle up front pays for itself:
    a training set arriving in one split (a small file, or an aggregate that adaptive
    execution coalesced) would otherwise keep every pass on one core. The partition count
    is explicit, so adaptive execution keeps it. Round-robin gives equal partitions even when
    one key repeats very often, and Spark sorts each input split before dealing it out, so
    the assignment is deterministic and seeded fits are repeatable.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
