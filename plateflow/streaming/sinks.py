"""Restartable sinks for Structured Streaming jobs.

A micro-batch can be replayed after a failure (its output written, its commit not yet
recorded in the checkpoint). Every sink here is idempotent per batch id, so a replay
rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with ``trigger`` (default: process what is available, then stop)."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now and wait for the query to finish."""
    query = run(writer, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def replace_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that replaces the table at ``path`` with each batch.

    For complete-mode aggregates, where every batch carries the whole current result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def folder_per_batch(path: str,
                     transform: Callable[[DataFrame, int], DataFrame] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that writes each batch (optionally transformed) to
    ``<path>/batch_id=<id>``, replacing that folder when a batch is replayed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return handle
