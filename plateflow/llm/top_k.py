"""Exact top-k inner-product search by Fagin's threshold algorithm over blocks of vectors.

Within a block, each dimension has its own sorted list. All lists are read from both ends at the same
pace, and whatever vectors appear are scored for all queries at once. A query stops when no unseen
vector can reach its k-th best score. The blocks' winners are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.sources.tables import read_source

BLOCK = 4096
#: Queries that read the lists together, so that their scores for a block take about 2 MB.
TOGETHER = 64


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
                  lists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query numbers, ids, scores)`` of each query's ``k`` best rows, ties to the smaller id.

    Rows whose id is the query's in ``own`` take no part. ``lists`` has, for each column of ``vectors``,
    the row numbers in ascending order of value.
    """
    rows, lowest = len(vectors), -np.inf if vectors.dtype.kind == "f" else np.iinfo(vectors.dtype).min
    seen, reading = np.zeros(rows, bool), np.arange(len(queries))
    asker, found, score = reading[:0], ids[:0], np.zeros(0, vectors.dtype)
    begin, end = 0, min(rows, 8)
    while True:
        reached = np.full(rows, end == rows)
        reached[lists[begin:end]] = reached[lists[rows - end:rows - begin]] = True
        fresh = np.flatnonzero(reached & ~seen)
        seen |= reached
        if len(fresh):
            itself = ids[fresh] == own[reading, None]
            scores = np.where(itself, lowest, queries[reading] @ vectors[fresh].T)
            least = np.partition(scores, -k, axis=1)[:, -k, None] if len(fresh) > k else lowest
            who, which = np.nonzero((scores >= least) & ~itself)
            asker, found = np.concatenate([asker, reading[who]]), np.concatenate([found, ids[fresh[which]]])
            score = np.concatenate([score, scores[who, which]])
            order = np.lexsort((found, -score, asker))
            order = order[np.arange(len(order)) - np.searchsorted(asker[order], asker[order]) < k]
            asker, found, score = asker[order], found[order], score[order]
        if seen.all():
            return asker, found, score
        # no unseen row has more than the next value from the top of a list, or less than the next from its bottom
        low, high = (vectors[lists[at], np.arange(vectors.shape[1])] for at in (end, rows - end - 1))
        bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        kth = np.full(len(queries), lowest, vectors.dtype)
        full = np.flatnonzero(np.bincount(asker, minlength=len(queries)) == k)
        kth[full] = score[np.searchsorted(asker, full, side="right") - 1]
        reading = reading[bound[reading] >= kth[reading]]
        if not len(reading):
            return asker, found, score
        begin, end = end, min(rows, end * 8)


def _matrix(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows, padded with zeros."""
    out = np.zeros((len(parts), width), np.int64)
    out[np.arange(width) < pc.list_value_length(parts).to_numpy()[:, None]] = pc.list_flatten(parts).combine_chunks().to_numpy()
    return out


def _search(k: int):
    def run(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            width = max(pc.max(pc.list_value_length(t["parts"])).as_py() for t in (vectors, queries))
            table, asked = (_matrix(t["parts"], width) for t in (vectors, queries))
            # products of floats are exact below 2**53, and much faster
            if width * float(np.abs(table).max(initial=0)) * float(np.abs(asked).max(initial=0)) < 2 ** 53:
                table, asked = table.astype(float), asked.astype(float)
            lists, ids, own = np.argsort(table, axis=0, kind="stable"), vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            for first in range(0, len(asked), TOGETHER):
                some = slice(first, first + TOGETHER)
                asker, found, score = best_in_block(table, ids, asked[some], own[some], k, lists)
                out.append((own[some][asker], found, score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of each query over all other vectors.

    Both frames have ``vec_id`` and ``parts`` (array<bigint>); rows with a null in either take no
    part. Returns ``query_id, rank, vec_id, score``; ties go to the smaller vec_id, and queries
    with fewer candidates get them all. Shorter vectors count as padded with zeros.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "parts").where("vec_id is not null and parts is not null")
                        for t in (vectors, queries))
    blocks, asked = (t.count() // BLOCK + 1 for t in (vectors, queries))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.withColumn("block", number(blocks)).withColumn("ask", every(asked)).groupBy("block", "ask")
    right = queries.withColumn("ask", number(asked)).withColumn("block", every(blocks)).groupBy("block", "ask")
    found = left.cogroup(right).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components scaled to integers by 256."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_source(spark, source_dir, "embeddings").where(finite)
               .select("vec_id", scaled.alias("parts")))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
