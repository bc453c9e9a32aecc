"""Ranked search over whole documents by sequential reads of impact-sorted lists (NRA).

Every term of a query has a list of documents, the highest impact first. All lists of a query are read
at the same pace. A document's score lies between what has been read for it and that sum plus the next
impact of each list in which it has not appeared. Reading goes on until no other document can reach the
k best ones and the scores of all that can are exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm.scratch import saved
from plateflow.llm.words import chunks, column, split_words
from plateflow.sources.tables import read_source

#: Share of the length correction, in percent, and its strength against the term frequency.
LENGTH_SHARE, LENGTH_WEIGHT = 75, 8
#: Queries are answered in blocks of about so many terms, which every task holds.
BLOCK_TERMS = 500_000
#: ASCII characters that separate terms: all but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Terms of each text, with A-Z lower-cased, in the form of :func:`~plateflow.llm.words.split_words`."""
    return split_words(pc.replace_substring_regex(texts, _SEPARATORS, " "))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        bounds, codes, written = split_terms(column(batch, "text"))
        terms = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), written.take(pa.array(codes)).cast(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), terms], ["item_id", "terms"])


def _count_terms(wanted: pa.Array):
    """Per document its number of terms, and the numbers and frequencies of the ``wanted`` ones in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bounds, codes, written = split_terms(column(batch, "text"))
            number = pc.fill_null(pc.index_in(written, wanted), -1).to_numpy(False).astype(np.int64)
            found = number[codes] if len(codes) else np.zeros(0, np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[found >= 0]
            keys, times = np.unique(row * max(len(wanted), 1) + found[found >= 0], return_counts=True)
            row, found = np.divmod(keys, max(len(wanted), 1))
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                ["doc_id", "n_terms", "terms", "times"])
    return run


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of integer ``values`` by row; sums of floats are exact below 2**53, and much faster."""
    if values.sum(dtype=float) < 2 ** 53:
        return np.bincount(rows, values, minlength=size).astype(np.int64)
    out = np.zeros(size, np.int64)
    np.add.at(out, rows, values)
    return out


def best_by_intervals(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int = 1,
                      pace: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, scores)`` of all rows that belong to the ``k`` best or tie with the last of them.

    ``lists`` has, per term, row numbers below ``size`` and what the term adds to each, highest first.
    Rows that cannot reach ``least`` are left out.
    """
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = pace
    while True:
        rows = np.concatenate([r[:end] for r, _ in lists])
        lower = _sums(rows, np.concatenate([added[:end] for _, added in lists]), size)
        following = np.array([added[end] if end < len(added) else 0 for _, added in lists])
        # a list in which a row has appeared adds nothing more to it
        appeared = _sums(rows, np.repeat(following, [len(r[:end]) for r, _ in lists]), size)
        upper = lower + following.sum() - appeared
        kth = np.partition(lower, size - k)[size - k] if size > k else 0
        able = np.flatnonzero(upper >= max(kth, least))
        if (upper[able] == lower[able]).all():
            return able, lower[able]
        end *= 8


def _search(queries: list[tuple[object, np.ndarray, np.ndarray]], n_terms: int, k: int, item_type: pa.DataType):
    """Each task's best documents; ``queries`` has, per item, term numbers and their weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[pa.Array, np.ndarray]] = {}
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy(False)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy(False))
            terms = terms.flatten().to_numpy(False)
            impact = 1_000_000_000 * times // (1000 * times + LENGTH_WEIGHT * batch.column("length").to_numpy(False)[row])
            order = np.lexsort((-impact, terms))
            row, impact = row[order], impact[order]
            starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
            ids = batch.column("doc_id")
            for q, (_, numbers, weights) in enumerate(queries):
                spans = [(starts[t], starts[t + 1], w) for t, w in zip(numbers, weights) if starts[t] < starts[t + 1]]
                old_ids, old = best.get(q, (ids[:0], np.zeros(0, np.int64)))
                found, scores = best_by_intervals([(row[a:b], impact[a:b] * w) for a, b, w in spans], batch.num_rows, k,
                                                  max(1, old[-1]) if len(old) == k else 1)
                if len(found):
                    both, scores = pa.concat_arrays([old_ids, ids.take(pa.array(found))]), np.concatenate([old, scores])
                    first = np.lexsort((pc.rank(both).to_numpy(), -scores))[:k]
                    best[q] = both.take(pa.array(first)), scores[first]
        if best:
            owners = np.repeat(list(best), [len(scores) for _, scores in best.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([queries[q][0] for q in owners], item_type), pa.concat_arrays([i for i, _ in best.values()]),
                 pa.array(np.concatenate([scores for _, scores in best.values()]))], ["item_id", "doc_id", "score"])
    return run


def _answer(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for one block of queries ``asked(item_id, terms)``."""
    rows = asked.collect()  # about BLOCK_TERMS terms
    wanted = sorted({t for r in rows for t in r["terms"]})
    kinds = {name: frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (asked, "item_id"))}
    counted = saved(documents.select("doc_id", "text").mapInArrow(
        _count_terms(pa.array(wanted, pa.string())),
        f"doc_id {kinds['doc_id']}, n_terms long, terms array<int>, times array<long>"), "term-counts")
    size, length = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: floor(1000 * log((2 * size + 2) / (2 * n + 1))) for t, n in frequency.items()}
    number = {term: i for i, term in enumerate(wanted)}
    queries = []
    for r in rows:
        terms, repeats = np.unique([number[t] for t in r["terms"]], return_counts=True)
        weights = np.array([weight.get(t, 0) for t in terms.tolist()], np.int64) * repeats
        queries.append((r["item_id"], terms[weights > 0], weights[weights > 0]))
    # decimals, as the product passes 64 bits in very large collections
    relative = F.expr(f"cast({LENGTH_SHARE} as decimal(38, 0)) * n_terms * {size} div {max(length, 1)}")
    return (counted.where(F.size("terms") > 0)
            .select("doc_id", (100 - LENGTH_SHARE + relative).cast("long").alias("length"), "terms", "times")
            .mapInArrow(_search(queries, len(wanted), k, pa.int64() if kinds["item_id"] == "bigint" else None),
                        f"item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long"))


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents(doc_id, text)`` for each of ``queries(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``: scores above 0, ties to the smaller doc_id, all documents if
    fewer than ``k`` match. Terms are runs of letters, digits and non-ASCII characters. A term counts by its
    rarity, its frequency in the document and the document's length, as often as the query has it.

    Null and empty texts have no terms. Repeated documents are ranked one by one; repeated queries count
    once, and different texts with one ``item_id`` are one query. Empty tables give an empty result.
    """
    asked = saved(queries.select("item_id", "text").distinct().mapInArrow(
        _query_terms, f"item_id {queries.schema['item_id'].dataType.simpleString()}, terms array<string>")
        .groupBy("item_id").agg(F.flatten(F.collect_list("terms")).alias("terms")), "queries")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = None
    for block in range(blocks):
        part = _answer(documents, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
