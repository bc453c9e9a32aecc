"""Benchmark passages found in documents by latent semantic retrieval, then by word order.

Benchmark passages are TF-IDF vectors over their own words, weighed by document frequencies of the
whole corpus; long passages are indexed as overlapping parts of a window's length. A randomised singular value decomposition per block of passages gives a latent
space. Overlapping windows of every document are projected into it. Windows that hold enough of a
passage's own weight are candidates, whatever else they hold, and the words around them must contain enough of the passage in its order
(longest common subsequence), its last words, which hold the answer, among them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.words import chunks, column, split_words
from plateflow.sources.tables import read_source

WINDOW, STRIDE = 32, 8
#: Parts of passages that share a latent space, on average. It has as many dimensions, so that none of them is lost.
BLOCK = 256
#: The share of a passage's squared weights in a candidate. One window has half of any exact copy, at least.
MIN_COVERED = 0.35
MIN_COMMON = 0.6
#: The last share of a passage that counts as its answer, and how much of that must be there.
ANSWER_SHARE, MIN_ANSWER = 0.25, 0.5
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_HITS = "doc_id long, item_id long, first_word long, cosine double, common double"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As :func:`split_words`, without the ASCII punctuation around words."""
    bounds, codes, vocabulary = split_words(texts)
    return bounds, codes, pc.ascii_trim(vocabulary, characters=_PUNCTUATION)


def common_subsequence(passage: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of the passage."""
    masks: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    state = full
    for word in region.tolist():
        match = state & masks.get(word, 0)
        state = ((state + match) | (state - match)) & full
    return len(passage) - state.bit_count()


def randomised_svd(matrix: np.ndarray, rank: int, passes: int = 2, seed: int = 7) -> np.ndarray:
    """Right singular vectors, one column each, of the ``rank`` largest singular values."""
    rank = min(rank, *matrix.shape)
    sketch = np.random.default_rng(seed).standard_normal((matrix.shape[0], min(rank + 8, matrix.shape[0])))
    basis = np.linalg.qr(matrix.T @ sketch)[0]
    for _ in range(passes):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2].T[:, :rank]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each part of each passage with words, ``first`` being the part's first word."""
    for batch in batches:
        lengths = np.diff(plain_words(column(batch, "text"))[0]).tolist()
        parts = [(i, first) for i, n in enumerate(lengths) if n
                 for first in [*range(0, n - WINDOW, WINDOW // 2), max(0, n - WINDOW)]]
        rows = batch.take(pa.array([i for i, _ in parts], pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([first for _, first in parts], pa.int64())],
                                         ["item_id", "text", "first"])


def _latent_space(words: list[str], weights: np.ndarray):
    """Per block of parts: their passages' word order, latent vectors and the basis over ``words``."""
    known = pa.array(words, pa.string())

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item_id")
        bounds, codes, vocabulary = plain_words(pc.fill_null(table["text"], "").combine_chunks())
        terms = pc.index_in(vocabulary, known).to_numpy(False)[codes]
        matrix = np.zeros((table.num_rows, len(words)), np.float32)
        row = np.repeat(np.arange(table.num_rows), np.diff(bounds))
        place = np.arange(len(terms)) - (bounds[:-1] + table["first"].to_numpy())[row]
        inside = (place >= 0) & (place < WINDOW)
        np.add.at(matrix, (row[inside], terms[inside]), 1)
        matrix = matrix * weights
        norms = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
        matrix /= norms
        basis = randomised_svd(matrix, len(matrix))
        space = {"items": table["item_id"].to_pylist(), "orders": [terms[a:b] for a, b in zip(bounds, bounds[1:])],
                 "vectors": (matrix @ basis / norms).astype(np.float32), "basis": basis.astype(np.float32), "norms": norms[:, 0],
                 "most": np.append((matrix / norms).max(axis=0) * weights, 0)}  # what a word can cover of any passage
        return pa.table({"space": pa.array([pickle.dumps(space)], pa.binary())})
    return run


def _document_frequencies(words: list[str]):
    known = pa.array(words, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bounds, codes, vocabulary = plain_words(column(batch, "text"))
            term = pc.fill_null(pc.index_in(vocabulary, known), -1).to_numpy(False)[codes].astype(np.int64)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            pairs = np.unique(text[term >= 0] * len(words) + term[term >= 0])
            n = np.bincount(pairs % len(words), minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["term", "n"])
    return run


def _search(words: list[str], weights: np.ndarray, spaces: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, loaded = pa.array(words, pa.string()), [pickle.loads(s) for s in spaces]
        outside = float(weights.mean()) ** 2  # words that no passage has
        squares = np.append(weights.astype(float) ** 2, outside)
        for batch in chunks(batches):
            bounds, codes, vocabulary = plain_words(column(batch, "text"))
            terms = pc.fill_null(pc.index_in(vocabulary, known), -1).to_numpy(False)[codes].astype(np.int64)
            lengths = np.diff(bounds)
            steps = np.where(lengths > 0, np.maximum(0, lengths - WINDOW + STRIDE - 1) // STRIDE + 1, 0)
            text = np.repeat(np.arange(len(lengths)), steps)
            start = bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
            end = np.minimum(start + WINDOW, bounds[text + 1])
            energy = np.concatenate([[0], np.cumsum(squares[terms])])
            norm = np.maximum(energy[end] - energy[start], 1e-9)
            doc_ids, hits = batch.column("doc_id").to_pylist(), {}
            for space in loaded:
                basis = np.vstack([space["basis"] * weights[:, None], np.zeros((1, space["basis"].shape[1]), np.float32)])
                most = np.concatenate([[0], np.cumsum(space["most"][terms])])
                near = np.flatnonzero(most[end] - most[start] >= 0.999 * MIN_COVERED)  # others can't cover enough
                for part in np.array_split(near, len(near) // 2048 + 1):
                    at = start[part, None] + np.arange(WINDOW)
                    term = np.where(at < end[part, None], terms[np.minimum(at, len(terms) - 1)], -1) if len(part) else at
                    vector = np.zeros((len(part), basis.shape[1]), np.float32)
                    for k in range(WINDOW if len(part) else 0):
                        vector += basis[term[:, k]]
                    covered = vector @ space["vectors"].T
                    for w, i in zip(*np.nonzero(covered >= MIN_COVERED)):
                        where, order, row = start[part[w]], space["orders"][i], text[part[w]]
                        hit = hits.get((row, space["items"][i]))
                        if hit and hit[2] >= 1:
                            continue
                        a = max(bounds[row], where - len(order))
                        region = terms[a:min(bounds[row + 1], where + WINDOW + len(order))]
                        common = common_subsequence(order, region) / len(order)
                        answer = order[-max(1, round(ANSWER_SHARE * len(order))):]
                        if (common >= MIN_COMMON and (not hit or common > hit[2])
                                and common_subsequence(answer, region) >= MIN_ANSWER * len(answer)):
                            hits[row, space["items"][i]] = (where - bounds[row], float(covered[w, i] * space["norms"][i] / norm[part[w]] ** 0.5), common)
            rows = [(doc_ids[r], i, *hit) for (r, i), hit in hits.items()]
            if rows:
                kinds = [pa.int64()] * 3 + [pa.float64()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [f.split()[0] for f in _HITS.split(", ")])
    return run


def _prepare(documents: DataFrame, benchmark: DataFrame):
    """The search function for ``documents``, or None for a benchmark without words."""
    passages = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([plain_words(column(batch, "text"))[2]], ["word"])
    words = sorted(r["word"] for r in passages.mapInArrow(vocabulary, "word string").distinct().collect())
    if not words:
        return None
    n = np.zeros(len(words))
    for row in (documents.select("text").mapInArrow(_document_frequencies(words), "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        n[row["term"]] = row["n"]
    weights = np.log((documents.count() + 1) / (n + 1)).astype(np.float32) + np.float32(0.01)
    weights = np.where(np.array(words) == "", np.float32(0), weights)
    parts = passages.mapInArrow(_parts, "item_id long, text string, first long")
    blocks = parts.count() // BLOCK + 1
    spaces = (parts.groupBy(F.pmod(F.xxhash64("item_id", "text", "first"), F.lit(blocks)).alias("block"))
              .applyInArrow(_latent_space(words, weights), "space binary").collect())
    return _search(words, weights, [row["space"] for row in spaces])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark(item_id, text)`` in the whole texts of ``documents(doc_id, text, ...)``.

    Returns one row per document and passage found: ``doc_id, item_id, first_word`` (of the best
    window), ``cosine`` and ``common``, the share of the passage's words found in their order. The
    benchmark and its words go to every task, the documents are never shuffled or collected. Null
    and empty texts match nothing, on either side; null and repeated ids are carried along.
    """
    search = _prepare(documents, benchmark)
    texts = documents.select("doc_id", "text")
    if search is None:
        return texts.sparkSession.createDataFrame([], _HITS)
    return texts.mapInArrow(search, _HITS)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return find_benchmark_passages(read_source(spark, source_dir, "documents"),
                                   read_source(spark, source_dir, "benchmark"))
