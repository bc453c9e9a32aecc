"""Regression forest over categories and numbers whose cost does not depend on how many categories there are.

Every category is a feature of its own (one-hot): a split tells one category from all others, or small
numbers from large ones. A row has only one category per column, so instead of a vector with a place for each
category, every level of all trees takes one pass that sums the labels per node and category.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels are summed as whole numbers of this many steps, so sums do not depend on the order of the rows.
_STEPS = 2 ** 30
#: Rows that a task sums up at once.
_CHUNK = 500_000
#: Chance of a row to be drawn at most 0, 1, 2... times for a tree (Poisson with mean 1).
_DRAWN = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, k + 1)) for k in range(12)])
_SPLITS = "tree int, node int, feature int, value double, n long, total long"


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    """Evenly spread 64-bit numbers that depend on all ``parts``."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = (out ^ np.asarray(part).astype(np.int64).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            out = (out ^ (out >> np.uint64(shift))) * np.uint64(factor)
        out = out ^ (out >> np.uint64(31))
    return out


def _node_of(tree: np.ndarray, inputs: np.ndarray, categories: int, splits: int) -> np.ndarray:
    """The node of ``tree`` (rows: feature or -1, value, mean) where each column of ``inputs`` is after some splits.

    Every split is tested on all columns at once, which for trees of few levels is far faster than to look up
    each column's own split.
    """
    node = np.zeros(inputs.shape[1], np.int32)

    def descend(at: int, here: np.ndarray, left: int) -> None:
        feature, value = int(tree[0, at]), tree[1, at]
        if feature < 0 or not left:
            np.add(node, here * np.int32(at), out=node)
            return
        inside = inputs[feature] == value if feature < categories else inputs[feature] <= value
        descend(2 * at + 1, here & inside, left - 1)
        descend(2 * at + 2, here & ~inside, left - 1)

    descend(0, np.ones(len(node), bool), splits)
    return node


def _draw(number: int, seed: int):
    """Adds ``drawn``, how often each of ``number`` trees draws a row, one byte per tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            drawn = np.stack([np.searchsorted(_DRAWN, _mixed(seed, t, row) / 2.0 ** 64) for t in range(number)], axis=1)
            ends = np.arange(len(row) + 1, dtype=np.int32) * number
            drawn = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(drawn.astype(np.uint8))])
            yield batch.drop_columns(["row"]).append_column("drawn", drawn)
    return run


class CategoryForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, the mean over all trees."""

    inputCols = Param(Params._dummy(), "inputCols", "category numbers first, then other numbers")
    categories = Param(Params._dummy(), "categories", "how many of the inputs are categories")
    trees = Param(Params._dummy(), "trees", "per tree, the feature, value and mean of each node")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, categories = np.array(self.getOrDefault("trees")), self.getOrDefault("categories")
        depth = trees.shape[2].bit_length() - 1

        def predict(*columns: pd.Series) -> pd.Series:
            inputs = np.array([c.to_numpy(np.float64) for c in columns])
            return pd.Series(np.mean([t[2, _node_of(t, inputs, categories, depth)] for t in trees], axis=0))

        inputs = [F.col(c).cast("double") for c in self.getOrDefault("inputCols")]
        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(*inputs))


class CategoryForest(Estimator):
    """Fits ``numTrees`` trees of at most ``maxDepth`` splits; numbers are cut into ``maxBins`` bins.

    Each tree draws its rows with repeats, and each node looks at a third of the features. Draws depend on
    ``seed`` and the row alone, so the same rows give the same forest however they are stored.
    """

    @keyword_only
    def __init__(self, *, categoryCols: list[str], numberCols: list[str], labelCol: str, numTrees: int = 20,
                 maxDepth: int = 5, maxBins: int = 32, seed: int = 0):
        super().__init__()
        self.settings = self._input_kwargs

    def _fit(self, dataset: DataFrame) -> CategoryForestModel:
        s = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "seed": 0} | self.settings
        inputs, categories = [*s["categoryCols"], *s["numberCols"]], len(s["categoryCols"])
        names = [f"x{i}" for i in range(len(inputs))]
        rows = dataset.select(*[F.col(c).cast("double").alias(n) for c, n in zip(inputs, names)],
                              F.col(s["labelCol"]).cast("double").alias("y"), F.xxhash64(*dataset.columns).alias("row"))
        # rows of one category lie together, so each task has few sums; a frequent category is still spread
        rows = rows.repartitionByRange(rows.sparkSession.sparkContext.defaultParallelism, *names[:1], "row")
        kept = ", ".join(f"{name} double" for name in [*names, "y"])
        rows = rows.mapInArrow(_draw(s["numTrees"], s["seed"]), f"{kept}, drawn binary").persist()
        try:
            trees = _grow(rows, names, categories, s["numTrees"], s["maxDepth"], s["maxBins"], s["seed"])
        finally:
            rows.unpersist()
        return CategoryForestModel()._set(inputCols=inputs, categories=categories, trees=trees.tolist())


def _bounds(rows: DataFrame, name: str, bins: int) -> np.ndarray:
    """Upper bounds of all bins but the last, of about equal row counts; values count to three digits."""
    cell = F.format_string("%.2e", F.col(name)).cast("double")
    cells = sorted(rows.groupBy(cell.alias("cell")).count().collect())
    values, counts = np.array([c[0] for c in cells]), np.cumsum([c[1] for c in cells])
    if len(values) <= bins:
        return values[:-1]
    return np.unique(values[np.searchsorted(counts, counts[-1] * np.arange(1, bins) / bins)])


def _grow(rows: DataFrame, names: list[str], categories: int, number: int, depth: int, bins: int, seed: int) -> np.ndarray:
    low, high = rows.agg(F.min("y"), F.max("y")).first()
    if low is None:
        raise ValueError("a forest needs training rows")
    step = (high - low) / _STEPS or 1.0
    bounds = [_bounds(rows, name, bins) for name in names[categories:]]
    trees = np.zeros((number, 3, 2 ** (depth + 1) - 1))
    trees[:, 0] = -1

    def sums(level: int):
        """Per node of ``level``, draws and labels on the one side of every split it may take; at level -1, of all rows."""
        first, width = 2 ** max(level, 0) - 1, 2 ** max(level, 0)

        def of_chunk(table: pa.Table) -> Iterator[pa.RecordBatch]:
            x = np.array([table[n].to_numpy() for n in names])
            y = np.rint((table["y"].to_numpy() - low) / step)
            draws = np.concatenate([np.frombuffer(c.buffers()[2], np.uint8, len(c) * number, c.offset * number)
                                    for c in table["drawn"].chunks]).reshape(-1, number).T.astype(np.float64)
            if level < 0:
                yield pa.RecordBatch.from_pylist([dict(tree=t, node=0, feature=-1, value=0.0, n=int(n.sum()), total=int((n * y).sum()))
                                                  for t, n in enumerate(draws)], schema)
                return
            kinds = [np.unique(c, return_inverse=True) for c in x[:categories]]
            kinds += [(b, np.searchsorted(b, c)) for b, c in zip(bounds, x[categories:])]
            for t in range(number):
                node = _node_of(trees[t], x, categories, level) - first
                n = draws[t] * (node >= 0)  # others ended in a node further up
                node, total = np.maximum(node, 0), n * y
                for feature, (values, code) in enumerate(kinds):
                    size = len(values) + (feature >= categories)
                    table_of = [np.bincount(node * size + code, w, width * size).reshape(width, size) for w in (n, total)]
                    if feature >= categories:  # a number splits at a bound, with all bins below it on one side
                        table_of = [np.cumsum(w, axis=1)[:, :-1] for w in table_of]
                    at, value = np.nonzero(table_of[0])
                    key = values[value].view(np.int64) if feature < categories else 0
                    seen = np.broadcast_to(_mixed(seed, t, at + first, feature, key) % np.uint64(3) == 0, at.shape)
                    at, value = at[seen], value[seen]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), t, np.int32)), pa.array((at + first).astype(np.int32)),
                        pa.array(np.full(len(at), feature, np.int32)), pa.array(values[value]),
                        *[pa.array(w[at, value].astype(np.int64)) for w in table_of]], schema=schema)

        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= _CHUNK:
                    yield from of_chunk(pa.Table.from_batches(held))
                    held = []
            if held:
                yield from of_chunk(pa.Table.from_batches(held))

        schema = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("feature", pa.int32()), ("value", pa.float64()),
                            ("n", pa.int64()), ("total", pa.int64())])
        return (rows.mapInArrow(of_task, _SPLITS).groupBy("tree", "node", "feature", "value")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))

    def mean(n: int, total: int) -> float:
        return min(high, max(low, low + total / n * step)) if n else low

    open_nodes = {(r.tree, 0): (r.n, r.total) for r in sums(-1).collect()}
    for (t, _), whole in open_nodes.items():
        trees[t, 2, 0] = mean(*whole)
    for level in range(depth):
        wholes = rows.sparkSession.createDataFrame([(*k, *v) for k, v in open_nodes.items()],
                                                   "tree int, node int, all_n long, all_total long")
        rest_n, rest = F.col("all_n") - F.col("n"), (F.col("all_total") - F.col("total")).cast("double")
        total, whole = F.col("total").cast("double"), F.col("all_total").cast("double")
        gain = total * total / F.col("n") + rest * rest / rest_n - whole * whole / F.col("all_n")
        best = (sums(level).join(F.broadcast(wholes), ["tree", "node"]).where(rest_n > 0).withColumn("gain", gain)
                .where("gain > 0").groupBy("tree", "node")
                .agg(F.max(F.struct("gain", "feature", "value", "n", "total")).alias("split")).collect())
        parents, open_nodes = open_nodes, {}
        for t, node, split in best:
            trees[t, :2, node] = split.feature, split.value
            all_n, all_total = parents[t, node]
            sides = (split.n, split.total), (all_n - split.n, all_total - split.total)
            for child, side in zip((2 * node + 1, 2 * node + 2), sides):
                open_nodes[t, child] = side
                trees[t, 2, child] = mean(*side)
        if not open_nodes:
            break
    return trees
