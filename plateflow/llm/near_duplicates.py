"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A signature has 64 symbols of 16 bits; two symbols agree with the probability of the texts'
Jaccard similarity. Pairs at the similarity limit differ in more than ``MAX_ERRORS`` symbols
with a probability below 1 in 10,000. The signature is cut into enough chunks that among any
``MAX_ERRORS`` errors some chunk has one at most (pigeonhole), and each chunk is indexed once
per symbol left out, so every pair within the distance shares a key. Links are then confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import components
from plateflow.llm.scratch import saved
from plateflow.llm.words import chunks, column, mix, shingles
from plateflow.sources.tables import read_source

SYMBOLS = 64
#: 64 symbols at similarity 0.8: 12.8 errors on average, with a standard deviation of 3.2.
MAX_ERRORS = 27
#: Enough to tell texts of up to some 2,000 shingles apart without their sets.
PARITY_BITS = 2048
#: Larger buckets are cut into blocks of about this size, so that each task meets a bounded number of members at once.
BLOCK_MEMBERS = 512
#: Pairs that a task compares in one step, at about 0.5 kB each.
PAIRS_AT_ONCE = 1 << 15

_SEEDS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16-bit MinHash symbols, one row of ``SYMBOLS`` per non-empty shingle set."""
    out = np.zeros((len(sets), SYMBOLS), np.uint16)
    lengths = np.array([len(s) for s in sets])
    part = np.cumsum(lengths) // 32768  # work that stays in the processor's cache
    for p in np.unique(part):
        at = np.flatnonzero(part == p)
        values = np.concatenate([sets[i] for i in at])
        starts = np.concatenate([[0], np.cumsum(lengths[at])[:-1]])
        low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
        for k, seed in enumerate(_SEEDS):
            hashed = (low ^ np.uint32(seed >> np.uint64(32))) * np.uint32(seed | np.uint64(1)) + high
            least = np.minimum.reduceat(hashed, starts)
            out[at, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingles(column(batch, "text"), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            digest = np.zeros((2, len(sets)), np.uint64)
            for i in full:
                digest[0, i] = np.add.reduce(mix(sets[i]))
                digest[1, i] = np.bitwise_xor.reduce(mix(sets[i] + np.uint64(len(sets[i]))))
            signed: list[bytes | None] = [None] * len(sets)
            for i, row in zip(full, signatures([sets[i] for i in full])):
                signed[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                 pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def parity_bits(shingle_set: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` hash values, whether an odd number of shingles has it, as 64-bit words.

    A shingle that only one of two sets has changes one bit, so two sets differ in at least as many
    shingles as their parities differ in bits.
    """
    at = (mix(shingle_set.view(np.uint64)) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=PARITY_BITS) & 1).view(np.int64)


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=2 << 20):
            sets = [s.view(np.int64) for s in shingles(column(batch, "text"), size)]
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            parity = np.concatenate([parity_bits(s) for s in sets])
            ends = np.arange(len(sets) + 1, dtype=np.int32) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(parity))],
                ["node", "shingles", "parity"])
    return run


def _near_members(percent: int):
    """Pairs ``(a, b)`` of ``members`` of one block and different components whose bounds allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("members")).to_numpy(False).astype(np.int64)
            *numbers, parity = batch.column("members").flatten().flatten()
            node, component, size, own = (c.to_numpy(False) for c in numbers)
            parity = parity.flatten().to_numpy(False).view(np.uint64).reshape(-1, PARITY_BITS // 64)
            later = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(node)) - 1  # members behind it in its block
            starts = np.flatnonzero(np.diff(np.cumsum(later) // PAIRS_AT_ONCE, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(node)]):
                n = later[start:end]
                a = np.repeat(np.arange(start, end), n)
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
                most, both = np.minimum(size[a] - own[a], size[b] - own[b]), size[a] + size[b]
                able = (component[a] != component[b]) & (100 * most >= percent * (both - most))
                a, b, both = a[able], b[able], both[able]
                apart = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * both
                a, b = node[a[near]], node[b[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def index_keys(signature: F.Column, symbols: int = SYMBOLS, errors: int = MAX_ERRORS) -> F.Column:
    """An array of keys; signatures that differ in ``errors`` symbols or fewer share one or more."""
    count = errors // 2 + 1
    edges = [round(i * symbols / count) for i in range(count + 1)]
    cut = lambda start, end: F.substring(signature, 2 * start + 1, 2 * (end - start))
    return F.array(*[F.xxhash64(F.lit(hole), cut(start, hole), cut(hole + 1, end))
                     for start, end in zip(edges, edges[1:]) for hole in range(start, end)])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_of_b"))
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    both = F.size("set_of_a") + F.size("set_of_b")
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (both - shared)).select("a", "b"))


def _open_members(members: DataFrame, percent: int) -> DataFrame:
    """Members of each bucket that some member of another component could still be like, judged by sizes alone.

    What two sets have of their own bounds what they share, and so how large either may be beside the other.
    A set that is too large or too small for all others of its bucket stays out, as do buckets of one component.
    """
    size, component = F.col("n_shingles"), F.col("component")
    room = F.floor((100 + percent) * (size - F.col("own")) / percent) - size  # the largest set that it can be like
    members = members.withColumn("room", room).where(100 * F.col("room") >= percent * size)
    sizes = (members.groupBy("key", "n_shingles")
             .agg(F.max("room").alias("room"), F.min("component").alias("low"), F.max("component").alias("high"))
             .groupBy("key").agg(F.collect_list(F.struct("n_shingles", "room", "low", "high")).alias("sizes"),
                                 F.min("low").alias("low"), F.max("high").alias("high"))
             .where("low < high").select("key", "sizes"))
    fits = lambda s: ((s["n_shingles"] <= F.col("room")) & (s["room"] >= size)
                      & ((s["low"] != component) | (s["high"] != component)))
    return members.join(sizes, "key").where(F.exists("sizes", fits)).drop("sizes", "room")


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of blocks ``(low, high)`` in which they meet others of their bucket.

    Members of different components meet at least once. Those of a bucket's largest component need not meet each
    other, so they are repeated only as often as the rest fills blocks: once, however large that component is.
    """
    n = F.col("n")
    several = (members.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                    F.ceil(F.max(n) / BLOCK_MEMBERS).alias("blocks"), F.ceil((F.sum(n) - F.max(n)) / BLOCK_MEMBERS).alias("rest"))
               .where("rest > 0"))
    inside, number = F.col("component") == F.col("largest"), F.xxhash64("node")
    block = F.when(inside, F.col("rest") + F.pmod(number, "blocks")).otherwise(F.pmod(number, "rest"))
    others = F.sequence(F.lit(0), F.col("rest") - 1 + F.when(inside, 0).otherwise(F.col("blocks")))
    return (members.join(several, "key").withColumn("block", block)
            .withColumn("other", F.explode(F.filter(others, lambda other: other != F.col("block"))))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .select(*members.columns, "low", "high"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Label every row of ``documents(doc_id, text, ...)`` with its near-duplicate component.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row. Two documents are
    linked when their sets of distinct ``shingle_words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more (80 or more; lower limits would need more signature symbols).
    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks that document.

    Texts with equal sets are taken as one class before any comparison. In each index bucket,
    members are first compared with one leader; only members whose components still differ and whose sizes allow a link
    are then compared with each other, in blocks of bounded size and first by bounds on what they can share: the
    shingles that they have in common with any document, and the parities of their sets. Full sets are met
    only where both bounds allow a link. So a large group of copies costs a few set comparisons per member, and no link
    between components is lost.

    Null, empty and blank texts have no shingles and stay alone; a row without doc_id is linked
    to nothing, has no component and is kept. Rows repeating a doc_id are labelled each by its
    own text. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    texts = documents.select("doc_id", "text")
    signed = saved(texts.mapInArrow(_describe(shingle_words), _SIGNATURE), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature")), "classes")
    keys = classes.select("node", "n_shingles", F.explode(index_keys(F.col("signature"))).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    buckets = saved(keys.join(shared, "key"), "buckets")
    members = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(texts.join(members, "doc_id", "left_semi")
                 .mapInArrow(_shingle_sets(shingle_words), "node long, shingles array<long>, parity array<long>"), "sets")

    # shingles that no other candidate has bound what a document can share with any of them
    alone = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
             .groupBy("node").agg(F.count("*").alias("own")))
    buckets = saved(buckets.join(alone, "node", "left")
                    .select("key", "node", "n_shingles", F.coalesce("own", F.lit(0)).alias("own")), "members")

    each = buckets.withColumn("component", F.col("node"))
    # the member with the fewest shingles of its own is most like the source of the others
    leaders = (each.groupBy("key").agg(F.min_by(F.struct("node", "n_shingles", "own"), F.struct("own", "node")).alias("lead"))
               .select("key", *[F.col(f"lead.{c}").alias(f"other_{c}") for c in ("node", "n_shingles", "own")]))
    most = F.least(F.col("n_shingles") - F.col("own"), F.col("other_n_shingles") - F.col("other_own"))
    pairs = (each.join(leaders, "key").where(F.col("node") != F.col("other_node"))
             .where(100 * most >= percent * (F.col("n_shingles") + F.col("other_n_shingles") - most))
             .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())
    links = saved(_confirmed(pairs, sets, percent), "links")
    labels = saved(components(links), "labels")

    each = buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    each = saved(_open_members(each, percent), "open")
    met = (_in_blocks(each).join(sets.select("node", "parity"), "node").groupBy("key", "low", "high")
           .agg(F.collect_list(F.struct("node", "component", "n_shingles", "own", "parity")).alias("members")))
    pairs = saved(met.select("members").mapInArrow(_near_members(percent), "a long, b long").distinct(), "pairs")
    links = saved(links.union(_confirmed(pairs, sets, percent)), "links")
    labels = saved(components(links), "labels")
    result = (signed.join(classes.select(*same, "node"), same, "left")
              .join(labels, "node", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document: four-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_source(spark, source_dir, "documents"), shingle_words=4)
