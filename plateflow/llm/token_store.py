"""Token ids of documents as raw binary shards with a minimal perfect hash index over them.

A store is a folder with two Parquet tables, so Spark's committers and any file system apply:

* ``shards``: blocks of raw little-endian ids (16 bits each where the vocabulary allows it, else
  32), with the documents' ids and lengths. Shards follow each other in ascending doc_id order.
* ``index``: per hash bucket of about 10,000 keys a minimal perfect hash function. It gives each
  key a slot of its own, which holds a fingerprint and the place of the document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm.tokens import read_tokenizer, text_encoder
from plateflow.llm.words import chunks, column, mix
from plateflow.session import new_run_dir
from plateflow.sources.tables import read_source

KEYS_PER_BUCKET = 10_000
_SHARDS = "shard int, first_document long, first_id long, id_bytes int, doc_ids array<long>, lengths array<long>, ids binary"
_PLACE = "shard int, document long, first_id long, copies long"
_INDEX = ("bucket long, sizes array<long>, taken array<binary>, fingerprints array<long>, "
          "shards array<int>, documents array<long>, first_ids array<long>, copies array<long>")


def _write_blocks(tokenizer: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, document, first = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        width = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        for batch in chunks(batches, max_bytes=8 << 20):
            bounds, ids = encoder.encode(column(batch, "text"))
            ids = np.insert(ids, bounds[1:], end_id)
            lengths = np.diff(bounds) + 1
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_document": [document], "first_id": [first],
                "id_bytes": pa.array([width().itemsize], pa.int32()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "ids": pa.array([ids.astype(width).tobytes()], pa.binary())})
            document, first = document + len(lengths), first + len(ids)
    return run


def hash_levels(keys: np.ndarray) -> tuple[list[int], list[bytes]]:
    """A minimal perfect hash function of distinct 64-bit keys.

    Each level is a bitmap of twice as many bits as it has keys; a key that meets no other
    there takes its bit, the rest go to the next level.
    """
    sizes, taken = [], []
    while len(keys):
        size = 2 * len(keys)
        at = (mix(keys + np.uint64(len(sizes))) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        taken.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return sizes, taken


def hash_slots(keys: np.ndarray, sizes: list[int], taken: list[bytes]) -> np.ndarray:
    """The slot of each key, from 0 without gaps; -1 for keys that the function surely lacks."""
    slots, rest, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, (size, bits) in enumerate(zip(sizes, taken)):
        alone = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        at = (mix(keys[rest] + np.uint64(level)) % np.uint64(size)).astype(np.int64)
        hit = alone[at] == 1
        slots[rest[hit]] = before + np.cumsum(alone, dtype=np.int64)[at[hit]] - 1
        rest, before = rest[~hit], before + int(alone.sum())
    return slots


def _hashed(doc_ids: np.ndarray) -> np.ndarray:
    return mix(doc_ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.int64)


def _build(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by([("shard", "ascending"), ("document", "ascending")])
    _, first, copies = np.unique(table["doc_id"].to_numpy(), return_index=True, return_counts=True)
    kept = table.take(first)  # rows that repeat a doc_id follow each other
    keys = _hashed(kept["doc_id"].to_numpy())
    sizes, taken = hash_levels(keys)
    order = np.argsort(hash_slots(keys, sizes, taken))
    place = {n: kept[n].to_numpy()[order] for n in ("shard", "document", "first_id")}
    return pa.table({
        "bucket": pa.array([key[0].as_py()], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "taken": pa.array([taken], pa.list_(pa.binary())),
        "fingerprints": pa.array([_fingerprints(keys)[order]], pa.list_(pa.int64())),
        "shards": pa.array([place["shard"]], pa.list_(pa.int32())),
        "documents": pa.array([place["document"]], pa.list_(pa.int64())),
        "first_ids": pa.array([place["first_id"]], pa.list_(pa.int64())),
        "copies": pa.array([copies[order]], pa.list_(pa.int64()))})


def _find(key: tuple, wanted: pa.Table, index: pa.Table) -> pa.Table:
    doc_ids = wanted["doc_id"].to_numpy()
    if not index.num_rows or not len(doc_ids):
        doc_ids, row = doc_ids[:0], {n: np.zeros(0, np.int64) for n in ("shards", "documents", "first_ids", "copies")}
        slots = np.zeros(0, np.int64)
    else:
        row = {n: np.array(v[0]) for n, v in index.to_pydict().items() if n not in ("bucket", "taken")}
        keys = _hashed(doc_ids)
        slots = hash_slots(keys, row["sizes"], index["taken"][0].as_py())
        known = (slots >= 0) & (row["fingerprints"][slots] == _fingerprints(keys))
        doc_ids, slots = doc_ids[known], slots[known]
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "shard": pa.array(row["shards"][slots], pa.int32()),
                     "document": pa.array(row["documents"][slots], pa.int64()),
                     "first_id": pa.array(row["first_ids"][slots], pa.int64()),
                     "copies": pa.array(row["copies"][slots], pa.int64())})


def write_token_store(documents: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every whole text of ``documents(doc_id, text, ...)`` into a new store at ``path``.

    Each document's ids end with ``end_id``. Null texts count as empty. Documents without
    doc_id are stored first, and not indexed; rows that repeat a doc_id are stored one after
    the other. Other columns are ignored. An empty table gives an empty store.
    """
    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_blocks(tokenizer, end_id), _SHARDS).write.parquet(f"{path}/shards")
    shards = spark.read.parquet(f"{path}/shards")
    stored = shards.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    buckets = stored // KEYS_PER_BUCKET + 1
    places = shards.select("shard", "first_document", "first_id", "doc_ids", "lengths").mapInArrow(
        _places, "doc_id long, shard int, document long, first_id long").where("doc_id is not null")
    (places.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))).groupBy("bucket")
     .applyInArrow(_build, _INDEX).write.parquet(f"{path}/index"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "shard": pa.array(np.full(len(lengths), row["shard"]), pa.int32()),
                "document": row["first_document"] + np.arange(len(lengths)),
                "first_id": row["first_id"] + np.cumsum(lengths) - lengths})


def find_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Where the store at ``path`` keeps each ``doc_id`` of ``wanted``, by the hash index.

    Returns ``doc_id, shard, document, first_id, copies``: the document's number and first id
    within the shard, and how many documents in a row have that doc_id. Unknown keys give no row,
    but for one in four billion, whose fingerprint agrees by chance.
    """
    index = spark.read.parquet(f"{path}/index")
    buckets = (spark.read.parquet(f"{path}/shards").agg(F.sum(F.size("doc_ids"))).first()[0] or 0) // KEYS_PER_BUCKET + 1
    keys = (wanted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
            .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))))
    return keys.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_find, f"doc_id long, {_PLACE}")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            ends = np.cumsum(row["lengths"])
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.full(len(ends), row["shard"]), pa.int32()),
                "document": row["first_document"] + np.arange(len(ends)),
                "at": row["first_id"] + ends - row["lengths"], "n_tokens": np.array(row["lengths"], np.int64),
                "ids_crc32": pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, row["lengths"])], pa.int64())})


def read_checksums(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Read the ids of each ``doc_id`` of ``wanted`` from the store at ``path``.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the number of ids of all documents before it
    in the store, its own ids and their CRC-32 as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{path}/shards")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.groupBy("shard").agg(F.sum(length).alias("ids"))  # one row per shard
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))
    found = (find_documents(spark, path, wanted)
             .select("doc_id", "shard", F.explode(F.expr("sequence(document, document + copies - 1)")).alias("document")))
    read = shards.mapInArrow(_checksums, "shard int, document long, at long, n_tokens long, ids_crc32 long")
    return (found.join(read, ["shard", "document"]).join(starts, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_store(spark: SparkSession, source_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the byte-level BPE ids of all documents to a token store and read every document back."""
    documents, path = read_source(spark, source_dir, "documents"), new_run_dir(spark, "token-store")
    write_token_store(documents, path, read_tokenizer("byte_bpe_50k.json", tokenizer_folder), end_id=2)
    return read_checksums(spark, path, documents)
