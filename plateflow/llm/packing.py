"""Training sequences packed by vector bin packing with a dot-product heuristic.

Each piece of a document has a size in three dimensions: tokens, segments and loss-bearing
tokens. A sequence takes, piece by piece, the one whose size points most in the direction of the
room left in all three; when none fits, a piece is cut to fill the tokens left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.tokens import read_tokenizer, text_encoder
from plateflow.llm.words import chunks, column
from plateflow.sources.tables import read_source

#: Pieces from which the heuristic chooses at a time.
POOL = 4096
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")


def fill_sequences(tokens: np.ndarray, losses: np.ndarray, limits: tuple[int, int, int],
                   ) -> list[list[tuple[int, int, int]]]:
    """Place pieces into sequences; each sequence lists ``(piece, start, length)``.

    ``tokens`` and ``losses`` are the pieces' sizes (loss-bearing tokens come last in a piece),
    ``limits`` the most tokens, segments and loss-bearing tokens of a sequence. No piece may
    have more tokens than a sequence. Pieces are only cut where none fits as a whole.
    """
    size, loss, starts = tokens.astype(np.int64), losses.astype(np.int64), np.zeros(len(tokens), np.int64)
    taken, left, sequences = limits[0] + 1, len(size), []  # a size that never fits
    while left:
        room, segments, room_loss, current = limits[0], limits[1], limits[2], []
        while segments:
            towards = size * (room / limits[0] ** 2) + loss * (room_loss / limits[2] ** 2)
            i = np.where((size <= room) & (loss <= room_loss), towards, -1.0).argmax()
            if size[i] > room or loss[i] > room_loss:
                break
            current.append((int(i), int(starts[i]), int(size[i])))
            room, segments, room_loss, left = room - int(size[i]), segments - 1, room_loss - int(loss[i]), left - 1
            size[i] = taken
        if room and segments and left:
            head_loss = np.maximum(0, room - (size - loss))
            able = np.flatnonzero((size > room) & (size < taken) & (head_loss <= room_loss))
            if len(able):
                i = able[size[able].argmax()]
                current.append((int(i), int(starts[i]), room))
                starts[i] += room
                size[i] -= room
                loss[i] = min(loss[i], size[i])
        if not current:
            raise ValueError("a piece is larger than a sequence may be")
        sequences.append(current)
    return sequences


def without_padding(sequence: list[tuple[int, int, int]], max_tokens: int) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence that is not full into ones whose lengths are powers of two."""
    total = sum(length for _, _, length in sequence)
    if total == max_tokens:
        return [sequence]
    out, pieces = [], sequence[::-1]
    for bit in reversed(range(total.bit_length())):
        room, current = total & (1 << bit), []
        while room:
            i, start, length = pieces.pop()
            current.append((i, start, min(length, room)))
            if length > room:
                pieces.append((i, start + room, length - room))
            room -= current[-1][2]
        out += [current] if current else []
    return out


def _pack(tokenizer: bytes, end_id: int, limits: tuple[int, int, int], masked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId() << 33
        pool: list[tuple[int | None, np.ndarray, int, int]] = []  # doc_id, ids of a piece, its start, document's length
        losses: list[int] = []

        def rows(sequences, pieces):
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for i, start, length in sequence:
                    doc_id, ids, at, total = pieces[i]
                    out.append((doc_id, at + start, length, zlib.crc32(ids[start:start + length]), total, number, offset))
                    offset += length
                number += 1
            names = [field.split()[0] for field in _PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in chunks(batches, max_bytes=5 << 20):
            bounds, ids = encoder.encode(column(batch, "text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            silent = (np.minimum(np.array(batch.column("prompt_tokens").fill_null(0)).clip(0), np.diff(bounds))
                      if masked else np.zeros(len(bounds) - 1, np.int64))
            whole: list = []
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = ids[bounds[k]:bounds[k + 1]]
                size = min(limits[0], limits[2])  # a piece of this size fits an empty sequence
                for start in range(0, len(own), size):
                    piece = own[start:start + size]
                    if len(piece) == limits[0]:
                        whole.append((doc_id, piece, start, len(own)))
                    else:
                        pool.append((doc_id, piece.copy(), start, len(own)))  # not the whole chunk
                        losses.append(int(min(len(piece), max(0, start + len(piece) - silent[k]))))
                if len(pool) >= POOL:
                    sequences = fill_sequences(np.array([len(p[1]) for p in pool]), np.array(losses), limits)
                    full, short = [], []
                    for s in sequences:
                        (full if sum(x[2] for x in s) == limits[0] else short).append(s)
                    if full:
                        yield rows(full, pool)
                    rest = [(pool[i], losses[i], start, length) for s in short for i, start, length in s]
                    pool = [(p[0], p[1][a:a + n], p[2] + a, p[3]) for p, _, a, n in rest]
                    losses = [min(n, max(0, a + n - (len(p[1]) - loss))) for p, loss, a, n in rest]
                    if len(pool) > POOL // 2:  # many tiny pieces meet the segment limit first
                        tail = fill_sequences(np.array([len(p[1]) for p in pool]), np.array(losses), limits)
                        yield rows([x for s in tail for x in without_padding(s, limits[0])], pool)
                        pool, losses = [], []
            if whole:
                yield rows([[(i, 0, limits[0])] for i in range(len(whole))], whole)
        if pool:
            sequences = fill_sequences(np.array([len(p[1]) for p in pool]), np.array(losses), limits)
            yield rows([x for s in sequences for x in without_padding(s, limits[0])], pool)
    return run


def pack_documents(documents: DataFrame, tokenizer: bytes, end_id: int, max_tokens: int = 2048,
                   max_segments: int = 128, max_loss_tokens: int | None = None) -> DataFrame:
    """Pack every whole text of ``documents(doc_id, text, ...)`` into training sequences.

    Returns one row per piece: ``doc_id, start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every id, ``end_id`` after each document
    included, lies in exactly one piece. Sequences have ``max_tokens`` tokens, or a power of two
    where a task's last pieces don't fill one, so no sequence needs padding.

    An optional column ``prompt_tokens`` tells how many ids at a document's start bear no loss
    (null or absent: none); a sequence holds at most ``max_loss_tokens`` others. Null texts count
    as empty and give the end id alone; a null or repeated doc_id is carried along. Each task
    packs what it reads, so nothing is shuffled.
    """
    masked = "prompt_tokens" in documents.columns
    columns = ["doc_id", "text"] + (["prompt_tokens"] if masked else [])
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    return (documents.select(*columns).withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(_pack(tokenizer, end_id, limits, masked), _PIECES))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids of the lower-case BPE vocabulary."""
    return pack_documents(read_source(spark, source_dir, "documents"),
                          read_tokenizer("word_bpe_49k.json", tokenizer_folder), end_id=1)
