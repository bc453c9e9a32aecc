"""Words, word hashes and shingles of whole Arrow batches of texts, without a loop per word.

A word is a maximal run of characters other than the six ASCII white-space characters, after
A-Z are lower-cased. All functions take nulls as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``max_bytes`` of text, one row at least.

    Memory that Arrow keeps for later use goes back to the system after each part, as Python
    workers share their machine with the executor and with each other.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        part = (np.cumsum(sizes.astype(np.int64)) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
            pool.release_unused()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls as empty texts."""
    return pc.fill_null(batch.column(name), "")


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(bounds, codes, vocabulary)``: the words of text i are ``codes[bounds[i]:bounds[i+1]]``.

    With ``lower`` false, capitals stay as they are.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = pieces.flatten().dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(False), encoded.dictionary
    lengths = pc.list_value_length(pieces).to_numpy(False)
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    empty = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py() if len(vocabulary) else -1
    if empty >= 0:  # white space at the ends gives empty pieces
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return bounds, codes, vocabulary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    bounds, codes, vocabulary = split_words(texts)
    hashed = hash_words(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _PRIME + hashed[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            out.append(np.unique(rolled[start:end - size + 1]))
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for h in hashed[start:end]:
                whole = whole * _PRIME + h
            out.append(mix(whole))
    return out
