"""Token ids of whole Arrow batches of texts, encoding each distinct piece of text once."""

from __future__ import annotations

import functools
import itertools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces a worker remembers between batches, at about 200 bytes each. It changes no result.
REMEMBERED_PIECES = 300_000
#: Longer pieces are encoded each time they come, so that what is remembered stays small.
LONGEST_REMEMBERED = 64
#: Marks cuts while a batch is split; texts that hold it are not cut, nor those with two white-space characters in a row.
_CUT = "\x00"
_MARK = r"([A-Za-z])([.,;:!?])"
_UNCUT = r"\x00|[\s\p{Z}\x{1c}-\x{1f}\x{85}]{2}"


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The tokenizer file ``name`` below ``folder`` (default: environment variable TOKENIZER_DIR).

    The driver reads it once and tasks get its content, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, but faster.

    Such tokenizers never merge across a single space or line end between two other characters, so
    texts are cut before these and each distinct piece is encoded once. Texts with runs of white space or the
    string of a special token are encoded whole.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses all cores
        self.tokenizer = Tokenizer.from_buffer(content)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        coded = list(map(self.known.get, pieces))
        new = [i for i, found in enumerate(coded) if found is None]
        for part in itertools.batched(new, 4096):  # the library's results take far more room than their ids
            found = self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, e in zip(part, found):
                coded[i] = array("I", e.ids).tobytes()
        room = REMEMBERED_PIECES - len(self.known)
        self.known.update((pieces[i], coded[i]) for i in new[:max(room, 0)] if len(pieces[i]) <= LONGEST_REMEMBERED)
        return coded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(bounds, ids)``: text i has the ids ``ids[bounds[i]:bounds[i+1]]``."""
        whole = pc.match_substring_regex(texts, _UNCUT)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        marked = pc.replace_substring_regex(texts, _MARK, r"\1" + _CUT + r"\2")
        marked = pc.replace_substring(pc.replace_substring(marked, " ", _CUT + " "), "\n", _CUT + "\n")
        lists = pc.split_pattern(pc.if_else(whole, "", marked), _CUT)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))])
        encoded = lists.flatten().dictionary_encode()
        codes, pieces = encoded.indices.to_numpy(False).copy(), encoded.dictionary.to_pylist()
        for i in np.flatnonzero(whole.to_numpy(False)):
            codes[ends[i]] = len(pieces)
            pieces.append(texts[i].as_py())
        coded = self._encode(pieces)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(coded), np.uint32)
        lengths = sizes[codes]
        reach = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(starts[codes] - reach[:-1], lengths) + np.arange(reach[-1])]
        return reach[ends], ids


@functools.lru_cache(maxsize=2)
def text_encoder(content: bytes) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    return TextEncoder(content)
