"""Token ids of texts, from a vocabulary file of the ``tokenizers`` library.

Texts repeat their words, so each worker encodes a word once and looks it up
afterwards. Texts are cut only where byte-level and word-level BPE start a new
token anyway: before white space, after a lone line break and between a letter and
punctuation. Words are told apart by a 64-bit hash of their bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from retailflow.llm.words import WHITE_SPACE, hash_spans, text_buffer

_ASCII = np.arange(256)
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = (_ASCII > 32) & (_ASCII < 127) & ~_LETTER & (_ASCII != ord("'"))
# White space outside ASCII, in UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_LEADS = np.isin(_ASCII, [s[0] for s in _WIDE_SPACES])


def _is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space of any kind."""
    space = WHITE_SPACE[data]
    for i in np.flatnonzero(_WIDE_LEADS[data]).tolist() if _WIDE_LEADS[data].any() else []:
        for wide in _WIDE_SPACES:
            if data[i : i + len(wide)].tobytes() == wide:
                space[i : i + len(wide)] = True
    return space


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that encode alike on their own and in their text."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = np.zeros(len(data) + 2, bool)
    space[1:-1] = _is_space(data)
    here, before, after = space[1:-1], space[:-2], space[2:]
    starts = here & ~before
    starts[1:] |= (here & ~before & ~after & (data != 32))[:-1]
    starts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    starts[offsets[offsets < len(data)]] = True
    return np.flatnonzero(starts)


class _Table:
    """A hash table from 64-bit keys to numbers, looked up for whole arrays at once."""

    def __init__(self, bits: int) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for one that isn't there."""
        out = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), keys & self.mask
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.values[slot[hit]]
            go_on = ~hit & (there != 0)
            left, slot = left[go_on], (slot[go_on] + np.uint64(1)) & self.mask
        return out

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that aren't there yet, each once."""
        slot = keys & self.mask
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + np.uint64(1)) & self.mask


class Encoder:
    """Encodes batches of texts; remembers up to 2**(bits - 1) pieces, then starts anew.

    ``definition`` is the content of a tokenizer's JSON file. Names of special
    tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, end_id: int, bits: int = 21) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.end_id, self.bits = end_id, bits
        self._forget()

    def _forget(self) -> None:
        self.table = _Table(self.bits)
        # Piece 0 is the end of a text.
        self.ids, self.begin = np.array([self.end_id], np.uint32), np.array([0, 1])

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        self.table.put(keys, np.arange(len(keys)) + len(self.begin) - 1)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(x) for x in ids])])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text ended by ``end_id``, and where each text begins and ends. NULL is empty."""
        data, offsets = text_buffer(texts)
        starts = piece_starts(data, offsets)
        ends = np.append(starts, len(data))[1:]
        keys = np.maximum(hash_spans(data, starts, ends), np.uint64(1))
        found = self.table.get(keys)
        if (found < 0).any():
            new, first = np.unique(keys[found < 0], return_index=True)
            if len(self.begin) + len(new) > 1 << (self.bits - 1):
                self._forget()
                new, first = np.unique(keys, return_index=True)
                self.table = _Table(max(self.bits, int(2 * len(new)).bit_length()))
                found = np.full(len(keys), -1)
            at = np.flatnonzero(found < 0)[first]
            self._learn(new, [data[a:b].tobytes().decode("utf-8") for a, b in zip(starts[at], ends[at], strict=True)])
            found[found < 0] = self.table.get(keys[found < 0])
        first = np.searchsorted(starts, offsets)
        found = np.insert(found, first[1:], 0)
        first = first + np.arange(len(first))
        sizes = self.begin[found + 1] - self.begin[found]
        stop = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begin[found] - stop[:-1], sizes) + np.arange(stop[-1])]
        return ids, stop[first]


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end_id: int) -> Encoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return Encoder(definition, end_id)


def read_definition(path: str) -> str:
    """The content of a tokenizer's JSON file, which tasks get from the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()
