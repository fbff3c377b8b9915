"""Words of Arrow text columns as spans and 64-bit hashes, without a loop per word.

Texts stay in the UTF-8 buffer that Arrow delivers; numpy finds the word
borders and hashes all words of a batch at once. The hash of any span comes
from one running sum, so prefixes of words cost no extra pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that separate words: ASCII white space, or everything ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK = 1 << 17
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n at least."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * _BLOCK)
        _POWERS[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)
            for base in (_BASE, _BASE_INVERSE)
        ]
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` holds all texts' lower-cased bytes; word i is
    ``data[starts[i]:ends[i]]``; text d has the words ``first[d]`` to
    ``first[d + 1]`` and the bytes ``offsets[d]`` to ``offsets[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, or of its bytes up to the given ends."""
        return hash_spans(self.data, self.starts, self.ends if ends is None else ends)

    def stem_hashes(self, lengths: list[int]) -> np.ndarray:
        """For each length, a hash of the first so many characters of each longer word, 0 for other words.

        A stem's hash differs from that of a word with the same characters.
        """
        begun = (self.data & 0xC0) != 0x80
        characters = np.append(np.flatnonzero(begun), [len(self.data)] * (max(lengths) + 1))
        at = (np.cumsum(begun) - 1)[self.starts] if len(self.starts) else self.starts
        ends = np.stack([characters[at + n] for n in lengths])
        longer = ends < self.ends
        return np.where(longer, ~self.hashes(np.where(longer, ends, self.ends)), np.uint64(0))

    def text_of(self) -> np.ndarray:
        """The text's position for each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts and ends in it. Also takes binary values."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Lower-case A-Z and cut the texts at separator bytes."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    here, before, after = inside[1:-1], inside[:-2], inside[2:]
    begins, stops = here & ~before, here & ~after
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = here[borders]
    stops[borders - 1] = here[borders - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes give equal hashes. Starts ascend.

    ``ends`` may have several rows, for several spans from each start.
    """
    out = np.empty(ends.shape, np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + _BLOCK)))
        s, e = starts[i:j] - base, ends[..., i:j] - base
        n = int(e.max())
        power, inverse = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base : base + n]] * power[:n], out=sums[1:])
        out[..., i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's runs begin.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    last = np.repeat(first[1:], runs)
    out = np.full(len(at), width, np.uint64)
    for k in range(width):
        there = at + k < last
        out[there] = mix(out[there] * _BASE + hashes[at[there] + k])
    return out, begin


def by_few_rows(docs: DataFrame, most_rows: int = 1000) -> DataFrame:
    """``docs`` as they are; from now on the session hands Python at most so many rows at once.

    Texts are long, and the usual 10,000 rows of them take much memory on both sides.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark = docs.sparkSession
    if not 0 < int(spark.conf.get(key)) <= most_rows:
        spark.conf.set(key, most_rows)
    return docs


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of limited text size; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(np.diff(text_buffer(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            limit = (total[start - 1] if start else 0) + most_bytes
            stop = max(start + 1, int(np.searchsorted(total, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop

