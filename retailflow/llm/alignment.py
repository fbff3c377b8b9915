"""Align the tokens of two tokenizers, and count which of their ids meet.

Both tokenizers start anew at a space that follows a word, so texts are cut there and each
distinct piece of a block of texts is aligned once. Within a piece, the character offsets
of one tokenizer and the spans of the other say where most tokens end. Where tokens
share a character, as with characters of several bytes or byte-fallback tokens, the bytes
that the tokens decode to tell their ends.

Blocks send each pair of ids once, with the number of their documents that hold it. The
sums over all blocks go back to the blocks, which add them up for their documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailflow.llm.words import by_few_rows, hash_spans, in_slices, text_buffer
from retailflow.session import stage

# Bytes that surely end no white space: printable ASCII, and the second byte of Latin to Arabic letters.
_PRINTABLE = np.isin(np.arange(256), np.arange(33, 127))
_TWO_BYTES = np.isin(np.arange(256), np.arange(0xC3, 0xE0))
_LINKS_AT_ONCE = 1 << 20
_PIECES_AT_ONCE = 1 << 13
_PIECES_TOGETHER = 64


def byte_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, for characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that both tokenizers encode alike on their own and in their text."""
    space = data == 32
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & _PRINTABLE[data[:-1]]
    starts[2:] |= space[2:] & (data[1:-1] >= 128) & _TWO_BYTES[data[:-2]]
    starts[offsets[1:][np.diff(offsets) > 0] - 1] = False  # a space alone has no word to go with
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


@dataclass
class Aligned:
    """Pieces with their tokens; ``links`` holds a pair of ids for each two tokens that overlap.

    A pair is one number, the first id times 2**32 plus the second. Piece i has the links
    ``first_link[i]`` to ``first_link[i + 1]``. ``groups`` is the text form of each piece's groups.
    """

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: np.ndarray
    first_link: np.ndarray
    groups: list[bytes]

    @classmethod
    def join(cls, parts: list[Aligned]) -> Aligned:
        joined = lambda name: np.concatenate([getattr(p, name) for p in parts])
        first_link = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first_link) for p in parts]))]).astype(np.int64)
        return cls(*map(joined, ("whole", "n_a", "n_b", "n_groups", "links")), first_link, [g for p in parts for g in p.groups])


def _ends_clearly(token: bytes) -> bool:
    """Whether a token has whole characters only and no white space at its end, which offsets leave out."""
    try:
        return not token.decode()[-1:].isspace()
    except UnicodeDecodeError:
        return False


def _settle(ends: np.ndarray, sure: np.ndarray, sizes: np.ndarray, last: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The end of each token: where it isn't sure, that of the next sure one less the bytes in between.

    The ``last`` token of each piece ends where the piece ``stops``.
    """
    ends, sure = ends.copy(), sure.copy()
    ends[last], sure[last] = stops, True
    total, at = np.cumsum(sizes), np.flatnonzero(sure)
    next_sure = at[np.searchsorted(at, np.arange(len(ends)))]
    return ends[next_sure] - (total[next_sure] - total)


class Aligner:
    """Aligns texts, each with a space put before it, under two vocabularies given by their files' contents."""

    def __init__(self, byte_level: str, sentence_pieces: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=sentence_pieces)
        of = byte_of_characters()
        entries = {i: bytes(of.get(c, 63) for c in token) for token, i in self.a.get_vocab().items()}
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.clear = np.array(list(map(_ends_clearly, self.bytes_a)))
        self.fallback = np.array([self.b.is_byte(i) for i in range(self.b.get_piece_size())])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if f else p.replace("▁", " ").encode() for p, f in zip(pieces, self.fallback.tolist(), strict=True)]
        self.words = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))

    def align(self, pieces: Iterable[bytes]) -> Aligned:
        """Align pieces that each begin with a space, some thousands at a time, as their encodings take much memory."""
        parts = [self._align(some) for some in batched(pieces, _PIECES_AT_ONCE)]
        return Aligned.join(parts or [self._align(())])

    def _encode(self, pieces: tuple[bytes, ...], texts: list[tuple[int, int]]) -> Iterator[tuple]:
        """Encode runs of pieces as one text each: its run, ids and ends under both vocabularies, and whether they give it back.

        If they don't, its pieces are encoded one by one.
        """
        data = [b"".join(pieces[i:j]) for i, j in texts]
        strings = [x.decode() for x in data]
        found_a = self.a.encode_batch(strings, add_special_tokens=False)
        found_b = self.b.encode([t[1:] for t in strings], return_type="proto", num_threads=1)
        for (i, j), text, a, b in zip(texts, data, found_a, found_b, strict=True):
            spans = b.pieces
            ids_a, ids_b = a.ids, [p.id for p in spans]
            whole = b"".join(map(self.bytes_a.__getitem__, ids_a)) == text and b"".join(map(self.bytes_b.__getitem__, ids_b)) == text
            if whole or j == i + 1:
                yield i, j, ids_a, [end for _, end in a.offsets], ids_b, [p.end for p in spans], whole
            else:
                yield from self._encode(pieces, [(k, k + 1) for k in range(i, j)])

    def _align(self, pieces: tuple[bytes, ...]) -> Aligned:
        # Pieces are encoded some at a time, as one text, but for those that a space after them would change.
        data = np.frombuffer(b"".join(pieces), np.uint8)
        start = np.cumsum([0, *map(len, pieces)])
        apart = ~np.isin(start[1:-1], cut_pieces(data, start[[0, -1]])) | (np.arange(1, max(1, len(pieces))) % _PIECES_TOGETHER == 0)
        borders = [0, *(np.flatnonzero(apart) + 1).tolist(), len(pieces)] if pieces else []
        encoded = list(self._encode(pieces, list(zip(borders, borders[1:]))))
        whole = np.zeros(len(pieces), bool)
        encoded = [x for x in encoded if x[-1]]
        if not encoded:
            none = np.zeros(len(pieces), np.int64)
            return Aligned(whole, none, none, none, np.zeros(0, np.int64), np.zeros(len(pieces) + 1, np.int64), [b""] * len(pieces))
        first, stop, ids_a, chars_a, ids_b, chars_b, _ = zip(*encoded, strict=True)
        for i, j in zip(first, stop, strict=True):
            whole[i:j] = True
        kept = np.flatnonzero(whole)
        flat_a, chars_a, flat_b, chars_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (ids_a, chars_a, ids_b, chars_b))

        # All pieces stand on one line of bytes, so that ends in different pieces never meet.
        data = np.frombuffer(b"".join([pieces[i] for i in kept.tolist()]), np.uint8)
        start = np.cumsum([0, *(len(pieces[i]) for i in kept.tolist())])
        begin, end = start[np.searchsorted(kept, first)], start[np.searchsorted(kept, stop)]
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        n = np.array(list(map(len, ids_a)))
        ends = characters[np.repeat(np.searchsorted(characters, begin), n) + chars_a]
        ends_a = _settle(ends, self.clear[flat_a], self.sizes_a[flat_a], np.cumsum(n) - 1, end)
        n = np.array(list(map(len, ids_b)))
        ends_b = _settle(np.repeat(begin, n) + chars_b + 1, ~self.fallback[flat_b], self.sizes_b[flat_b], np.cumsum(n) - 1, end)

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        before = np.concatenate([[0], ends_a[:-1]])
        low, high = np.searchsorted(ends_b, before, "right"), np.searchsorted(ends_b, ends_a, "left") + 1
        n_links = high - low
        links = np.repeat(flat_a << 32, n_links) + flat_b[np.arange(n_links.sum()) + np.repeat(low - (np.cumsum(n_links) - n_links), n_links)]
        up_to = lambda places: np.searchsorted(places, start, "right")
        spread = lambda values: np.bincount(kept, values, len(pieces)).astype(np.int64)
        links_of = spread(np.add.reduceat(n_links, up_to(ends_a)[:-1]))
        groups = [b""] * len(pieces)
        for i, text in zip(kept.tolist(), self._texts(flat_a, flat_b, ends_a, ends_b, common, up_to(ends_a) + up_to(ends_b)), strict=True):
            groups[i] = text
        n_a, n_b, n_groups = (spread(np.diff(up_to(places))) for places in (ends_a, ends_b, common))
        return Aligned(whole, n_a, n_b, n_groups, links, np.concatenate([[0], np.cumsum(links_of)]), groups)

    def _texts(self, flat_a, flat_b, ends_a, ends_b, common, cuts) -> Iterator[bytes]:
        """Each piece's groups, such as ``a1,a2|b1;a3|b2,b3``; ``cuts`` counts the tokens before each piece."""
        ids, ends = np.concatenate([flat_a, flat_b]), np.concatenate([ends_a, ends_b])
        second = np.arange(len(ids)) >= len(flat_a)
        group = np.searchsorted(common, ends)
        mark = np.where(common[group] == ends, 1 + second, 0)
        order = np.argsort(2 * group + second, kind="stable")
        words = [self.words[k] for k in (3 * ids + mark)[order].tolist()]
        cuts = cuts.tolist()
        for i, j in zip(cuts, cuts[1:]):
            yield "".join(words[i:j])[:-1].encode()


@lru_cache(maxsize=1)
def _shared_aligner(byte_level: str, sentence_pieces: bytes) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(byte_level, sentence_pieces)


_BLOCK = "doc_ids array<{id}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>"
_BLOCK += ", pieces binary, n_pieces array<long>, links binary, first_link binary, pairs binary, n_docs binary"


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers, sorted; for millions of them this takes far less time than np.unique."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def _documents_with(link: np.ndarray, first_link: np.ndarray, n_pairs: int, text_of: np.ndarray, at: np.ndarray) -> np.ndarray:
    """In how many documents each pair occurs, given each document's pieces ``at`` and their links."""
    n_docs, n_link = np.zeros(n_pairs, np.int64), np.diff(first_link)
    if not len(at) or not n_pairs:
        return n_docs
    doc, piece = np.divmod(_distinct(text_of * len(n_link) + at), len(n_link))
    ends = np.flatnonzero(np.append(doc[1:] != doc[:-1], True)) + 1
    total = np.cumsum(n_link[piece])
    start = 0
    while start < len(doc):  # some documents at a time, so that their pairs fit in memory
        limit = (total[start - 1] if start else 0) + _LINKS_AT_ONCE
        stop = ends[max(np.searchsorted(ends, start, "right"), np.searchsorted(total[ends - 1], limit, "right") - 1)]
        n = n_link[piece[start:stop]]
        place = np.arange(n.sum()) + np.repeat(first_link[piece[start:stop]] - (np.cumsum(n) - n), n)
        held = _distinct(np.repeat(doc[start:stop], n) * n_pairs + link[place])
        n_docs += np.bincount(held % n_pairs, minlength=n_pairs)
        start = stop
    return n_docs


def _digest(groups: list[bytes], at: np.ndarray) -> str:
    """The digest of a document's groups, given its pieces ``at``; '' if it has none."""
    digest = hashlib.sha256()
    for i in range(0, len(at), _PIECES_AT_ONCE):
        digest.update(b";" * (i > 0) + b";".join([groups[k] for k in at[i : i + _PIECES_AT_ONCE].tolist()]))
    return digest.hexdigest() if len(at) else ""


def align_block(ids: pa.Array, texts: pa.Array, aligner: Aligner) -> dict[str, pa.Array]:
    """Align a block of texts; gives one row with what its documents need once the pairs' sums are known."""
    full = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    texts = pc.if_else(full, pc.binary_join_element_wise(" ", texts, ""), "")
    data, offsets = text_buffer(texts)
    starts = cut_pieces(data, offsets)
    ends = np.append(starts, len(data))[1:]
    _, first, at = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    found = aligner.align(whole[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist(), strict=True))
    begin = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(begin))
    bad = np.bincount(text_of, ~found.whole[at], len(texts)) > 0
    at, n_pieces = at[~bad[text_of]], np.where(bad, 0, np.diff(begin))
    text_of = np.repeat(np.arange(len(texts)), n_pieces)
    begin = np.concatenate([[0], np.cumsum(n_pieces)])
    sums = lambda counts: pa.array(np.bincount(text_of, counts[at], len(texts)).astype(np.int64))
    digests = [_digest(found.groups, at[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]

    pairs, link = np.unique(found.links, return_inverse=True)
    n_link = np.diff(found.first_link)
    n_docs = _documents_with(link, found.first_link, len(pairs), text_of, at)
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return {
        "doc_ids": one(ids),
        "n_a": one(sums(found.n_a)),
        "n_b": one(sums(found.n_b)),
        "n_groups": one(sums(found.n_groups)),
        "n_links": one(sums(n_link)),
        "groups_sha256": one(pa.array(digests, pa.string())),
        "pieces": pa.array([at.astype(np.int32).tobytes()]),
        "n_pieces": one(pa.array(n_pieces.astype(np.int64))),
        "links": pa.array([link.astype(np.int32).tobytes()]),
        "first_link": pa.array([found.first_link.astype(np.int64).tobytes()]),
        "pairs": pa.array([pairs.tobytes()]),
        "n_docs": pa.array([n_docs.tobytes()]),
    }


def align_texts(docs: DataFrame, byte_level_file: str, sentence_piece_file: str, block_bytes: int = 4 << 20) -> DataFrame:
    """Align the tokens of each text of ``docs`` (doc_id, text) under two vocabularies.

    Returns one row per input row: doc_id; n_a and n_b, its tokens under each; n_groups,
    the groups into which common ends cut them; n_links, pairs of tokens that overlap;
    n_best, those whose ids meet in as many documents as the first id ever does with any;
    count_sum, the sum of these document counts; groups_sha256, a digest of the groups.
    A text that is NULL, empty, or not given back whole by both vocabularies has no tokens:
    all its figures are 0 and its digest is ''. Repeated rows count as documents of their own.

    A block of about ``block_bytes`` of text is worked on at once; it doesn't change results.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(sentence_piece_file, "rb") as file:
        sentence_pieces = file.read()
    files = docs.sparkSession.sparkContext.broadcast((byte_level, sentence_pieces))
    docs = by_few_rows(docs.select("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(*files.value)
        waiting, size = [], 0
        for batch in in_slices(batches, "text", block_bytes):
            waiting.append(batch)
            size += batch.column("text").nbytes
            if size >= block_bytes:
                yield _block(waiting, aligner)
                waiting, size = [], 0
        if waiting:
            yield _block(waiting, aligner)

    def _block(waiting: list[pa.RecordBatch], aligner: Aligner) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        return pa.record_batch(align_block(table["doc_id"].combine_chunks(), table["text"].combine_chunks(), aligner))

    blocks = stage(docs.mapInArrow(align, _BLOCK.format(id=id_type)).withColumn("block", F.monotonically_increasing_id()), "aligned")

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, n_docs in zip(*(batch[c] for c in ("block", "pairs", "n_docs")), strict=True):
                pairs, n_docs = (np.frombuffer(x.as_py(), np.int64) for x in (pairs, n_docs))
                for i in range(0, len(pairs), 1 << 17):
                    part = slice(i, i + (1 << 17))
                    yield pa.record_batch({"block": np.full(len(pairs[part]), block.as_py()), "pair": pairs[part], "n": n_docs[part]})

    asked = blocks.select("block", "pairs", "n_docs").mapInArrow(pairs_of, "block long, pair long, n long")
    counts = stage(asked.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    most = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "total", (F.col("total") == most).alias("best"))
    answers = asked.where("n > 0").select("block", "pair").join(counts, "pair").select("block", "pair", "total", "best")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {name: left[name][0] for name in left.column_names}
        numbers = lambda name, kind: np.frombuffer(row[name].as_py(), kind)
        pairs, link, first_link, at = numbers("pairs", np.int64), numbers("links", np.int32), numbers("first_link", np.int64), numbers("pieces", np.int32)
        totals, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = np.searchsorted(pairs, right["pair"].to_numpy())
        totals[place], best[place] = right["total"].to_numpy(), right["best"].to_numpy()
        n_pieces = row["n_pieces"].values.to_numpy()
        text_of = np.repeat(np.arange(len(n_pieces)), n_pieces)
        out = {"doc_id": row["doc_ids"].values} | {c: row[c].values for c in ("n_a", "n_b", "n_groups", "n_links")}
        for name, values in (("n_best", best), ("count_sum", totals)):
            per_piece = np.diff(np.concatenate([[0], np.cumsum(values[link])])[first_link])
            ends = np.concatenate([[0], np.cumsum(per_piece[at])])[np.concatenate([[0], np.cumsum(n_pieces)])]
            out[name] = pa.array(np.diff(ends))
        return pa.table(out | {"groups_sha256": row["groups_sha256"].values})

    columns = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.drop("n_docs").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, columns)
