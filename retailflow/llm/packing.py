"""Pack documents' tokens into sequences of one length, with little padding.

Each task keeps a fixed number of open sequences. What is left of a document after
its full sequences goes where it leaves the least room; if it fits nowhere, the
fullest open sequence is topped up and given out. At its end a task pours its open
sequences together, and the one it still can't fill is merged with those of other
tasks. Memory is bounded by the open sequences and one batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tokenize import read_definition, shared_encoder
from retailflow.llm.words import by_few_rows, in_slices
from retailflow.session import stage

_MERGED = 1 << 62  # sequence ids of merged leftovers begin here
_TASKS_MERGED = 64


class Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Packer:
    """Open sequences of at most ``window`` tokens; ``done`` gathers those given out."""

    def __init__(self, window: int, most_open: int, least_cut: int) -> None:
        self.window, self.most_open, self.least_cut = window, most_open, least_cut
        self.open: list[list[Piece]] = []
        self.room: list[int] = []
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.window:
            full, piece = piece.cut(self.window)
            self.done.append([full])
        while len(piece.ids):
            fits = [(room, i) for i, room in enumerate(self.room) if room >= len(piece.ids)]
            if fits:
                self._put(min(fits)[1], piece)
                return
            if len(self.open) < self.most_open:
                self.open.append([piece])
                self.room.append(self.window - len(piece.ids))
                return
            i = self.room.index(min(self.room))
            if self.room[i] >= self.least_cut:
                head, piece = piece.cut(self.room[i])
                self._put(i, head)
            else:
                self._give_out(i)

    def _put(self, i: int, piece: Piece) -> None:
        self.open[i].append(piece)
        self.room[i] -= len(piece.ids)
        if not self.room[i]:
            self._give_out(i)

    def _give_out(self, i: int) -> None:
        self.done.append(self.open.pop(i))
        self.room.pop(i)

    def pour(self) -> list[Piece]:
        """Fill sequences from the open ones, fullest first; returns what is left, less than one sequence."""
        order = sorted(range(len(self.open)), key=lambda i: (self.room[i], i))
        pieces = [p for i in order for p in self.open[i]]
        self.open, self.room = [], []
        return pour(pieces, self.window, self.done)


def pour(pieces: list[Piece], window: int, done: list[list[Piece]]) -> list[Piece]:
    """Lay pieces end to end, cut at every ``window`` tokens; returns the last, unfilled part."""
    now, room = [], window
    for piece in pieces:
        while len(piece.ids) >= room:
            head, piece = piece.cut(room)
            done.append([*now, head])
            now, room = [], window
        if len(piece.ids):
            now.append(piece)
            room -= len(piece.ids)
    return now


def _rows(sequences: list[list[Piece]], first_id: int, is_open: bool, task: int, id_type: pa.DataType) -> pa.RecordBatch:
    rows = []
    for k, sequence in enumerate(sequences):
        offset = 0
        for p in sequence:
            rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, p.ids.astype("<u4").tobytes(), first_id + k, offset, is_open, task))
            offset += len(p.ids)
    columns = list(zip(*rows, strict=True)) or [[]] * 9
    types = [id_type, *[pa.int64()] * 3, pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "is_open", "task"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048, most_open: int = 64, least_cut: int = 16) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text), each followed by ``end_id``.

    Returns one row per piece: doc_id, start (its document's tokens before it),
    length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset
    in the sequence. A document is cut where a sequence is full; every token is in
    one piece. An empty or NULL text has only the end id. Rows that share a doc_id
    are packed as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(shared.value, end_id), Packer(window, most_open, least_cut)
        task = TaskContext.get().partitionId()
        given, id_type = task << 32, pa.int64()
        for batch in in_slices(batches, "text"):
            id_type = batch.schema.field("doc_id").type
            ids, begin = encoder.encode(batch["text"])
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                packer.add(Piece(doc_id, 0, int(begin[i + 1] - begin[i]), ids[begin[i] : begin[i + 1]]))
            yield _rows(packer.done, given, False, task, id_type)
            given += len(packer.done)
            packer.done.clear()
        left = packer.pour()
        yield _rows(packer.done, given, False, task, id_type)
        yield _rows([left], given + len(packer.done), True, task, id_type)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("task", "ascending"), ("offset", "ascending")]).to_pylist()
        done: list[list[Piece]] = []
        pieces = [Piece(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")) for r in rows]
        left = pour(pieces, window, done)
        group = rows[0]["task"] // _TASKS_MERGED
        made = _rows([*done, left], _MERGED + (group << 32), False, group, table.schema.field("doc_id").type)
        return pa.Table.from_batches([made])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, is_open boolean, task long"
    packed = stage(by_few_rows(docs.select("doc_id", "text")).mapInArrow(run, schema), "packed")
    groups = packed.where("is_open").groupBy(F.floor(F.col("task") / _TASKS_MERGED))
    return packed.where("not is_open").unionByName(groups.applyInArrow(merge, schema)).drop("is_open", "task")
