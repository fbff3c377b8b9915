"""Write conversations in a chat template, with the spans a model learns from.

A turn becomes ``<|im_start|>role`` + line break + text + ``<|im_end|>`` + line break;
a conversation is its turns' segments one after another. Turns are written where they
lie, so a conversation of any length needs no task of its own.

Strings that control a model get a backslash after their first character when they
stand inside a text. A backslash already there gets one more, so reading removes
exactly what writing added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import by_few_rows, in_slices, text_buffer

START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
# What follows the first character of <|im_start|>, <|im_end|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(\\*(?:\|im_start\|>|\|im_end\|>|/?s>|/?INST\]))"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), r"([<\[])" + _CONTROL, r"\1\\\2")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])\\" + _CONTROL, r"\1\2")


def escape_role(roles: pa.Array) -> pa.Array:
    """A role also must not hold the line break that ends it."""
    return escape(pc.replace_substring(pc.replace_substring(roles.fill_null(""), "\\", "\\\\"), "\n", "\\n"))


def unescape_role(roles: pa.Array) -> pa.Array:
    out = pc.replace_substring_regex(unescape(roles), r"(^|[^\\])((?:\\\\)*)\\n", "\\1\\2\n")
    while not out.equals(again := pc.replace_substring_regex(out, r"(^|[^\\])((?:\\\\)*)\\n", "\\1\\2\n")):
        out = again
    return pc.replace_substring(out, "\\\\", "\\")


def assemble(columns: list[pa.Array | str]) -> tuple[pa.Array, np.ndarray]:
    """Join columns and constants row by row; also where each part of each row begins and ends, in bytes of the row."""
    rows = next(len(c) for c in columns if not isinstance(c, str))
    parts = []
    for c in columns:
        if isinstance(c, str):
            constant = np.frombuffer(c.encode(), np.uint8)
            parts.append((constant, np.zeros(rows, np.int64), np.full(rows, len(constant))))
        else:
            data, offsets = text_buffer(c)
            parts.append((data, offsets[:-1], np.diff(offsets)))
    within = np.concatenate([np.zeros((1, rows), np.int64), np.cumsum([size for *_, size in parts], axis=0)])
    ends = np.cumsum(within[-1])
    out = np.empty(int(ends[-1]) if rows else 0, np.uint8)
    for (data, source, size), begin in zip(parts, within, strict=False):
        target = ends - within[-1] + begin
        run = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(target, size) + run] = data[np.repeat(source, size) + run]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)]), within


def format_turns(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per row of ``conversations`` (conv_id, turn, role, text), with its segment of the formatted text.

    Returns conv_id, turn, segment, loss_start and loss_end: the characters of the
    segment that a model learns from, none (0, 0) unless the role is ``learn_role``.
    A NULL role or text is empty.
    """
    types = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 1 << 20):
            texts = escape(batch["text"])
            segments, within = assemble([START, escape_role(batch["role"]), ROLE_END, texts, TURN_END])
            learnt = pc.equal(batch["role"], learn_role).fill_null(False).to_numpy(zero_copy_only=False)
            size = pc.utf8_length(texts).to_numpy()
            start = pc.utf8_length(segments).to_numpy() - len(TURN_END) - size
            yield pa.record_batch(
                {"conv_id": batch["conv_id"], "turn": batch["turn"], "segment": segments, "loss_start": np.where(learnt, start, 0).astype(np.int64), "loss_end": np.where(learnt, start + size, 0).astype(np.int64)}
            )

    rows = by_few_rows(conversations.select("conv_id", "turn", "role", "text"))
    return rows.mapInArrow(run, f"conv_id {types['conv_id']}, turn {types['turn']}, segment string, loss_start long, loss_end long")


def read_turns(segments: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The roles and texts that segments were written from."""
    found = pc.extract_regex(segments, r"(?s)^<\|im_start\|>(?P<role>[^\n]*)\n(?P<text>.*)<\|im_end\|>\n$")
    return unescape_role(pc.struct_field(found, "role")), unescape(pc.struct_field(found, "text"))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all text learnt from) and
    formatted_chars. Turns are read in order, one batch at a time, so memory doesn't
    grow with a conversation. Rows with the same turn number are ordered by segment.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, kind = None, [], pa.int64()

        def result() -> tuple:
            conv_id, turns, all_text, loss, loss_text, chars = now
            return conv_id, turns, all_text.hexdigest(), loss, loss_text.hexdigest(), chars

        def rows() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*done, strict=True) if done else [[]] * 6
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in in_slices(batches, "segment"):
            kind = batch["conv_id"].type
            roles, texts = read_turns(batch["segment"])
            cut = [s.as_py()[a:b] if b > a else "" for s, a, b in zip(batch["segment"], batch["loss_start"].to_pylist(), batch["loss_end"].to_pylist(), strict=True)]
            learnt = unescape(pa.array(cut, pa.string()))
            sizes = pc.utf8_length(batch["segment"])
            for conv_id, role, text, loss, size in zip(*(c.to_pylist() for c in (batch["conv_id"], roles, texts, learnt, sizes)), strict=True):
                if now is None or now[0] != conv_id:
                    if now is not None:
                        done.append(result())
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += size
            yield rows()
            done.clear()
        if now is not None:
            done.append(result())
            yield rows()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", F.col("segment"))
    return ordered.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
