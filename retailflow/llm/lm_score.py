"""Log-probabilities of texts under a backoff language model of the corpus.

The smoothed model is an automaton. Its root state holds one arc for every word of
the corpus; each word also has a state of its own with an arc for every word that
follows it somewhere, and a failure arc back to the root that costs the probability
its own arcs leave over. Reading a text from left to right, a token takes the arc
of the current state, or follows the failure arc and takes the root's.

All words and word pairs count, so the model grows with the corpus and is never
gathered anywhere. Texts are cut into chunks instead. Each chunk sends its distinct
pairs and words with their counts to ranges of hashes, which add them up and answer
every chunk with the totals of just what it asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import Words, by_few_rows, in_slices, mix, split_words
from retailflow.session import stage

# Stands for the end of a text, which counts as a token; no word hashes to it but by chance.
END = np.uint64(0x5EED0FE2D0FE2D01)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_RANGE_TOKENS = 1 << 22


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words with an end token after each text, and where texts begin."""
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    out[np.arange(len(words.starts)) + words.text_of()] = words.hashes()
    return out, first


def pack(values: np.ndarray) -> bytes:
    """Compress the rows of an array; first bytes stand together, then second bytes, and so on."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.nbytes // max(1, len(values))).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """What ``pack`` was given: one column as a plain array, more as rows."""
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    rows = np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize * columns, -1).T).view(kind)
    return rows[:, 0] if columns == 1 else rows


@dataclass
class Chunk:
    """Some texts' tokens as places in ``words``, the sorted hashes of their distinct words.

    ``before`` has the word that each token follows; a text follows an end.
    """

    words: np.ndarray
    now: np.ndarray
    before: np.ndarray
    first: np.ndarray
    learn: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Chunk:
        words, now = unpack(row["words"].as_py(), np.uint64), unpack(row["tokens"].as_py(), np.int32)
        sizes = row["sizes"].values.to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes)])
        before = np.empty_like(now)
        before[1:] = now[:-1]
        before[first[:-1]] = np.searchsorted(words, END)
        return cls(words, now, before, first, np.repeat(row["learn"].values.to_numpy(zero_copy_only=False), sizes))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct word pairs, and the place of each token's pair in them."""
        return np.unique(mix(self.words[self.before] * _PAIR + self.words[self.now]), return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _cut(most_tokens: int):
    """A function for mapInArrow that joins texts to chunks of about so many tokens."""

    def chunk(parts: list) -> pa.RecordBatch:
        ids, learn, hashes, sizes = zip(*parts, strict=True)
        words, now = np.unique(np.concatenate(hashes), return_inverse=True)
        learn, sizes = pa.concat_arrays(learn), np.concatenate(sizes)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch(
            {
                "doc_ids": one(pa.concat_arrays(ids)),
                "learn": one(learn),
                "sizes": one(pa.array(sizes, pa.int64())),
                "words": [pack(words)],
                "tokens": [pack(now.astype(np.int32))],
                "n_tokens": [int(sizes.sum())],
                "n_learnt": [int(sizes[learn.to_numpy(zero_copy_only=False)].sum())],
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in in_slices(batches, "text"):
            hashes, first = tokens(split_words(batch["text"]))
            parts.append((batch["doc_id"], batch["learn"], hashes, np.diff(first)))
            n += len(hashes)
            if n >= most_tokens:
                yield chunk(parts)
                parts, n = [], 0
        if parts:
            yield chunk(parts)

    return run


def _add_up(chunks: DataFrame, counts_of: Callable[[dict], tuple[np.ndarray, np.ndarray]], columns: int, ranges: int, name: str) -> DataFrame:
    """Add up what chunks count, and answer each chunk with the totals of its keys.

    ``counts_of`` gives a chunk's sorted keys and a row of ``columns`` counts for each.
    Returns (chunk, answers, n_new). The answers, in order of the keys, have one more
    column, which is 1 in just one of the chunks that count a key; n_new is its sum.
    """
    borders = (np.arange(1, ranges, dtype=np.uint64)) * np.uint64((1 << 64) // ranges if ranges > 1 else 0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, counts = counts_of(row)
            cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
            found = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            yield pa.record_batch(
                {
                    "range": pa.array([k for k, *_ in found], pa.int32()),
                    "chunk": pa.array([row["chunk"].as_py()] * len(found), pa.int64()),
                    "keys": pa.array([pack(keys[a:b]) for _, a, b in found], pa.binary()),
                    "counts": pa.array([pack(counts[a:b]) for _, a, b in found], pa.binary()),
                }
            )

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack(k.as_py(), np.uint64) for k in table["keys"]]
        counts = np.concatenate([unpack(c.as_py(), np.int64, columns).reshape(-1, columns) for c in table["counts"]])
        ends = np.cumsum([len(k) for k in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        out = np.zeros((len(at), columns + 1), np.int64)
        for c in range(columns):
            out[:, c] = np.bincount(at, counts[:, c], len(distinct))[at]
        counted, one = np.flatnonzero(counts[:, 0]), np.full(len(distinct), -1)
        one[at[counted]] = counted
        out[one[one >= 0], -1] = 1
        parts = np.split(out, ends[:-1])
        return pa.table(
            {"chunk": table["chunk"], "range": table["range"], "totals": pa.array(map(pack, parts), pa.binary()), "n_new": pa.array([int(p[:, -1].sum()) for p in parts], pa.int64())}
        )

    asked = chunks.mapInArrow(ask, "range int, chunk long, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(answer, "chunk long, range int, totals binary, n_new long")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("range", "totals"))), lambda x: x["totals"])
    return stage(answers.groupBy("chunk").agg(listed.alias(name), F.sum("n_new").alias("n_new")), name)


def _totals(answers: pa.ListScalar, columns: int) -> np.ndarray:
    return np.concatenate([unpack(x.as_py(), np.int64, columns) for x in answers.values])


def score_texts(docs: DataFrame, discount: float = 0.75, chunk_tokens: int = 1 << 21) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, learn), counting those where learn is true.

    Returns one row per input row: doc_id, learn, n_tokens, n_known (tokens seen in
    learning), train_tokens, base_score (log10 under add-one word probabilities) and
    score (log10 under the automaton). Words are runs of non-white-space with A-Z
    lower-cased; every text ends in one more token. An empty or NULL text has only
    that one. Learning from no text leaves one unseen word with probability one.

    ``chunk_tokens`` says how many tokens a task holds at once; it doesn't change results.
    """
    docs = by_few_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = docs.mapInArrow(
        _cut(chunk_tokens), f"doc_ids array<{id_type}>, learn array<boolean>, sizes array<long>, words binary, tokens binary, n_tokens long, n_learnt long"
    )
    chunks = stage(cut.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    size, total = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learnt"), F.lit(0))).first()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _RANGE_TOKENS)

    def count_pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
        chunk = Chunk.read(row)
        keys, pair = chunk.pairs()
        return keys, np.bincount(pair[chunk.learn], minlength=len(keys))

    def count_words(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs, and how many pairs begin with it that no other chunk reports."""
        chunk = Chunk.read(row)
        keys, pair = chunk.pairs()
        source = np.empty(len(keys), np.int64)
        source[pair] = chunk.before
        new = _totals(row["pairs"], 2)[:, 1] > 0
        counts = [np.bincount(x, minlength=len(chunk.words)) for x in (chunk.now[chunk.learn], source[new])]
        return chunk.words, np.column_stack(counts)

    text_columns = ["chunk", "learn", "sizes", "words", "tokens"]
    pairs = _add_up(chunks.select(text_columns), count_pairs, 1, ranges, "pairs").drop("n_new")
    words = _add_up(chunks.select(text_columns).join(pairs, "chunk"), count_words, 2, ranges, "totals")
    distinct = words.agg(F.coalesce(F.sum("n_new"), F.lit(0))).first()[0]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk.read(row)
            n_word, n_next, _ = _totals(row["totals"], 3).T
            n_pair = _totals(row["pairs"], 2)[:, 0][chunk.pairs()[1]]
            plain = ((n_word + 1) / (total + distinct + 1))[chunk.now]
            n_before = np.maximum(n_word, 1)[chunk.before]
            own = np.maximum(n_pair - discount, 0) / n_before
            left = np.where(n_word[chunk.before] > 0, np.maximum(discount * n_next[chunk.before] / n_before, 1e-12), 1.0)
            sums = lambda x, first=chunk.first: np.add.reduceat(x, first[:-1])
            base = np.log10(plain)
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "learn": row["learn"].values,
                    "n_tokens": np.diff(chunk.first),
                    "n_known": sums((n_word > 0)[chunk.now].astype(np.int64)),
                    "train_tokens": np.full(len(chunk.first) - 1, total, np.int64),
                    "base_score": sums(base),
                    "score": sums(np.log10(own + left * plain)),
                }
            )

    return (
        chunks.select("doc_ids", *text_columns)
        .join(pairs, "chunk")
        .join(words.drop("n_new"), "chunk")
        .mapInArrow(traverse, f"doc_id {id_type}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
