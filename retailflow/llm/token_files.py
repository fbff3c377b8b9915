"""Write documents' token ids to compact files and read them back.

A folder holds two Parquet tables. ``codebook`` lists the ids by falling frequency,
so that common ids have small ranks. ``blocks`` holds the documents in ascending
doc_id order: each row has the ids and lengths of its documents, their tokens' ranks
in one to four bytes each, and apart from those the control bytes, which give the
byte counts of four ranks each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm.tokenize import read_definition, shared_encoder
from retailflow.llm.words import by_few_rows, in_slices, text_buffer
from retailflow.session import stage

# For each control byte, how many bytes each of its four values has.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n values that ``encode`` was given."""
    size = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(size) - size
    stored = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint32)
    values = stored[at]
    for k in (1, 2, 3):
        more = size > k
        if more.any():
            values[more] |= stored[at[more] + k] << np.uint32(8 * k)
    return values


def cut_bytes(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of ``values``, where run i is ``values[begin[i]:begin[i + 1]]``."""
    offsets = pa.py_buffer(np.ascontiguousarray(begin * values.itemsize, np.int64))
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])
    return runs.cast(pa.binary())


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, block_bytes: int = 1 << 20) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` to each and write the files.

    NULL texts count as empty. Rows that share a doc_id are all written, equal texts
    side by side; NULL ids come first. A block is made from up to ``block_bytes`` of
    ids, or from one longer text. ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_file)
    shared = spark.sparkContext.broadcast(definition)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Until all ids are counted, each takes as many bytes as the vocabulary needs.
    plain = np.min_scalar_type(max(end_id, Tokenizer.from_str(definition).get_vocab_size()))

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, end_id)
        for batch in in_slices(batches, "text"):
            ids, begin = encoder.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": cut_bytes(ids.astype(plain), begin)})

    encoded = stage(by_few_rows(docs.select("doc_id", "text")).mapInArrow(to_ids, f"doc_id {id_type}, ids binary"), "token-ids")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            seen = np.bincount(text_buffer(batch["ids"])[0].view(plain), minlength=len(counts))
            seen[: len(counts)] += counts
            counts = seen
        ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": ids, "n": counts[ids]})

    # At most one row for each id of the vocabulary.
    by_id = encoded.select("ids").mapInArrow(frequencies, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_rank = by_id.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    codebook = spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids_by_rank binary")
    codebook.write.mode("errorifexists").parquet(f"{folder}/codebook")
    ranks = spark.sparkContext.broadcast(rank)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        for batch in in_slices(batches, "ids", block_bytes):
            data, offsets = text_buffer(batch["ids"])
            ids = data.view(plain)
            control, data = encode(ranks.value[ids])
            whole = pa.array([0, batch.num_rows], pa.int32())
            lengths = pa.array(np.diff(offsets) // plain.itemsize)
            lists = {"doc_ids": pa.ListArray.from_arrays(whole, batch["doc_id"]), "lengths": pa.ListArray.from_arrays(whole, lengths)}
            yield pa.record_batch({"shard": [shard], "start": [written], **lists, "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})
            written += len(ids)

    schema = f"shard long, start long, doc_ids array<{id_type}>, lengths array<long>, control binary, data binary"
    order = ["doc_id", F.xxhash64("ids")]
    ordered = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(to_blocks, schema).write.mode("errorifexists").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files: doc_id, start, n_tokens and ids of each document.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    by_rank = spark.sparkContext.broadcast(np.frombuffer(spark.read.parquet(f"{folder}/codebook").first()[0], "<u4"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths = row["lengths"].flatten().to_numpy()
                begin = np.concatenate([[0], np.cumsum(lengths)])
                ids = by_rank.value[decode(row["control"][0].as_py(), row["data"][0].as_py(), int(begin[-1]))]
                yield pa.record_batch(
                    {
                        "shard": np.full(len(lengths), row["shard"][0].as_py()),
                        "doc_id": row["doc_ids"].flatten(),
                        "start": row["start"][0].as_py() + begin[:-1],
                        "n_tokens": lengths,
                        "ids": cut_bytes(ids, begin),
                    }
                )

    # One row for each written file: at most as many as the writer's shuffle had partitions.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    read = blocks.mapInArrow(documents, f"shard long, doc_id {id_type}, start long, n_tokens long, ids binary")
    return read.join(F.broadcast(sizes.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
