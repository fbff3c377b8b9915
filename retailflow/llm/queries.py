"""The text operators applied to whole tables of a data folder.

Each function takes (spark, folder) and reads ``documents``, ``labels``,
``benchmark`` or ``conversations`` there. Rows are split into those to learn
from and those held out by a checksum of their id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import alignment, decontaminate, language_id, licenses, lm_score, mixing, packing, similar, token_files, toxicity
from retailflow.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """The checksum of a document's id, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus."""
    held_out = fold(7) == 2
    scored = lm_score.score_texts(documents(spark, folder).select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those that name theirs."""
    docs, held_out = documents(spark, folder), fold(4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048."""
    packed = packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum as read back from token files written for all documents."""
    files = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), files, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.find_licenses(documents(spark, folder))


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic, where that is known."""
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from two thirds of the labels."""
    docs, held_out = documents(spark, folder), fold(3) == 1
    model = toxicity.fit(docs, toxicity_labels(spark, folder).where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.group_similar(documents(spark, folder), percent=90, width=3)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, sources weighing 3, 1 and 2 in turn."""
    return mixing.mix_sources(documents(spark, folder), weights=[3, 1, 2], share=1.5, most=2)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens under a byte-level and a sentence-piece vocabulary fit together."""
    return alignment.align_texts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
