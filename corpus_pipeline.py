"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, documents, data folder) and returns the documents it keeps;
the last returns token sequences. ``run`` writes each stage's result and reads it
again for the next, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import decontaminate, language_id, packing, similar, toxicity
from retailflow.llm.queries import tokenizer_file, toxicity_labels
from retailflow.llm.rows import unused_name
from retailflow.session import stage

LEAST_CONFIDENCE = 0.4
TOXIC = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language is a mere guess.

    If no document names its language, nothing can be learnt and all stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    language, confidence = unused_name(docs, "language"), unused_name(docs, "confidence")
    found = language_id.identify(docs, language_id.fit(docs), language, confidence)
    known = (F.col(language) != language_id.UNKNOWN) & (F.col(confidence) >= LEAST_CONFIDENCE)
    return found.where(known).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the clause grammar scores as toxic."""
    model = toxicity.fit(docs, toxicity_labels(spark, folder))
    score = unused_name(docs, "score")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar.one_of_each(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents left into sequences of 2048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
