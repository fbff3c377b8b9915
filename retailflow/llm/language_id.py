"""Which language a text is in, by sparse multinomial logistic regression.

Features are TF-IDF weights of character pairs and triples, hashed into a fixed
number of places. The regression is trained with follow-the-regularised-leader
under an elastic net, so most weights are exactly zero; a temperature fitted on
texts kept aside turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import LOWER, by_few_rows, in_slices, text_buffer

UNKNOWN = "und"
PLACES = 1 << 15
_SCALE = 64.0  # brings the weights of one text to about one
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTERS: list[np.ndarray] = []


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and where each text begins and ends in them."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), begun[offsets]


def _features(chars: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For pairs and triples: the place of each, and where each text's begin and end."""
    found = []
    for n in (2, 3):
        h = np.full(max(0, len(chars) - n + 1), n, np.uint32)
        for k in range(n):
            h = (h ^ chars[k : k + len(h)]) * _FACTORS[k]
            h ^= h >> np.uint32(15)
        inside = np.ones(len(h), bool)
        for k in range(1, n):
            cut = offsets[1:-1] - k
            inside[cut[(cut >= 0) & (cut < len(h))]] = False
        counts = np.concatenate([[0], np.cumsum(inside)])
        found.append(((h[inside] % PLACES).astype(np.int64), counts[np.minimum(offsets, len(h))]))
    return found


def _vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: the places it has, and the share of its n-grams in each."""
    (two, a), (three, b) = _features(*_characters(texts))
    for i in range(len(texts)):
        at, counts = np.unique(np.concatenate([two[a[i] : a[i + 1]], three[b[i] : b[i + 1]]]), return_counts=True)
        yield at, counts / max(1, counts.sum())


def _has_letter(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x32400)]))
    letters = np.concatenate([[0], np.cumsum(_LETTERS[0][np.minimum(chars, 0x323FF)])])
    return letters[offsets[1:]] > letters[offsets[:-1]]


@dataclass
class LanguageModel:
    """Weights by place and language (IDF included), biases, and the languages' names."""

    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """(lang_pred, score) of each text; ``und`` and 0 for one without a letter."""
        names, scores = [], []
        table = pa.record_batch({"text": texts})
        for part in in_slices([table], "text", 1 << 20):
            chars, offsets = _characters(part["text"])
            sums, n = np.zeros((part.num_rows, len(self.languages))), np.zeros(part.num_rows)
            for places, begin in _features(chars, offsets):
                size = np.diff(begin)
                full = size > 0
                if full.any():
                    sums[full] += np.add.reduceat(self.weights[places], begin[:-1][full], axis=0)
                n += size
            p = _softmax(sums / np.maximum(n, 1)[:, None] + self.bias)
            known = _has_letter(chars, offsets) & (len(self.languages) > 0)
            best = p.argmax(axis=1) if self.languages else np.zeros(len(p), int)
            names += [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            scores += [float(row[k]) if ok else 0.0 for row, k, ok in zip(p, best, known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True, initial=-1e9))
    return e / e.sum(axis=1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(PLACES + 1, np.int64)  # the last place counts the texts
    for batch in in_slices(batches, "text"):
        for places, _ in _vectors(batch["text"]):
            seen[places] += 1
        seen[-1] += batch.num_rows
    yield pa.record_batch({"place": np.arange(PLACES + 1), "n": seen})


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        at, share = zip(*_vectors(batch["text"]), strict=True)
        yield pa.record_batch(
            {"lang": batch["lang"], "hash": batch["hash"], "at": pa.array(at, pa.list_(pa.int32())), "share": pa.array(share, pa.list_(pa.float32()))}
        )


def fit(labelled: DataFrame, texts_per_language: int = 750, epochs: int = 4) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a language or text are left out.

    Document frequencies come from all rows. The regression is fitted on about
    ``texts_per_language`` different texts of each language, chosen by a hash, or all
    if there are fewer; so it knows every language that has a row, however rare.
    Without any row the model knows no language and calls every text ``und``.
    """
    rows = by_few_rows(labelled.select("text", "lang")).where("text is not null and lang is not null")
    seen = np.zeros(PLACES + 1)
    for place, n in rows.select("text").mapInArrow(_document_frequencies, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        seen[place] = n
    total = seen[-1]
    if not total:
        return LanguageModel(np.zeros((PLACES, 0)), np.zeros(0), [])
    idf = np.log((1 + total) / (1 + seen[:-1])) + 1
    rows = rows.withColumn("hash", F.xxhash64("text"))
    texts = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = F.pmod("hash", F.lit(1 << 30)) / (1 << 30) * F.col("texts") < texts_per_language
    drawn = rows.join(F.broadcast(texts), "lang").where(chosen).dropDuplicates(["lang", "hash"])
    sample = drawn.select("text", "lang", "hash").mapInArrow(_sparse, "lang string, hash long, at array<int>, share array<float>").toPandas()
    sample = sample.sort_values(["hash", "lang"], ignore_index=True)
    sample = sample.iloc[np.random.default_rng(5).permutation(len(sample))]
    languages = sorted(set(sample["lang"]))
    data = [(a, s * idf[a] * _SCALE, languages.index(y)) for a, s, y in zip(sample["at"], sample["share"], sample["lang"], strict=True)]
    # Every fifth text of a language is kept aside, so one with few texts is learnt from all of them.
    kept = (sample.groupby("lang").cumcount() % 5 == 4).to_numpy() & (len(data) >= 50)
    aside = [d for d, k in zip(data, kept, strict=True) if k] or data
    weights, bias = _follow_the_leader([d for d, k in zip(data, kept, strict=True) if not k], len(languages), epochs)
    logits = np.array([x @ weights[a] + bias for a, x, _ in aside]).reshape(len(aside), len(languages))
    truth = np.array([y for *_, y in aside], int)
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() if len(truth) else 0
    temperature = min(np.geomspace(0.1, 10, 60), key=loss)
    return LanguageModel(weights * idf[:, None] * _SCALE / temperature, bias / temperature, languages)


def _follow_the_leader(
    data: list, classes: int, epochs: int, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.01
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal training with per-weight rates; the last row is the bias, free of penalties."""
    z, n = np.zeros((PLACES + 1, classes)), np.zeros((PLACES + 1, classes))
    first, second = np.full((PLACES + 1, 1), l1), np.full((PLACES + 1, 1), l2)
    first[-1] = second[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - first[at], 0)
        return -shrunk / ((smooth + np.sqrt(n[at])) / rate + second[at])

    for _ in range(epochs):
        for places, x, y in data:
            at, x = np.append(places, PLACES), np.append(x, 1.0)
            w = weights(at)
            error = _softmax((x @ w)[None])[0]
            error[y] -= 1
            gradient = x[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    w = weights(slice(None))
    return w[:-1], w[-1]


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of ``text`` and its probability to every row; columns of those names are replaced.

    A text that is NULL or has no letter gets ``und`` and 0.
    """
    shared = by_few_rows(docs).sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array) -> pa.Array:
        return shared.value.predict(text)

    found = predict(F.col("text").cast("string"))
    kept = [docs[c] for c in docs.columns if c not in (language, score)]
    named = docs.select(*kept, found.alias("_found"))
    return named.select(*named.columns[:-1], F.col("_found.lang_pred").alias(language), F.col("_found.score").alias(score))
