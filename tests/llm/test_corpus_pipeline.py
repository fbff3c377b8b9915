"""Each stage of the corpus preparation on small odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, language string"
# Made up: invented words stand in for two languages, and "zorgle" for an insult.
STEMS = {"aa": "ba ko mi ru sa lo ne".split(), "bb": "schu tz grä pf ull enk".split()}


def prose(seed: int, n: int, lang: str = "aa") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(STEMS[lang], k=r.randint(1, 3))) for _ in range(n))


def rows(texts: dict[int | None, tuple[str | None, str | None]]) -> list[tuple]:
    return [(i, text, lang, None, len(text or ""), "r", "s", "l") for i, (text, lang) in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items: every fifth of 400 documents insults, and one item is a passage of document 3."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 40)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    """400 made-up documents in two languages; every fifth one insults its reader."""
    texts = {}
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        text = prose(i, 60, lang)
        texts[i] = (f"{text}. you are a zorgle {prose(i + 900, 3, lang)}" if i % 5 == 0 else text, lang)
    return spark.createDataFrame(rows(texts), SCHEMA)


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(rows({1000: (None, None), 1001: ("", "aa"), 1002: ("?! 12", "bb"), None: (prose(5000, 50), None)}), SCHEMA)


def test_languages(spark, docs, odd, folder):
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(400), None]
    assert {(r.row, r.score, r.language) for r in kept.collect()} == {("r", "s", "l")}
    unlabelled = docs.unionByName(odd).selectExpr(*("cast(null as string) lang" if c == "lang" else c for c in docs.columns))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, folder).count() == 404


def test_toxic_documents(spark, docs, odd, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [*(i for i in range(400) if i % 5), 1000, 1001, 1002, None]


def test_near_duplicates(spark, docs, odd, folder):
    copies = docs.where("doc_id < 10").selectExpr("doc_id + 2000 as doc_id", *docs.columns[1:])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(odd).unionByName(copies).unionByName(odd), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(400), 1000, 1001, 1002, None]


def test_benchmark_leaks(spark, docs, odd, folder):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in range(400) if i != 3] + [1000, 1001, 1002, None]


def test_packing(spark, docs, odd, folder):
    packed = corpus_pipeline.pack_sequences(spark, docs.unionByName(odd), folder).collect()
    assert {r.doc_id for r in packed} == {*range(400), 1000, 1001, 1002, None}


def test_stages_take_an_empty_table(spark, docs, folder):
    empty = spark.createDataFrame([], docs.schema)
    assert [function(spark, empty, folder).count() for _, function in corpus_pipeline.STAGES] == [0] * 5
