"""Source mixing, the Merkle manifest and token alignment against plain versions, on small made-up odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailflow.llm import alignment, manifest, mixing

COLUMNS = ["doc_id", "source", "lang", "text"]
SCHEMA = "doc_id long, source string, lang string, text string, size string, digest string, cell string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: NULLs, empty and long texts, repeated rows and ids, odd characters, and columns named like results."""
    texts = [None, "", " ", "One two", "é 日本 x y", "a  b\t\nc ▁d", "👍🏽 ok </s> <s> <|endoftext|>", "Some Words " * 400, "x" * 3000, "ﬁ ² á\r\n z"]
    found = [(i, f"s{i % 3}" if i % 7 else None, ["en", "de", None][i % 3], texts[i % len(texts)]) for i in range(90)]
    return [*found, found[7], (7, "s1", "en", "same id"), (None, None, None, None), (None, "s9", "xx", "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "?", "?", "?") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for _, source, _, text in rows:
        sizes[source] += len(WORD.findall(text or ""))
    of = defaultdict(set)
    for i, source, *_ in rows:
        of[i].add(source)
    for r in got:
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 2 * r["size"]
        [source] = [s for s in of[r.doc_id] if sizes[s] == r.source_size][:1]
        taken[source] += r.taken
        target[source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, full = {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}, set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in names if s not in full)
        more = {s for s in names if s not in full and weights[s] * level > 2 * sizes[s]}
        if not more:
            break
        full |= more
    assert all(abs(target[s] - (2 * sizes[s] if s in full else weights[s] * level)) < 1e-6 for s in names)
    assert all(abs(taken[s] - target[s]) <= 401 for s in names)  # half of the longest text
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5), [3, 1, 2]).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    assert mixing.mix_sources(empty, [1]).count() == 0


def test_balance_of_two_margins(spark):
    # Made up: targets by source and by language, which one rate per source can't meet.
    cells = [("a", "x", 100, 120.0, 150.0), ("a", "y", 100, 120.0, 110.0), ("b", "x", 50, 140.0, 150.0), ("b", "y", 50, 140.0, 110.0)]
    table = spark.createDataFrame(cells, "source string, lang string, size long, of_source double, of_lang double")
    got = mixing.balance(table, {"source": "of_source", "lang": "of_lang"}).collect()
    for column, target in (("source", "of_source"), ("lang", "of_lang")):
        for value in {r[column] for r in got}:
            [want] = {r[target] for r in got if r[column] == value}
            assert abs(sum(r["size"] * r.rate for r in got if r[column] == value) - want) < 1e-3
    assert all(0 < r.rate < 2 for r in got)


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list]:
    """The root, and each leaf's neighbours to the left and right on its way up."""
    paths, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:j]), "".join(h for h, _ in run[j + 1 :])))
        nodes = [(sha(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def test_manifest_proves_each_row(spark, docs, rows, empty, scratch):
    written = manifest.write_manifest(docs, f"{scratch}/a", COLUMNS, "doc_id", "lang")
    leaf = lambda row: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([h for _, h in sorted(groups[g])]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    want = Counter()
    for g, top in zip(names, tops, strict=True):
        for ((known, i), h), path in zip(sorted(groups[g]), trees[g][1], strict=True):
            want[(i if known else None, h, trees[g][0], root, sha(*(a + b for a, b in path + top)), root, True)] += 1
    assert Counter(map(tuple, manifest.verify(written, docs).collect())) == want
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 33, "changed").otherwise(F.col("text"))).where("doc_id between 30 and 35")
    more = changed.where("doc_id = 34").withColumn("doc_id", F.lit(999).cast("long"))
    assert {r.doc_id: r.verified for r in manifest.verify(written, changed.unionByName(more)).collect()} == {30: True, 31: True, 32: True, 33: False, 34: True, 35: True, 999: False}
    nothing = manifest.write_manifest(empty, f"{scratch}/b", COLUMNS, "doc_id", "lang")
    assert nothing.root is None and manifest.verify(nothing, empty).count() == 0


def test_alignment_equals_whole_texts(docs, rows, empty):
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    byte = alignment.byte_of_characters()
    texts_a = {i: bytes(byte[c] for c in t) for t, i in a.get_vocab().items() if all(c in byte for c in t)}
    text_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for i, *_, text in rows:
        sides = []
        for ids, of in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, texts_a.get), (b.encode(text or ""), text_b)):
            ends, end = [], 0
            for t in ids:
                ends.append((end, end := end + len(of(t)), t))
            sides.append((ends, b"".join(map(of, ids)) == (" " + (text or "")).encode()))
        if not text or not all(whole for _, whole in sides):
            found.append((i, [], [], [], []))
            continue
        (x, _), (y, _) = sides
        links = [(s, t) for p, q, s in x for u, v, t in y if p < v and u < q] if len(x) < 2000 else []
        cuts = sorted({e for _, e, _ in x} & {e for _, e, _ in y})
        groups = ["|".join(",".join(str(t) for _, e, t in side if low < e <= high) for side in (x, y)) for low, high in zip([0, *cuts], cuts)]
        found.append((i, x, y, groups, links))
        held.update(set(links))
    most = Counter()
    for (s, _), n in held.items():
        most[s] = max(most[s], n)
    want = Counter(
        (i, len(x), len(y), len(g), len(k), sum(held[p] == most[p[0]] for p in k), sum(held[p] for p in k), sha(";".join(g)) if x else "")
        for i, x, y, g, k in found
    )
    for block_bytes in (1 << 22, 100):
        assert Counter(map(tuple, alignment.align_texts(docs, a_file, b_file, block_bytes).collect())) == want
    assert alignment.align_texts(empty, a_file, b_file).count() == 0


def test_aligner_keeps_no_text_between_blocks():
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    # Made-up words, none of which comes twice.
    block = lambda k: pa.array([" ".join(f"w{k}x{i}" for i in range(j, j + 500)) for j in range(0, 10_000, 500)])
    alignment.align_block(pa.array(range(20)), block(0), aligner)
    tracemalloc.start()
    alignment.align_block(pa.array(range(20)), block(1), aligner)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 200_000
