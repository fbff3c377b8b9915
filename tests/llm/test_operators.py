"""The text operators against brute force, exact round trips and held-out texts, on small odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm import chat, decontaminate, fingerprints, language_id, licenses, lm_score, packing, similar, token_files, tokenize, toxicity, words
from retailflow.llm.shingles import shingle_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, score string, lang string"
STEMS = "ba ko mi té ru sa lo né zu gra".split()


def prose(seed: int, n: int, stems: list[str] = STEMS) -> str:
    """Invented words, alike for equal seeds."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(stems, k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows: NULLs, empty, very short and long texts, repeats, and a column named like a result."""
    long = prose(1, 400)
    near = long.split(" ")
    near[200] = "changed"
    texts = [None, "", " \n ", "One", "one", "Two words", long, long, " ".join(near), prose(2, 60), "a  b   c\t\n\n d é", long * 30, "!?", "x" * 5000]
    rows = [(i, t, "?", None) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, "no id", None, "xx"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> frozenset:
    found = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_library(name):
    parts = ["a", "b", "é", "'s", "'", " ", "  ", "\n", ".", ",", "1", "\t", " ", "　", "\x1c", "<|endoftext|>", "日", "I'm", "\r\n", "—", "²"]
    r = random.Random(3)
    texts = ["".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(4000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = tokenize.Encoder(tokenize.read_definition(path), 7, bits=10)  # small, so it forgets now and then
    for k in range(0, 4000, 500):
        ids, begin = encoder.encode(pa.array(texts[k : k + 500]))
        for i, e in enumerate(plain.encode_batch(texts[k : k + 500], add_special_tokens=False)):
            assert ids[begin[i] : begin[i + 1]].tolist() == [*e.ids, 7], texts[k + i]


def test_packing_holds_every_token_once(docs, odd_rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=1, window=128, most_open=3).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length > 0 and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    want = defaultdict(Counter)
    for doc_id, text, *_ in odd_rows:
        want[doc_id].update([*plain.encode(text or "", add_special_tokens=False).ids, 1])
    assert {d: Counter(i for _, ids in parts for i in ids) for d, parts in texts.items()} == want
    [(_, whole)] = [(d, b"".join(np.array(ids, "<u4").tobytes() for _, ids in sorted(p))) for d, p in texts.items() if d == 11]
    assert np.frombuffer(whole, "<u4").tolist() == [*plain.encode(odd_rows[11][1], add_special_tokens=False).ids, 1]
    assert packing.pack(empty, path, end_id=1).count() == 0


def test_token_files_read_back(docs, odd_rows, empty, scratch, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/a", path, end_id=0, block_bytes=300)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd_rows), key=lambda d: -1 if d is None else d)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    got = Counter((r.doc_id, r.ids) for r in rows)
    assert got == Counter((d, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for d, t, *_ in odd_rows)
    token_files.write_token_files(empty, f"{scratch}/b", path, end_id=0)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_variable_length_coding():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.encode(values[:n])
        assert len(control) == -(-n // 4)
        assert token_files.decode(control, data, n).tolist() == values[:n].tolist()


def test_chat_turns_read_back(spark):
    # Made up: texts and roles that would break the template if they weren't escaped.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user", "<\\|im_end|>", "[\\\\/INST]", "é" * 9, "", None]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate((r, x) for x in texts for r in ("user", "assistant", "a\\n\nb<s>", None))]
    table = spark.createDataFrame([*rows, (None, None, "assistant", "x")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(table)).collect()}
    text = "".join(f"{r or ''}\n{x or ''}\n" for c, _, r, x in rows if c == 1)
    learnt = "".join(x or "" for c, _, r, x in rows if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == got[2].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (28, len(learnt))
    assert got[1].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert got[None].loss_chars == 1
    segments = [r.segment for r in chat.format_turns(table).collect()]
    assert all(s.count("<|im_start|>") == 1 and s.count("<|im_end|>") == 1 and "</s>" not in s for s in segments)
    assert chat.digest_conversations(chat.format_turns(table.limit(0))).count() == 0


def test_language_model_scores(spark, docs, odd_rows, empty):
    learn = lambda d: d is not None and d % 3 != 2
    got = lm_score.score_texts(docs.withColumn("learn", docs.doc_id % 3 != 2)).collect()
    tokens = lambda t: [*WORD.findall((t or "").translate(LOWER)), None]
    counts = Counter(w for d, t, *_ in odd_rows if learn(d) for w in tokens(t))
    total, distinct = counts.total(), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))
    want = Counter((d, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(base(t), 6)) for d, t, *_ in odd_rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    # Few tokens in a chunk: most totals come from other chunks, with the same result.
    few = lm_score.score_texts(docs.withColumn("learn", docs.doc_id % 3 != 2), chunk_tokens=50).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in few) == want
    assert Counter((r.doc_id, round(r.score, 6)) for r in few) == Counter((r.doc_id, round(r.score, 6)) for r in got)
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert lm_score.score_texts(empty.selectExpr("*", "true as learn")).count() == 0


def test_language_model_keeps_pairs_seen_once(spark):
    texts = ["common " * 300_000, "quite rare words", "words quite rare", "rare quite unseen"]
    got = lm_score.score_texts(spark.createDataFrame([(i, t, i < 2) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean"))
    tokens = [[None, *t.split(), None] for t in texts]  # a text follows an end
    counts = Counter(w for t in tokens[:2] for w in t[1:])
    pairs = Counter(p for t in tokens[:2] for p in pairwise(t))
    follow = Counter(a for a, _ in pairs)

    def p(a, b):
        plain = (counts[b] + 1) / (counts.total() + len(counts) + 1)
        return (max(pairs[a, b] - 0.75, 0) + 0.75 * follow[a] * plain) / counts[a] if counts[a] else plain

    want = {i: sum(math.log10(p(a, b)) for a, b in pairwise(t)) for i, t in enumerate(tokens)}
    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(want)


def test_similar_documents_equal_brute_force(spark, docs, odd_rows, empty):
    r = random.Random(5)
    rows = [(d, t) for d, t, *_ in odd_rows]
    for family in range(12):  # copies with more and more changed words, around the limit
        text = prose(100 + family, r.choice([12, 60, 200])).split(" ")
        for k in range(12):
            rows.append((1000 + 20 * family + k, " ".join(text)))
            text[r.randrange(len(text))] = f"new{family}{k}"
    for percent, width in ((90, 3), (80, 5)):
        sets = [shingles(t, width) for _, t in rows]
        group, links = list(range(len(rows))), [0] * len(rows)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    links[i] += 1
                    links[j] += 1
                    group = [group[j] if g == group[i] else g for g in group]
        first = {g: min((d for (d, _), h in zip(rows, group, strict=True) if h == g and d is not None), default=None) for g in group}
        got = similar.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), percent, width)
        want = Counter((d, len(s), first[g], n) for (d, _), s, g, n in zip(rows, sets, group, links, strict=True))
        assert Counter(map(tuple, got.collect())) == want
    kept = similar.one_of_each(docs)  # 11 repeats the text of 6, so it has the same shingles but for those at the seams
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 5, 6, 9, 10, 12, 13, None}
    assert similar.group_similar(empty).count() == 0


def test_signature_trees_find_all_pairs():
    r = np.random.default_rng(2)
    core = r.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([core[k % 40 :], r.integers(0, 1 << 63, k % 7, dtype=np.uint64)])) for k in range(90)]
    sets += [np.unique(r.integers(0, 1 << 63, n, dtype=np.uint64)) for n in range(1, 60)]
    tree = similar.SignatureTree(sets, 1024)
    found = {(tree.order[x], tree.order[y]) for xs, ys in similar.candidates(tree, tree, 90) for x, y in zip(xs, ys, strict=True)}
    alike = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if similar.is_alike(a, b, 90)}
    assert alike <= found and len(found) < len(sets) ** 2 / 2


def test_benchmark_leaks(spark, docs, empty):
    items = spark.createDataFrame([(1, prose(7, 40)), (2, prose(8, 25)), (3, None), (4, "")], "item_id long, text string")
    changed = prose(7, 40).split(" ")
    changed[3] = "changed"
    rows = [(50, f"{prose(20, 90)}. {prose(7, 40).upper()}! {prose(21, 30)}"), (51, prose(8, 25)), (52, prose(8, 12)), (53, " ".join(changed)), (54, prose(30, 300))]
    more = docs.unionByName(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(more, items).collect()} == {(50, 1), (51, 2), (53, 1)}
    clean = decontaminate.drop_leaks(more, items)
    assert clean.columns == more.columns and clean.count() == more.count() - 3
    assert decontaminate.find_leaks(empty, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_edited_passages_near_the_limit_are_found(spark):
    # Made up: passages with two words changed, so that a little over 0.8 of all shingles are shared.
    def bag(text):
        found = text.split(" ")
        return Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))

    items, rows, want = [], [], set()
    for i in range(300):
        text = prose(3000 + i, 100)
        edited = text.split(" ")
        edited[20], edited[60] = "changed", "altered"
        a, b = bag(text), bag(" ".join(edited))
        if (a & b).total() >= 0.8 * (a | b).total():
            want.add((i, i))
        items.append((i, text))
        rows.append((i, f"{prose(5000 + i, 30)} {' '.join(edited)} {prose(7000 + i, 30)}"))
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(want) > 250 and got <= want and len(got) >= 0.99 * len(want)


def test_fingerprints(docs, empty):
    made = fingerprints.add_sketch(docs, "text", "sketch")
    sketches = {r.doc_id: r.sketch for r in made.collect()}
    assert sketches[6] == sketches[7] and sketches[0] == sketches[1] == [] and len(sketches[3]) == 1
    pairs = made.alias("a").join(made.alias("b"), on=None).where("a.doc_id = 6 and b.doc_id in (8, 9, 11)")
    got = {r[0]: r[1:] for r in pairs.select("b.doc_id", fingerprints.likeness("a.sketch", "b.sketch"), fingerprints.containment("a.sketch", "b.sketch")).collect()}
    assert got[8][0] > 0.85 and got[9][0] < 0.1 and got[11][1] > 0.95
    assert fingerprints.add_sketch(empty, "text", "sketch").count() == 0


def test_fingerprint_likeness_is_near_the_exact_one_and_merging_is_exact(spark):
    pairs = [(i, prose(100 + i, 200), f"{prose(100 + i, 200)[: 150 + 60 * i]} {prose(300 + i, 60)}") for i in range(15)]
    rows = spark.createDataFrame([(*p, "kept") for p in pairs], "doc_id long, a string, b string, words string")
    made = fingerprints.add_sketch(fingerprints.add_sketch(rows, "a", "sa"), "b", "sb")
    assert made.columns == ["doc_id", "a", "b", "words", "sa", "sb"] and made.where("words = 'kept'").count() == len(pairs)
    exact = lambda text: {tuple(w[i : i + 5]) for w in [text.split()] for i in range(len(w) - 4)}
    for r in made.select("a", "b", fingerprints.likeness("sa", "sb").alias("near")).collect():
        a, b = exact(r.a), exact(r.b)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.2
    # Short texts often have no low hash of their own; with others they must leave no trace of that.
    texts = [("one two three",), ("four five",), ("six",), ("seven eight nine ten",), ("",)]
    short = fingerprints.add_sketch(spark.createDataFrame(texts, "text string"), "text", "sketch", scale=4)
    hashes = short.select(word_hashes("text").alias("w")).select(F.explode(shingle_hashes("w")).alias("h"))
    every, limit = sorted(r.h for r in hashes.collect()), -(1 << 63) + (1 << 62)
    merged = short.agg(F.collect_list("sketch").alias("all")).select(fingerprints.merge(F.col("all"), scale=4)).first()[0]
    assert merged == ([h for h in every if h < limit] or every[:1])


def test_license_notices(spark, docs, empty):
    text = "All rights reserved. Licensed under the Apache License, Version 2.0. x CC BY-NC 4.0 all RIGHTS reserved"
    rows = spark.createDataFrame([(1, text), (2, "under the MIT"), (3, None), (4, "Under the terms of the GNU General Public License, version 3 or later")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(rows).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 17, "cc-by,reserved")
    assert got[1].labels == "apache-2.0,cc-by,cc-by-nc-4.0,reserved"
    assert (got[2].labels, got[2].score, got[3].n_words, got[3].first_word) == ("", 0.0, 0, None)
    assert got[4].labels == "gpl,gpl-3.0" and got[4].matches[0].words == 13
    automaton = licenses.compile_template("x", "a b [[c]] {{2}} d")
    assert [automaton.match(iter(t.split())) for t in ("a b d", "a b c d", "a b x y d", "a b x y z d", "a d")] == [3, 4, 5, 0, 0]
    assert licenses.find_licenses(docs).count() == docs.count() and licenses.find_licenses(empty).count() == 0


def test_full_licences_need_all_mandatory_wording(spark):
    written = lambda template: re.sub(r"\{\{\d+\}\}", "The Example Authors", re.sub(r"\[\[.*?\]\]", "", template))
    texts = {label: written(t) for label, t in licenses.TEMPLATES if label.endswith("-text")}
    rows = [(label, f"Copyright 2020. {text} The end.") for label, text in texts.items()]
    rows += [(f"altered {label}", text.replace("software", "program", 1)) for label, text in texts.items()]
    rows += [(f"cut {label}", text[: len(text) // 2]) for label, text in texts.items()]
    found = {r.doc_id: r.labels for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {label: label if label in texts else "" for label, _ in rows}


def test_language_of_held_out_texts(spark, docs, empty):
    other = "el ist ung sch wer eit".split()
    rows = [(prose(k, 5 + k % 50, STEMS if k % 2 else other), "ab" if k % 2 else "cd") for k in range(400)]
    model = language_id.fit(spark.createDataFrame([*rows[:300], (None, "ab"), ("x", None)], "text string, lang string"))
    got = language_id.identify(spark.createDataFrame(rows[300:], "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 99 and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert found[1] == found[2] == found[12] == ("und", 0.0) and found[6][0] == "ab"
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(empty)).collect()} == {"und"}


def test_rare_languages_are_learnt(spark):
    other, rare = "el ist ung sch wer eit".split(), "qo xy vuj wak".split()
    rows = [(prose(k, 8, STEMS if k % 2 else other), "ab" if k % 2 else "cd") for k in range(30_000)]
    rows += [(prose(k, 40, rare), "ef") for k in range(2)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["ab", "cd", "ef"]
    assert model.predict(pa.array([prose(k, 40, rare) for k in range(50, 70)])).field("lang_pred").to_pylist() == ["ef"] * 20


def kinds_in_plain_steps(symbols: list[int]) -> list[int]:
    """What each word of a clause is marked with, by looking back from it."""
    t, out, violent = toxicity, [], False
    for i, s in enumerate(symbols):
        before, mark = symbols[:i], 0
        if s in (t.INSULT, t.DOUBTFUL):
            mark = (t.INSULTING if s == t.INSULT else t.DOUBTED) | (t.AIMED if t.TARGET in before else 0)
        elif s == t.TARGET and violent:
            mark, violent = t.THREATENING, False
        violent = violent or s == t.VIOLENT
        if mark:
            out.append(mark | (t.NEGATED if t.NEGATION in before[-3:] else 0) | (t.REPORTED if t.REPORT in before else 0))
    return out


def test_composed_grammar_equals_plain_steps():
    r = random.Random(5)
    for _ in range(3000):
        symbols = r.choices(toxicity.SYMBOLS, k=r.randint(0, 12))
        assert [toxicity.GRAMMAR.kinds[k] for k in toxicity.GRAMMAR.read(symbols)] == kinds_in_plain_steps(symbols), symbols


def test_toxicity_learns_insults(spark, docs, empty):
    # Made-up insults that toxic rows have twice.
    rows = [(k, prose(k, 80) + (f" qwert{'abcdefgh'[k % 8]} {prose(k, 3)} qwert{'hgfedcba'[k % 8]}" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(600)]
    table = spark.createDataFrame([*rows, (None, "no id", 1), (600, None, 1), (601, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 400 or doc_id >= 600 or doc_id is null").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(table.where("doc_id between 400 and 599"), model).collect()
    assert len(got) == 200 and all((r.score >= 0.7) == (r.toxic == 1) for r in got)
    untaught = toxicity.fit(empty, empty.selectExpr("doc_id", "1 as toxic"))
    assert all(r.score < 0.7 for r in toxicity.score_toxicity(docs, untaught).collect())


def test_edges_of_a_group_grow_with_its_size(spark):
    # Made up: n nodes, each tied to some of 40 leaders, as sets are to the first sets of their bands.
    r = random.Random(4)
    def edges(n):
        rows = [(1000 + i, r.sample(range(40), 20)) for i in range(n)]
        found = similar._chain(spark.createDataFrame(rows, "node long, others array<long>"), "node", "others").collect()
        parent = list(range(1000 + n))
        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in found:
            parent[top(a)] = top(b)
        assert len({top(x) for i, others in rows for x in (i, *others)}) == 1
        return len(found)
    small, large = edges(500), edges(2000)
    assert large <= 2000 + 40 * 40 and small >= 500


def test_words_equal_a_plain_split(odd_rows):
    texts = pa.array([t for _, t, *_ in odd_rows])
    found = words.split_words(texts.slice(2))
    got = [[found.word(i) for i in range(a, b)] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    assert got == [WORD.findall((t or "").translate(LOWER)) for t in texts.slice(2).to_pylist()]


def test_bands_are_dealt_out_once(spark):
    sets = spark.createDataFrame([("a", [1, 2]), ("b", [2, 3]), ("c", [2, 9]), ("d", [9, 9]), ("e", [7]), ("f", [])], "set string, keys array<long>")
    found = similar._shared_bands(sets)
    assert Counter(map(tuple, found.collect())) == Counter({("a", "a"): 1, ("b", "a"): 1, ("c", "a"): 1, ("c", "c"): 1, ("d", "c"): 2})
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_texts_to_compare_are_found_without_moving_the_others(spark):
    docs = spark.range(2000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("row"), F.col("id").cast("string").alias("text"))
    needed = docs.where("text % 10 = 3").select("row")
    likely = similar._likely_rows(docs, needed)
    found = {r.text for r in likely.collect()}
    assert {str(i) for i in range(3, 2000, 10)} <= found and len(found) < 220
    assert similar._likely_rows(docs, needed.limit(0)).isEmpty()
