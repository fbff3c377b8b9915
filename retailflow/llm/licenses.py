"""Find licence notices in texts by templates with optional and replaceable regions.

A template is a row of words. ``[[...]]`` encloses words that may be left out, and
``{{n}}`` stands for up to n words of any kind. Each template becomes an automaton
over words: it accepts a passage only if all other wording is there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailflow.llm.words import NOT_WORD, Words, by_few_rows, in_slices, split_words

# Phrases that point to a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common one-line notices, lower case, words only; a template starts with two fixed words.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0 [[the license]]"),
    ("mit", "under the mit license"),
    ("gpl-3.0", "under the [[terms of the]] gnu general public license [[as published by the free software foundation]] [[either]] version 3 [[or later]]"),
    ("gpl-2.0", "under the [[terms of the]] gnu general public license [[as published by the free software foundation]] [[either]] version 2 [[or later]]"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 international [[license]]"),
]

# The full wording of short licences, of which all that isn't marked is mandatory.
_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of {{6}} and associated documentation files
[[the software]] to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions
the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or
substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
of merchantability fitness for a particular purpose and noninfringement in no event shall {{12}} be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software"""
_ISC = """
permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies
the software is provided as is and {{12}} disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness in no event shall {{12}} be liable for any special direct indirect or consequential
damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or
other tortious action arising out of or in connection with the use or performance of this software"""
_BSD_CONDITIONS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met
[[1]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_NAMES = """
[[3]] neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission"""
_BSD_DISCLAIMER = """
this software is provided by {{12}} as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable for any
direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute
goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether
in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software
even if advised of the possibility of such damage"""

TEMPLATES = [
    *NOTICES,
    ("mit-text", _MIT),
    ("isc-text", _ISC),
    ("bsd-2-clause-text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause-text", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
]


@dataclass
class Automaton:
    """States are places in a template; each has the next word (None: any) and may be skipped to later ones."""

    label: str
    words: list[str | None]
    skips: dict[int, set[int]]

    def reach(self, state: int) -> set[int]:
        """The states at hand without reading a word."""
        found, todo = set(), [state]
        while todo:
            if (s := todo.pop()) not in found:
                found.add(s)
                todo += self.skips.get(s, ())
        return found

    def match(self, words: Iterator[str]) -> int:
        """How many words from the start the longest accepted passage has; 0 if none is accepted."""
        states, best = self.reach(0), 0
        for n, word in enumerate(words, 1):
            states = {t for s in states if s < len(self.words) and self.words[s] in (None, word) for t in self.reach(s + 1)}
            if not states:
                break
            if len(self.words) in states:
                best = n
        return best


def compile_template(label: str, template: str) -> Automaton:
    words: list[str | None] = []
    skips: dict[int, set[int]] = {}
    opened = None
    for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
        if token == "[[":
            opened = len(words)
        elif token == "]]":
            skips.setdefault(opened, set()).add(len(words))
        elif token.startswith("{{"):
            first, n = len(words), int(token[2:-2])
            words += [None] * n
            for s in range(first, first + n):
                skips.setdefault(s, set()).add(first + n)
        else:
            words.append(token)
    return Automaton(label, words, skips)


def _hashes(words: list[str]) -> np.ndarray:
    return split_words(pa.array([" ".join(words)]), NOT_WORD).hashes()


def _places(words: Words, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another in one text."""
    n = len(hashes) - len(phrase) + 1
    at = np.flatnonzero(hashes[: max(n, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    text = np.searchsorted(words.first, at, side="right") - 1
    return at[at + len(phrase) <= words.first[text + 1]]


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Scan every text of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (of
    those places, NULL if there are none), base_labels and labels (with the accepted
    templates'), both comma-joined, score (1: a template was accepted, 0.5: only a
    phrase was found) and matches: label, first word and number of words of each
    accepted passage. A NULL text is empty; one with no words has no labels.
    """
    automata = [compile_template(*t) for t in templates]
    starts = [_hashes([w for w in a.words[:2]]) for a in automata]
    base = [(label, _hashes(phrase.split())) for phrase, label in phrases.items()]
    match_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            words = split_words(batch["text"], NOT_WORD)
            hashes = words.hashes()
            places: list[list[int]] = [[] for _ in range(batch.num_rows)]
            labels: list[set[str]] = [set() for _ in range(batch.num_rows)]
            matches: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            text_of = lambda i, words=words: int(np.searchsorted(words.first, i, side="right")) - 1
            for label, phrase in base:
                for i in _places(words, hashes, phrase).tolist():
                    d = text_of(i)
                    places[d].append(i - int(words.first[d]))
                    labels[d].add(label)
            for automaton, start in zip(automata, starts, strict=True):
                for i in _places(words, hashes, start).tolist():
                    d = text_of(i)
                    n = automaton.match(words.word(k) for k in range(i, int(words.first[d + 1])))
                    if n:
                        matches[d].append((automaton.label, i - int(words.first[d]), n))
            named = [",".join(sorted(x | {m[0] for m in y})) for x, y in zip(labels, matches, strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.first),
                    "n_base": pa.array(map(len, places), pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": [",".join(sorted(x)) for x in labels],
                    "labels": named,
                    "score": [1.0 if m else 0.5 if p else 0.0 for m, p in zip(matches, places, strict=True)],
                    "matches": pa.array([[dict(zip(("label", "word", "words"), m, strict=True)) for m in x] for x in matches], match_type),
                }
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, matches array<struct<label string, word long, words long>>"
    )
    return by_few_rows(docs.select("doc_id", "text")).mapInArrow(run, schema)
