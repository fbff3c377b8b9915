"""Score texts for toxicity with a weighted grammar over clauses.

Five small transducers read a clause word by word: one marks insults, one turns an act of
violence followed by a target into a threat, one marks insults that follow a target, one
marks what stands shortly after a negation, and one what follows a word of reported speech.
Composed, they are one automaton that gives each insult or threat a kind, such as "insult,
aimed, reported", and the sum of the weights on its way. Labelled texts then correct these
weights: a kind's weight becomes the share of texts with it that are toxic. A text's score
joins the weights of its clauses, so a lone insulting word counts less than what the clause
makes of it.

Which words are insults is learnt from labelled texts. Stems that clean texts have now and
then are doubtful insults, which count in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import NOT_WORD, Words, by_few_rows, in_slices, mix, split_words
from retailflow.session import stage

# Words of the grammar in English, German, French and Spanish.
VIOLENCE = "kill hurt shoot stab burn destroy beat töten umbringen schlagen tuer frapper brûler matar golpear quemar"
TARGETS = "you your him her them dich euch ihn sie toi vous lui leur te ti os ellos"
NEGATIONS = "not never no isn aren nicht kein keine nie pas jamais aucun nunca ningún"
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

STEM_LENGTHS = [4, 5, 6, 7, 8, 9]
OTHER, INSULT, VIOLENT, TARGET, NEGATION, REPORT, DOUBTFUL = SYMBOLS = range(7)
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))
_FILTER_BITS = 20


def _hash_words(words: str) -> np.ndarray:
    return split_words(pa.array([words]), NOT_WORD).hashes()


_WORDS = {int(h): c for c, text in ((VIOLENT, VIOLENCE), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for h in _hash_words(text)}


# What the transducers mark a word with. The first three make a kind; the others qualify it.
INSULTING, DOUBTED, THREATENING, AIMED, NEGATED, REPORTED = (1 << i for i in range(6))

# A transducer: for each state and symbol the next state, the mark given to the word and its
# weight, in log-odds of a toxic text. ANY stands for the symbols that a state doesn't name;
# without it they change nothing.
ANY = -1
Transducer = dict[int, dict[int, tuple[int, int, float]]]
INSULTS: Transducer = {0: {INSULT: (0, INSULTING, 1.4), DOUBTFUL: (0, DOUBTED, 0.8)}}
THREATS: Transducer = {0: {VIOLENT: (1, 0, 0.0)}, 1: {TARGET: (0, THREATENING, 2.2)}}
AIMS: Transducer = {0: {TARGET: (1, 0, 0.0)}, 1: {INSULT: (1, AIMED, 0.5), DOUBTFUL: (1, AIMED, 0.5)}}
NEGATIONS_AHEAD: Transducer = {0: {NEGATION: (3, 0, 0.0)}} | {
    left: {NEGATION: (3, NEGATED, -1.4), ANY: (left - 1, NEGATED, -1.4)} for left in (3, 2, 1)
}
REPORTED_SPEECH: Transducer = {0: {REPORT: (1, 0, 0.0)}, 1: {ANY: (1, REPORTED, -1.0)}}


@dataclass
class Grammar:
    """A composed automaton: for each state and symbol the next state and the kind it gives (-1 for none).

    ``kinds`` has the marks of each kind, and ``odds`` its weight.
    """

    follow: list[list[int]]
    gives: list[list[int]]
    kinds: list[int]
    odds: list[float]

    def read(self, symbols: Iterator[int]) -> Iterator[int]:
        """The kind of each insult and threat in a clause."""
        state = 0
        for symbol in symbols:
            kind = self.gives[state][symbol]
            if kind >= 0:
                yield kind
            state = self.follow[state][symbol]


def compose(*transducers: Transducer) -> Grammar:
    """One automaton that reads a clause as all transducers do side by side; marks join and weights add up."""
    states, follow, marked = [(0,) * len(transducers)], [], []
    for own in states:  # grows while new states are reached
        follow.append([])
        marked.append([])
        for symbol in SYMBOLS:
            arcs = [t.get(s, {}).get(symbol) or t.get(s, {}).get(ANY) or (s, 0, 0.0) for t, s in zip(transducers, own, strict=True)]
            after = tuple(arc[0] for arc in arcs)
            if after not in states:
                states.append(after)
            follow[-1].append(states.index(after))
            marked[-1].append((sum(arc[1] for arc in arcs), sum(arc[2] for arc in arcs)))
    found = dict(sorted({pair for row in marked for pair in row if pair[0] & (INSULTING | DOUBTED | THREATENING)}))
    kinds = list(found)
    return Grammar(follow, [[kinds.index(m) if m in found else -1 for m, _ in row] for row in marked], kinds, list(found.values()))


GRAMMAR = compose(INSULTS, THREATS, AIMS, NEGATIONS_AHEAD, REPORTED_SPEECH)
KINDS = len(GRAMMAR.kinds)
_PAIRED = np.array([bool(marks & DOUBTED) for marks in GRAMMAR.kinds])


@dataclass
class Lexicon:
    """Hashes of insulting words and stems, sorted, and which of them are doubtful.

    A bitmap rules out most words at once.
    """

    stems: np.ndarray
    doubtful: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.stems >> np.uint64(64 - _FILTER_BITS)] = True

    def symbols(self, words: Words) -> np.ndarray:
        """For each word: INSULT, DOUBTFUL or OTHER."""
        found = np.zeros(len(words.starts), np.int64)
        if not len(self.stems):
            return found
        for hashes in (words.hashes(), *words.stem_hashes(STEM_LENGTHS)):
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)] & (found != INSULT))
            place = np.minimum(np.searchsorted(self.stems, hashes[at]), len(self.stems) - 1)
            same = self.stems[place] == hashes[at]
            found[at[same]] = np.where(self.doubtful[place[same]], DOUBTFUL, INSULT)
        return found


def kinds_of_texts(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """How many insults and threats of each kind each text has."""
    words = split_words(texts, NOT_WORD)
    out = np.zeros((len(texts), KINDS), np.int64)
    hashes, symbols = words.hashes(), lexicon.symbols(words)
    grammar = np.array(sorted(_WORDS), np.uint64)
    codes = np.array([_WORDS[int(h)] for h in grammar])
    at = np.minimum(np.searchsorted(grammar, hashes), len(grammar) - 1)
    known = (grammar[at] == hashes) & (symbols == 0)
    symbols[known] = codes[at[known]]
    hits = np.flatnonzero(np.isin(symbols, [INSULT, DOUBTFUL, VIOLENT]))
    if not len(hits):
        return out
    # A clause ends with its text, or where one of the marks stands between two words.
    marks = np.concatenate([[0], np.cumsum(_CLAUSE_ENDS[words.data])])
    ends = np.zeros(len(symbols) + 1, bool)
    ends[words.first] = True
    ends[1:-1] |= marks[words.starts[1:]] > marks[words.ends[:-1]]
    borders = np.flatnonzero(ends)
    for clause in np.unique(np.searchsorted(borders, hits, side="right")).tolist():
        first, last = borders[clause - 1], borders[clause]
        text = np.searchsorted(words.first, first, side="right") - 1
        for kind in GRAMMAR.read(symbols[first:last].tolist()):
            out[text, kind] += 1
    out[:, _PAIRED] //= 2
    return out


def _stems_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and stem with the word before it, once for each batch."""
    for batch in in_slices(batches, "text", 1 << 20):
        words = split_words(batch["text"], NOT_WORD)
        hashes, before = words.hashes(), np.zeros(len(words.starts), np.uint64)
        before[1:] = hashes[:-1]
        before[words.first[:-1][words.first[:-1] < len(before)]] = 0
        for stems in (hashes, *words.stem_hashes(STEM_LENGTHS)):
            _, first = np.unique(mix(stems) ^ before, return_index=True)
            first = first[stems[first] != 0]
            yield pa.record_batch({"stem": stems[first].view(np.int64), "context": before[first].view(np.int64)})


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> pa.Array:
        table = pa.record_batch({"text": texts})
        parts = [kinds_of_texts(part["text"], self.lexicon) for part in in_slices([table], "text", 1 << 20)]
        counts = np.concatenate(parts) if parts else np.zeros((0, KINDS))
        return pa.array(1 - (1 - self.base) * np.exp(counts @ np.log1p(-self.weights)))


def learn_stems(rows: DataFrame) -> Lexicon:
    """Words and stems that ``rows`` (text, toxic) have in toxic texts far more often than chance allows.

    A stem counts once for each word it follows, so copies of one text count once.
    """
    size = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.sum(F.length("text")).alias("n")).collect()}
    if not size.get(1) or not size.get(0):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, bool))
    count = lambda toxic: (
        rows.where(F.col("toxic") == toxic).select("text").mapInArrow(_stems_in_context, "stem long, context long")
        .distinct().groupBy("stem").agg(F.count("*").alias(f"n{toxic}"))
    )
    # If a stem were as common in clean texts, all its n places would be in toxic ones with a chance of share ** n.
    least = int(np.ceil(np.log(1e9) / -np.log(size[1] / (size[0] + size[1]))))
    both = count(1).where(F.col("n1") >= least).join(count(0), "stem", "left").fillna(0, "n0")
    found = both.where("n0 * 5 <= n1").select("stem", (F.col("n0") * 50 > F.col("n1")).alias("doubtful")).toPandas()
    stems, doubtful = found["stem"].to_numpy(np.int64).view(np.uint64), found["doubtful"].to_numpy(bool)
    order = np.argsort(stems)
    return Lexicon(stems[order], doubtful[order])


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3000, clean_rows: int = 9000) -> ToxicityModel:
    """Learn insults and weights from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) has.

    Takes about ``toxic_rows`` and ``clean_rows`` of the labels, chosen by a hash of the id,
    and fetches only their texts. Rows without an id, a text or a label are left out.
    Without labels, no word is an insult and the grammar's own weights remain.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    shares = [min(1, n / max(1, counts.get(y, 0))) for y, n in ((0, clean_rows), (1, toxic_rows))]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    drawn = stage(labels.where(bucket <= F.when(F.col("toxic") == 1, int(shares[1] * (1 << 20))).otherwise(int(shares[0] * (1 << 20)))), "labels-drawn")
    sample = by_few_rows(docs.select("doc_id", "text")).join(drawn, "doc_id").where("text is not null").select("text", "toxic")
    sample = stage(sample, "labelled-texts")
    lexicon = learn_stems(sample)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each label: texts with each kind, then texts without any.
        seen = np.zeros((2, KINDS + 1), np.int64)
        for batch in in_slices(batches, "text", 1 << 20):
            has = kinds_of_texts(batch["text"], shared.value) > 0
            has = np.column_stack([has, ~has.any(axis=1)])
            for y in (0, 1):
                seen[y] += has[batch["toxic"].to_numpy() == y].sum(axis=0)
        yield pa.record_batch({"toxic": np.repeat([0, 1], KINDS + 1), "kind": np.tile(np.arange(KINDS + 1), 2), "n": seen.ravel()})

    seen = np.zeros((2, KINDS + 1))
    totals = sample.mapInArrow(kinds, "toxic long, kind long, n long").groupBy("toxic", "kind")
    for toxic, kind, n in totals.agg(F.sum("n")).collect():
        seen[toxic, kind] = n
    # Classes were sampled at different rates; a few imagined texts stand in for kinds not seen.
    seen /= np.maximum(np.array(shares)[:, None], 1e-9)
    prior = 1 / (1 + np.exp(-np.array(GRAMMAR.odds)))
    weights = (seen[1, :-1] + 4 * prior) / (seen[:, :-1].sum(axis=0) + 4)
    base = min(0.5, (seen[1, -1] + 0.1) / (seen[:, -1].sum() + 4))
    return ToxicityModel(lexicon, np.minimum(weights, 0.999), float(base))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add a score (0 to 1) for ``text`` to every row of ``docs``; a column of that name is replaced.

    A NULL text is empty, and an empty text gets the score of one without any insult.
    """
    shared = by_few_rows(docs).sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return shared.value.score(text)

    return docs.withColumn(column, score(F.col("text").cast("string")))
