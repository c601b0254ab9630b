"""Toxicity of texts from a learned lexicon, misspellings and the context of each hit.

A lexicon of terms is learned from labelled texts: whole words and word stems that toxic texts hold
far more often than others. Its trie is intersected with Levenshtein automata for one error, so one
walk over a word finds the terms it spells or misspells; the states are made as words need them.
A window around each hit tells quotations from use. How much a term says in each form (spelled or not,
quoted or not) is again measured on the labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sensorfield.llm.texts import keep_texts, measure_texts, slices
from sensorfield.session import cut_lineage

THRESHOLD = 0.7
#: Labelled texts of each class that the lexicon is learned from, at most.
SAMPLE = 5000
#: Fewest toxic texts that a term must occur in.
MIN_TEXTS = 3
#: How many times likelier a term must be in toxic texts.
MIN_RATIO = 10
#: Lengths of word beginnings that are counted; terms of fewer letters must be spelled right.
STEMS, FUZZY_LETTERS = range(4, 9), 5
#: Words on either side of a hit in which quotation marks are looked for.
CONTEXT = 8
#: A text with fewer hits than one in so many words holds them sparsely, as chance does in long texts.
SPARSE = 150
#: Evidence of one hit and of all hits is limited to so much, in natural logarithms of odds.
MOST_EVIDENCE = 8.0

WORDS = re.compile(r"[^\W_]+")
#: Symbols that are put in place of letters.
MASKS = "*#@$%"
#: A word with the symbol after it and what follows that, in which the symbol may stand for a letter.
MASKED = re.compile(rf"(?<![^\W_])(?=([^\W_]+(?:[\W_][^\W_]+|[{MASKS}])))")
QUOTES = re.compile("[\"“”„«»]")


@dataclass(frozen=True)
class Term:
    text: str
    whole: bool


class TermAutomaton:
    """Finds the term that a word spells, or misspells by one letter. States are sets of trie places and errors.

    ``ordinary`` words are close to a term but words of their own, so they are no misspellings.
    """

    def __init__(self, terms: Iterable[Term], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[int, Term] | None] = [None]
        for number, term in enumerate(terms):
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = (number, term)
        self.numbers: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.places: list[frozenset] = []
        self.found_here: list[tuple[int, bool] | None] = []
        self.found_at_end: list[tuple[int, bool] | None] = []
        self.dead = self.state(set())
        self.start = self.state({(0, 0)})

    def is_stem(self, node: int) -> bool:
        return self.ends[node] is not None and not self.ends[node][1].whole

    def state(self, places: set[tuple[int, int]]) -> int:
        """Number of a state, with what letters missing from the word lead to. A stem's last letter can't be missing."""
        places |= {(child, 1) for node, errors in places if not errors
                   for child in self.children[node].values() if not self.is_stem(child)}
        places = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        if places not in self.numbers:
            self.numbers[places] = len(self.steps)
            self.steps.append({})
            self.places.append(places)
            ends = [(errors, *self.ends[node]) for node, errors in places if self.ends[node]]
            ends = [(e, number, term) for e, number, term in ends if not e or len(term.text) >= FUZZY_LETTERS]
            for found, whole in ((self.found_here, False), (self.found_at_end, True)):
                best = min(((e, number) for e, number, term in ends if term.whole == whole), default=None)
                found.append(best and (best[1], bool(best[0])))
        return self.numbers[places]

    def step(self, state: int, letter: str) -> int:
        after = set()
        for node, errors in self.places[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if not errors:
                after.add((node, 1))
                # A stem's last letter may be masked, but not be another letter.
                after |= {(child, 1) for child in self.children[node].values() if letter in MASKS or not self.is_stem(child)}
        return self.steps[state].setdefault(letter, self.state(after))

    def find(self, word: str) -> tuple[int, bool] | None:
        """Number of the term and whether it is misspelled."""
        state, best = self.start, None
        for letter in word:
            known = self.steps[state].get(letter)
            state = self.step(state, letter) if known is None else known
            if state == self.dead:
                return best
            here = self.found_here[state]
            if here and (best is None or best[1]):
                if not here[1]:
                    return here
                best = here
        at_end = self.found_at_end[state]
        return at_end if at_end and (best is None or not at_end[1]) else best


#: A hit: number of the term, misspelled, quoted, sparse.
Hit = tuple[int, bool, bool, bool]


def find_places(texts: list[str], automaton: TermAutomaton) -> Iterator[tuple[list[str], list[tuple[int, str, int, bool]]]]:
    """Each text cut at blanks, and its hits: place, word, term, misspelled. Each distinct string is looked up once."""
    split = [text.split() for text in texts]
    known = {}
    for chunk in set().union(*split):
        lower = chunk.lower()
        found = [(word, *hit) for word in WORDS.findall(lower) if (hit := automaton.find(word))]
        if not lower.isalnum():
            spelled = {term for _, term, _ in found}
            found += [(word, *hit) for word in MASKED.findall(lower) if (hit := automaton.find(word)) and hit[0] not in spelled]
        found = [hit for hit in found if not hit[2] or hit[0] not in automaton.ordinary]
        if found:
            known[chunk] = found
    for chunks in split:
        held = not known.keys().isdisjoint(chunks)
        yield chunks, [(at, *hit) for at, chunk in enumerate(chunks) for hit in known.get(chunk, ())] if held else []


def find_hits(texts: list[str], automaton: TermAutomaton) -> list[set[Hit]]:
    """Different hits of each text, spelled right or not."""
    out = []
    for chunks, found in find_places(texts, automaton):
        sparse = len(found) * SPARSE < len(chunks)
        out.append({(term, misspelled, is_quoted(chunks, at), sparse) for at, _, term, misspelled in found})
    return out


def is_quoted(chunks: list[str], at: int) -> bool:
    """Whether quotation marks stand around a word, at the word or within its context window."""
    around = (chunks[max(0, at - CONTEXT):at], chunks[at + 1:at + 1 + CONTEXT])
    return len(QUOTES.findall(chunks[at])) + sum(bool(QUOTES.search(" ".join(side))) for side in around) >= 2


def text_terms(text: str) -> set[str]:
    """Words of a text, and their beginnings with a star."""
    words = set(WORDS.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def surroundings(text: str, terms: frozenset[str]) -> list[str]:
    """Each of the terms that a text holds, with the two words before and after it; of several places the first in order."""
    words = WORDS.findall(text.lower())
    held = {word: found for word in set(words) if (found := text_terms(word) & terms)}
    least: dict[str, str] = {}
    for at, word in enumerate(words):
        if word in held:
            around = " ".join(words[max(0, at - 2):at] + words[at + 1:at + 3])
            for term in held[word]:
                least[term] = min(around, least.get(term, around))
    return [f"{term} {around}" for term, around in least.items()]


@dataclass(frozen=True)
class Model:
    """Terms, ordinary words close to them, and the evidence of each hit and of a text without hits, as logarithms of odds."""

    terms: tuple[Term, ...]
    ordinary: frozenset[str]
    evidence: dict[Hit, float]
    unseen: float
    without: float

    def score(self, hits: set[Hit]) -> float:
        """Hits that speak for toxicity add up; harmless ones, such as quotations, count only if there are no others."""
        found = [self.evidence.get(hit, self.unseen) for hit in hits] or [self.without]
        total = sum(x for x in found if x > 0) or sum(found)
        return 1 / (1 + math.exp(-max(-MOST_EVIDENCE, min(MOST_EVIDENCE, total))))


def count_texts(texts: DataFrame, keys_of: Callable[[list[str]], Iterable[Iterable[str]]], least: int = 1) -> dict[str, int]:
    """How many texts hold each key, for keys in ``least`` texts or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                counts = Counter(key for keys in keys_of(part.column(0).to_pylist()) for key in keys)
                yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())],
                                                 names=["key", "texts"])

    counts = texts.select("text").mapInArrow(run, "key string, texts long").groupBy("key").agg(F.sum("texts").alias("texts"))
    return {row.key: row.texts for row in counts.where(F.col("texts") >= least).collect()}


def chance(toxic: int, other: int, share: float) -> float:
    """How likely at least ``toxic`` of a term's texts are toxic if each is with probability ``share``."""
    texts = toxic + other
    term = total = math.exp(math.lgamma(texts + 1) - math.lgamma(toxic + 1) - math.lgamma(other + 1)
                            + toxic * math.log(share) + other * math.log1p(-share))
    for n in range(toxic, texts):
        term *= (texts - n) / (n + 1) * share / (1 - share)
        total += term
    return total


def telling_terms(toxic: dict[str, int], other: dict[str, int], toxic_texts: int, other_texts: int) -> set[str]:
    """Terms that are much likelier in toxic texts, by evidence that chance gives to about one term at most.

    How many texts that takes depends on the number of terms compared, not on how many toxic texts
    there are, so insults of a rare language count like others. Terms in so few texts that no
    outcome could tell are not among those compared.
    """
    share = toxic_texts / (toxic_texts + other_texts)
    texts = sorted((n + other.get(t, 0) for t, n in toxic.items()), reverse=True)
    compared = sum(share ** n * place <= 1 for place, n in enumerate(texts, 1))
    likelier = {t for t, n in toxic.items() if n * other_texts >= MIN_RATIO * toxic_texts * (other.get(t, 0) + 0.5)}
    return {t for t in likelier if chance(toxic[t], other.get(t, 0), share) * compared <= 1}


def choose_terms(toxic: dict[str, int], other: dict[str, int], toxic_texts: int, other_texts: int) -> list[Term]:
    """Words and stems that are much likelier in toxic texts, each no longer or shorter than it needs to be."""
    telling = telling_terms(toxic, other, toxic_texts, other_texts)
    chosen: list[Term] = []
    for stem in sorted(t[:-1] for t in telling if t.endswith("*") and f"{t[:-2]}*" not in telling):
        count, longer = toxic[f"{stem}*"], [t for t in telling if t.startswith(stem)]
        words = [t for t in longer if not t.endswith("*") and toxic[t] >= 0.9 * count]
        stems = [t[:-1] for t in longer if t.endswith("*") and toxic[t] >= 0.95 * count]
        chosen.append(Term(min(words, key=len), True) if words else Term(max(stems, key=len), False))
    known = tuple(t.text for t in chosen if not t.whole)
    words = {t for t in telling if not t.endswith("*") and not t.startswith(known)}
    words -= {t for t in words if any(t[:n] + "*" in telling for n in STEMS)}
    return sorted({*chosen, *(Term(t, True) for t in words)}, key=lambda t: (t.text, t.whole))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Model from the texts that ``labels`` marks 0 or 1.

    At most ``SAMPLE`` labelled documents of each class are read, those whose ids have the smallest
    hashes, so the driver gets the same bounded counts whatever the size of the corpus. Both classes
    count as equally likely. Toxic texts in which a term stands between the same words, as in copies
    and shared passages, count as one for it. Without texts of both classes every text scores near 0.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = cut_lineage(texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").select("text", "label"),
                         docs.sparkSession, "labelled-texts")
    other, toxic = (sample.where(F.col("label") == label) for label in (0, 1))
    other_texts, toxic_texts = other.count(), toxic.count()
    if not other_texts or not toxic_texts:
        return Model((), frozenset(), {}, 0.0, -MOST_EVIDENCE)
    in_toxic = count_texts(toxic, lambda own: map(text_terms, own), MIN_TEXTS)
    candidates = frozenset(in_toxic)
    in_other = count_texts(other, lambda own: (text_terms(text) & candidates for text in own))
    telling = frozenset(telling_terms(in_toxic, in_other, toxic_texts, other_texts))
    places = count_texts(toxic, lambda own: (surroundings(text, telling) for text in own))
    in_toxic |= Counter(place.split(" ", 1)[0] for place in places)
    terms = tuple(choose_terms(in_toxic, in_other, toxic_texts, other_texts))

    def unquoted(own: list[str]) -> Iterator[set[str]]:
        return ({word for at, word, _, misspelled in found if misspelled and not is_quoted(chunks, at)}
                for chunks, found in find_places(own, TermAutomaton(terms)))

    # Words that more than one harmless text uses.
    ordinary = frozenset(count_texts(other, unquoted, 2))

    def hit_keys(own: list[str]) -> Iterator[list[str]]:
        return ([" ".join(str(int(x)) for x in hit) for hit in hits] or ["none"]
                for hits in find_hits(own, TermAutomaton(terms, ordinary)))

    hits_toxic, hits_other = count_texts(toxic, hit_keys), count_texts(other, hit_keys)

    few = 0.5 / min(toxic_texts, other_texts)

    def evidence(key: str) -> float:
        """A form that no labelled text holds is five times likelier in toxic texts. One that harmless texts
        hold speaks for toxicity only if it is as telling as a term must be."""
        found = math.log((hits_toxic.get(key, 0) / toxic_texts + few) / (hits_other.get(key, 0) / other_texts + few / 5))
        return min(0.0, found) if key in hits_other and found < math.log(MIN_RATIO) else found

    keys = {key: tuple(map(int, key.split())) for key in {*hits_toxic, *hits_other} - {"none"}}
    return Model(terms, ordinary, {(t, *map(bool, rest)): evidence(key) for key, (t, *rest) in keys.items()},
                 evidence("unseen"), min(0.0, evidence("none")))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` (0 to 1) over its whole text.

    Null and empty texts score like any text without hits. Repeated rows stay; a null id is kept.
    """
    def prepare():
        automaton = TermAutomaton(model.terms, model.ordinary)
        return lambda texts: [[*map(model.score, find_hits(texts, automaton))]]

    return measure_texts(docs, id_col, text_col, StructType([StructField("score", DoubleType())]), prepare)


def keep_civil(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, unchanged."""
    def prepare():
        automaton = TermAutomaton(model.terms, model.ordinary)
        return lambda texts: [model.score(hits) < threshold for hits in find_hits(texts, automaton)]

    return keep_texts(docs, text_col, prepare)
