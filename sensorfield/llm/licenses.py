"""Licence notices in texts: phrases and identifier tags, and the licence expressions after the tags.

One Aho-Corasick automaton finds all phrases in one pass over a text's words. After an identifier tag
a shunting-yard parser reads the expression (``and``, ``or``, ``with``, brackets) and evaluates it:
which licences it names, and whether it can be met by permissive licences alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType)

from sensorfield.llm.texts import measure_texts

#: Phrases whose places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that only add labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "creative commons": "creative-commons",
    "all rights reserved": "proprietary",
}
#: Words that mark a phrase as a notice, not a mention.
NOTICES = ("licensed under", "released under", "distributed under", "under the terms of")
TAG = "spdx license identifier"
PERMISSIVE = {"mit", "isc", "0bsd", "bsd-2-clause", "bsd-3-clause", "apache-2.0", "zlib", "unlicense", "cc0-1.0", "cc-by-4.0"}

#: Scores of a valid identifier tag, a phrase in a notice, and a phrase alone.
TAG_SCORE, NOTICE_SCORE, PHRASE_SCORE = 1.0, 0.9, 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)", re.IGNORECASE)

SCHEMA = StructType([
    StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
    StructField("last_word", LongType()), StructField("base_labels", ArrayType(StringType())),
    StructField("labels", ArrayType(StringType())), StructField("permissive", BooleanType()),
    StructField("score", DoubleType())])


@dataclass(frozen=True)
class Licence:
    """Value of an expression: the licences it names, and whether permissive ones can meet it."""

    names: frozenset[str]
    permissive: bool


def expression_tokens(text: str) -> list[str]:
    """Tokens of the longest start of ``text`` in which operands and operators take turns."""
    tokens, at, operand, depth = [], 0, True, 0
    while found := _TOKEN.match(text, at):
        token = found[1].lower().rstrip(".:")
        if operand != (token not in PRECEDENCE and token != ")") or token == ")" and not depth:
            break
        depth += (token == "(") - (token == ")")
        operand = token == "(" or token in PRECEDENCE
        tokens.append(token)
        at = found.end()
        if found[1][-1] in ".:":
            break
    while tokens and tokens[-1] in PRECEDENCE:
        tokens.pop()
    return tokens


def evaluate(tokens: list[str]) -> Licence | None:
    """Value of an expression by the shunting-yard algorithm; None if a bracket stays open or it is empty."""
    values: list[Licence] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(Licence(left.names, left.permissive))
        else:
            met = (any if operator == "or" else all)((left.permissive, right.permissive))
            values.append(Licence(left.names | right.names, met))

    for token in tokens:
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
        else:
            values.append(Licence(frozenset([token]), token in PERMISSIVE))
    while operators:
        if operators[-1] == "(" or len(values) < 2:
            return None
        apply()
    return values[0] if values else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*PHRASES, *MORE_PHRASES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """Values of ``SCHEMA`` for one text."""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    found = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(joined)]
    if not found:
        return len(words), 0, None, None, [], [], None, 0.0
    places, word, at = [], 0, 0
    for start in sorted(start for start, phrase in found if phrase in PHRASES):
        word, at = word + joined.count(" ", at, start), start
        places.append(word)
    phrases = {phrase for _, phrase in found}
    base = {PHRASES[p] for p in phrases if p in PHRASES}
    labels = base | {MORE_PHRASES[p] for p in phrases if p in MORE_PHRASES}
    tags = [evaluate(expression_tokens(x)) for x in _EXPRESSION.findall(text)] if TAG in phrases else []
    tags = [x for x in tags if x]
    score = TAG_SCORE if tags else 0.0 if not labels else NOTICE_SCORE if phrases & {*NOTICES} else PHRASE_SCORE
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None, sorted(base),
            sorted(labels.union(*(x.names for x in tags))), all(x.permissive for x in tags) if tags else None, score)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns of ``SCHEMA`` over its whole text.

    ``first_word`` and ``last_word`` are the smallest and largest places of counted phrases, null
    without any; ``permissive`` is null without a valid identifier tag. Null and empty texts have no
    words and score 0. Repeated rows stay; a null id is kept.
    """
    def prepare():
        automaton = build_automaton()
        return lambda texts: [*zip(*(scan(text, automaton) for text in texts))]

    return measure_texts(docs, id_col, text_col, SCHEMA, prepare)
