"""Licence scans against a brute-force phrase search, and expressions case by case."""

import re
import time

import pytest

from sensorfield.llm.licenses import PHRASES, build_automaton, evaluate, expression_tokens, scan, scan_licenses

TEXTS = [
    None, "", "no licence", "Licensed under the Apache License, Version 2.0.", "MIT License mit license\nMIT-License",
    "apache licenses and emit license", "CC BY cc-by CC  BY 4.0", "GNU General\nPublic License; GNU General Public License",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\nx", "spdx-license-identifier: GPL-3.0 WITH font-exception.",
    "SPDX-License-Identifier: (MIT", "SPDX-License-Identifier:", "éapache license apache license\x00cc\x00by",
    "gnu " * 500 + "general public license"]


@pytest.mark.parametrize(("text", "names", "permissive"), [
    ("MIT", {"mit"}, True), ("MIT and more words", {"mit", "more"}, False), ("MIT. Then", {"mit"}, True),
    ("GPL-2.0 OR MIT AND ISC", {"gpl-2.0", "mit", "isc"}, True), ("(GPL-2.0 OR MIT) AND GPL-2.0", {"gpl-2.0", "mit"}, False),
    ("Apache-2.0 WITH LLVM-exception", {"apache-2.0"}, True), ("((MIT))", {"mit"}, True), ("MIT OR", {"mit"}, True)])
def test_expressions(text, names, permissive):
    found = evaluate(expression_tokens(text))
    assert (set(found.names), found.permissive) == (names, permissive)


@pytest.mark.parametrize("text", ["", "(", "(MIT", ")", "or", "(MIT OR (ISC)"])
def test_broken_expressions_have_no_value(text):
    assert evaluate(expression_tokens(text)) is None


def test_time_grows_with_the_text_alone():
    text = "Licensed under the Apache License, or the MIT license.\n" * 180_000
    start = time.process_time()
    found = scan(text, build_automaton())
    assert found[:4] == (1_620_000, 360_000, 3, 1_619_998 - 0) and time.process_time() - start < 20


def test_phrases_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)] + [(None, "mit license", 0.5)], "doc_id long, text string, score double")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "mit license" if row.doc_id is None else TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}))
        assert {*row.base_labels} <= {*row.labels} and 0 <= row.score <= 1
    found = {r.doc_id: r for r in rows}
    assert found[8].labels == ["bsd-3-clause", "gpl-2.0-only", "mit"] and found[8].permissive
    assert found[9].permissive is False and found[10].permissive is None
    assert scan_licenses(docs.limit(0)).count() == 0
