"""Removed repeats against brute force over all windows."""

import random
import re

import pytest

from sensorfield.llm import repeats
from sensorfield.llm.repeats import remove_repeats


def slow(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    order = lambda i: 2**63 if i is None else i
    for (doc_id, _), words in zip(rows, split):
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            first[run] = min(first.get(run, 2**64), order(doc_id))
    for (doc_id, _), words in zip(rows, split):
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < order(doc_id) for k in range(window)}
        yield str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def documents():
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 70, 130, 400)] + [["ab"] * 120, ["x", "y"] * 60]
    texts = []
    for _ in range(160):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += rng.choice(passages) if rng.random() < 0.5 else fresh(rng.randint(0, 90))
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    texts += [texts[3], texts[3], texts[7] + " end", None, "", "short", "short", "é\x1c 漢", " ".join(passages[5][:200]), " ".join(fresh(20_000))]
    rows = [(5 * i, text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (10, texts[2]), (10, texts[60]), (None, texts[3]), (None, texts[3])]


@pytest.mark.parametrize(("many", "run"), [(50_000, 10_000), (5, 3)])
def test_removed_words_match_brute_force(spark, monkeypatch, many, run):
    monkeypatch.setattr(repeats, "MANY", many)
    monkeypatch.setattr(repeats, "RUN", run)
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = remove_repeats(docs, tidy=True).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(slow(rows, 50))


def test_untouched_texts_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", 7)], "doc_id long, text string, n long")
    row = remove_repeats(docs).first()
    assert (row.kept, row.n_removed, row.row.n) == ("a  b\nc", 0, 7)
    assert remove_repeats(docs.limit(0)).count() == 0
