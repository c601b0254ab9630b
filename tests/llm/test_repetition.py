"""Repetition rules against brute force on small texts."""

import random
import re

import numpy as np

from sensorfield.llm.repetition import keep_good, longest_repeats, quality


def test_longest_repeats_match_brute_force():
    rng = random.Random(3)
    for case in range(150):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))]
        expected = [max([0, *(n for n in range(1, len(words) - i + 1) for j in range(len(words) - n + 1)
                              if j != i and words[i:i + n] == words[j:j + n])]) for i in range(len(words))]
        assert longest_repeats(np.array(words, np.uint64)).tolist() == expected, case


def slow(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(inside), failed


def test_counts_and_verdicts(spark):
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(300)}" for _ in range(120)) for _ in range(5)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [*clean, None, "", " \n\t", "a b\n\na b\n a b\n", "é|x \x1c# " * 30, "same line here\n" * 40, passage,
             f"{passage} {clean[0]} {passage}", f"{passage}\n{passage}", "word " * 5000, "　x"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)] + [(None, clean[0], "n"), (0, clean[0], "n")],
                                 "doc_id long, text string, n_words string")
    rows = quality(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = clean[0] if row.doc_id is None else texts[row.doc_id]
        assert tuple(row[1:6]) + (row.base_failed,) == slow(text), row
        assert not (row.base_failed and row.kept)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([*"01234", "0", "11", "12", "None"])
    assert quality(docs.limit(0)).count() == 0
