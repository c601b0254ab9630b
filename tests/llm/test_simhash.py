"""SimHash near copies against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from sensorfield.llm import simhash
from sensorfield.llm.simhash import close_pairs, drop_near_copies, near_copies, piece_masks


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 7])
def test_close_pairs_match_brute_force(limit):
    rng = random.Random(limit)
    marks = [rng.getrandbits(64) for _ in range(90)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for m in marks for _ in range(2)]
    expected = {(i, j) for j in range(len(marks)) for i in range(j) if (marks[i] ^ marks[j]).bit_count() <= limit}
    left, right = close_pairs(np.array(marks, np.uint64), limit)
    assert set(zip(left.tolist(), right.tolist())) == expected and len(left) == len(expected)


@pytest.mark.parametrize("count", [10, 10**7, 10**10])
def test_some_mask_agrees_for_any_few_bits(count):
    rng = random.Random(count)
    for _ in range(300):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & changed for mask in piece_masks(count, 4))


def documents():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(40, 400))) for _ in range(40)]
    for text in texts[:25]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    return [*texts, None, "", " \n", "one two", "One\tTWO", texts[3], "é ñ 漢 ß q"]


@pytest.mark.parametrize("part", [2048, 8])
def test_components_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    texts = documents()
    rows = [(7 * i + 3, t, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    marks = {i: slow_fingerprint(t) for i, t, _ in rows}
    component = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(component[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
            changed |= least < component[i]
            component[i] = min(component[i], least)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_copies(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], component[i]) for i in marks}
    assert len(set(component.values())) < len(texts) - 50
    kept = drop_near_copies(docs.union(docs.limit(9)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (9, "a b c d e")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_copies(docs).collect()) == ["4"] * 4
    assert sorted(str(r.doc_id) for r in drop_near_copies(docs).collect()) == ["4", "None", "None"]
    assert near_copies(docs.limit(0)).count() == 0 and drop_near_copies(docs.limit(0)).count() == 0


def test_a_unique_text_stays_when_ids_repeat(spark):
    rows = [(1, "a b c d e f"), (1, "one of its own kind entirely"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, "")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, "a b c d e f"), (1, "one of its own kind entirely"), (3, "")]
