"""Packed sequences: every token once, no gaps, none too long, and close to the fewest possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorfield.llm import packing
from sensorfield.llm.packing import Packing, cross, evolve, pack_documents


def fills(lengths, numbers):
    held = defaultdict(int)
    for length, number in zip(lengths, numbers, strict=True):
        held[number] += length
    return held


def test_evolution_improves_on_best_fit_and_uses_elites():
    rng = random.Random(2)
    for seed in range(6):
        lengths = [rng.randint(20, 60) for _ in range(150)]
        plain = Packing([], []).place(sorted(range(150), key=lengths.__getitem__, reverse=True), lengths, 100)
        numbers = evolve(lengths, 100, [], seed)
        again = evolve(lengths, 100, [numbers, numbers], seed + 1)
        for found in (numbers, again):
            assert max(fills(lengths, found).values()) <= 100
        assert len(set(again)) <= len(set(numbers)) <= len(plain.bins)


def test_crossover_keeps_each_piece_once():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(200)]
    first, second = (Packing([], []).place(rng.sample(range(200), 200), lengths, 100) for _ in range(2))
    child = cross(first, second, lengths, 100, rng)
    assert sorted(p for own in child.bins for p in own) == list(range(200))
    assert child.fills == [sum(lengths[p] for p in own) for own in child.bins] and max(child.fills) <= 100


@pytest.mark.parametrize("block", [8192, 20])
def test_documents_are_packed_whole(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["ab", "Xy,", "é", "q.\n", "<|endoftext|>"]) for _ in range(rng.randint(0, 40))) for _ in range(80)]
    texts += [None, "", "long " * 1000, "a" * 63, "word " * 63, "word " * 64]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int")
    found = pack_documents(docs, vocabulary, 0, 64).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    expected = {(i, k // 64, k, len(own[k:k + 64]), zlib.crc32(np.array(own[k:k + 64], "<u4").tobytes()))
                for i, own in ids.items() for k in range(0, len(own), 64)}
    assert {tuple(r[:5]) for r in found} == expected and len(found) == len(expected)
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    if block > 100:
        assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 64 + 1
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
