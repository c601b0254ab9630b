"""Token alignment of two public vocabularies against comparisons of all token ends."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import sentencepiece
from sensorfield.llm import alignment
from sensorfield.llm.alignment import align_tokens, byte_values, piece_bytes
from sensorfield.llm.jobs import vocabulary

TEXTS = [None, "", "one", "Hello world, hello  world", " lead and trail ", "a\nb\n\nc \n d\t", "\nfirst", "naïve 日本語 😀 ﬁ", "▁ mark", "</s> <s> <|endoftext|>",
         "\x00\x01", "   ", "\n", "Hello world, hello world. " * 40, "x" * 3000, "one"]


def slow(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    values, found, counts = byte_values(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(values[c] for c in token) for token in a.tokens]
        b_bytes = [piece_bytes(second.id_to_piece(i), second.is_byte(i)) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found.append(None)
            continue
        ends = [[sum(map(len, x[:i + 1])) for i in range(len(x))] for x in (a_bytes, b_bytes)]
        cuts = sorted({*ends[0]} & {*ends[1]})
        links = [(a.ids[ends[0].index(c)], b[ends[1].index(c)]) for c in cuts]
        groups = ";".join("|".join(",".join(str(t) for t, e in zip(ids, e) if low < e <= high) for ids, e in ((a.ids, ends[0]), (b, ends[1])))
                          for low, high in zip([0, *cuts], cuts))
        counts.update(links)
        found.append((len(a.ids), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest()))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for row in found:
        yield (0, 0, 0, 0, "", 0, 0) if row is None else (
            *row[:3], len(row[3]), row[4], sum(counts[x] == highest[x[1]] for x in row[3]), sum(counts[x] for x in row[3]))


@pytest.mark.parametrize(("common", "stretch"), [(2 ** 17, 512), (20, 16)])
def test_alignment_matches_brute_force(spark, monkeypatch, common, stretch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "one", 1)], "doc_id long, text string, row int")
    found = align_tokens(docs, vocabulary("byte_bpe_50k.json"), model)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    expected = [*slow([*TEXTS, "one"])]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i, *row) for i, row in zip([*range(len(TEXTS)), None], expected)), key=str)
    assert align_tokens(docs.limit(0), vocabulary("byte_bpe_50k.json"), model).count() == 0
