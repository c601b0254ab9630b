"""Byte-pair encoding against the tiktoken library, and decoding as an exact round trip."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorfield.llm import byte_pairs
from sensorfield.llm.byte_pairs import BytePairs, decode_ids, encode_texts, parse_ranks

ODD = ["", " ", "  two  blanks ", "a" * 5001, "th" * 700 + "\n\n x", "tab\t end \n", "née ß 漢字 🙂 مرحبا", "\x00\x1c\x85   x",
       "don't we'll I'M", " lead", "12345 678", "<|endoftext|>", "a\r\n b", "́ x"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts_match_the_library(ranks, library):
    encoder = BytePairs(ranks)
    for text in ODD:
        assert encoder.encode(text) == library.encode_ordinary(text), repr(text[:40])


def test_random_texts_match_the_library(ranks, library):
    encoder = BytePairs(ranks)

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet="abt hein's\n\té漢1%", max_size=80))
    def check(text):
        assert encoder.encode(text) == library.encode_ordinary(text)

    check()


def test_rows_round_trip(spark, ranks, library):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(3, ODD[3], "x"), (99, None, None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(out) == len(rows)
    expected = sorted((str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in out) == expected
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in encode_texts(docs, ranks, decode=True).collect()) == expected
    assert encode_texts(docs.limit(0), ranks).count() == 0
