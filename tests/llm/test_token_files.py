"""Token files: exact round trips of odd id runs, and documents against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorfield.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from sensorfield.session import fresh_path


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 128, [5] * 129, [2**32 - 1, 0, 3] * 50, list(range(1000)), [1, 50_000, 2, 2, 2, 3] * 77])
def test_blocks_round_trip(ids):
    page = encode_blocks(np.array(ids, np.uint32))
    assert decode_blocks(page, 0, len(ids)).tolist() == ids
    for start in range(0, len(ids), 61):
        assert decode_blocks(page, start, min(len(ids), start + 130)).tolist() == ids[start:start + 130]


def test_documents_read_back_in_order(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    texts = ["", None, "a b", "a  b ", "x \n y", "<|endoftext|> a", "one.\nTwo, three.\n\nFour", " lead", "é 漢 🙂", "ab " * 3000]
    rows = [(3 * i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (6, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    path = fresh_path(spark, "token-test")
    write_token_files(docs, path, vocabulary, 2)
    found = sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_empty_table(spark):
    path = fresh_path(spark, "token-test")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, file.read(), 2)
    assert read_token_files(spark, path).count() == 0
