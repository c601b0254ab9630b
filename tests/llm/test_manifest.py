"""Hash trees against plain loops over lists."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sensorfield.llm.jobs import LEAF_COLUMNS, dataset_manifest, verify_documents


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*row[:4], text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level, at):
    """The last node above ``level``, and the siblings of the leaf at place ``at``."""
    proof = []
    while len(level) > 1:
        run = at // 8 * 8
        proof += level[run:at] + level[at + 1:run + 8]
        level, at = [h(*level[i:i + 8]) for i in range(0, len(level), 8)], at // 8
    return level[0], proof


def slow(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {lang: [leaf(r, r[4]) for r in trees[lang]] for lang in names}
    tops = [climb(leaves[lang], 0)[0] for lang in names]
    root = climb(tops, 0)[0]
    for place, lang in enumerate(names):
        for at, row in enumerate(trees[lang]):
            proof = climb(leaves[lang], at)[1] + climb(tops, place)[1]
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            now = leaf(row, text)
            changed = leaves[lang][:at] + [now] + leaves[lang][at + 1:]
            folded = climb(tops[:place] + [climb(changed, 0)[0]] + tops[place + 1:], 0)[0]
            yield row[0], leaves[lang][at], tops[place], root, h(*proof), folded, folded == root


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, place int"


@pytest.mark.parametrize("sizes", [{"en": 75, None: 9, "": 1, "fr": 8}, {"de": 1}, {"de": 2}, {f"l{i:02}": 1 + i % 3 for i in range(20)}])
def test_every_proof_and_fold_matches_plain_lists(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            text = [None, "", "Plain Text", "small é", "É Ä only", "A" * 300][i % 6]
            rows.append(((i * 37) % 1000, None if i % 5 == 0 else "web", lang, None if text is None else len(text), text, "x", 0))
            i += 1
    if len(rows) > 20:
        rows += [(None, None, "en", None, None, "x", 0)] * 2 + [rows[3]]
    found = dataset_manifest_of(spark.createDataFrame(rows, SCHEMA))
    assert sorted(found, key=str) == sorted(slow(rows), key=str)


def dataset_manifest_of(docs):
    return [tuple(r) for r in verify_documents(docs).collect()]


def test_empty_table_and_stored_documents(spark, sf0001):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(*LEAF_COLUMNS)
    expected = [*slow([tuple(r) for r in docs.collect()])]
    assert sorted(map(tuple, dataset_manifest(spark, sf0001).collect())) == sorted(expected)
    assert 0 < sum(not r[-1] for r in expected) < len(expected)
    assert docs.where(F.col("doc_id").isNull()).count() == 0
