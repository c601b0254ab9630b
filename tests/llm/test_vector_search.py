"""Exact vector search against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sensorfield.llm import vector_search
from sensorfield.llm.vector_search import search


def slow(rows, k):
    held = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            held[i] = [math.floor(1024 * x) for x in v]
    for i in held:
        if i % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(held[i], v)), j) for j, v in held.items() if j != i)
            yield from ((i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1))


@pytest.mark.parametrize(("shard", "group", "chunk", "annulus", "probes"), [(16384, 16384, 2048, 512, 4096), (20, 9, 4, 7, 30)])
def test_all_results_match_brute_force(spark, monkeypatch, shard, group, chunk, annulus, probes):
    for name, value in zip(("SHARD", "GROUP", "CHUNK", "ANNULUS", "PROBES", "PIVOTS"), (shard, group, chunk, annulus, probes, 12)):
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 560)] + [(600, None), (601, [None] * 8), (602, [math.nan] * 8), (603, [math.inf] * 8),
                                                         (604, []), (606, [0.5, -0.5]), (None, rows[0][1]), (609, [0.0] * 8), (700, [-9.0] * 8)]
    data = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = search(data, F.col("vec_id") % 7 == 0, 10)
    assert sorted(map(tuple, found.collect())) == sorted(slow(rows, 10))


def test_few_rows_and_empty_table(spark):
    data = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5]), (2, [3.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, search(data, F.col("vec_id") == 0).collect())) == [(0, 1, 2, 3 * 1024 * 1024), (0, 2, 1, 1024 * 512 * 3)]
    assert search(data.limit(0), F.col("vec_id") == 0).count() == 0
    assert search(data.limit(1), F.lit(True)).count() == 0


def test_vectors_go_only_to_groups_that_reach_them(spark, monkeypatch):
    for name, value in (("SHARD", 50), ("GROUP", 10), ("PIVOTS", 20)):
        monkeypatch.setattr(vector_search, name, value)
    sent = []
    reached = vector_search.reached

    def counted(data, queries):
        out = reached(data, queries)
        sent.append((data.count(), queries.select("group").distinct().count(), out.count()))
        return out

    monkeypatch.setattr(vector_search, "reached", counted)
    rng = random.Random(7)
    turn = [(math.cos(i * math.pi / 10), math.sin(i * math.pi / 10)) for i in range(20)]
    rows = [(i, [9 * x + rng.gauss(0, 0.05) for x in turn[i % 20]]) for i in range(1400)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, search(data, F.col("vec_id") % 7 == 0, 10).collect())) == sorted(slow(rows, 10))
    (size, groups, copies), = sent
    assert groups >= 10 and copies < size * groups / 4


def test_rows_that_share_an_id_are_one_vector(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [3.0, 0.0]), (2, [1.0, 1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, search(data, F.col("vec_id") == 0, 2).collect())) == [(0, 1, 1, 2 * 1024 ** 2), (0, 2, 2, 1024 ** 2)]
