"""Exact search for the vectors with the highest inner products, by a pivot-distance index.

One more coordinate gives all vectors the same length, so a higher inner product with a query means a
smaller distance from it. Each vector belongs to its nearest pivot and is keyed by its distance from it.
A query visits the annuli of a cell outwards from its own distance; by the triangle inequality nothing
beyond the distance of its current last result can enter the result, so it stops there, and cells
wholly beyond it are never visited. Queries near the same pivot form groups of bounded size, and a vector
is sent only to the groups with a query whose bound reaches its annulus. Cells are dealt in shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfield.operators.joins import broadcast_when_small
from sensorfield.session import cut_lineage

#: Pivots, and vectors whose scores give each query its first bound. Both are the smallest by hash of the id.
PIVOTS, PROBES = 64, 4096
#: Vectors of a shard and queries of a group, on average; queries scored at once, and vectors of an annulus.
#: A vector is copied once for each group that needs it and a query once for each shard, so both are large.
SHARD, GROUP, CHUNK, ANNULUS = 16384, 16384, 2048, 512
#: Distances are rounded; bounds give way by this share of the vectors' length.
SLACK = 1e-6
NO_SCORE, NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Components as ``floor(factor * x)``; null if the vector or a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(F.coalesce(whole, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as whole numbers, shorter ones filled up with zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    out = np.zeros((len(column), width), np.int64)
    sizes = np.diff(ends, prepend=0)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(values)) - np.repeat(ends - sizes, sizes)] = values
    return out


class Space:
    """Distances in the space in which all vectors have the length of the longest one."""

    def __init__(self, longest: int, pivots: np.ndarray):
        self.longest, self.pivots = longest, pivots.astype(np.float64)
        self.raised = self.raise_up((self.pivots ** 2).sum(axis=1))

    def raise_up(self, squares: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.longest - squares))

    def to_pivots(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Distances of vectors from all pivots. A query's further coordinate is 0."""
        vectors = vectors.astype(np.float64)
        squares = (vectors ** 2).sum(axis=1)
        length, up = (squares, 0) if is_query else (np.full(len(vectors), float(self.longest)), np.outer(self.raise_up(squares), self.raised))
        return np.sqrt(np.maximum(0, length[:, None] + self.longest - 2 * (vectors @ self.pivots.T + up)))

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance from each query at which its score is reached, infinite without one."""
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        near = np.sqrt(np.maximum(0, squares + self.longest - 2 * scores.astype(np.float64)))
        return np.where(scores == NO_SCORE, np.inf, near + SLACK * np.sqrt(self.longest))


def products(left: np.ndarray, right: np.ndarray, longest: int) -> np.ndarray:
    """Inner products, in doubles if they hold every partial sum exactly."""
    if longest < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row: highest scores, then smallest ids."""
    if scores.shape[1] > 4 * k:
        last = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        width = max(k, int((scores >= last[:, None]).sum(axis=1).max()))
        if width < scores.shape[1]:
            best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, best, axis=1), np.take_along_axis(ids, best, axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def score_all(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: int):
    """Scores and ids of all vectors for each query; its own row has no score."""
    scores = products(queries, vectors, longest)
    own = query_ids[:, None] == ids[None, :]
    return np.where(own, NO_SCORE, scores), np.where(own, NO_ID, ids[None, :])


def search_cell(queries: np.ndarray, query_ids: np.ndarray, distances: np.ndarray, bounds: np.ndarray,
                vectors: np.ndarray, ids: np.ndarray, radii: np.ndarray, space: Space, k: int):
    """Best scores and ids of each query in one cell, annulus by annulus from its own distance outwards.

    ``bounds`` are scores that each query has ``k`` vectors for somewhere.
    """
    order = np.argsort(radii, kind="stable")
    vectors, ids, radii = vectors[order], ids[order], radii[order]
    starts = np.arange(0, len(ids), ANNULUS)
    inner, outer = radii[starts], radii[np.minimum(starts + ANNULUS, len(ids)) - 1]
    gaps = np.maximum(0, np.maximum(inner[None, :] - distances[:, None], distances[:, None] - outer[None, :]))
    visits = np.argsort(gaps, axis=1, kind="stable")
    best, best_ids = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), NO_ID)
    for step in range(len(starts)):
        target = visits[:, step]
        reach = space.reach(queries, np.maximum(bounds, best[:, -1]))
        active = np.flatnonzero(gaps[np.arange(len(queries)), target] <= reach)
        if not len(active):
            break
        for annulus in np.unique(target[active]):
            rows, run = active[target[active] == annulus], slice(starts[annulus], starts[annulus] + ANNULUS)
            scores, found = score_all(queries[rows], query_ids[rows], vectors[run], ids[run], space.longest)
            best[rows], best_ids[rows] = merge(np.hstack([best[rows], scores]), np.hstack([best_ids[rows], found]), k)
    return best, best_ids


def reached(data: DataFrame, queries: DataFrame) -> DataFrame:
    """``data`` (with ``cell``, ``radius``) once for each query ``group`` that may need the vector.

    ``queries`` hold ``cell, group, distance`` and ``reach``: a vector in the cell can be a result only if its
    distance from the pivot differs from the query's by ``reach`` at most.
    """
    spans = queries.groupBy("cell", F.col("group").alias("group")).agg(
        F.min(F.col("distance") - F.col("reach")).alias("low"), F.max(F.col("distance") + F.col("reach")).alias("high"))
    return data.join(broadcast_when_small(spans), "cell").where("radius BETWEEN low AND high").drop("low", "high")


def deal_homes(sizes: dict[int, int], space: Space) -> dict[int, tuple[int, int]]:
    """The first query group of each pivot and its number of groups. Pivots with few queries share a group with
    others at a similar distance from the first pivot; one with very many has several of its own."""
    groups, group, held = {}, 0, 0
    for home in np.argsort(((space.pivots - space.pivots[0]) ** 2).sum(axis=1), kind="stable").tolist():
        size = sizes.get(home, 0)
        if held and held + size > GROUP:
            group, held = group + 1, 0
        groups[home] = group, max(1, -(-size // GROUP))
        held += size
        if size > GROUP:
            group, held = group + groups[home][1], 0
    return groups


def search(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds, candidates all rows with another id.
    Ties go to the smaller id. Vectors without an id, null or with null or non-finite components take no
    part; shorter vectors count as filled up with zeros. Rows that share an id are one vector, the
    smallest of theirs.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"), scaled(F.col(vector_col)).alias("v"))
    known = known.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.max("asked").alias("asked"), F.min("v").alias("v"))
    known = cut_lineage(known, spark, "vectors")
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest, width, asked = known.agg(F.max(square), F.max(F.size("v")), F.count_if("asked")).first()
    schema = "query_id long, vec_id long, score long"
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    drawn = known.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(PROBES).toArrow()
    probes, probe_ids = matrix(drawn.column("v").combine_chunks(), width), drawn.column("id").to_numpy()
    space = Space(longest, probes[:PIVOTS])

    def assign(batches):
        """Each vector with its nearest pivot and its distance from it."""
        for batch in batches:
            near = space.to_pivots(matrix(batch.column(1), width), False)
            cell = near.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell.astype(np.int32)),
                                              pa.array(near[np.arange(len(cell)), cell])], names=["id", "v", "cell", "radius"])

    def settle(batches):
        """The pivot nearest to each query."""
        for batch in batches:
            home = space.to_pivots(matrix(batch.column(1), width), True).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(home.astype(np.int32))], names=["id", "v", "home"])

    indexed = cut_lineage(known.select("id", "v").mapInArrow(assign, "id long, v array<long>, cell int, radius double"), spark, "pivot-index")
    cells = indexed.groupBy("cell").agg(F.count("*").alias("size"), F.min("radius"), F.max("radius")).collect()
    numbers, inner, outer = (np.array([row[i] for row in cells]) for i in (0, 2, 3))
    settled = cut_lineage(known.where("asked").select("id", "v").mapInArrow(settle, "id long, v array<long>, home int"), spark, "queries")
    homes = deal_homes({row.home: row["count"] for row in settled.groupBy("home").count().collect()}, space)

    def plan(batches):
        """Each query with its first bound and its reach, once for each cell that may hold results."""
        for batch in batches:
            ids, queries = batch.column(0).to_numpy(), matrix(batch.column(1), width)
            scores, found = score_all(queries, ids, probes, probe_ids, longest)
            if scores.shape[1] >= k:
                bounds = merge(scores, found, k)[0][:, -1]
            else:
                bounds = np.full(len(ids), NO_SCORE)
            near, reach = space.to_pivots(queries, True)[:, numbers], space.reach(queries, bounds)
            rows, at = np.nonzero(np.maximum(inner - near, near - outer) <= reach[:, None])
            yield pa.RecordBatch.from_arrays(
                [c.take(rows) for c in batch.columns] + [pa.array(x) for x in (bounds[rows], reach[rows], numbers[at].astype(np.int32), near[rows, at])],
                names=["id", "v", "home", "bound", "reach", "cell", "distance"])

    def looked_up(numbers: dict[int, int], by: str) -> Column:
        return F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))[F.col(by)]

    shards = looked_up({row.cell: -(-row.size // SHARD) for row in cells}, "cell")
    first, count = (looked_up({home: found[i] for home, found in homes.items()}, "home") for i in (0, 1))
    planned = settled.mapInArrow(plan, "id long, v array<long>, home int, bound long, reach double, cell int, distance double").withColumn(
        "group", first + F.pmod(F.xxhash64("id"), count).cast("int"))
    queries = planned.withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
    data = reached(indexed.withColumn("shard", F.pmod(F.xxhash64("id"), shards).cast("int")), planned)

    def visit(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})]
        if len(asked) and len(held):
            held = held.combine_chunks()
            vectors, ids, radii = matrix(held["v"].chunk(0), width), held["id"].to_numpy(), held["radius"].to_numpy()
            for start in range(0, len(asked), CHUNK):
                some = asked.slice(start, CHUNK).combine_chunks()
                own = some["id"].to_numpy()
                best, best_ids = search_cell(matrix(some["v"].chunk(0), width), own, some["distance"].to_numpy(),
                                             some["bound"].to_numpy(), vectors, ids, radii, space, k)
                rows, places = np.nonzero(best_ids != NO_ID)
                found.append(pa.table({"query_id": own[rows], "vec_id": best_ids[rows, places], "score": best[rows, places]}))
        return pa.concat_tables(found)

    keys = ["cell", "shard", "group"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(visit, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
