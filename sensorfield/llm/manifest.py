"""Merkle manifest of a table: one hash tree for each group of rows, and one over the groups.

Rows become leaves in order. Runs of a few neighbours become their common hash, level by level, until one
node is left in each group; these nodes become the leaves of the last tree, whose last node is the
root. Each node is stored with its parent and the digests of its run's other members on either side.
A recursive query climbs from the leaves to the root over these links: it appends the siblings
that prove a leaf, and folds in the hash of a row that may have been changed since.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfield.session import cut_lineage

#: Neighbouring nodes that share a parent.
FAN_OUT = 8
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Leaves of a run climb together, since all they need above it is the same; each has its own hash.
CLIMB = """
WITH RECURSIVE climb (run, node, folded, above) AS (
  SELECT run, node, folded, CAST('' AS BINARY) FROM {runs}
  UNION ALL
  SELECT c.run, n.parent,
         transform(c.folded, h -> unhex(sha2(lower(hex(concat(n.before, h, n.after))), 256))),
         concat(c.above, n.before, n.after)
  FROM climb c JOIN {nodes} n ON n.node = c.node
)
SELECT run, folded, above FROM climb WHERE node = {root}
"""


def digest(*parts: Column) -> Column:
    """SHA-256 of binary digests written one after the other in lower-case hex."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))), 256))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and itself, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's place in its group from 0, and ``size``, the group's number of rows.

    Rows are cut into ranges of the whole order first; a task numbers the rows of one range, and the
    ranges' counts, a small table, tell where each begins. So a group of any size spreads over tasks.
    """
    ranged = cut_lineage(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), rows.sparkSession, "ranges")
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*(F.col(c).alias(f"_{c}") for c in group), F.col("_range").alias("_at"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(*group)).alias("size"))
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order)) - 1
    same = F.col("_range") == F.col("_at")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranged.withColumn("place", inside).join(counts, same).withColumn("place", F.col("place") + F.col("_before")).drop(
        "_range", "_at", "_before", *(f"_{c}" for c in group))


def siblings(members: str, at: Column) -> tuple[Column, Column]:
    """Digests of a run's members before and after the one at place ``at``, one after the other."""
    held = F.transform(members, lambda m: m["digest"])
    joined = lambda part: F.aggregate(part, F.lit(b""), lambda all, one: F.concat(all, one))
    return joined(F.slice(held, F.lit(1), at)), joined(F.slice(held, at + 2, F.lit(FAN_OUT)))


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """Runs of ``nodes`` (``tree, place, size, node, digest``) as nodes of the next level, with their ``members``."""
    runs = nodes.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"), F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "digest"))).alias("members"))
    return runs.withColumns({
        "node": F.concat_ws("/", F.lit(str(level)), "tree", "place"),
        "digest": digest(F.aggregate("members", F.lit(b""), lambda all, one: F.concat(all, one["digest"])))})


def linked(runs: DataFrame) -> DataFrame:
    """Each member of ``runs`` with its parent: ``node, parent, before, after``."""
    each = runs.select(F.col("node").alias("parent"), "members", F.posexplode("members").alias("at", "member"))
    before, after = siblings("members", F.col("at"))
    return each.select("member.node", "parent", before.alias("before"), after.alias("after"))


@dataclass(frozen=True)
class Manifest:
    """The stored trees: ``leaves`` (runs of leaves), ``nodes`` (parent-linked nodes above them), ``tops`` (each
    group's last node) and the ``root`` with its ``digest``; both are None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    tops: DataFrame
    root: str | None
    digest: bytes | None


def _climb_levels(level: DataFrame, number: int) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """All nodes level by level, with the links from the level before. Each level is stored; it is an eighth of the last."""
    links = None
    while True:
        yield level, links
        if (level.agg(F.max("size")).first()[0] or 0) <= 1:
            return
        number += 1
        runs = cut_lineage(parents(level.where("size > 1"), number), level.sparkSession, "tree-level")
        level, links = runs.drop("members"), linked(runs)


def build(rows: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of ``rows``, which hold ``digest`` beside any other columns, with one tree for each value of ``group``.

    Leaves ascend by ``order``, groups by their value, nulls first. Rows of equal order follow by digest.
    """
    spark = rows.sparkSession
    placed = numbered(rows, [group], [order, "digest"])
    groups = numbered(placed.select(group).distinct(), [], [group]).select(F.col(group).alias("_named"), F.col("place").alias("tree"))
    held = F.struct("place", "digest", *(c for c in rows.columns if c != "digest"))
    runs = placed.join(groups, F.col(group).eqNullSafe(F.col("_named"))).groupBy(
        "tree", F.expr(f"place div {FAN_OUT}").alias("place"), F.col("size").alias("leaves")).agg(F.array_sort(F.collect_list(held)).alias("members"))
    joined = F.aggregate("members", F.lit(b""), lambda all, one: F.concat(all, one["digest"]))
    leaves = cut_lineage(runs.withColumns({
        "size": F.expr(f"(leaves + {FAN_OUT - 1}) div {FAN_OUT}"), "node": F.concat_ws("/", F.lit("1"), "tree", "place"),
        "digest": F.when(F.col("leaves") == 1, F.col("members")[0]["digest"]).otherwise(digest(joined))}), spark, "tree-leaves")

    def united(parts: list[DataFrame]) -> DataFrame:
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found

    levels = [*_climb_levels(leaves.select("tree", "place", "size", "node", "digest"), 1)]
    tops = cut_lineage(united([level.where("size = 1") for level, _ in levels]), spark, "tree-tops")
    count = tops.count()
    above = [*_climb_levels(tops.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "node", "digest"), len(levels))]
    links = [links for _, links in levels + above if links is not None]
    nodes = united(links) if links else spark.createDataFrame([], "node string, parent string, before binary, after binary")
    last = above[-1][0].first()
    return Manifest(leaves, cut_lineage(nodes, spark, "tree-nodes"), tops, last and last["node"], last and bytes(last["digest"]))


@contextmanager
def any_number_of_rows(spark: SparkSession):
    """Lift the session's limit on the rows of recursive queries, which guards against endless ones; the
    climb ends at the root."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def verify(docs: DataFrame, columns: Sequence[str], changed: dict[str, Column], group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Check rows that may have been changed against the manifest of ``docs``: ``<order>, leaf, subroot, root, proof,
    folded_root, verified``, digests in binary and ``proof`` as all siblings up to the root, one after the other.

    ``changed`` gives new values for some ``columns`` as they are now; a row whose hash folds up to the root
    with its siblings is ``verified``. Nulls are values of their own; repeated rows are leaves of their own.
    """
    spark = docs.sparkSession
    now = row_digest([changed.get(c, F.col(c)) for c in columns])
    # Named anew, so that no column of the table can clash with those of the trees.
    rows = docs.select(F.col(order).alias("_order"), F.col(group).alias("_group"), row_digest([F.col(c) for c in columns]).alias("digest"), now.alias("_now"))
    # Stored first: finding the ranges of the order reads all rows once more.
    manifest = build(cut_lineage(rows, spark, "row-digests"), "_group", "_order")
    if manifest.root is None:
        return spark.createDataFrame([], docs.select(order).schema.add("leaf", "binary").add("subroot", "binary").add("root", "binary").add(
            "proof", "binary").add("folded_root", "binary").add("verified", "boolean"))
    at = F.transform("members", lambda m, i: i)

    def folded(i: Column) -> Column:
        before, after = siblings("members", i)
        own = F.get(F.col("members"), i)["_now"]
        return F.when(F.col("leaves") == 1, own).otherwise(digest(before, own, after))

    runs = manifest.leaves.select(F.col("node").alias("run"), "node", F.transform(at, folded).alias("folded"))
    with any_number_of_rows(spark):
        climbed = cut_lineage(spark.sql(CLIMB, runs=runs, nodes=manifest.nodes, root=manifest.root), spark, "climbed")
    tops = manifest.tops.select("tree", F.col("digest").alias("subroot"))
    whole = manifest.leaves.join(climbed, F.col("node") == F.col("run")).join(tops, "tree")
    each = whole.select("members", "folded", "above", "subroot", F.posexplode("members").alias("at", "m"))
    before, after = siblings("members", F.col("at"))
    root = F.lit(manifest.digest)
    return each.select(
        F.col("m._order").alias(order), F.col("m.digest").alias("leaf"), "subroot", root.alias("root"), F.concat(before, after, "above").alias("proof"),
        F.get("folded", F.col("at")).alias("folded_root"), (F.get("folded", F.col("at")) == root).alias("verified"))
