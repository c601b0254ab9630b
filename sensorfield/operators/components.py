"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfield.session import cut_lineage


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest linked node) for every node of the links ``a``, ``b``.

    A round first links the larger neighbours of each node to its smallest neighbour, then each
    node and its smaller neighbours to the smallest of them, until every node links to its
    component's smallest alone. Rounds shuffle links by node and combine minima first, so a node with
    very many links is no single task's work. Each round's links are stored in the shared folder.
    """
    spark = links.sparkSession

    def stored(found: DataFrame) -> tuple[DataFrame, tuple]:
        table = cut_lineage(found, spark, "links")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = least.select("a", F.col("least").alias("b")).unionByName(
            large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        before = state
        links, state = stored(small)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
