"""Conversations for chat training from trees of replies.

Each message names the one it answers. Self-joins enumerate the paths from every message to its root:
each round joins the paths found so far end to end, so their length doubles and the number of rounds
grows with the logarithm of the longest thread. Branches of a tree are ranked by their messages'
scores, and each chosen path is formatted as one text. Everything is built-in column expressions.

A turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash goes between ``<`` and
``|``, also where backslashes stand there already, so no text can hold a control string and the text
can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfield.session import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and total score of the path to the root for each node, and the jumps of each round.

    After round ``k`` a row reaches ``2 ** k`` messages up, or the root. A path longer than the table is
    a cycle and never gets there.
    """
    spark = nodes.sparkSession
    parents = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = nodes.join(parents, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), F.lit(1).cast("long").alias("depth"), "score")
    size, jumps = nodes.count(), []
    while True:
        reach = cut_lineage(reach, spark, "reply-paths")
        opened = reach.where(F.col("above").isNotNull())
        if not opened.head(1) or 2 ** len(jumps) > size:
            return reach.where(F.col("above").isNull()).drop("above"), jumps
        jumps.append(opened.select("tree", "node", "above"))
        higher = reach.select("tree", F.col("node").alias("above"), F.col("above").alias("next"),
                              F.col("depth").alias("more"), F.col("score").alias("more_score"))
        reach = reach.where(F.col("above").isNull()).unionByName(opened.join(higher, ["tree", "above"]).select(
            "tree", "node", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("more_score")).alias("score")))


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of each tree as texts.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; a path's
    rank is by its mean score, then its length, then its last message's id. The result has ``tree_id``,
    ``branch`` (from 1), ``formatted``, and ``loss_spans``: start and length, in characters of the
    formatted text, of each text whose role is ``learned_role``.

    A null tree id is a tree of its own, a null role or text is empty, a null score is 0. A parent that
    does not exist makes a root. Of messages that share an id one counts, the smallest by parent,
    role and text. Messages on a reply cycle or below one belong to no conversation.
    """
    rest = F.struct(F.col("parent_id").alias("parent"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    nodes = cut_lineage(messages.where(F.col("message_id").isNotNull()).groupBy(
        F.struct("tree_id").alias("tree"), F.col("message_id").alias("node")).agg(F.min(rest).alias("rest")).select(
        "tree", "node", "rest.*"), messages.sparkSession, "messages")
    paths, jumps = _paths(nodes.select("tree", "node", "parent", "score"))
    answered = nodes.select("tree", F.col("parent").alias("node")).where(F.col("node").isNotNull()).distinct()
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "node")
    chosen = paths.join(answered, ["tree", "node"], "left_anti").withColumn("branch", F.row_number().over(rank)).where(
        F.col("branch") <= branches).select("tree", "branch", "node")
    chosen = cut_lineage(chosen, messages.sparkSession, "branch-ends")
    for jump in jumps:
        higher = chosen.join(jump, ["tree", "node"]).select("tree", "branch", F.col("above").alias("node"))
        chosen = chosen.unionByName(cut_lineage(higher, messages.sparkSession, "branch-messages"))
    turn = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = chosen.join(nodes, ["tree", "node"]).join(paths.select("tree", "node", "depth"), ["tree", "node"]).select(
        "tree", "branch", "depth", "role", turn.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("tree", "branch").orderBy("depth")) - size
    span = F.when(F.col("role") == learned_role, F.struct(
        (F.col("before") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    rows = turns.withColumn("before", before).select("tree", "branch", F.struct(
        "depth", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")).alias("own"))
    held = rows.groupBy("tree", "branch").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return held.select("tree.tree_id", "branch", F.array_join("own.turn", "").alias("formatted"),
                       F.array_compact("own.span").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation: ``array<struct<role, text>>``."""
    parts = F.split(F.substr(formatted, F.lit(len(TURN) + 1)), r"<\|turn\|>")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """Texts under the loss mask, joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
