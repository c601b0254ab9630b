"""Reply trees against a plain walk, and exact round trips of made-up chat texts."""

import hashlib
import random

from sensorfield.llm.chat import END, TEXT, TURN, format_conversations, read_learned, read_turns
from sensorfield.llm.jobs import chat_digests

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
# Made-up texts with control strings and half-escaped ones.
TEXTS = ["hi", "", f"{TURN}x{TEXT}{END}", r"<\|end|>", "<", "|>", "<\\\\|turn|> <\\", "é🙂<|", "$1 \\ \n", f"a{END}", "</s>[INST] ok [/INST]"]


def test_best_branches_match_a_plain_walk(spark):
    rng = random.Random(8)
    rows, parents = [], {}
    for tree in range(12):
        for node in range(rng.choice([1, 5, 40])):
            parents[tree, node] = parent = rng.choice([node - 1, rng.randrange(node)]) if node else None
            rows.append((tree, node, parent, rng.choice(["user", "assistant", "<|end|>"]), rng.choice(TEXTS), float(rng.randint(0, 5))))
    held = {row[:2]: row for row in rows}
    expected = {}
    for tree in range(12):
        found = []
        for node in {n for t, n in parents if t == tree} - {p for (t, _), p in parents.items() if t == tree}:
            path = [node]
            while parents[tree, path[0]] is not None:
                path.insert(0, parents[tree, path[0]])
            found.append((-sum(held[tree, n][5] for n in path) / len(path), -len(path), node, path))
        for branch, (_, _, _, path) in enumerate(sorted(found)[:2], 1):
            turns = [held[tree, n][3:5] for n in path]
            expected[tree, branch] = (turns, "".join(text for role, text in turns if role == "assistant"))
    out = format_conversations(spark.createDataFrame(rows, SCHEMA), branches=2)
    read = out.select("tree_id", "branch", read_turns(out.formatted).alias("turns"), read_learned(out.formatted, out.loss_spans).alias("learned"))
    assert {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in read.collect()} == expected


def test_odd_trees(spark):
    rows = [(None, 1, None, None, None, None), (None, 2, 1, "assistant", "a", 1.0), (5, 1, 99, "user", "orphan", 0.0),
            (6, 1, 2, "user", "cycle", 0.0), (6, 2, 1, "user", "cycle", 0.0), (6, 3, 2, "user", "below", 0.0), (7, 1, 1, "user", "self", 0.0),
            (8, 1, None, "user", "b", 0.0), (8, 1, None, "user", "a", 0.0), (8, 1, None, "user", "a", 0.0), (9, None, None, "user", "no id", 0.0)]
    out = {r.tree_id: r.formatted for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {None: f"{TURN}{TEXT}{END}{TURN}assistant{TEXT}a{END}", 5: f"{TURN}user{TEXT}orphan{END}", 8: f"{TURN}user{TEXT}a{END}"}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_conversations_read_back(spark, odd):
    stored = spark.read.parquet(f"{odd}/conversations.parquet")
    long = spark.range(300).selectExpr("-9L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('<|', id) AS text")
    stored = stored.unionByName(long)
    groups = {}
    for row in stored.collect():
        groups.setdefault(row.conv_id, []).append(row)
    expected = {}
    for conv, rows in groups.items():
        rows = sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
        learned = "".join(r.text or "" for r in rows if r.role == "assistant")
        expected[conv] = (len(rows), hashlib.sha256("".join(f"{r.role or ''}\n{r.text or ''}\n" for r in rows).encode()).hexdigest(),
                          len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r.conv_id: tuple(r)[1:5] for r in chat_digests(stored).collect()} == expected
