"""Toxicity: the automaton against edit distances, learning on made-up labels, and held-out accuracy."""

import random

from sensorfield.llm.jobs import toxicity_scores
from sensorfield.llm.toxicity import Term, TermAutomaton, find_hits, keep_civil, learn, score_texts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_whole_words_match_edit_distance():
    rng = random.Random(1)
    terms = ["abcab", "bcabca", "abc", "ccabb"]
    automaton = TermAutomaton(Term(t, True) for t in terms)
    for _ in range(4000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 7)))
        near = {(i, word != t) for i, t in enumerate(terms) if word == t or len(t) >= 5 and distance(word, t) == 1}
        found = automaton.find(word)
        assert found in near if near else found is None, word
        assert word not in terms or found == (terms.index(word), False)


def test_stems_and_context():
    automaton = TermAutomaton([Term("grolf", False), Term("snarky", True)])
    assert automaton.find("grolfish") == (0, False) and automaton.find("grolxish") is None
    assert automaton.find("gralfish") == (0, True) and automaton.find("gro") is None
    # Made-up insults in made-up sentences.
    both = 'He said "snarky" and then went on, as he always does to everyone, you snarkey fool'
    assert find_hits([both], automaton) == [{(1, False, True, False), (1, True, False, False)}]
    masked = ["you sn*rky fool", "(you,snar-ky!)", "gro*fish", "grol*", "*narky", "snarky*"]
    assert find_hits(masked, automaton) == [{(t, m, False, False)} for t, m in ((1, True), (1, True), (0, True), (0, True), (1, True), (1, False))]
    texts = ['He said "you snarky fool" to me', "you snarkey fool", "SNARKY!", "", '"snarky"', "fine words"]
    assert find_hits(texts, automaton) == [
        {(1, False, True, False)}, {(1, True, False, False)}, {(1, False, False, False)}, set(), {(1, False, True, False)}, set()]


def test_learned_model_scores_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(300)]
    # Made-up toxic word, used in a quarter of the texts and quoted in some others.
    texts = [f"{t} frobnik {t}" if i % 4 == 0 else f'{t} "frobnik" {t}' if i % 20 == 1 else t for i, t in enumerate(texts)]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, toxic int")
    model = learn(docs, labels)
    assert Term("frobnik", True) in model.terms
    more = spark.createDataFrame([(1000, None, ""), (1001, "", ""), (1002, "you frobnick", ""), (None, "frobnik", ""),
                                  (1003, 'the word "frobnik" is rude, but I say it to your face all the same, you frobnick', "")], docs.schema)
    scores = {r.doc_id: r.score for r in score_texts(docs.union(more), model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300))
    assert scores[1000] == scores[1001] < 0.5 and scores[1002] >= 0.7 and scores[None] >= 0.7 and scores[1003] >= 0.7
    kept = keep_civil(docs.union(more), model)
    assert kept.columns == docs.columns and kept.count() == 300 - 75 + 2
    empty = learn(docs, labels.where("toxic = 0"))
    assert all(r.score < 0.01 for r in score_texts(docs, empty).collect())
    assert score_texts(docs.limit(0), model).count() == 0


def test_rare_terms_are_learned_and_copied_words_are_not(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        words = [f"w{rng.randrange(300)}" for _ in range(20)]
        if i % 2:
            # Made-up toxic words: a common one, and one in 15 of 1,000 toxic texts.
            words[10] = "grolfen" if i < 30 else "frobnik"
        rows.append((i, " ".join(words), i % 2))
    rows += [(i, "one passage with a blimpet in many copies frobnik", 1) for i in range(2000, 2015)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {t.text for t in learn(table.drop("toxic"), table.drop("text")).terms} == {"frobnik", "grolfen"}


def test_held_out_accuracy(spark, data_root):
    root = str(data_root / "sf0.1")
    found = toxicity_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out and toxic is not null")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    caught, missed, wrong, left = (counts.get(k, 0) for k in ((1, 1), (1, 0), (0, 1), (0, 0)))
    assert caught >= 0.9 * (caught + missed) and wrong <= 0.02 * (wrong + left)
