import math
import random
from collections import Counter

from pyspark.sql import functions as F

from flightmart.llm import language_model
from flightmart.llm.language_model import language_model_report
from tests.llm.brute import runs


def test_base_scores_and_gain_on_unseen_texts(spark):
    r = random.Random(2)
    follow = {w: r.sample("abcdefghij", 2) for w in "abcdefghij"}
    docs = []
    for i in range(400):  # made-up texts in which every word allows two followers
        text = [r.choice("abcdefghij")]
        for _ in range(r.randrange(5, 60)):
            text.append(r.choice(follow[text[-1]]))
        docs.append((i, " ".join(text) + (f" rare{i}" if i % 3 else "")))
    docs += [(900, None), (901, ""), (902, "A  b\tc " * 2000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    counts = Counter(t for i, text in docs if i % 7 != 2 for t in runs(text) + ["\n"])
    n, v = sum(counts.values()), len(counts)
    held = [0.0, 0.0]
    for row in language_model_report(table, F.col("doc_id") % 7 != 2).collect():
        tokens = runs(dict(docs)[row.doc_id]) + ["\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        if row.held_out:
            held = [held[0] + row.base_score, held[1] + row.score]
    assert held[1] > 0.7 * held[0]


def test_empty_training_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = language_model_report(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.score) for r in rows} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert language_model_report(docs.limit(0), F.lit(True)).count() == 0


def test_tree_lists_strings_that_are_rare_in_a_large_corpus(spark, monkeypatch):
    """A phrase keeps its place in the tree however many other tokens there are,
    and its score does not depend on which strings every task knows."""
    r = random.Random(4)
    phrase = "amber birch cedar"
    docs = [(i, phrase if i % 10 == 0 else " ".join(r.choice("abcdefgh") for _ in range(50))) for i in range(600)]
    docs += [(1000, phrase), (1001, "cedar amber birch"), (1002, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    report = lambda: {x.doc_id: x for x in language_model_report(table, F.col("doc_id") < 1000).collect()}
    whole = report()
    monkeypatch.setattr(language_model, "FREQUENT", 50)  # as if the corpus were 4,000 times larger
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 5_000)
    split = report()
    assert split[1000].score > split[1000].base_score + 4 and split[1000].score > split[1001].score + 4
    for i, x in whole.items():
        assert (x.held_out, x.n_tokens, x.n_known) == (split[i].held_out, split[i].n_tokens, split[i].n_known)
        assert math.isclose(x.base_score, split[i].base_score) and math.isclose(x.score, split[i].score)
