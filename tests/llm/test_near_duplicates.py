import random

from flightmart.llm.near_duplicates import near_duplicate_report
from tests.llm.brute import components, shingles


def _crowd():
    """A made-up text with many edited copies, some far from it but near each other."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts = {}
    for base in range(3):
        text = [word() for _ in range(120)]
        far = list(text)
        for i in r.sample(range(120), 9):
            far[i] = word()
        for k in range(40):
            copy = list(far if k % 4 == 0 else text)
            for i in r.sample(range(120), r.randrange(5)):
                copy[i] = word()
            texts[len(texts)] = " ".join(copy)
    return texts


def _check(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, set_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_report(docs, size, percent).collect()}
    sets = {i: shingles(t, size) for i, t in texts.items()}
    want = components(sets, percent)
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_components_equal_brute_force(spark):
    texts = _crowd()
    _check(spark, texts, 3, 85)
    _check(spark, texts, 5, 80)


def test_odd_texts(spark):
    _check(spark, {4: None, 5: "", 6: " \n ", 1: "one", 2: "ONE", 3: "one two", 7: "x y z " * 3000, 8: "x y z x y z"}, 3, 85)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_report(rows).collect()} == {(1, 1), (None, 1)}
    assert near_duplicate_report(rows.limit(0)).count() == 0
