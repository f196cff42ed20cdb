import random

import numpy as np

from flightmart.llm.toxicity import maximal_segments, toxicity_report
from tests.llm.brute import fold


def _brute_segments(scores):
    """Take the best segment, then go on left and right of it."""
    best, at = 0, None
    for i in range(len(scores)):
        for j in range(i + 1, len(scores) + 1):
            if scores[i:j].sum() > best:
                best, at = scores[i:j].sum(), (i, j)
    if not at:
        return []
    i, j = at
    return (_brute_segments(scores[:i]) + [(i, j)]
            + [(a + j, b + j) for a, b in _brute_segments(scores[j:])])


def test_segments_equal_brute_force():
    r = np.random.default_rng(1)
    for _ in range(60):
        scores = r.normal(-0.3, 1.0, r.integers(0, 25))
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == _brute_segments(scores)


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(3)
    plain = [f"w{k}" for k in range(200)]
    docs, labels = [], []
    for i in range(600):  # made-up texts; the toxic ones hold inflected rude words
        toxic = i % 4 == 0
        text = [r.choice(plain) for _ in range(r.randrange(10, 120))]
        if toxic:
            for _ in range(1 + len(text) // 20):
                text.insert(r.randrange(len(text)), "rude" + r.choice(["ly", "st", "r", ""]))
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs += [(1000, None), (1001, ""), (1002, "rudest " * 5000)]
    labels += [(0, 1), (1001, None), (None, 1), (5000, 1)]
    found = toxicity_report(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(docs)
    known, held = dict(labels), [x for x in found if x.held_out and x.doc_id < 600]
    assert {x.doc_id for x in held} == {i for i in range(600) if fold(i, 5) == 0}
    assert sum(x.predicted == known[x.doc_id] for x in held) >= 0.97 * len(held)
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found)
    assert {x.doc_id: x.predicted for x in found if x.doc_id >= 1000} == {1000: 0, 1001: 0, 1002: 1}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "?!")], "doc_id long, text string")
    found = toxicity_report(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len({x.score for x in found}) == 1 and not any(x.predicted for x in found)


def test_words_that_begin_alike_and_scripts_without_blanks(spark):
    """Made-up labels: a Russian word and two Chinese characters mark toxic texts."""
    r = random.Random(5)
    russian, chinese = ["привет", "проект", "природа", "правда", "весна", "город"], "天地人山水火木金土日月"
    docs, labels = [], []
    for i in range(500):
        words = [r.choice(russian) for _ in range(30)]
        run = [r.choice(chinese) for _ in range(40)]
        if i % 4 == 0:
            for k in (5, 15, 25):
                words[k] = "президент" + r.choice(["", "а", "ом"])
            run[20:20] = "恶毒恶毒"
        docs.append((i, " ".join(words) if i % 3 else "".join(run)))
        labels.append((i, int(i % 4 == 0)))
    docs += [(1000, "правда " * 5 + "президентами президенту президентов"), (1001, "правда проект природа " * 9),
             (1002, chinese * 4 + "恶毒恶毒" + chinese), (1003, chinese * 6)]
    found = {x.doc_id: x for x in toxicity_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [x for x in found.values() if x.held_out and x.doc_id < 500]
    assert sum(x.predicted == (x.doc_id % 4 == 0) for x in held) >= 0.97 * len(held)
    assert [found[k].predicted for k in range(1000, 1004)] == [1, 0, 1, 0]
