import random
from collections import defaultdict

from pyspark.sql import functions as F

from flightmart.llm.mixture import mix, mixture_report, route_words, share_out
from tests.llm.brute import runs


def test_targets_stop_at_three_times_the_size():
    assert share_out({"a": 100, "b": 10, "c": 10}, {"a": 1, "b": 2, "c": 3}) == {"a": 60.0, "b": 30.0, "c": 30.0}
    assert share_out({"a": 0}, {"a": 1}) == {"a": 0.0} and share_out({}, {}) == {}


def test_flow_prefers_fewer_repetitions():
    used = route_words({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 15, "b": 15})
    assert used == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    # Only the shared documents can serve c, so all their words go there.
    used = route_words({("a",): 10, ("a", "c"): 10}, {"a": 5, "c": 15})
    assert used == {("a",): 5, ("a", "c"): 15}


def test_mix_meets_targets(spark):
    r = random.Random(4)
    sources = ["s1", "s2", "s3", None]
    docs = [(i, " ".join(["w"] * r.randrange(0, 300)), r.choice(sources), "x") for i in range(500)]
    docs += [(600, None, "s1", "x"), (601, "", "s9", "x"), (3, docs[3][1], docs[3][2], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, target string")
    rows = mixture_report(table).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixture_report(table).collect())) and len(rows) == len(docs)
    of, taken, targets, sizes = {d[0]: d[2] for d in docs}, defaultdict(int), {}, {d[0]: len(runs(d[1])) for d in docs}
    for row in rows:
        assert row.size == sizes[row.doc_id] and 0 <= row.taken <= 3 * row.size
        taken[of[row.doc_id]] += row.taken
        targets[of[row.doc_id]] = row.target
    assert all(abs(taken[s] - targets[s]) <= 3 for s in targets)
    assert abs(sum(targets.values()) - sum(len(runs(d[1])) for d in docs)) < 1e-6
    assert mixture_report(table.limit(0)).count() == 0


def test_overlapping_sources(spark):
    docs = spark.createDataFrame([(i, ["a"] if i % 2 else ["a", "b"], 10) for i in range(100)],
                                 "doc_id long, of array<string>, n long")
    rows = mix(docs, "of", "n", {"a": 600, "b": 300})
    assert rows.agg(F.sum("taken")).first()[0] == 900
    assert rows.where("size(of) = 2").agg(F.sum("taken")).first()[0] >= 300
