import random
import tracemalloc

import pytest

from flightmart.llm.contamination import BenchmarkWindows, benchmark_blocks, benchmark_matches, benchmark_report
from flightmart.llm.words import plain_words
from tests.llm.brute import words


def _brute(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(window, len(item))
        for s in range(len(item) - n + 1 if item else 0):
            for p in range(len(doc) - n + 1):
                if doc[p:p + n] == item[s:s + n]:
                    hit |= set(range(p, p + n))
                    found.add("" if item_id is None else str(item_id))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("window", [3, 10])
def test_hits_equal_brute_force(spark, window):
    r = random.Random(window)
    text = lambda n: " ".join(r.choice(["a", "b", "C", "é", "d1"]) + r.choice(["", "", ",", "."]) for _ in range(n))
    items = [(k, text(r.randrange(1, 25))) for k in range(12)] + [(3, "zz"), (None, "yy xx"), (20, None), (21, "...")]
    docs = [(k, text(r.randrange(80))) for k in range(60)] + [(98, None), (99, ""), (100, "ZZ yy-xx " + items[0][1])]
    want = {i: _brute(t, items, window) for i, t in docs}
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for row in benchmark_report(table, bench, window).collect():
        assert (row.n_words, row.n_hit, sorted({m.item_id for m in row.matches})) == want[row.doc_id]
        assert row.n_items == len(want[row.doc_id][2]) and row.contaminated == (row.n_hit > 0)
    blocks = benchmark_blocks(bench, window, block_words=20)
    assert len(blocks) > 2
    for row in table.select("doc_id", benchmark_matches(blocks, "text").alias("m")).collect():
        assert row.m.n_hit == want[row.doc_id][1]


def test_matches_are_the_longest_and_located():
    index = BenchmarkWindows([("q", plain_words("a b c d e f"))], 3)
    (found,) = index.search(["x b c d e y a b c"])
    assert [(m["doc_start"], m["item_start"], m["length"]) for m in found["matches"]] == [(1, 1, 4), (6, 0, 3)]


def test_long_corpora_are_searched_in_little_memory():
    """What a search holds at once depends on neither the number of texts nor the window."""
    index = BenchmarkWindows([("q", plain_words("a b c d e f g h i j k"))], 10)
    texts = ["a b c d e x " * 1000] * 200
    tracemalloc.start()
    try:
        found = index.search(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [row["n_words"] for row in found] == [6000] * 200 and peak < 40e6


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_report(docs, empty).collect()] == [0]
    assert benchmark_report(docs.limit(0), empty).count() == 0
