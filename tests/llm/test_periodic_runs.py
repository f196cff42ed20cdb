import random
from hashlib import sha256

import numpy as np

from flightmart.llm.periodic_runs import COVER, MODULUS, CommonPrefixes, find_runs, run_report
from tests.llm.brute import periodic_runs


def _texts():
    """Made-up word lists with planted repetitions, nested and side by side."""
    r = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 400, list("ab") * 60, list("abcabcabcabcab"), list("aabaab") * 9]
    for _ in range(150):
        text = []
        while len(text) < r.randrange(1, 120):
            unit = [r.choice("abc") for _ in range(r.randrange(1, 9))]
            text += unit * r.choice([1, 1, 2, 4, 5, 9])
            text = text[:len(text) - r.randrange(len(unit))]
        texts.append(text)
    return texts


def test_runs_equal_brute_force():
    texts = _texts()
    got = [[] for _ in texts]
    for text, *run in zip(*(x.tolist() for x in find_runs(texts))):
        got[text].append(tuple(run))
    assert got == [periodic_runs(text) for text in texts]


def test_cover_holds_every_difference():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_common_prefixes():
    r = np.random.default_rng(1)
    words = np.concatenate([np.tile(r.integers(0, 2, 50), 12), r.integers(0, 2, 300), np.zeros(90, dtype=int), [2]])
    i, j = r.integers(0, len(words), (2, 4000))
    i, j = i[i != j], j[i != j]
    want = []
    for a, b in zip(i, j):
        n = len(words) - max(a, b)
        want.append((np.append(words[a:a + n] == words[b:b + n], False)).argmin())
    assert CommonPrefixes(words)(i, j).tolist() == want


def test_report(spark):
    rows = {1: "x " + "Ab c\n" * 6 + "d", 2: "no runs here", 3: None, 4: "", 5: "one " * 100_000, 6: "One one " * 2}
    docs = spark.createDataFrame([(k, v, [0]) for k, v in rows.items()] + [(1, rows[1], [1])],
                                 "doc_id long, text string, runs array<int>")
    got = sorted(tuple(r) for r in run_report(docs).collect())
    sha = lambda t: sha256(t.encode()).hexdigest()
    plain = lambda i, text: (i, 0, None, None, None, None, sha(""), sha(text))
    first = (1, 1, 1, 12, 2, 6000, sha("1,12,2\n"), sha("x Ab c d"))
    assert got == [first, first, plain(2, rows[2]), plain(3, ""), plain(4, ""),
                   (5, 1, 0, 100_000, 1, 100_000_000, sha("0,100000,1\n"), sha("one")), plain(6, "One one One one")]
    assert run_report(docs.limit(0)).count() == 0
