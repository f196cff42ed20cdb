import random

import numpy as np
import pytest
import xxhash

from flightmart.llm import simhash
from flightmart.llm.simhash import forest, near_links, near_pairs, simhash_report
from tests.llm.brute import joined, runs


def brute_fingerprint(text):
    w = runs(text)
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _values(n):
    """Crowds of values around a few centres, and lone ones."""
    r = random.Random(2)
    values = {0, 2 ** 64 - 1, 1, 2 ** 63} | {r.getrandbits(64) for _ in range(n)}
    for _ in range(6):
        centre = r.getrandbits(64)
        values |= {centre ^ sum({1 << r.randrange(64) for _ in range(r.randrange(6))}) for _ in range(n // 6)}
    return values


def _groups(links):
    """The sets of values that links join."""
    return {frozenset(g) for g in joined(links) if len(g) > 1}


@pytest.mark.parametrize("slices", [4, 8, 16])
def test_links_join_what_brute_force_joins(spark, monkeypatch, slices):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    values = sorted(_values(240))
    rows = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = near_links(rows, 2, slices).collect()
    got = _groups([(a % 2 ** 64, b % 2 ** 64) for a, b in links])
    assert got == _groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    assert len(got) > 5


def test_blocks_return_forests():
    r = np.random.default_rng(4)
    a, b = r.integers(0, 400, (2, 500))
    x, y = forest(a[a != b], b[a != b])
    assert _groups(zip(x.tolist(), y.tolist())) == _groups(zip(a.tolist(), b.tolist()))
    assert len(x) == len(set(a.tolist()) | set(b.tolist())) - len(joined(zip(a.tolist(), b.tolist())))
    crowd = np.arange(64, dtype=np.int64)
    assert len(near_pairs(crowd, crowd, 2)[0]) == 63


def test_report(spark):
    r = random.Random(6)
    text = [r.choice("abcdefgh") + r.choice("xyz") for _ in range(200)]
    texts = {k: " ".join(text[:k] + ["New"] + text[k:]) for k in range(5, 200, 4)}
    texts |= {300: None, 301: " \n", 302: "one", 303: "ONE", 304: "one two", 305: "two one é", 306: " ".join(text) * 900}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] + [(302, "one", 1)],
                                 "doc_id long, text string, component int")
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2]
    first = {k: min(g) for g in joined(links) for k in g}
    rows = simhash_report(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{p:016x}", first[k]) for k, p in prints.items()}
    assert simhash_report(docs.limit(0)).count() == 0
