"""Benchmark passages inside training documents, found by suffix arrays.

The words of the benchmark get numbers in sorted order; every other word is 0.
Each task sorts the suffixes of its documents' numbered words, a shard of some
hundred thousand words at a time, and looks up every benchmark suffix by binary search.
Runs of neighbouring hits join into the longest verbatim matches.  No document
leaves its task, so nothing is shuffled whatever passages are common.

Odd input: a NULL or empty text has no words and no matches; an item without
words is never found; an item with a NULL id has the id ''; repeated items
each report their matches.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.words import plain_words, text_function

SHARD_WORDS = 250_000
BLOCK_WORDS = 2_000_000

_MATCH = pa.struct([("item_id", pa.string()), ("doc_start", pa.int64()), ("item_start", pa.int64()),
                    ("length", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(_MATCH))])
RESULT_TYPE = ("struct<n_words: bigint, n_hit: bigint, matches: array<struct<item_id: string, "
               "doc_start: bigint, item_start: bigint, length: bigint>>>")


class BenchmarkWindows:
    """The windows of some benchmark items as numbered words, packed into
    integer keys that sort like the word sequences."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.ids = [item_id for item_id, _ in items]
        self.number = {w: k + 1 for k, w in enumerate(sorted({w for _, words in items for w in words}))}
        self.bits = max(1, len(self.number).bit_length())
        self.words_per_key = min(window, 63 // self.bits)
        low, high, where = [], [], []
        top = (1 << self.bits) - 1
        for k, (_, words) in enumerate(items):
            numbers = [self.number[w] for w in words]
            length = min(window, len(numbers))
            for start in range(len(numbers) - length + 1 if numbers else 0):
                cut = numbers[start:start + length]
                low.append(cut + [0] * (window - length))
                high.append(cut + [top] * (window - length))
                where.append((k, start, length))
        self.low = self._keys(np.array(low, dtype=np.int64).reshape(-1, window).T.__getitem__, len(low))
        self.high = self._keys(np.array(high, dtype=np.int64).reshape(-1, window).T.__getitem__, len(high))
        self.where = np.array(where, dtype=np.int64).reshape(-1, 3)

    def _keys(self, column: Callable[[int], np.ndarray], n: int) -> list[np.ndarray]:
        """``column(i)`` gives word i of all ``n`` sequences, one column in memory
        at a time; several words share a key."""
        keys = []
        for first in range(0, self.window, self.words_per_key):
            key = np.zeros(n, dtype=np.int64)
            for i in range(first, first + self.words_per_key):
                key <<= self.bits
                if i < self.window:
                    key |= column(i)
            keys.append(key)
        return keys

    def occurrences(self, numbers: np.ndarray) -> np.ndarray:
        """Rows (position, item, start in item, length) of every window found
        in a shard of numbered words."""
        suffixes = np.flatnonzero(numbers)
        padded = np.concatenate([numbers, np.zeros(self.window, dtype=np.int64)])
        keys = self._keys(lambda i: padded[i:][suffixes], len(suffixes))
        order = np.lexsort(keys[::-1])
        suffixes, keys = suffixes[order], [key[order] for key in keys]
        begin = np.searchsorted(keys[0], self.low[0], "left")
        end = np.searchsorted(keys[0], self.high[0], "right")
        found = []
        for q in np.flatnonzero(end > begin):
            a, b = begin[q], end[q]
            for key, low, high in zip(keys[1:], self.low[1:], self.high[1:]):
                if keys[0][a] != keys[0][b - 1]:
                    break  # a short item ended within the first key
                a, b = a + np.searchsorted(key[a:b], low[q], "left"), a + np.searchsorted(key[a:b], high[q], "right")
                if a == b:
                    break
            if b > a:
                rows = np.empty((b - a, 4), dtype=np.int64)
                rows[:, 0] = suffixes[a:b]
                rows[:, 1:] = self.where[q]
                found.append(rows)
        return np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)

    def longest_matches(self, hits: np.ndarray) -> np.ndarray:
        """Join windows that continue one another in document and item."""
        if not len(hits):
            return hits
        shift = hits[:, 0] - hits[:, 2]
        hits = hits[np.lexsort((hits[:, 0], shift, hits[:, 1]))]
        shift = hits[:, 0] - hits[:, 2]
        new = np.ones(len(hits), dtype=bool)
        new[1:] = ((hits[1:, 1] != hits[:-1, 1]) | (shift[1:] != shift[:-1]) | (hits[1:, 0] != hits[:-1, 0] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hits)) - 1
        out = hits[first].copy()
        out[:, 3] = hits[last, 0] + hits[last, 3] - hits[first, 0]
        return out[np.argsort(out[:, 0], kind="stable")]

    def search(self, texts: list[str | None]) -> list[dict]:
        out, shard, size = [], [], 0
        for text in texts:
            words = plain_words(text)
            # A 0 after every document keeps matches from crossing into the next one.
            numbers = np.zeros(len(words) + 1, dtype=np.int64)
            numbers[:-1] = np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.int64, count=len(words))
            shard.append(numbers)
            size += len(numbers)
            if size >= SHARD_WORDS:
                out += self._search_shard(shard)
                shard, size = [], 0
        return out + self._search_shard(shard)

    def _search_shard(self, shard: list[np.ndarray]) -> list[dict]:
        if not shard:
            return []
        begin = np.concatenate([[0], np.cumsum([len(x) for x in shard])])
        matches = self.longest_matches(self.occurrences(np.concatenate(shard)))
        change = np.zeros(begin[-1] + 1, dtype=np.int64)
        np.add.at(change, matches[:, 0], 1)
        np.add.at(change, matches[:, 0] + matches[:, 3], -1)
        hit = np.add.reduceat((np.cumsum(change) > 0).astype(np.int64), begin[:-1])
        of = np.searchsorted(matches[:, 0], begin)
        return [{"n_words": len(x) - 1, "n_hit": int(hit[k]),
                 "matches": [{"item_id": self.ids[i], "doc_start": p - int(begin[k]), "item_start": s, "length": n}
                             for p, i, s, n in matches[of[k]:of[k + 1]].tolist()]}
                for k, x in enumerate(shard)]


def benchmark_blocks(benchmark: DataFrame, window: int = 10, item_id: str = "item_id", text: str = "text",
                     block_words: int = BLOCK_WORDS) -> list[BenchmarkWindows]:
    """Read the benchmark item by item into blocks of about ``block_words``."""
    blocks, items, size = [], [], 0
    for row in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        words = plain_words(row[1])
        items.append((row[0], words))
        size += len(words)
        if size >= block_words:
            blocks.append(BenchmarkWindows(items, window))
            items, size = [], 0
    return blocks + [BenchmarkWindows(items, window)] if items or not blocks else blocks


def benchmark_matches(blocks: list[BenchmarkWindows], text: Column | str) -> Column:
    """For a text: its words, the words inside matches, and the matches.

    With several blocks, the counts of hit words of all blocks are joined by
    covering the matched stretches once.
    """
    found = [text_function(RESULT_TYPE, _RESULT, block.search)(text) for block in blocks]
    if len(found) == 1:
        return found[0]
    matches = F.flatten(F.array(*[x["matches"] for x in found]))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("a"), (m["doc_start"] + m["length"]).alias("b"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], acc["end"]))).alias("n"),
                                F.greatest(acc["end"], s["b"]).alias("end")), lambda acc: acc["n"])
    return F.struct(found[0]["n_words"].alias("n_words"), covered.alias("n_hit"), matches.alias("matches"))


def remove_contaminated(docs: DataFrame, blocks: list[BenchmarkWindows], text: str = "text") -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    return docs.where(benchmark_matches(blocks, text)["n_hit"] == 0)


def benchmark_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found."""
    found = docs.select("doc_id", benchmark_matches(benchmark_blocks(benchmark, window), "text").alias("found"))
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.matches")
