"""Periodic runs: stretches of a text in which the same words come back over
and over, as in broken templates, boilerplate and loops of generated text.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that no neighbouring word extends.  Runs come from common prefixes:
for every period p the words on a grid of step 3p are compared with those p
further on, to both sides, so the grids of a text of n words hold about
n * log(n) / 3 points together, and every run of four periods crosses one.

Common prefixes take constant time each.  Only suffixes that start on a
difference cover are sorted.  Any two places reach cover positions after the
same few words, which are compared directly; a sparse table of range minima
over the sorted suffixes gives the rest.

Odd input: NULL and blank texts have no words, no runs and an empty collapsed
text; a text may hold any number of words; repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.words import text_function, text_groups

#: Every difference modulo 21 lies between two of these residues.
MODULUS, COVER = 21, np.array([0, 1, 4, 14, 16])
#: Per residue, its rank in the cover.
PLACE = np.searchsorted(COVER, np.arange(MODULUS))
_IN_COVER = np.isin(np.arange(3 * MODULUS) % MODULUS, COVER)
_A, _B, _D = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
#: Per pair of residues, the words to go until both lie on the cover.
SHIFT = (_IN_COVER[_A + _D] & _IN_COVER[_B + _D]).argmax(axis=2)
#: Grid points looked at together.
GRID_BLOCK = 1 << 21

MIN_PERIODS, MIN_WORDS = 4, 6


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense ranks of the keys from 0, and how many there are."""
    values, rank = np.unique(keys, return_inverse=True)
    return rank, len(values)


class CommonPrefixes:
    """How many words are equal from two places of a sequence on.

    ``words`` are numbers from 0; its last one must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        at = np.flatnonzero(_IN_COVER[np.arange(len(words)) % MODULUS])
        levels = self._sort(at)
        order = np.empty(len(at), dtype=np.int64)
        order[levels[-1]] = np.arange(len(at))
        self.rank = levels[-1]
        common = self._neighbours(at, order[:-1], order[1:], levels)
        self.least = np.zeros((max(1, len(common).bit_length()), len(common)), dtype=np.int32)
        self.least[0] = common
        for k in range(1, len(self.least)):
            half, n = 1 << (k - 1), len(common) - (1 << k) + 1
            self.least[k, :n] = np.minimum(self.least[k - 1, :n], self.least[k - 1, half:half + n])

    def _sort(self, at: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 21, 42, 84 ... words,
        up to the level at which all differ."""
        padded = np.concatenate([self.words, np.zeros(MODULUS, dtype=np.int64)])
        word_bits = int(self.words.max() + 1).bit_length()
        rank, n, k = np.zeros(len(at), dtype=np.int64), 1, 0
        while k < MODULUS:
            key = rank
            for _ in range(max(1, (62 - n.bit_length()) // word_bits)):
                if k < MODULUS:
                    key, k = (key << word_bits) | padded[at + k], k + 1
            rank, n = _ranks(key)
        levels, ahead = [rank], len(COVER)
        while n < len(at):
            after = np.zeros(len(at), dtype=np.int64)
            after[:-ahead] = rank[ahead:] + 1
            rank, n = _ranks(rank * (n + 1) + after)
            levels.append(rank)
            ahead *= 2
        return levels

    def _neighbours(self, at, a, b, levels) -> np.ndarray:
        """Common prefixes of sampled suffixes a and b, by halving steps."""
        common = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(levels) - 1)):
            equal = levels[k][a] == levels[k][b]
            a, b = a + equal * (len(COVER) << k), b + equal * (len(COVER) << k)
            common += equal * (MODULUS << k)
        return common + self._compare(at[a], at[b], np.full(len(a), MODULUS))

    def _compare(self, i, j, limit) -> np.ndarray:
        """Equal words from i and j on, at most ``limit``, one by one."""
        common, live, k = np.zeros(len(i), dtype=np.int64), np.arange(len(i)), 0
        while len(live):
            live = live[limit[live] > k]
            live = live[self.words[i[live] + k] == self.words[j[live] + k]]
            k += 1
            common[live] = k
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from i and from j on, for arrays of different places."""
        shift = SHIFT[i % MODULUS, j % MODULUS]
        common = self._compare(i, j, shift)
        reached = np.flatnonzero(common == shift)
        a, b = (self.rank[p // MODULUS * len(COVER) + PLACE[p % MODULUS]]
                for p in (i[reached] + shift[reached], j[reached] + shift[reached]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        k = np.frexp((high - low).astype(np.float64))[1] - 1
        common[reached] += np.minimum(self.least[k, low], self.least[k, high - (1 << k)])
        return common


def _grid(begin: np.ndarray, size: np.ndarray):
    """(place, period) of all grid points of texts, in blocks."""
    periods = size // MIN_PERIODS
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = -(-(size[text] - period) // (3 * period))
    upto = np.cumsum(points)
    cuts = np.searchsorted(upto, np.arange(GRID_BLOCK, upto[-1] if len(upto) else 0, GRID_BLOCK))
    for own in np.split(np.arange(len(text)), cuts):
        n = points[own]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(period[own], n)
        yield np.repeat(begin[text[own]], n) + 3 * p * step, p


def find_runs(texts: list[list]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in texts given as word lists,
    ordered by text, start and period."""
    numbers: dict = {}
    size = np.array([len(words) for words in texts], dtype=np.int64)
    begin = np.cumsum(size + 1) - size
    # A number of its own stands before, between and after the texts.
    line = np.empty(size.sum() + len(size) + 1, dtype=np.int64)
    between = np.concatenate([[0], begin + size])
    spoken = np.ones(len(line), dtype=bool)
    spoken[between] = False
    line[spoken] = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words),
                               np.int64, size.sum())
    line[between] = len(numbers) + np.arange(len(between))
    size = np.where(size < MIN_WORDS, 0, size)
    seen = [np.empty((0, 2), dtype=np.int64)]
    for place, period in _grid(begin, size):
        same = line[place] == line[place + period]
        seen.append(np.stack([place[same], period[same]], axis=1))
    place, period = np.concatenate(seen).T
    if not len(place):
        return (np.empty(0, dtype=np.int64),) * 4
    after = CommonPrefixes(line)(place, place + period)
    before = CommonPrefixes(line[::-1].copy())(len(line) - place, len(line) - place - period)
    start, length = place - before, before + period + after
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of the smallest period give the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[first], length[first], period[first]
    text = np.searchsorted(begin, start, "right") - 1
    order = np.lexsort((period, start))
    return tuple(x[order] for x in (text, start - begin[text], length, period))


_FOUND = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                                 ("period", pa.int64())]))), ("collapsed", pa.string())])
FOUND_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _collapse(words: list[bytes], runs: list[dict]) -> str:
    """The words without those of a run after its first period."""
    if runs:
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            depth[run["start"] + run["period"]] += 1
            depth[run["start"] + run["length"]] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _runs_of(texts: list[str | None]) -> list[dict]:
    out = []
    for group in text_groups(texts):
        words = [text.encode("utf-8", "surrogatepass").split() if text else [] for text in group]
        runs = [[] for _ in group]
        for text, start, length, period in zip(*(x.tolist() for x in find_runs(words))):
            runs[text].append({"start": start, "length": length, "period": period})
        out += [{"runs": r, "collapsed": _collapse(w, r)} for w, r in zip(words, runs)]
    return out


def periodic_runs(text):
    """The runs of a text column, and the text with one period of each left."""
    return text_function(FOUND_TYPE, _FOUND, _runs_of)(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs counted, the longest one, and digests of all runs
    and of the text without repetitions."""
    rows = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.shortness")
    return rows.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"),
                       F.col("longest.period").alias("period"),
                       F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
