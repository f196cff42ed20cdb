"""Toxic passages by maximum-scoring segments.

A word scores the log-odds of appearing in toxic rather than other texts,
smoothed by a Dirichlet prior that follows its overall share.  A word without a
significant difference scores the mean of its parts, runs of four characters
with log-odds of their own, so that inflected forms are recognised; parts without
a difference share one common score, which is slightly negative, and so do words
that other texts use although their parts look toxic.  Where a script has no
blanks between words, every two neighbouring characters are a word.  One linear scan per text finds all maximal segments of the running
sum; a segment is a passage when chance alone would rarely produce its score
in a text of that length (Karlin-Altschul: with log-odds scores, the expected
number of chance segments of score S among n words is K n exp(-S)).  The
surplus of all passages over that level becomes a probability by a logistic
curve fitted on the labelled texts.

Odd input: a NULL or empty text has no passage and gets the score of a text
without evidence; without labels of both kinds every text gets the same score,
below one half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.sources.writers import materialize
from flightmart.llm.words import plain_words, text_function

#: Labelled texts used to fit, at most about this many.
SAMPLE_ROWS = 200_000
#: Characters of a part of a word.
PART_CHARS = 4
#: Marks a part; no word holds this character.
PART = b"\x01"
#: Other texts with a word, from which on its parts count for nothing.
KNOWN_USES = 5
#: Scores of further words that a task remembers.
REMEMBERED = 300_000
#: Thai to Myanmar, Khmer, and Chinese and Japanese characters.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\U00020000-\U0003FFFF]+")
#: Labelled texts used for the logistic curve, at most about this many.
CALIBRATION_ROWS = 40_000

#: The logistic curve is flat outside this range.
SURPLUS_RANGE = (-20.0, 60.0)

_RESULT = pa.struct([("score", pa.float64()), ("best", pa.float64()), ("surplus", pa.float64()), ("passages", pa.list_(pa.struct(
    [("first_word", pa.int64()), ("n_words", pa.int64()), ("log_odds", pa.float64())])))])
RESULT_TYPE = ("struct<score: double, best: double, surplus: double, "
               "passages: array<struct<first_word: bigint, n_words: bigint, log_odds: double>>>")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, score), in linear time.

    Candidates start at positive scores; a later one absorbs earlier ones when
    the joined segment scores more than each of its parts.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at end, nearest lower start
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, float(total[i]), float(total[i + 1])
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((first, end, low, high, j))
                break
            first, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(a, b, high - low) for a, b, low, high, _ in kept]


def _pairs(run: re.Match) -> str:
    chars = run[0]
    return " " + " ".join(chars[k:k + 2] for k in range(max(1, len(chars) - 1))) + " "


def units(text: str | None) -> list[bytes]:
    """The words of a text; pairs of characters where words have no blanks between them."""
    return plain_words(_UNSPACED.sub(_pairs, text) if text and not text.isascii() else text)


def parts(word: bytes) -> set[bytes]:
    """The runs of characters that a word consists of."""
    chars = word.decode("utf-8", "surrogatepass")
    return {PART + chars[k:k + PART_CHARS].encode("utf-8", "surrogatepass") for k in range(max(1, len(chars) - PART_CHARS + 1))}


class WordScores(dict):
    """Scores by word and part; other words score the mean of their parts."""

    def __init__(self, scores: dict[bytes, float], other: float):
        super().__init__(scores)
        self.other = other

    def __missing__(self, word: bytes) -> float:
        own = [self.get(part, self.other) for part in parts(word)]
        score = sum(own) / len(own)
        if len(self) < REMEMBERED:
            self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (dict(self), self.other)


@dataclass
class ToxicityModel:
    """Scores by word, K, and the logistic curve."""

    scores: WordScores
    log_k: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0

    def judge(self, texts: list[str | None]) -> list[dict]:
        out = []
        for text in texts:
            words = units(text)
            scores = np.fromiter(map(self.scores.__getitem__, words), dtype=np.float64, count=len(words))
            level = max(0.0, self.log_k + math.log(len(words) + 1))
            segments = maximal_segments(scores)
            passages = [s for s in segments if s[2] > level]
            best = max((s[2] for s in segments), default=0.0)
            surplus = sum(s[2] - level for s in passages) if passages else best - level
            logit = self.intercept + self.slope * min(max(surplus, SURPLUS_RANGE[0]), SURPLUS_RANGE[1])
            out.append({"score": 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))), "best": best - math.log(len(words) + 1), "surplus": surplus,
                        "passages": [{"first_word": a, "n_words": b - a, "log_odds": s} for a, b, s in passages]})
        return out


def _count_units(batches):
    """The texts that have a word or a part; repetition within a text proves nothing."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(units(text))
            counts[label].update(words)
            counts[label].update({part for word in words for part in parts(word)})
        found = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), pa.array([counts[0][w] for w in found], pa.int64()),
             pa.array([counts[1][w] for w in found], pa.int64())], names=["unit", "other", "toxic"])


def sample_rows(df: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of ``key``."""
    n = df.count()
    return df if n <= most else df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * most / n))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", prior_words: float = 2000.0,
                 min_z: float = 5.0, min_log_odds: float = 1.5,
                 sample: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on labelled texts (1 toxic, 0 not; other labels are left out).

    ``prior_words`` is the weight of the Dirichlet prior in words, ``min_z``
    and ``min_log_odds`` the significance (the root of the log-likelihood ratio)
    and the size of the difference that a word or part needs for a score of its own.  The second keeps ordinary words apart
    that one kind of text merely uses somewhat more, say by its language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1))
    rows = sample_rows(rows, sample, "text")
    counts = (rows.mapInArrow(_count_units, "unit binary, other long, toxic long")
              .groupBy("unit").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    counts = materialize(counts.withColumn("is_word", F.substring("unit", 1, 1) != F.lit(PART)))
    totals = counts.where("is_word").agg(F.sum("other"), F.sum("toxic")).first()
    n0, n1 = (float(x or 0) for x in totals)
    if not n0 or not n1:
        return ToxicityModel(WordScores({}, -1.0), intercept=-1.0, slope=0.0)
    share = (F.col("other") + F.col("toxic")) / (n0 + n1)
    a0, a1 = F.col("other") + share * prior_words, F.col("toxic") + share * prior_words
    log_odds = F.log(a1 / (n1 + prior_words - a1)) - F.log(a0 / (n0 + prior_words - a0))
    texts = F.col("other") + F.col("toxic")
    part = lambda n, share: F.when(n > 0, n * F.log(n / (texts * share))).otherwise(0.0)
    ratio = 2 * (part(F.col("other"), n0 / (n0 + n1)) + part(F.col("toxic"), n1 / (n0 + n1)))
    judged = counts.select("unit", "is_word", "other", "toxic", log_odds.alias("d"), ratio.alias("ratio"))
    own = judged.where((F.abs("d") > min_log_odds) & (F.col("ratio") > min_z ** 2)).toPandas()
    words = own[own["is_word"]]
    rest1, rest0 = n1 - words["toxic"].sum() + 1, n0 - words["other"].sum() + 1
    other = min(-1e-3, math.log(rest1 / n1) - math.log(rest0 / n0))
    scores = WordScores(dict(zip(map(bytes, own["unit"]), own["d"].astype(float))), other)
    # Words that other texts do use, though their parts look toxic.
    misjudged = F.arrow_udf(lambda unit: pa.array([scores[w] > 0 for w in unit.to_pylist()], pa.bool_()), "boolean")
    usual = judged.where(F.col("is_word") & (F.col("other") >= KNOWN_USES) & (F.col("d") < min_log_odds)).where(misjudged("unit"))
    scores.update({bytes(r["unit"]): other for r in usual.select("unit").toLocalIterator()})
    model = ToxicityModel(scores)
    return _calibrate(model, sample_rows(rows, CALIBRATION_ROWS, "text"))


def _calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Set K from the texts that are not toxic, then fit the logistic curve."""
    best = rows.where("label = 0").select(toxicity(model, "text")["best"].alias("x")).toPandas()["x"].to_numpy()
    # A Gumbel variable of scale 1 has its median at -ln(ln 2) above its location.
    model.log_k = float(np.median(best) + math.log(math.log(2)))
    seen = rows.select("label", toxicity(model, "text")["surplus"].alias("x")).toPandas()
    x, y = np.clip(seen["x"].to_numpy(), *SURPLUS_RANGE), seen["label"].to_numpy().astype(float)
    a = b = 0.0
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([(y - p).sum(), ((y - p) * x).sum() - 1e-3 * b])
        hessian = np.array([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-8:
            break
    model.intercept, model.slope = float(a), float(b)
    return model


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Score (0 to 1), surplus and toxic passages of a text."""
    return text_function(RESULT_TYPE, _RESULT, model.judge)(text)


def held_out(doc_id: Column | str, folds: int = 5, fold: int = 0) -> Column:
    """True for the documents kept away from fitting; a NULL id counts as ''."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    marks = labels.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most about SAMPLE_ROWS ids and marks, so they go to the texts, not the texts to them.
    marks = F.broadcast(sample_rows(marks, SAMPLE_ROWS, "doc_id"))
    return fit_toxicity(docs.select("doc_id", "text").join(marks, "doc_id"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: fold, score, prediction and toxic passages."""
    model = fit_on_labels(docs, labels)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, "text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.passages"))
