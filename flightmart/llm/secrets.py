"""Secrets in texts: known forms by pattern, unknown ones by Markov models.

Two models of neighbouring characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples.  A long run of token
characters is a secret when the random model explains it better, by the
log-likelihood ratio.  Everything is built from Spark's own functions, and the
work grows with the length of a text: strings are taken from it once, all matches
of a pattern together, and places are added up in blocks of matches.

Odd input: a NULL or empty text has no spans; without samples of both labels
only the known forms are found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.storage import stored

#: Kind, pattern, the group that has to be long, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Labelled strings used to train, at most about this many of each label.
SAMPLE_STRINGS = 100_000

#: Matches whose places are added up together.
BLOCK = 256

_SPAN = "struct<start: int, kind: int, end: int>"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Each match with the text before it and the group that is checked; a last
    entry has the text behind all matches."""
    whole, checked = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), checked.alias("checked"))


def _spans(text: Column, matches: Column, pattern: str, keeps, kind: int) -> Column:
    """Start and end of the matches for which ``keeps`` holds.

    Arrays are copied when they grow, so the spans gather in short blocks.
    """
    spans = f"array<{_SPAN}>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("block"), F.array().cast(f"array<{spans}>").alias("full"))

    def step(acc, m):
        begin = acc["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        closed = F.size(acc["block"]) >= BLOCK
        block = F.when(closed, F.array().cast(spans)).otherwise(acc["block"])
        return F.struct(
            end.alias("at"), F.when(m["whole"].isNotNull() & keeps(m), F.concat(block, F.array(span))).otherwise(block).alias("block"),
            F.when(closed, F.concat(acc["full"], F.array(acc["block"]))).otherwise(acc["full"]).alias("full"))

    found = F.aggregate(matches, start, step, lambda acc: F.flatten(F.concat(acc["full"], F.array(acc["block"]))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(spans))


def _replaced(text: Column, matches: Column, pattern: str, keeps, mark) -> Column:
    """The text with ``mark`` in place of the matches for which ``keeps`` holds."""
    pieces = F.transform(matches, lambda m: F.concat(m["gap"], F.when(m["whole"].isNull(), "").when(
        keeps(m), mark(m)).otherwise(m["whole"])))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def _long_enough(least: int):
    return lambda m: F.length(m["checked"]) >= least


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    return F.array_sort(F.concat(*[_spans(text, _matches(text, p, g), p, _long_enough(n), k)
                                   for k, (_, p, g, n) in enumerate(KNOWN_FORMS)]))


def without_known(docs: DataFrame, column: str, mark) -> DataFrame:
    """Replace the known forms in a text column, one form after the other."""
    text = F.col(column)
    for _, pattern, group, least in KNOWN_FORMS:
        docs = docs.withColumn(column, _replaced(text, _matches(text, pattern, group), pattern, _long_enough(least), mark))
    return docs


def labelled_samples(docs: DataFrame, text: str = "text", most: int = SAMPLE_STRINGS) -> DataFrame:
    """Samples from the documents themselves: what known forms hold is random,
    long words and identifiers are ordinary.

    Both labels have their own bound of about ``most`` strings, picked by hash.
    Known forms are taken from all documents, since they may be rare; ordinary
    strings fill every text, so a share of the documents has enough.
    """
    docs = docs.select(F.col(text).alias("text"))
    holds = " or ".join(f"text rlike {_sql(p)}" for _, p, _, _ in KNOWN_FORMS)
    values = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in KNOWN_FORMS])
    random = stored(docs.where(holds).select(F.explode(values).alias("sample")).where("length(sample) >= 16"), "known-secrets")
    some = docs.where(_hash_share("text", docs.count(), most))
    ordinary = some.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0))).alias("sample"))
    ordinary = stored(ordinary, "ordinary-strings")
    return (random.where(_hash_share("sample", random.count(), most)).withColumn("label", F.lit(1))
            .union(ordinary.where(_hash_share("sample", ordinary.count(), most)).withColumn("label", F.lit(0))))


def _hash_share(column: str, n: int, most: int) -> Column:
    """True for about ``most`` of ``n`` rows, or for all."""
    return F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))


def _sql(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def fit_ratio(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring
    characters: one number per pair of ``ALPHABET``."""
    pairs = (samples.select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("sample") - 1, F.lit(1))),
        lambda i: F.substring("sample", i, F.lit(2)))).alias("pair"))
        .groupBy("label", "pair").count().where(F.length("pair") == 2)
        .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect())
    counts = {(r["label"], r["pair"]): r["count"] for r in pairs}
    if len({label for label, _ in counts}) < 2:
        return None
    size = len(ALPHABET)
    before = {(label, a): sum(counts.get((label, a + b), 0) for b in ALPHABET) for label in (0, 1) for a in ALPHABET}
    smooth = lambda label, a, b: (counts.get((label, a + b), 0) + 0.5) / (before[label, a] + 0.5 * size)
    return [math.log(smooth(1, a, b)) - math.log(smooth(0, a, b)) for a in ALPHABET for b in ALPHABET]


def looks_random(run: Column, ratio: list[float] | None) -> Column:
    """Whether the model of random strings explains a string better."""
    if ratio is None:
        return F.lit(False)
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratio)), ",").cast("array<double>")
    places = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(places, start, lambda acc, place: F.struct(
        place.alias("last"), (acc["sum"] + F.coalesce(F.get(table, acc["last"] * len(ALPHABET) + place), F.lit(0.0))).alias("sum")),
        lambda acc: acc["sum"] > 0)


def find_secrets(docs: DataFrame, ratio: list[float] | None) -> DataFrame:
    """(doc_id, known, every) for (doc_id, text): the spans of known forms, and
    all spans with those that the models add to the text between them."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", known_secrets(F.col("text")).alias("known"), F.col("text").alias("rest"))
    docs = without_known(docs, "rest", lambda m: F.repeat(F.lit(" "), F.length(m["whole"])))
    rest = F.col("rest")
    new = _spans(rest, _matches(rest, CANDIDATE), CANDIDATE, lambda m: looks_random(m["whole"], ratio), len(KNOWN_FORMS))
    return docs.select("doc_id", "known", F.array_sort(F.concat("known", new)).alias("every"))


def redact(docs: DataFrame, column: str, ratio: list[float] | None, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in a text column by ``mark``."""
    docs, text = without_known(docs, column, lambda m: F.lit(mark)), F.col(column)
    return docs.withColumn(column, _replaced(text, _matches(text, CANDIDATE), CANDIDATE,
                                             lambda m: looks_random(m["whole"], ratio), lambda m: F.lit(mark)))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k, *_ in KNOWN_FORMS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known form, and all spans."""
    found = find_secrets(docs, fit_ratio(labelled_samples(docs)))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(KNOWN_FORMS)],
                        F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.col("every")).alias("spans"))
