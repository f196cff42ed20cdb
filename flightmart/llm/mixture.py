"""Mixing documents of overlapping sources to target weights.

Documents that belong to the same sources form a pattern.  Patterns offer their
words once, twice or up to three times, each repetition at a higher cost, and a
min-cost flow routes the words to the sources' targets.  The flow sees one row
per pattern, never documents.  Within a pattern, documents are picked by a
seeded hash: whole rounds for all, then a last part up to a cut in the hash
order.  The documents at the cut give a part of their words, so that the sums
meet the targets.

Odd input: a NULL or empty text has size 0 and is never taken; a NULL source is
a source of its own; repeated rows are taken alike.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.storage import stored

#: Cost per word of the first, second and third time a pattern is used.
REPETITION_COSTS = (0, 1, 3)
HASH_CELLS = 1 << 16


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, most_repeats: int = len(REPETITION_COSTS)) -> dict:
    """Targets that split the sum of ``sizes`` by weight, none above
    ``most_repeats`` times its source's size; the excess goes to the others."""
    left, free, targets = float(sum(sizes.values())), set(sizes), {}
    while free:
        each = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * each > most_repeats * sizes[s]}
        if not full:
            return targets | {s: weights[s] * each for s in free}
        for s in full:
            targets[s] = float(most_repeats * sizes[s])
            left -= targets[s]
        free -= full
    return targets


def route_words(patterns: dict[tuple, int], targets: dict) -> dict[tuple, int]:
    """Words to take of each pattern: a flow of least cost to the targets.

    Every step sends as much as fits along the cheapest path from any pattern
    to any source that still wants words, taking back earlier choices where
    that pays.
    """
    used = {p: 0 for p in patterns}
    sent = {(p, s): 0 for p in patterns for s in p}
    wanted = {s: round(t) for s, t in targets.items()}
    members = {s: [p for p in patterns if s in p] for s in targets}
    while True:
        cost, came, queue = {}, {}, deque()
        for p, size in patterns.items():
            if used[p] < len(REPETITION_COSTS) * size:
                cost[p], came[p] = REPETITION_COSTS[used[p] // size], None
                queue.append((True, p))
        source_cost, source_came = {}, {}
        while queue:
            is_pattern, x = queue.popleft()
            if is_pattern:
                for s in x:
                    if s not in source_cost or cost[x] < source_cost[s]:
                        source_cost[s], source_came[s] = cost[x], x
                        queue.append((False, s))
            else:
                for p in members[x]:
                    if sent[p, x] and (p not in cost or source_cost[x] < cost[p]):
                        cost[p], came[p] = source_cost[x], x
                        queue.append((True, p))
        open_sources = [s for s in source_cost if wanted[s] > 0]
        if not open_sources:
            return used
        last = min(open_sources, key=lambda s: (source_cost[s], str(s)))
        path, s, amount = [], last, wanted[last]
        while True:
            p = source_came[s]
            path.append((p, s))
            if came[p] is None:
                amount = min(amount, patterns[p] - used[p] % patterns[p])
                break
            s = came[p]
            amount = min(amount, sent[p, s])
        for k, (p, s) in enumerate(path):
            sent[p, s] += amount
            if k + 1 < len(path):
                sent[p, path[k + 1][1]] -= amount
        used[path[-1][0]] += amount
        wanted[last] -= amount


def mix(docs: DataFrame, sources: str, size: str, targets: dict, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document.

    ``sources`` names an array column with the sources of a document, ``size``
    its words, ``targets`` the words wanted of each source.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_CELLS))
    docs = docs.withColumn("_pattern", F.to_json(F.struct(F.array_sort(sources).alias("s")),
                                                 {"ignoreNullFields": "false"})).withColumn("_cell", cell)
    cells = stored(docs.groupBy("_pattern", "_cell").agg(F.sum(size).alias("words"), F.first(sources).alias("of")),
                   "cells")
    patterns = cells.groupBy("_pattern").agg(F.sum("words").alias("words"), F.first("of").alias("of")).collect()
    of = {tuple(dict.fromkeys(r["of"] or ())): r["_pattern"] for r in patterns}
    sizes = {p: next(r["words"] for r in patterns if r["_pattern"] == name) for p, name in of.items()}
    routed = route_words({p: n for p, n in sizes.items() if n}, targets)
    plan = spark.createDataFrame([(of[p], n // sizes[p], n % sizes[p]) for p, n in routed.items()],
                                 "_pattern string, rounds long, rest long")
    before = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_cell"))
    cuts = (cells.select("_pattern", "_cell", "words", before.alias("until")).join(F.broadcast(plan), "_pattern")
            .where("until > rest and until - words <= rest")
            .select("_pattern", "rounds", F.col("_cell").alias("cut"),
                    ((F.col("rest") - F.col("until") + F.col("words")) / F.col("words")).alias("part")))
    share = F.when(F.col("_cell") < F.col("cut"), 1.0).when(F.col("_cell") == F.col("cut"), F.col("part")).otherwise(0.0)
    # One row per pattern, no more than the flow itself has just held.
    return (docs.join(F.broadcast(cuts), "_pattern", "left")
            .withColumn("taken", F.coalesce(F.col("rounds") * F.col(size) + F.floor(share * F.col(size) + 0.5), F.lit(0)))
            .drop("_pattern", "_cell", "rounds", "cut", "part"))


def mix_documents(docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """(row, doc_id, size, source_size, target, taken), ``row`` holding the whole
    document and ``size`` its words: sources in code-point order weigh ``weights`` in turn, NULL last,
    and share out as many words as there are."""
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size"))
    rows = docs.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sizes = {r["source"]: r["n"] for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out(sizes, {s: weights[k % len(weights)] for k, s in enumerate(order)})
    mixed = mix(docs.withColumn("_sources", F.array("source")), "_sources", "size", targets, seed)
    known = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in order], "source string, source_size long, target double")
    # One row per source, no more than the flow has just held.
    return (mixed.join(F.broadcast(known), mixed["source"].eqNullSafe(known["source"]))
            .select("row", "doc_id", "size", "source_size", "target", "taken"))


def mixture_report(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """Per document: the words it has, its source's words and target, and the
    words that the mix takes of it."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix_documents(sized, F.col("size"), weights, seed).drop("row")
