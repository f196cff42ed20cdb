"""Spelling variants: words of a corpus that differ by one character, grouped
under the form that is by far more frequent.

A dictionary of trie nodes finds the neighbours.  Every beginning of a word is
a node of the trie of the words, every ending a node of the trie of the
reversed words, and both are numbered.  A word is then written as pairs of
numbers (beginning, ending): once for every place between its characters, and
once for every character skipped.  Two words meet at a pair when they differ in
the skipped character, or when one has a character that the other lacks; a pair
holds at most one word for each character of the alphabet and one without it,
and no other words ever meet.

Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), lower-cased for
A-Z only.  Odd input: NULL and empty texts have no words; repeated rows count
again; a table without frequent words gives no rows; words may have any length.
"""

from __future__ import annotations

from collections import Counter
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.words import text_groups

MIN_CHARS, MIN_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 5

#: All letters lie in Latin-1, where each is one byte.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def _count_words(min_chars: int):
    def per_group(batches):
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist()):
                seen = Counter()
                for text in group:
                    seen.update(letter_runs(text))
                words = [w for w in seen if len(w) >= min_chars]
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                                  pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])
    return per_group


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (docs.select("text").mapInArrow(_count_words(min_chars), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    if b.startswith(a):
        return len(a)
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))


def next_nodes(word: str, before: str, nodes: list[int], fresh, last: str = "", last_nodes=()) -> list[int]:
    """Numbers of the trie nodes of all beginnings of ``word``.

    ``before`` is the word before it in sorted order, with its nodes, and
    ``last`` one behind it whose nodes are known; ``fresh`` gives new numbers.
    """
    own = nodes[:_common(before, word) + 1]
    own += last_nodes[len(own):_common(word, last) + 1]
    return own + [next(fresh) for _ in range(len(word) + 1 - len(own))]


def _number_ranges(ends: dict[int, tuple]):
    """Number the words of sorted ranges, whose first and last words have nodes."""
    def number(batches):
        part = None
        for batch in batches:
            out, doubled = [], []
            for own, word in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist()):
                if own != part:
                    part, (before, nodes, last, last_nodes) = own, ends[own]
                    fresh = count((part << 40) + 1)
                nodes = next_nodes(word, before, nodes, fresh, last, last_nodes)
                before = word
                out.append(nodes)
                doubled.append([x == y for x, y in zip(word, word[1:])] + [False])
            yield pa.RecordBatch.from_arrays(
                [batch.column("word_id"), pa.array(out, pa.list_(pa.int64())), pa.array(doubled, pa.list_(pa.bool_()))],
                names=["word_id", "nodes", "doubled"])
    return number


def trie_nodes(words: DataFrame, name: str) -> DataFrame:
    """(word_id, nodes, doubled) for (word_id, text): the node of every
    beginning, the empty one included, and whether a character equals the next.

    Sorted words are numbered range by range.  Only the two words at the ends of
    each range go to the driver, which numbers the nodes that ranges share.
    """
    part = F.shiftright("place", 33)  # the partition that gave the place
    rows = stored(words.orderBy("text").withColumn("place", F.monotonically_increasing_id())
                  .select("word_id", "text", part.alias("part")), name)
    ends, before, nodes, fresh = {}, "", [0], count(-1, -1)
    for row in rows.groupBy("part").agg(F.min("text").alias("first"), F.max("text").alias("last")).orderBy("part").collect():
        first_nodes = next_nodes(row["first"], before, nodes, fresh)
        before, nodes = row["last"], next_nodes(row["last"], row["first"], first_nodes, fresh)
        ends[row["part"]] = (row["first"], first_nodes, before, nodes)
    return rows.repartition("part").sortWithinPartitions("part", "text").mapInArrow(
        _number_ranges(ends), "word_id bigint, nodes array<bigint>, doubled array<boolean>")


def node_pairs(words: DataFrame) -> DataFrame:
    """(head, tail, word_id, n, kind) for every word and place.

    ``kind`` is 0 for a place between characters, 1 for a skipped character and
    2 for a skipped one that equals the next: skipping either leaves the same
    word, so only kind 1 may meet a shorter word.
    """
    heads = trie_nodes(words.select("word_id", F.col("word").alias("text")), "beginnings")
    tails = trie_nodes(words.select("word_id", F.reverse("word").alias("text")), "endings")
    behind = F.reverse("tails")
    places = (words.select("word_id", "n").join(heads.withColumnRenamed("nodes", "heads"), "word_id")
              .join(tails.select("word_id", F.col("nodes").alias("tails")), "word_id")
              .select("word_id", "n", F.inline(F.arrays_zip(
                  F.col("heads").alias("head"), behind.alias("whole"),
                  F.slice(behind, F.lit(2), F.size(behind)).alias("skipped"), F.col("doubled").alias("doubled")))))
    pair = lambda tail, kind: F.struct(F.col(tail).alias("tail"), kind.alias("kind"))
    return places.select("head", "word_id", "n", F.inline(F.array(
        pair("whole", F.lit(0)), pair("skipped", F.when(F.col("doubled"), 2).otherwise(1))))).where("tail is not null")


def _best(words: Column) -> Column:
    """The most frequent of an array of (word_id, n); ids follow the alphabet."""
    return F.array_min(F.transform(words, lambda w: F.struct((-w["n"]).alias("minus_n"), w["word_id"].alias("word_id"))))


def neighbours(words: DataFrame) -> DataFrame:
    """Per word with neighbours: (word_id, n_near, best), ``best`` being the
    most frequent neighbour as (minus_n, word_id)."""
    word = F.struct("word_id", "n", "kind")
    met = (node_pairs(words).groupBy("head", "tail").agg(F.collect_list(word).alias("met")).where(F.size("met") > 1)
           .withColumn("word", F.explode("met")))
    near = F.filter("met", lambda w: (w["word_id"] != F.col("word.word_id"))
                    & ((F.least(w["kind"], F.col("word.kind")) > 0) | (F.greatest(w["kind"], F.col("word.kind")) == 1)))
    return (met.select("word.word_id", near.alias("near")).where(F.size("near") > 0)
            .groupBy("word_id").agg(F.sum(F.size("near")).alias("n_near"), F.min(_best(F.col("near"))).alias("best")))


def variant_report(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Per frequent word: its form, if a neighbour is so much more frequent, and
    the root that the forms lead to.

    Each form is at least five times as frequent as the word before it, so a
    chain of forms has fewer than 28 links; every step doubles the links passed.
    """
    counts = word_counts(docs, min_chars, min_count)
    words = stored(counts.orderBy("word").withColumn("word_id", F.monotonically_increasing_id()), "words")
    form_n = -F.col("best.minus_n")
    found = stored(words.join(neighbours(words), "word_id", "left").select(
        "word_id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= DOMINANCE * F.col("n"), F.col("best.word_id")).alias("form_id"),
        F.when(form_n >= DOMINANCE * F.col("n"), form_n).alias("form_n")), "variants")
    roots = found.where("form_id is not null").select("word_id", F.col("form_id").alias("root_id"))
    for _ in range(5):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next_id"))
        roots = roots.join(further, "root_id", "left").select("word_id", F.coalesce("next_id", "root_id").alias("root_id"))
    named = lambda column: words.select(F.col("word_id").alias(f"{column}_id"), F.col("word").alias(column))
    return (found.join(roots, "word_id", "left").join(named("form"), "form_id", "left")
            .join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
