"""A probabilistic suffix tree over words.

The root predicts a word by its share of all training tokens, with add-one
smoothing.  Longer contexts, one and two words, join the tree when they save
enough bits over the distribution of their suffix; each lists the words seen
``LEAST_COUNT`` times after it and passes what is left over on to its suffix.  A
word is read from the longest context in the tree.

The count is absolute, so the tree grows with the training texts.  It is a table
of strings: the log of a token's probability is the sum of the values of the
strings of one to three words that end there.  Strings go by 64-bit codes.  Texts
meet the table in buckets, whose number grows with the corpus; only the strings
that make up at least one part in ``FREQUENT`` of the tokens, at most FREQUENT
per length, are sent to every task, which saves moving them.  So is a bitmap of
the listed strings: it spares most others the way, and when it fills up, more
are looked up in vain.  A group of texts asks for each string once; the answers
come back to the group and are summed there, so what moves grows with the strings.

Odd input: a NULL or empty text is its end token alone; without training texts
every token is unknown.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from flightmart.llm.storage import stored
from flightmart.llm.words import hash_words, mix, spaced_words, text_groups

FREQUENT = 200_000
#: Occurrences that a string needs to be listed.
LEAST_COUNT = 10
DISCOUNT = 0.5
#: Nats that a context must save over all its occurrences.
MIN_GAIN = 10.0
#: Closes a text; white space separates words, so no word equals it.
END = b"\n"
#: What the strings of a text add up to.
_SUMS = ("n_known", "score", "gain")
#: Training tokens per bucket of strings.
BUCKET_TOKENS = 2_000_000
#: Characters of the texts whose strings are gathered before they are counted.
GROUP_CHARS = 6_000_000
#: The bitmap has 2 ** (SLICE_BITS + PLACE_BITS) bits.
SLICE_BITS, PLACE_BITS = 8, 20


def join_codes(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The code of a string from those of its parts without the last and without the first word."""
    return mix(mix(context + np.uint64(0x9E3779B97F4A7C15)) ^ last)


class FrequentWords:
    """Numbers, counts and codes of the words that every task knows."""

    def __init__(self, counts: dict[bytes, int], total: int):
        self.number = {w: k for k, w in enumerate(counts)}
        # The last place is that of all other words, whose number is -1.
        self.n = np.array([*counts.values(), 0], dtype=np.int64)
        self.codes = np.append(hash_words(list(counts)), np.uint64(0))
        self.heavy = self.n * 1000 > total

    def read(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number and code of each token."""
        numbers = np.fromiter(map(self.number.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        codes, rare = self.codes[numbers], np.flatnonzero(numbers < 0)
        codes[rare] = hash_words([tokens[i] for i in rare.tolist()])
        return numbers, codes


_END_CODE = hash_words([END])


def _before(values: np.ndarray, first) -> np.ndarray:
    return np.concatenate([first, values[:-1]])


def _strings(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the two words that end at each token, where three words do,
    and the codes of these; a text starts after an end token."""
    context = _before(codes, _END_CODE)
    pairs = join_codes(context, codes)
    longer = np.flatnonzero(context != _END_CODE[0])
    return pairs, longer, join_codes(pairs[longer - 1], pairs[longer])


class Bitmap:
    """Tells which codes may be in a table: all that are, and few others."""

    def __init__(self, codes: DataFrame):
        def mark(rows: pa.Table) -> pa.Table:
            code = rows.column("code").to_numpy().view(np.uint64)
            bits = np.zeros(1 << PLACE_BITS, dtype=bool)
            bits[(code >> np.uint64(64 - SLICE_BITS - PLACE_BITS)) & np.uint64((1 << PLACE_BITS) - 1)] = True
            return pa.table({"slice": pa.array([int(code[0] >> np.uint64(64 - SLICE_BITS))], pa.int64()),
                             "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

        slices = codes.select("code").groupBy(F.shiftrightunsigned("code", 64 - SLICE_BITS).alias("slice")).applyInArrow(
            mark, "slice long, bits binary")
        self.bits = np.zeros((1 << SLICE_BITS, 1 << PLACE_BITS - 3), dtype=np.uint8)
        for row in slices.toLocalIterator():
            self.bits[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - SLICE_BITS - PLACE_BITS)
        return (self.bits.reshape(-1)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _tokens(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """The tokens of all texts in a row, and where each text begins."""
    tokens, begin = [], []
    for text in texts:
        begin.append(len(tokens))
        tokens += spaced_words(text)
        tokens.append(END)
    return tokens, np.array(begin, dtype=np.int64)


def _count_words(batches):
    for batch in batches:
        counts = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(spaced_words(text))
        counts[END] = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def _packed(bucket: np.ndarray, buckets: int, **columns: np.ndarray):
    """One row per bucket, which holds its part of each column as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(cuts)).tolist()
    columns = {name: x[order] for name, x in columns.items()}
    for k in filled:
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([k], pa.int32())} | {
            name: pa.array([x[cuts[k]:cuts[k + 1]].tobytes()], pa.binary()) for name, x in columns.items()})


def _unpacked(rows: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=dtype)


def _sums(context: np.ndarray, suffix: np.ndarray, n: np.ndarray):
    """Add up the counts of equal neighbours."""
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (suffix[1:] != suffix[:-1])))
    return context[first], suffix[first], np.add.reduceat(n, first)


def _add_counts(rows: pa.Table) -> pa.Table:
    context, suffix = (_unpacked(rows, name, np.uint64) for name in ("context", "suffix"))
    order = np.lexsort((suffix, context))
    context, suffix, n = _sums(context[order], suffix[order], _unpacked(rows, "n", np.int32)[order].astype(np.int64))
    often = n >= LEAST_COUNT
    context, suffix, n = context[often], suffix[often], n[often]
    return pa.table({"code": join_codes(context, suffix).view(np.int64), "context": context.view(np.int64),
                     "suffix": suffix.view(np.int64), "n": n})


def count_strings(texts: DataFrame, words, buckets: int, listed=None) -> DataFrame:
    """The strings of two words that occur ``LEAST_COUNT`` times, or those of
    three when ``listed`` has the bitmap of the first."""
    def count(batches):
        frequent, pairs_listed = words.value, listed and listed.value
        for some in text_groups((t for batch in batches for t in batch.column(0).to_pylist()), GROUP_CHARS):
            numbers, codes = frequent.read(_tokens(some)[0])
            if pairs_listed:
                pairs, longer, _ = _strings(codes)
                known = pairs_listed(pairs)
                longer = longer[known[longer] & known[longer - 1]]
                context, suffix = pairs[longer - 1], pairs[longer]
                bucket = join_codes(context, suffix)
            else:
                context, suffix = _before(codes, _END_CODE), codes
                # Equal contexts side by side take little room; those of very common words are spread.
                heavy = _before(frequent.heavy[numbers], [True])
                bucket = np.where(heavy, join_codes(context, suffix), context)
            if not len(context):
                continue
            high, low = np.uint64(0xFFFFFFFF00000000), np.uint64(32)
            order = np.argsort((context & high) | (mix(context ^ mix(suffix)) >> low))
            context, suffix, bucket = context[order], suffix[order], bucket[order]
            first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (suffix[1:] != suffix[:-1])))
            n = np.diff(np.append(first, len(context))).astype(np.int32)
            yield from _packed((bucket[first] % np.uint64(buckets)).astype(np.int32), buckets,
                               context=context[first], suffix=suffix[first], n=n)

    return (texts.mapInArrow(count, "bucket int, context binary, suffix binary, n binary")
            .groupBy("bucket").applyInArrow(_add_counts, "code long, context long, suffix long, n long"))


def _grow(strings: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The strings with their log probability and value, and the contexts that
    join the tree with what they pass on.  ``shorter`` (code, n, log_p) has the
    strings that are one word shorter."""
    each = (strings.join(shorter.select(F.col("code").alias("context"), F.col("n").alias("total")), "context")
            .join(shorter.select(F.col("code").alias("suffix"), F.col("log_p").alias("shorter")), "suffix")
            .withColumn("share", F.log((F.col("n") - DISCOUNT) / F.col("total"))))
    each = stored(each.select("code", "context", "n", "total", "shorter", "share"), "strings")
    rest = lambda x: F.greatest(1 - F.sum(F.exp(x)), F.lit(1e-9))
    contexts = each.groupBy("context").agg(
        F.log(rest("share") / rest("shorter")).alias("passed"), F.max("total").alias("total"), F.sum("n").alias("n"),
        F.sum(F.col("n") * (F.col("share") - F.col("shorter"))).alias("saved"))
    contexts = stored(contexts.where(F.col("saved") + (F.col("total") - F.col("n")) * F.col("passed") >= MIN_GAIN)
                      .select("context", "passed", "total"), "contexts")
    strings = each.join(contexts.select("context", "passed"), "context", "left").select(
        "code", "n", F.when(F.col("passed").isNull(), F.col("shorter")).otherwise(F.col("share")).alias("log_p"),
        F.coalesce(F.col("share") - F.col("shorter") - F.col("passed"), F.lit(0.0)).alias("value"))
    return stored(strings, "level"), contexts.select(F.col("context").alias("code"), F.col("total").alias("n"),
                                                     F.col("passed").alias("value"))


def fit_suffix_tree(texts: DataFrame, counts: DataFrame, total: int, distinct: int, words, buckets: int) -> DataFrame:
    """All words and the strings of the tree: code, count n, and what each
    occurrence adds to a text's known words, its log10 score at the root and
    its gain, in nats, over the root.

    ``texts`` has one column; ``counts`` (word, n) are those of its tokens.
    """
    code = F.arrow_udf(lambda w: pa.array(hash_words(w.to_pylist()).view(np.int64)), "long")
    root = counts.where(F.col("n") >= LEAST_COUNT).select(
        code("word").alias("code"), "n", F.log((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("log_p"))
    send = texts.sparkSession.sparkContext.broadcast
    pairs, after_one = _grow(stored(count_strings(texts, words, buckets), "pairs"), stored(root, "root"))
    triples, after_two = _grow(stored(count_strings(texts, words, buckets, send(Bitmap(pairs))), "triples"), pairs)
    parts = [x.select("code", "n", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("score"), F.col("value").alias("gain"))
             for x in (after_one, after_two, pairs, triples)]
    every_word = counts.select(code("word").alias("code"), "n", F.lit(1).cast("long").alias("n_known"),
                               F.log10(F.col("n") + 1.0).alias("score"), F.lit(0.0).alias("gain"))
    parts = functools.reduce(DataFrame.union, parts, every_word)
    return stored(parts.groupBy("code").agg(F.max("n").alias("n"), *[F.sum(name).alias(name) for name in _SUMS])
                  .where("n_known > 0 or gain != 0"), "tree")


def _score_texts(doc_id: pa.DataType, words, often, listed, buckets: int):
    """A function over batches of doc_id, held_out, row and text.

    It gives each text a row with what the frequent strings tell.  The other
    strings of a group of texts are asked for once each: a row per bucket has
    their codes in order, words last, and for every occurrence its text and
    whether it is the first of its code.
    """
    def filled(rows: pa.RecordBatch) -> pa.RecordBatch:
        return _with_schema(rows, _asked_schema(doc_id))

    def score(batches):
        frequent, (often_codes, often_values), maybe = words.value, often.value, listed.value
        word_gain = _values(often_codes, often_values, frequent.codes)[1]
        word_gain[-1] = 0.0
        for batch in _slices(batches):
            done = 0
            for some in text_groups(batch.column("text").to_pylist()):
                part = batch.slice(done, len(some))
                done += len(some)
                tokens, begin = _tokens(some)
                ends = np.append(begin[1:], len(tokens))
                numbers, codes = frequent.read(tokens)
                del tokens
                pairs, longer, triples = _strings(codes)
                text = np.repeat(np.arange(len(some)), ends - begin)
                strings, owner = np.concatenate([pairs, triples]), np.concatenate([text, text[longer]])
                del pairs, triples
                hit = np.flatnonzero(maybe(strings))
                strings, owner = strings[hit], owner[hit]
                found, value = _values(often_codes, often_values, strings)
                sums = lambda at, x: np.bincount(at, x, minlength=len(some))
                row = part.column("row").to_numpy()
                group = np.full(len(some), row[0])
                yield filled(pa.RecordBatch.from_pydict({
                    "bucket": row % buckets, "group": group, "text": np.arange(len(some)), "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"), "n_tokens": ends - begin,
                    "n_known": sums(text, numbers >= 0).astype(np.int64),
                    "score": sums(text, np.log10(frequent.n[numbers] + 1.0)),
                    "gain": sums(text, word_gain[numbers]) + sums(owner, value)}))
                rare = numbers < 0
                code = np.concatenate([strings[~found], codes[rare]])
                word = np.arange(len(code)) >= len(code) - rare.sum()
                order = np.lexsort((code, word, code % np.uint64(buckets)))
                code, word = code[order], word[order]
                first = np.append(True, (code[1:] != code[:-1]) | (word[1:] != word[:-1]))[:len(code)]
                del strings
                for packed in _packed((code % np.uint64(buckets)).astype(np.int32), buckets, code=code, word=word, first=first,
                                      texts=np.concatenate([owner[~found], text[rare]])[order].astype(np.uint16)):
                    yield filled(_asked_once(packed).append_column("group", pa.array(row[:1])))

    return score


#: Texts of a group are numbered with 16 bits.
GROUP_TEXTS = 1 << 16


def _slices(batches):
    for batch in batches:
        for k in range(0, batch.num_rows, GROUP_TEXTS):
            yield batch.slice(k, GROUP_TEXTS)


def _asked_schema(doc_id: pa.DataType) -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), *_kept_schema(doc_id), ("code", pa.binary())])


def _kept_schema(doc_id: pa.DataType) -> pa.Schema:
    """Rows of texts have all but the last four columns, packed strings these."""
    return pa.schema([("group", pa.int64()), ("text", pa.int64()), ("doc_id", doc_id), ("held_out", pa.bool_()),
                      ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("score", pa.float64()), ("gain", pa.float64()),
                      ("texts", pa.binary()), ("first", pa.binary()), ("gains", pa.binary()), ("scores", pa.binary())])


def _with_schema(rows, schema: pa.Schema):
    """The rows with the schema's columns; absent ones are NULL."""
    return type(rows).from_arrays(
        [rows.column(f.name).cast(f.type) if f.name in rows.schema.names else pa.nulls(rows.num_rows, f.type)
         for f in schema], schema=schema)


def _asked_once(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Keep each code of a packed row once; ``n_known`` is the number of words."""
    code, word, first = (np.frombuffer(packed.column(name)[0].as_py(), dtype=t)
                         for name, t in (("code", np.uint64), ("word", bool), ("first", bool)))
    return pa.RecordBatch.from_pydict({
        "bucket": packed.column("bucket"), "texts": packed.column("texts"), "n_known": pa.array([int(word[first].sum())]),
        "code": pa.array([code[first].tobytes()], pa.binary()), "first": pa.array([np.packbits(first).tobytes()], pa.binary())})


def _values(codes: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted code is among the sorted codes, and its value or 0."""
    if not len(codes):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    found = codes[at] == wanted
    return found, np.where(found, values[at], 0.0)


def _look_up(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """Answer the codes of a bucket by their gains, and by the scores of the
    words among them; the rows of the texts stay as they are."""
    kept = pa.schema([f for f in asked.schema if f.name not in ("bucket", "code")])
    packed = pc.is_valid(asked.column("code"))
    out = [asked.filter(pc.invert(packed)).select(kept.names)]
    codes = tree.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    codes, gain, score = codes[order], *(tree.column(name).to_numpy()[order] for name in ("gain", "score"))
    asked = asked.filter(packed)
    for group, texts, first, words, code in zip(*(asked.column(n).to_pylist() for n in ("group", "texts", "first", "n_known", "code"))):
        code = np.frombuffer(code, dtype=np.uint64)
        out.append(_with_schema(pa.table({
            "group": [group], "texts": pa.array([texts], pa.binary()), "first": pa.array([first], pa.binary()),
            "gains": pa.array([_values(codes, gain, code)[1].tobytes()], pa.binary()),
            "scores": pa.array([_values(codes, score, code[len(code) - words:])[1].tobytes()], pa.binary())}), kept))
    return pa.concat_tables(out).cast(kept)


def _add_up(group: pa.Table) -> pa.Table:
    """Add the answers to the texts of a group."""
    packed = pc.is_valid(group.column("texts"))
    texts = group.filter(pc.invert(packed)).sort_by("text")
    sums = {name: texts.column(name).to_numpy().copy() for name in _SUMS}
    answers = group.filter(packed)
    for own, first, gains, scores in zip(*(answers.column(n).to_pylist() for n in ("texts", "first", "gains", "scores"))):
        own, gains, scores = np.frombuffer(own, dtype=np.uint16), np.frombuffer(gains), np.frombuffer(scores)
        place = np.cumsum(np.unpackbits(np.frombuffer(first, dtype=np.uint8), count=len(own))) - 1
        scores = np.append(np.zeros(len(gains) - len(scores)), scores)[place]
        add = lambda x: np.bincount(own, x, minlength=texts.num_rows)
        sums["gain"] += add(gains[place])
        sums["score"] += add(scores)
        sums["n_known"] += add(scores > 0).astype(np.int64)  # a known word occurs, so its score is above 0
    return pa.table({name: texts.column(name) for name in ("doc_id", "held_out", "n_tokens")} | sums)


def language_model_report(docs: DataFrame, trains: Column) -> DataFrame:
    """Per document: the log10 probability at the root alone (``base_score``)
    and by the whole tree (``score``), learned from the rows where ``trains``
    is true."""
    send = docs.sparkSession.sparkContext.broadcast
    training = docs.where(trains).select("text")
    counts = stored(training.mapInArrow(_count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = 1 + total // BUCKET_TOKENS
    often = counts.where(F.col("n") * FREQUENT >= total).toPandas()
    words = send(FrequentWords(dict(zip(map(bytes, often["word"]), often["n"].tolist())), total))
    tree = fit_suffix_tree(training, counts, total, distinct, words, buckets)
    often = tree.where((F.col("n") * FREQUENT >= total) & (F.col("gain") != 0)).select("code", "gain").toPandas()
    codes = often["code"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(codes)
    often = send((codes[order], often["gain"].to_numpy(dtype=float)[order]))

    rows = docs.select("doc_id", (~trains).alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
    kind = docs.schema["doc_id"].dataType
    score = _score_texts(to_arrow_type(kind), words, often, send(Bitmap(tree.where("n_known = 0"))), buckets)
    result = f"doc_id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, score double, gain double"
    kept = f"group long, text long, {result}, texts binary, first binary, gains binary, scores binary"
    asked = rows.mapInArrow(score, f"bucket int, {kept}, code binary")
    bucket = F.when(F.col("code") >= 0, F.col("code") % buckets).otherwise(
        (F.col("code") % buckets + (1 << 64) % buckets + buckets) % buckets).cast("int")
    found = (asked.groupBy("bucket").cogroup(tree.withColumn("bucket", bucket).groupBy("bucket"))
             .applyInArrow(_look_up, kept).groupBy("group").applyInArrow(_add_up, result))
    base = F.col("score") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        base.alias("base_score"), (base + F.col("gain") / math.log(10)).alias("score"))
