"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits, each set when more than half of the text's shingle
hashes have it set.  Documents whose fingerprints differ in at most ``radius``
bits link, and so do all copies of one fingerprint.

Equal fingerprints are one row.  Fingerprints are laid out in tiles by the
number of bits set in each slice of them.  Two fingerprints differ in at least
as many bits as these numbers do, so only tiles within the radius are compared;
all other pairs of tiles are skipped.  A comparison is an exclusive or and a bit
count over whole numpy blocks.  Crowded tiles are cut into blocks of bounded
size, and every block returns no more links than it has rows: a forest that
joins what its links join.

Odd input: texts without words have the fingerprint zero, which links like any
other; one with fewer words than a shingle is one shingle; NULL ids rank last.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.words import spaced_words, text_function, text_groups
from flightmart.operators import connected_components

SEED = 42
#: Fingerprints of one block, and pairs compared at once.
BLOCK, AT_ONCE = 1 << 16, 1 << 22
#: Slices that make a tile, by the number of different fingerprints: with 16
#: slices, a fingerprint meets one in two million others.
SLICES = ((10_000_000, 4), (1_000_000_000, 8), (1 << 63, 16))


def fingerprints(texts: list[str | None], shingle_words: int = 3) -> np.ndarray:
    """The fingerprint of every text."""
    out = []
    for group in text_groups(texts):
        shingles, size = [], []
        for text in group:
            words = spaced_words(text)
            runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words] * bool(words)
            before = len(shingles)
            shingles.extend(map(b" ".join, runs))
            size.append(len(shingles) - before)
        size = np.array(size)
        h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=len(shingles))
        own = np.zeros(len(group), dtype=np.uint64)
        some = size > 0
        if some.any():
            bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1)
            votes = np.add.reduceat(bits, (np.cumsum(size) - size)[some], axis=0, dtype=np.int64)
            own[some] = np.packbits(2 * votes > size[some, None], axis=1).view(np.uint64)[:, 0]
        out.append(own)
    return np.concatenate([*out, np.empty(0, dtype=np.uint64)])


def fingerprint(text, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""
    return text_function("bigint", pa.int64(), lambda texts: fingerprints(texts, shingle_words).view(np.int64))(text)


def tile_of(value: Column, slices: int) -> Column:
    """The number of bits set in every slice, each written in the slice's place."""
    width = 64 // slices
    count = lambda k: F.shiftleft(F.bit_count(F.shiftrightunsigned(value, k * width).bitwiseAND(F.lit((1 << width) - 1)))
                                  .cast("bigint"), k * width)
    tile = count(0)
    for k in range(1, slices):
        tile = tile.bitwiseOR(count(k))
    return tile


def tile_steps(slices: int, radius: int) -> list[int]:
    """What to add to a tile to reach itself and one half of the tiles within
    the radius; the other half reach it.  No sum names a tile out of range."""
    width, steps = 64 // slices, {(0,) * slices}
    for _ in range(radius):
        steps |= {s[:k] + (s[k] + d,) + s[k + 1:] for s, k, d in product(steps, range(slices), (-1, 1))}
    return [sum(d << (k * width) for k, d in enumerate(s)) for s in sorted(steps) if s >= (0,) * slices]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly what the links a-b join, fewer than they have ends."""
    ends, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[:len(a)], flat[len(a):]
    root = np.arange(len(ends))
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(len(ends)))
    return ends[moved], ends[root[moved]]


def near_pairs(members: np.ndarray, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the links between members and probes."""
    found = [(members[:0], members[:0])]
    step = max(1, AT_ONCE // max(1, len(members)))
    for k in range(0, len(probes), step):
        own = probes[k:k + step]
        differ = np.bitwise_count((members[:, None] ^ own).view(np.uint64))  # signed numbers count as absolute
        i, j = np.nonzero((differ <= radius) & (differ > 0))
        found.append(forest(members[i], own[j]))
    return forest(*(np.concatenate(x) for x in zip(*found)))


def _links_in_blocks(radius: int):
    """Go through rows sorted by block; a block may span Arrow batches."""
    def compare(batches):
        key, rows = None, []
        for batch in batches:
            values, probe = batch.column("fingerprint").to_numpy(), batch.column("probe").to_numpy(zero_copy_only=False)
            keys = np.stack([batch.column(c).to_numpy() for c in ("tile", "i", "j")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
                if begin < end and tuple(keys[begin]) != key:
                    yield from _links(rows, radius)
                    key, rows = tuple(keys[begin]), []
                rows.append((values[begin:end].copy(), probe[begin:end].copy()))
        yield from _links(rows, radius)
    return compare


def _links(rows: list[tuple[np.ndarray, np.ndarray]], radius: int):
    if rows:
        values, probe = (np.concatenate(x) for x in zip(*rows))
        a, b = near_pairs(values[~probe], values[probe], radius)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["src", "dst"])


def near_links(values: DataFrame, radius: int = 2, slices: int | None = None) -> DataFrame:
    """(src, dst): links that join all different ``fingerprint`` values within the radius.

    Every row goes to its own tile as a member, and as a probe to its own tile
    and half of those around it.  A tile with more rows than a block is dealt
    over blocks, each member meeting each probe in one of them.
    """
    if slices is None:
        n = values.count()
        slices = next(s for most, s in SLICES if n <= most)
    tiled = values.select("fingerprint", tile_of(F.col("fingerprint"), slices).alias("tile"))
    steps = F.explode(F.array(*[F.lit(s).cast("bigint") for s in tile_steps(slices, radius)]))
    probes = tiled.select("fingerprint", "tile", steps.alias("step")).select(
        "fingerprint", (F.col("tile") + F.col("step")).alias("tile"), F.lit(True).alias("probe"))
    size = tiled.groupBy("tile").agg(F.count("*").alias("members"))
    met = (probes.groupBy("tile").agg(F.count("*").alias("probes")).join(size, "tile")
           .select("tile", *[F.ceil(F.col(n) / BLOCK).cast("int").alias(n) for n in ("members", "probes")]))
    own = lambda n: F.pmod(F.xxhash64("fingerprint"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rows = tiled.withColumn("probe", F.lit(False)).unionByName(probes).join(met, "tile")
    dealt = rows.select("tile", "fingerprint", "probe", F.inline(F.when(
        F.col("probe"), F.transform(every("members"), lambda i: F.struct(i.alias("i"), own("probes").alias("j")))).otherwise(
        F.transform(every("probes"), lambda j: F.struct(own("members").alias("i"), j.alias("j"))))))
    return (dealt.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
            .mapInArrow(_links_in_blocks(radius), "src bigint, dst bigint"))


def simhash_report(docs: DataFrame, shingle_words: int = 3, radius: int = 2, slices: int | None = None) -> DataFrame:
    """Per document: its fingerprint, and the smallest id that links lead to."""
    rows = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    values = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "values")
    near = connected_components(stored(near_links(values, radius, slices), "near-links"))
    values = values.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = values.join(values.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return (rows.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
