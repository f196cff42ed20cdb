"""Near duplicates by HyperMinHash sketches, banding and exact checks.

A document is the set of its distinct word shingles; equal sets form a class
and only one copy of each goes on.  A sketch deals the shingles over buckets
and keeps, per bucket, the leading-zero count and some mantissa bits of the
smallest hash.  Sketches that agree on all registers of a band are candidates.

Pairs within a crowd of copies are never listed.  Every band group compares
its members with one leader, the member that meets most others; an estimate of
the similarity from the registers, corrected for chance agreement, spares most
hopeless comparisons of full sets.  A link may also join two members that are
both unlike the leader, so members outside the leader's component are then
compared with the rest of its group, block by block, inside the tasks.  Links
count only when the full shingle sets pass the threshold.

Odd input: a document without words has no shingles, links with nothing and is
its own component; one with fewer words than a shingle has its whole sequence
as its only shingle; repeated rows fall into one class; NULL ids rank last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.words import mix, shingle_sets, spaced_words, text_function, text_groups
from flightmart.operators import connected_components

#: A pair that shares 80 % of its shingles agrees on some band but for one case in 50,000.
BANDS, BAND_ROWS = 36, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 9
#: Chance that two unlike buckets agree: leading zeros agree in about a third
#: of the cases, and then all mantissa bits have to.
CHANCE_AGREEMENT = 2.0 ** -MANTISSA_BITS / 3
#: Per bucket, a random order of all buckets.
BORROWING = mix(np.arange(1, REGISTERS ** 2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)
#: Shingles of one block when a leader's group is compared with itself.
BLOCK_SHINGLES = 1 << 19

_SKETCH = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))])
SKETCH_TYPE = "struct<n_shingles: bigint, set_id: binary, bands: array<bigint>>"


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """The compressed sketches of sets of shingle hashes, one row each.

    An empty bucket takes the register of the filled bucket that comes first in
    its own order of buckets, so that short texts agree on a register as often
    as long ones of the same similarity.  The sketch of an empty set is 0.
    """
    out = np.zeros((len(sets), REGISTERS), dtype=np.int64)
    h = mix(np.concatenate([*sets, np.empty(0, dtype=np.uint64)]) ^ np.uint64(0x9E3779B97F4A7C15))
    both = (((h >> np.uint64(32)) % np.uint64(REGISTERS)) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    end = np.cumsum([len(s) for s in sets])
    for s, e in zip(sets, end):
        both[e - len(s):e].sort()
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = row * REGISTERS + (both >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.diff(place, prepend=-1))
    rank = (both[least] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    length = np.frexp(rank.astype(np.float64))[1]  # bits up to the leading one
    mantissa = ((rank << (33 - length)) & 0xFFFFFFFF) >> (32 - MANTISSA_BITS)
    out.reshape(-1)[place[least]] = ((33 - length) << MANTISSA_BITS) | mantissa
    for k in np.flatnonzero((out == 0).any(axis=1) & (out > 0).any(axis=1)):
        filled, empty = np.flatnonzero(out[k]), np.flatnonzero(out[k] == 0)
        out[k, empty] = out[k, filled[BORROWING[empty[:, None], filled].argmin(axis=1)]]
    return out


def band_keys(registers: np.ndarray) -> list[np.ndarray]:
    """Per sketch, one key for each band that has at least one filled register."""
    rows = registers.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return [own[some] for own, some in zip(key.view(np.int64), rows.any(axis=2))]


def _sets_of(texts, shingle_words: int):
    """(set id, shingles) of every text, in groups that fit in memory."""
    for group in text_groups(texts):
        sets = shingle_sets([spaced_words(text) for text in group], shingle_words)
        yield [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], sets


def _sketch(shingle_words: int):
    def compute(texts):
        out = []
        for ids, sets in _sets_of(texts, shingle_words):
            out += [{"n_shingles": len(s), "set_id": i, "bands": b}
                    for i, s, b in zip(ids, sets, band_keys(registers_of(sets)))]
        return out
    return text_function(SKETCH_TYPE, _SKETCH, compute)


_SET = pa.struct([("set_id", pa.binary()), ("registers", pa.list_(pa.int16())), ("shingles", pa.list_(pa.int64()))])
SET_TYPE = "struct<set_id: binary, registers: array<smallint>, shingles: array<bigint>>"


def _shingles(shingle_words: int):
    def compute(texts):
        return [{"set_id": i, "registers": r, "shingles": s.view(np.int64)}
                for ids, sets in _sets_of(texts, shingle_words)
                for i, r, s in zip(ids, registers_of(sets).astype(np.int16), sets)]
    return text_function(SET_TYPE, _SET, compute)


def _estimate(a, b):
    """Similarity by the share of filled registers that agree."""
    filled = F.aggregate(F.zip_with(a, b, lambda x, y: ((x > 0) | (y > 0)).cast("int")), F.lit(0), lambda s, x: s + x)
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: ((x > 0) & (x == y)).cast("int")), F.lit(0), lambda s, x: s + x)
    return filled, (equal / filled - CHANCE_AGREEMENT) / (1 - CHANCE_AGREEMENT)


def leader_pairs(classes: DataFrame) -> DataFrame:
    """(leader, set_id) for every class that shares a band with another one."""
    bands = classes.select(F.explode("bands").alias("band"), "set_id")
    crowds = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(bands.join(crowds, "band"), "bands")
    meets = shared.groupBy("set_id").agg(F.sum("size").alias("meets"))
    leaders = (shared.join(meets, "set_id").groupBy("band")
               .agg(F.max(F.struct("meets", "set_id"))["set_id"].alias("leader")))
    return shared.join(leaders, "band").where("leader != set_id").select("leader", "set_id").distinct()


def _links_in_block(rows: list[tuple], percent: int) -> set[tuple[bytes, bytes]]:
    """Compare the probes of a block with its members by posting lists; rows are
    (set_id, component, probe, shingles).  Returns pairs of linked components."""
    members, probes = [x for x in rows if not x[2]], [x for x in rows if x[2]]
    if not members or len({x[1] for x in rows}) < 2:
        return set()
    sizes = np.array([len(x[3]) for x in members])
    listed = np.concatenate([x[3] for x in members])
    order = np.argsort(listed, kind="stable")
    listed, owner = listed[order], np.repeat(np.arange(len(members)), sizes)[order]
    found = set()
    for _, own, _, shingles in probes:
        begin, end = np.searchsorted(listed, shingles, "left"), np.searchsorted(listed, shingles, "right")
        length = end - begin
        at = np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())
        common = np.bincount(owner[at], minlength=len(members))
        alike = 100 * common >= percent * (sizes + len(shingles) - common)
        found |= {(own, members[m][1]) for m in np.flatnonzero(alike) if members[m][1] != own}
    return found


def _links_in_blocks(percent: int):
    """Go through sorted rows block by block; a block may span Arrow batches."""
    def compare(batches):
        block, rows = None, []
        for batch in batches:
            found = set()
            names = [batch.column(c).to_pylist() for c in ("leader", "i", "j", "set_id", "component", "probe")]
            lists = batch.column("shingles")
            values, cut = lists.values.to_numpy(), lists.offsets.to_numpy()
            for k, (leader, i, j, set_id, component, probe) in enumerate(zip(*names)):
                if (leader, i, j) != block:
                    found |= _links_in_block(rows, percent)
                    block, rows = (leader, i, j), []
                rows.append((set_id, component, probe, values[cut[k]:cut[k + 1]]))
            yield _pairs(found)
        yield _pairs(_links_in_block(rows, percent))
    return compare


def _pairs(found: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)],
                                      names=["src", "dst"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents link when they share at least ``percent`` % of the shingles
    that either has; a component is named by its smallest id.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(docs.select("doc_id", _sketch(shingle_words)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    classes = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes")
    pairs = stored(leader_pairs(classes), "pairs")

    active = pairs.select("set_id").union(pairs.select("leader")).distinct().join(
        classes.select("set_id", "first_id"), "set_id")
    sets = stored(docs.join(active, docs["doc_id"].eqNullSafe(active["first_id"]))
                  .select("set_id", _shingles(shingle_words)("text").alias("s")).where("set_id = s.set_id")
                  .select("set_id", "s.registers", "s.shingles").dropDuplicates(["set_id"]), "sets")

    known = sets.select("set_id", "registers", F.size("shingles").alias("n_shingles"))
    filled, estimate = _estimate(F.col("a.registers"), F.col("b.registers"))
    least = percent / 100
    # Six standard deviations: a pair above the threshold practically never falls below this.
    hopeful = (pairs.join(known.alias("a"), "set_id")
               .join(known.withColumnRenamed("set_id", "leader").alias("b"), "leader")
               .where(100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
               .where(estimate >= least - 6 * F.sqrt(F.lit(least * (1 - least)) / filled))
               .select("leader", "set_id"))
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    full = sets.select("set_id", "shingles")
    links = (hopeful.join(full, "set_id")
             .join(sets.select(F.col("set_id").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
             .where(100 * common >= percent * (F.size("shingles") + F.size("leader_shingles") - common))
             .select(F.col("leader").alias("src"), F.col("set_id").alias("dst")))
    near = connected_components(stored(links, "links"))

    members = _with_component(pairs.union(pairs.select("leader", F.col("leader").alias("set_id")).distinct()), near)
    members = stored(members.join(classes.select("set_id", "n_shingles"), "set_id"), "members")
    more = connected_components(stored(_rest_of_groups(members, full, percent), "more-links"))

    component = (_with_component(classes.select("set_id", "first_id"), near)
                 .join(more.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component",
                       "left").select("set_id", "first_id", F.coalesce("wider", "component").alias("component")))
    named = component.join(component.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return (rows.select("doc_id", "n_shingles", "set_id").join(named.select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def _with_component(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``; a class without links is its own."""
    return classes.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def _rest_of_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that only members other than the leader show."""
    leaders = members.where("set_id = leader").select("leader", F.col("component").alias("leads"))
    members = members.join(leaders, "leader").withColumn("open", F.col("component") != F.col("leads"))
    blocks = lambda n: F.ceil(F.coalesce(F.sum(n), F.lit(0)) / BLOCK_SHINGLES).cast("int")
    groups = members.groupBy("leader").agg(
        F.count("*").alias("size"), blocks(F.col("n_shingles")).alias("member_blocks"),
        blocks(F.when(F.col("open"), F.col("n_shingles"))).alias("probe_blocks")).where("size > 2 and probe_blocks > 0")
    members = members.join(groups, "leader")
    own = lambda n: F.array(F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    deal = lambda rows, probe, i, j: (rows.select("leader", "set_id", "component", F.lit(probe).alias("probe"),
                                                  F.explode(i).alias("i"), "member_blocks", "probe_blocks")
                                      .withColumn("j", F.explode(j)).drop("member_blocks", "probe_blocks"))
    dealt = deal(members, False, own("member_blocks"), every("probe_blocks")).union(
        deal(members.where("open"), True, every("member_blocks"), own("probe_blocks")))
    return (dealt.join(sets, "set_id").repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
            .select("leader", "i", "j", "set_id", "component", "probe", "shingles")
            .mapInArrow(_links_in_blocks(percent), "src binary, dst binary").distinct())


def near_duplicate_report(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its set size, its component and whether it is the copy to keep."""
    found = near_duplicates(docs, shingle_words, percent)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
