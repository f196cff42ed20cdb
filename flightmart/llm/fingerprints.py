"""Document fingerprints by content-defined chunking.

A rolling gear hash over the last 32 bytes decides where chunks end, so an
insertion moves only the boundaries next to it.  Boundaries are normalised: a
strict mask up to the usual length, a loose one beyond it, and a hard end.  The
fingerprint is the sorted set of chunk digests with their lengths; how much of
one text another contains is the shared length over the first one's.

Odd input: a NULL or empty text has the empty fingerprint, which is contained
wholly in another empty one and not at all in others.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.llm.words import mix, text_function

SHORTEST, USUAL, LONGEST = 12, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 3
_GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
#: Hexadecimal digits of a chunk in a fingerprint: its digest, then its length.
DIGEST_DIGITS, LENGTH_DIGITS = 10, 2
_DIGITS = DIGEST_DIGITS + LENGTH_DIGITS


def boundaries(data: bytes) -> list[int]:
    """Where each chunk ends."""
    h = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for k in (1, 2, 4, 8, 16):  # sums over windows of 2, 4, ... 32 bytes
        h[k:] += h[:-k] << np.uint32(k)
    loose = np.flatnonzero(h >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = loose[h[loose] >> np.uint32(32 - STRICT_BITS) == 0].tolist()
    loose = loose.tolist()
    ends, start, size = [], 0, len(data)
    while start < size:
        end = min(start + LONGEST, size)
        k = bisect_left(strict, start + SHORTEST - 1)
        if k < len(strict) and strict[k] < min(start + USUAL, end):
            end = strict[k] + 1
        else:
            k = bisect_left(loose, start + USUAL)
            if k < len(loose) and loose[k] < end:
                end = loose[k] + 1
        ends.append(end)
        start = end
    return ends


def fingerprint_of(text: str | None) -> str:
    if not text:
        return ""
    data, start, chunks = text.encode("utf-8", "surrogatepass"), 0, set()
    for end in boundaries(data):
        digest = xxhash.xxh3_64_intdigest(data[start:end]) >> (64 - 4 * DIGEST_DIGITS)
        chunks.add(f"{digest:0{DIGEST_DIGITS}x}{end - start:0{LENGTH_DIGITS}x}")
        start = end
    return "".join(sorted(chunks))


def contained(first: str, second: str) -> float:
    """Share of the first fingerprint's length whose chunks the second has too."""
    if first == second:
        return 1.0
    a, b = ({x[i:i + _DIGITS] for i in range(0, len(x), _DIGITS)} for x in (first, second))
    length = lambda chunks: sum(int(c[DIGEST_DIGITS:], 16) for c in chunks)
    return length(a & b) / length(a) if a else 0.0


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column."""
    return text_function("string", pa.string(), lambda texts: [fingerprint_of(t) for t in texts])(text)


def containment(first: Column | str, second: Column | str) -> Column:
    """How much of the first fingerprint column the second contains, 0 to 1."""
    def compute(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([contained(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return F.arrow_udf(compute, "double")(first, second)
