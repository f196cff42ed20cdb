"""Words of a text as UTF-8 bytes, and their 64-bit hashes.

Both ways to cut lower-case only A-Z and treat every non-ASCII character as
part of a word, so they work on bytes: one translation and one split per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; NULL has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; NULL has none."""
    return text.encode("utf-8", "surrogatepass").translate(_ALPHANUMERIC).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    """The distinct values of a sorted array."""
    first = np.empty(len(sorted_values), dtype=bool)
    first[:1] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=first[1:])
    return sorted_values[first]


def shingle_sets(texts: list[list[bytes]], size: int) -> list[np.ndarray]:
    """Per text, given as its words, the sorted distinct hashes of its runs of
    ``size`` words; a shorter text is one shingle, a text without words has none."""
    h = hash_words([word for words in texts for word in words])
    runs = np.full(max(0, len(h) - size + 1), size, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs + h[k:k + len(runs)])
    out, begin = [], 0
    for words in texts:
        n = len(words)
        if n >= size:
            own = np.sort(runs[begin:begin + n - size + 1])
        else:
            own = np.full(min(n, 1), n, dtype=np.uint64)
            for k in range(n):
                own = mix(own + h[begin + k])
        out.append(distinct(own))
        begin += n
    return out


def text_groups(texts: list[str | None], chars: int = 4_000_000):
    """Whole texts in groups of some million characters, which bounds memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def text_function(returns: str, arrow_type, compute):
    """A column function over texts.

    ``compute`` takes a list of texts (NULLs included) and returns one value
    per text, a dict for a struct; it runs once per Arrow batch.
    """
    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.array(compute(texts.to_pylist()), type=arrow_type)

    return F.arrow_udf(over_batch, returns)
