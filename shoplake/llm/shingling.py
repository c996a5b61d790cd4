"""Sets of word shingles, and the texts they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each wanted document in the table that rules out others, and the most bits it has.
_BITS_EACH, _MOST_BITS = 16, 1 << 27

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly; equal ones stay equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def word_shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; the whole sequence of a text with fewer words.

    Words end at ASCII white space, and ASCII letters count as lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * _ODD + hashed[i : i + len(out)]
    return np.unique(mixed(out))


def set_id(own: np.ndarray) -> int | None:
    """One number for equal sets, None for the empty set."""
    return int(mixed(mixed(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None


def parities(own: np.ndarray, words: int) -> np.ndarray:
    """For each bit of ``words`` 64-bit words, whether an odd number of hashes falls there.

    A hash that only one of two sets has turns one bit, so sets differ in at
    least as many hashes as their parities differ in bits.
    """
    odd = np.bincount((own >> np.uint64(32)) * np.uint64(64 * words) >> np.uint64(32), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``percent`` of the union of two sorted sets is common to both."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a) or 100 * len(a) < percent * len(b):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[at] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents that ``wanted`` names, and of few others.

    A table of bits, sized by their number, rules most others out before any
    text moves. Beyond some eight million wanted documents it stops growing and
    lets more pass; a join must follow in any case.
    """
    size = min(_MOST_BITS, 1 << (max(1 << 16, _BITS_EACH * wanted.count()) - 1).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = wanted.select(place.alias("place")).groupBy(F.expr("cast(place div 64 as int)").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(size // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def known(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for places in parts:
            at = places.to_numpy(np.int64)
            yield pd.Series((sent.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return docs.filter("doc_id is not null").filter(known(place)).select("doc_id", "text")
