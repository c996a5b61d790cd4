"""Link near-duplicate texts that one-permutation MinHash finds, and confirm each link on the full sets.

One hash of each shingle serves all places of a text's sketch: its first bits
name a place, and the smallest hash of each place stays there. Places that get
none borrow that of the first filled place in an order of their own, so that two
texts agree on any place with the chance of their overlap. Texts that agree on
all places of some band share a bucket. A bucket gives each member one edge, to
the member that shares most, instead of all pairs. Only what these edges leave
in different groups is compared within buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import slices, stored
from shoplake.llm.shingling import mixed, overlap_reaches, parities, set_id, texts_of, word_shingles
from shoplake.operators.graph import connected_components

#: Words of a shingle.
SHINGLE = 4
#: Two texts link if ``PERCENT`` of their shingles' union is common to both.
PERCENT = 80
#: Bands and the places of each: a pair at 80 % shares no bucket once in 130,000 times, one at 50 % shares one in 5.
BANDS, ROWS = 64, 8
PLACES = BANDS * ROWS
#: Places on whose last bit two sketches may differ. At 80 % overlap 51 do on average; over 82 once in 100,000 times.
MOST_DIFFERENT = 82
#: Words of 64 parities, which tell sets of up to some thousand shingles apart far more sharply.
PARITY_WORDS = 16
#: Texts that one task compares with a text at most, and members of a bucket that meet in one task.
FAN, CELL = 128, 1024

_RANDOM = np.random.default_rng(7)
#: For each place, the rank of every other place as its lender, and the first few in that order.
_RANKS = np.argsort(_RANDOM.random((PLACES, PLACES)), axis=1).astype(np.int16)
_FIRST = np.argsort(_RANKS, axis=1)[:, :8].T.copy()
_SALT = _RANDOM.integers(0, 2**64, PLACES, dtype=np.uint64)


def places(own: np.ndarray) -> np.ndarray:
    """The sketch of a set of sorted hashes that is not empty."""
    edges = np.arange(PLACES, dtype=np.uint64) << np.uint64(64 - (PLACES - 1).bit_length())
    start = np.searchsorted(own, edges)
    filled = np.r_[start[1:], len(own)] > start
    lender = np.arange(PLACES)
    left = np.flatnonzero(~filled)
    for nth in _FIRST:
        found = filled[nth[left]]
        lender[left[found]] = nth[left[found]]
        left = left[~found]
    if len(left):
        of = np.flatnonzero(filled)
        lender[left] = of[_RANKS[left[:, None], of].argmin(1)]
    return own[start[lender]]


def buckets(sketch: np.ndarray) -> np.ndarray:
    """One number for each band, equal only if all its places are."""
    return mixed((mixed(sketch ^ _SALT)).reshape(BANDS, ROWS).sum(1)).view(np.int64)


def last_bits(sketch: np.ndarray) -> np.ndarray:
    """One bit of each place, as words of 64."""
    return np.packbits((mixed(sketch + _SALT) & np.uint64(1)).astype(bool)).view(np.int64)


def _describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of equal sets, a task gives buckets and bits once."""
    seen: set[int] = set()
    for part in slices(parts):
        rows = []
        for text in part["text"]:
            own = word_shingles(text, SHINGLE)
            key = set_id(own)
            sketch = places(own) if key is not None and key not in seen else None
            given = (None, None, None) if sketch is None else (buckets(sketch), last_bits(sketch), parities(own, PARITY_WORDS))
            rows.append((len(own), key, *given))
            if key is not None:
                seen.add(key)
        sizes, keys, found, bits, odd = zip(*rows, strict=True) if rows else ((), (), (), (), ())
        yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_shingles": sizes, "set_id": pd.array(keys, "Int64"), "buckets": found, "bits": bits, "odd": odd})


def _differing(a: str, b: str, words: int) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(words)), F.lit(0))


def _near(a: str, b: str) -> Column:
    """Whether sizes, parities and sketches of two sets, in structs ``a`` and ``b``, allow a link."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    alike = _differing(f"{a}.odd", f"{b}.odd", PARITY_WORDS) * (100 + PERCENT) <= (n_a + n_b) * (100 - PERCENT)
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT) & alike & (_differing(f"{a}.bits", f"{b}.bits", PLACES // 64) <= MOST_DIFFERENT)


def _compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between each text that leads its rows and those that follow it."""
    lead, own = None, np.zeros(0, np.uint64)
    for part in parts:
        found = []
        for src, dst, text in zip(part["src"], part["dst"], part["text"], strict=True):
            other = word_shingles(text, SHINGLE)
            if set_id(other) != dst:  # another text under the same id
                continue
            if src == dst:
                lead, own = src, other
            elif src == lead and overlap_reaches(own, other, PERCENT):
                found.append((src, dst))
        yield pd.DataFrame(found, columns=["src", "dst"]).astype("int64")


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (src, dst) of sets whose full sets overlap enough.

    ``sets`` names one document of each set. A set with many pairs is compared in several tasks.
    """
    fans = pairs.groupBy("src").agg(F.ceil(F.count("*") / FAN).cast("int").alias("fans"))
    others = pairs.join(fans, "src").select("src", F.pmod(F.xxhash64("dst"), "fans").cast("int").alias("fan"), "dst")
    leads = fans.select("src", F.explode(F.sequence(F.lit(0), F.col("fans") - 1)).alias("fan"), F.col("src").alias("dst"))
    wanted = others.unionByName(leads).join(sets.select(F.col("set_id").alias("dst"), F.col("first").alias("doc_id")), "dst")
    wanted = stored(wanted.select("doc_id", "src", "fan", "dst"), "minhash-compared")
    rows = texts_of(docs, wanted).join(wanted, "doc_id").select("src", "fan", "dst", "text")
    rows = rows.repartition("src", "fan").sortWithinPartitions("src", "fan", F.col("src") != F.col("dst"))
    return stored(rows.select("src", "dst", "text").mapInPandas(_compare, "src long, dst long"), "minhash-links")


def star_edges(members: DataFrame) -> DataFrame:
    """One edge (src, dst) for each member of a bucket but its center, the set that shares buckets with most others.

    Edited copies differ more from each other than from what they were made of,
    which is why the center isn't just any member.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    weights = members.join(sizes, "bucket").groupBy("set_id").agg(F.sum("n").alias("weight"))
    weighed = members.join(weights, "set_id")
    centers = weighed.groupBy("bucket").agg(F.max(F.struct("weight", "set_id")).alias("center"))
    return weighed.join(centers, "bucket").select(F.col("center.set_id").alias("src"), F.col("set_id").alias("dst")).filter("src != dst").distinct()


def pairs_apart(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (src, dst) that share a bucket, may link by their sketches, and are in different groups.

    Only buckets with several groups count. A large one is cut into cells of
    bounded size, each of which meets each other one in a task of its own; the
    join gives out only pairs that may link.
    """
    told = members.join(groups, "set_id", "left").select("bucket", "set_id", F.coalesce("group", "set_id").alias("group"))
    told = stored(told, "minhash-members")
    several = told.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    rows = told.join(several.filter("least != most").select("bucket", "cells"), "bucket")
    rows = rows.join(sets.select("set_id", F.struct(F.col("n_shingles").alias("n"), "bits", "odd").alias("own")), "set_id")
    rows = stored(rows.withColumn("cell", F.pmod(F.xxhash64("set_id"), "cells").cast("int")), "minhash-apart")
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    a = rows.select("bucket", F.col("cell").alias("i"), every.alias("j"), F.col("set_id").alias("src"), F.col("group").alias("group_a"), F.col("own").alias("a"))
    b = rows.select("bucket", every.alias("i"), F.col("cell").alias("j"), F.col("set_id").alias("dst"), F.col("group").alias("group_b"), F.col("own").alias("b"))
    return a.join(b, ["bucket", "i", "j"]).filter((F.col("src") < F.col("dst")) & (F.col("group_a") != F.col("group_b")) & _near("a", "b")).select("src", "dst").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a row can reach by links, and
    ``kept`` marks the row that bears it. Texts are compared whole; equal ones
    always link. A text without words links with nothing. A row without
    ``doc_id`` can join the component of an equal text only and isn't kept.
    Rows that repeat a kept row, id included, are kept as well. An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInPandas(_describe, "doc_id long, n_shingles long, set_id long, buckets array<long>, bits array<long>, odd array<long>"), "minhash-sketches")
    sets = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.max("bits").alias("bits"), F.max("odd").alias("odd"))
    sets = stored(sets, "minhash-sets")

    rows = described.select(F.explode("buckets").alias("bucket"), "set_id")
    shared = rows.groupBy("bucket").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).filter("least != most")
    members = stored(rows.join(shared.select("bucket"), "bucket", "left_semi").distinct(), "minhash-buckets")

    of_set = sets.select("set_id", F.struct(F.col("n_shingles").alias("n"), "bits", "odd").alias("own"))
    stars = stored(star_edges(members), "minhash-stars")
    near = stars.join(of_set.select(F.col("set_id").alias("src"), F.col("own").alias("a")), "src")
    near = near.join(of_set.select(F.col("set_id").alias("dst"), F.col("own").alias("b")), "dst").filter(_near("a", "b")).select("src", "dst")
    links = confirmed(stored(near, "minhash-candidates"), sets, texts)
    groups = _groups(links)

    rest = pairs_apart(members, groups, sets)
    known = stars.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    rest = stored(rest.join(known, ["src", "dst"], "left_anti"), "minhash-candidates")
    if not rest.isEmpty():
        groups = _groups(links.unionByName(confirmed(rest, sets, texts)))

    placed = sets.join(groups, "set_id", "left").select("set_id", "first", F.coalesce("group", "set_id").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component"))
    placed = placed.join(smallest, "group").select("set_id", "component")
    found = described.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def _groups(links: DataFrame) -> DataFrame:
    return stored(connected_components(links).select(F.col("node").alias("set_id"), F.col("label").alias("group")), "minhash-groups")
