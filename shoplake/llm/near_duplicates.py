"""Link near-duplicate texts by an exact Jaccard join over word shingles.

Signatures are those of a prefix filter over parts of sets. The domain of all
shingles is cut into as many parts as sets of one size band need; a set's
signatures are the contents of its parts. Two sets that differ in few shingles
must agree on some part that both count among their first, in an order common to
all sets. Sets that share a signature are then compared in full, so the links
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import discard, in_slices, small_batches, stored
from shoplake.llm.shingling import mixed, overlap_reaches, parities, set_id, texts_of, word_shingles
from shoplake.operators.graph import connected_components
from shoplake.session import new_run_dir

#: Words of a shingle.
SHINGLE = 5
#: Two sets link if ``PERCENT`` of their union is common to both.
PERCENT = 75
#: Shingles that this many texts of one batch hold are common; signatures of such shingles come last.
COMMON_TEXTS = 3
#: Frames of texts that make up such a batch.
COMMON_FRAMES = 16
#: Common shingles that are looked at, most frequent first. They only set the order of signatures, not what links.
COMMON_SHINGLES = 1 << 20
#: Parts of the domain for each shingle in which linked sets of a band can differ.
PARTS = 1.4
#: Sizes of the smaller set of a pair at which bands begin, each about ``BAND`` times the one before.
BAND = 1.6
_BANDS = np.array(list(accumulate(range(64), lambda size, _: max(size + 1, int(size * BAND)), initial=1)))
#: Texts that one task compares with a text at most.
FAN = 128
#: A signature is hot if so many sets of a sample, one of each ``HOT_SAMPLE``, have it; the most frequent ones count.
HOT_SAMPLE, HOT_SETS, HOT_SIGNATURES = 32, 64, 1 << 16
_BITS = 1 << 23
#: Bits of the sketch that rules out pairs without their texts, as words of 64 bits.
_SKETCH = 16


def shingles(text: str | None) -> np.ndarray:
    """The set of a text."""
    return word_shingles(text, SHINGLE)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    return overlap_reaches(a, b, PERCENT)


def sketch(own: np.ndarray) -> np.ndarray:
    return parities(own, _SKETCH)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets, in columns that end in ``a`` and ``b``, are near enough for a link."""
    n_a, n_b = F.col(f"n_{a}"), F.col(f"n_{b}")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"sketch_{a}")[i].bitwiseXOR(F.col(f"sketch_{b}")[i])) for i in range(_SKETCH)])
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT) & (differ * (100 + PERCENT) <= (n_a + n_b) * (100 - PERCENT))


def _with_sketch(rows: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """Add size and sketch of the set in column ``name``."""
    return rows.join(sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")), name)


def signatures(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The signatures of a set; sets that link share one.

    Linked sets differ in a third of the smaller one's shingles at most, and
    each difference spoils one part. So among a third and one of a set's parts,
    taken in an order that depends on their contents only, one is equal in both.
    Parts with many rare shingles come first: texts that have no more than a
    passage in common hardly ever agree on one of these.

    A pair meets in the band of its smaller set, so a set has signatures for its
    own band and for those of all smaller sets it can link with. Should a set
    fill too few parts, its single shingles serve as well: the first quarter in
    order meets that of any set it links with.
    """
    size = len(own)
    least = (PERCENT * size + 99) // 100
    weight = np.where(common[(own & np.uint64(_BITS - 1)).astype(np.int64)], 1, 8)
    content = mixed(own + np.uint64(1))
    first, last = np.searchsorted(_BANDS, [least, size], "right") - 1
    out = []
    for band in range(first, last + 1):
        most = (int(_BANDS[band + 1]) - 1) * (100 - PERCENT) // PERCENT
        need = min(size * (100 - PERCENT) // PERCENT, most) + 1
        part = (own >> np.uint64(32)) * np.uint64(int(PARTS * most) + 2) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        rank = np.uint64(255) - np.minimum(np.add.reduceat(weight, starts), 255).astype(np.uint64)
        found = mixed(np.add.reduceat(content, starts) + np.uint64(band)) >> np.uint64(8) | rank << np.uint64(56)
        if len(found) > need:
            found = np.partition(found, need - 1)[:need]
        elif len(found) < need:
            out.append(mixed(own[: size - least + 1]))
        out.append(found)
    return np.unique(np.concatenate(out)).view(np.int64)


def _common(texts: DataFrame) -> np.ndarray:
    """A table of bits: whether shingles with these last bits are common."""
    last = np.uint64(_BITS - 1)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while held := [shingles(t) for part in islice(parts, COMMON_FRAMES) for t in part["text"]]:
            seen = np.zeros(_BITS, np.uint8)  # counts shingles roughly, never too low, so that few are left to count exactly
            for own in held:
                at = own & last
                seen[at] += seen[at] < COMMON_TEXTS
            found, n = np.unique(np.concatenate([own[seen[own & last] >= COMMON_TEXTS] for own in held]), return_counts=True)
            yield pd.DataFrame({"shingle": found[n >= COMMON_TEXTS].view(np.int64), "texts": n[n >= COMMON_TEXTS]})

    out = pa.schema({"shingle": pa.int64(), "texts": pa.int64()})
    found = texts.mapInArrow(in_slices(count, out), "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    most = found.orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    bits = np.zeros(_BITS, bool)
    bits[most & (_BITS - 1)] = True
    return bits


def _describe(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, set_id, signatures, sketch); of equal sets, a task gives the last two once."""
    bits = texts.sparkSession.sparkContext.broadcast(np.packbits(common))

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(bits.value).astype(bool)
        seen: set[int] = set()
        for part in parts:
            rows = []
            for text in part["text"]:
                own = shingles(text)
                key = set_id(own)
                new = key is not None and key not in seen
                rows.append((len(own), key, signatures(own, known) if new else None, sketch(own) if new else None))
                if key is not None:
                    seen.add(key)
            sizes, keys, found, sketches = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_shingles": sizes, "set_id": pd.array(keys, "Int64"), "signatures": found, "sketch": sketches})

    numbers = pa.list_(pa.int64())
    out = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "signatures": numbers, "sketch": numbers})
    kind = "doc_id long, n_shingles long, set_id long, signatures array<long>, sketch array<long>"
    return texts.select("doc_id", "text").mapInArrow(in_slices(describe, out), kind)


def _compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of rows in order: each center, then the sets to compare it with."""
    center, own = None, np.zeros(0, np.uint64)
    for part in parts:
        found = []
        for a, b, text in zip(part["src"], part["dst"], part["text"], strict=True):
            if a == b or a == center:
                other = shingles(text)
                if set_id(other) != b:  # another text under the same id
                    continue
                if a == b:
                    center, own = a, other
                elif linked(own, other):
                    found.append((a, b))
        yield pd.DataFrame(found, columns=["src", "dst"]).astype("int64")


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (src, dst) of sets that link. A set with many pairs is compared in several tasks.

    ``sets`` has one document for each set. A text moves once to meet the list
    of its comparisons, and then once for each center it is compared with.
    """
    pairs = _with_sketch(_with_sketch(pairs, sets, "src"), sets, "dst").filter(_may_link("src", "dst"))
    pairs = stored(pairs.select("src", "dst"), "near-duplicate-compared")
    fans = pairs.groupBy("src").agg(F.ceil(F.count("*") / FAN).cast("int").alias("fans"))
    members = pairs.join(fans, "src").select("src", F.pmod(F.xxhash64("dst"), "fans").cast("int").alias("fan"), "dst")
    centers = fans.select("src", F.explode(F.sequence(F.lit(0), F.col("fans") - 1)).alias("fan"), F.col("src").alias("dst"))
    places = members.unionByName(centers).join(sets.select(F.col("set_id").alias("dst"), F.col("first").alias("doc_id")), "dst")
    places = stored(places.select("doc_id", "src", "fan", "dst"), "near-duplicate-places")
    rows = texts_of(docs, places).join(places, "doc_id").select("src", "fan", "dst", "text")
    rows = rows.repartition("src", "fan").sortWithinPartitions("src", "fan", F.col("src") != F.col("dst"))
    return rows.select("src", "dst", "text").mapInArrow(in_slices(_compare, pa.schema({"src": pa.int64(), "dst": pa.int64()})), "src long, dst long")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("label").alias("group"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (src, dst) in different groups, with ``own``, the group of dst."""
    pairs = pairs.join(groups.select(F.col("set_id").alias("src"), F.col("group").alias("center")), "src", "left")
    pairs = pairs.join(groups.select(F.col("set_id").alias("dst"), F.col("group").alias("own")), "dst", "left")
    return pairs.select("src", "dst", F.coalesce("own", "dst").alias("own"), F.coalesce("center", "src").alias("center")).filter("own != center").drop("center")


def _hot_signatures(rows: DataFrame) -> DataFrame:
    """At most ``HOT_SIGNATURES`` signatures that very many sets have, found from a sample of the sets."""
    sample = rows.filter(F.pmod(F.xxhash64("set_id", F.lit(5)), F.lit(HOT_SAMPLE)) == 0).distinct()
    return sample.groupBy("signature").count().filter(F.col("count") >= HOT_SETS).orderBy(F.desc("count"), "signature").limit(HOT_SIGNATURES).select("signature")


def _of_several_sets(rows: DataFrame) -> DataFrame:
    """The ``rows`` (signature, set_id) of signatures that more than one set has.

    All rows are shuffled once. Those of hot signatures, known to have many
    sets, stay out of it, so no task gets a large part of all rows.
    """
    hot = F.broadcast(stored(_hot_signatures(rows), "near-duplicate-hot"))
    of_one = Window.partitionBy("signature")
    rest = rows.join(hot, "signature", "left_anti").withColumn("least", F.min("set_id").over(of_one)).withColumn("most", F.max("set_id").over(of_one))
    return rest.filter("least != most").select("signature", "set_id").unionByName(rows.join(hot, "signature", "left_semi"))


def _once(shared: DataFrame) -> DataFrame:
    """The rows of one signature for each group of sets: signatures that the very same sets share pair up nothing new."""
    members = [F.count("*"), F.bit_xor(F.xxhash64("set_id")), F.bit_xor(F.xxhash64("set_id", F.lit(1)))]
    groups = shared.groupBy("signature").agg(F.struct(*[m.alias(f"m{i}") for i, m in enumerate(members)]).alias("members"))
    return shared.join(groups.groupBy("members").agg(F.min("signature").alias("signature")).select("signature"), "signature", "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``; the last is the smallest ``doc_id`` it can reach by links.

    Texts are compared whole. One without words links with nothing, and its
    component is its own id. Equal sets link, so copies share a component. A row
    without ``doc_id`` can join the component of an equal text only.
    """
    with small_batches(docs.sparkSession):
        return _near_duplicates(docs)


def _near_duplicates(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicate-sets")
    _describe(texts, _common(texts)).write.parquet(path)
    described = spark.read.parquet(path)
    sets = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch"))
    sets = stored(sets, "near-duplicate-distinct")
    shared = described.select(F.explode("signatures").alias("signature"), "set_id")
    shared = stored(_of_several_sets(shared), "near-duplicate-signatures")
    # Most signatures are in one set only; the table that holds them all is as large as the texts.
    described = stored(described.select("doc_id", "n_shingles", "set_id"), "near-duplicate-documents")
    discard(spark, path)
    shared = stored(_once(shared.distinct()), "near-duplicate-signatures")

    # The set that shares most is the center of each signature: edited copies differ more from each other than from what they were made of.
    sizes = shared.groupBy("signature").agg(F.count("*").alias("n"))
    weights = shared.join(sizes, "signature").groupBy("set_id").agg(F.sum("n").alias("weight"))
    weighed = stored(shared.join(weights, "set_id"), "near-duplicate-weights")
    centers = weighed.groupBy("signature").agg(F.max(F.struct("weight", "set_id")).alias("center"))
    stars = weighed.join(centers, "signature").filter("set_id != center.set_id").select("signature", F.col("set_id").alias("dst"), "center")
    stars = stored(stars, "near-duplicate-stars")

    # First each set is compared with one center, then with all others that are still in another group.
    tried = stored(stars.groupBy("dst").agg(F.max("center").alias("center")).select(F.col("center.set_id").alias("src"), "dst"), "near-duplicate-pairs")
    links = stored(_links(tried, sets, texts), "near-duplicate-links")
    groups = stored(_components(links), "near-duplicate-groups")
    stars = stars.select("signature", F.col("center.set_id").alias("src"), "dst")
    apart = _apart(stars.select("src", "dst").distinct(), groups)
    tried_next = stored(apart.select("src", "dst").join(tried, ["src", "dst"], "left_anti"), "near-duplicate-pairs")
    links = stored(links.unionByName(_links(tried_next, sets, texts)), "near-duplicate-links")
    groups = stored(_components(links), "near-duplicate-groups")

    # What no center links is compared with all sets of its signatures that are in other groups.
    lone = stars.join(stored(_apart(stars.select("src", "dst").distinct(), groups), "near-duplicate-apart"), ["src", "dst"]).select("signature", F.col("dst").alias("one"), "own").distinct()
    others = shared.join(lone.select("signature").distinct(), "signature").join(groups.withColumnRenamed("group", "other"), "set_id", "left")
    others = others.select("signature", F.col("set_id").alias("two"), F.coalesce("other", "set_id").alias("other"))
    lone, others = _with_sketch(lone, sets, "one"), _with_sketch(others, sets, "two")
    rest = lone.join(others, "signature").filter((F.col("own") != F.col("other")) & _may_link("one", "two"))
    rest = rest.select(F.least("one", "two").alias("src"), F.greatest("one", "two").alias("dst")).distinct()
    known = tried.unionByName(tried_next).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    more = stored(_links(rest.join(known, ["src", "dst"], "left_anti"), sets, texts), "near-duplicate-more")
    if not more.isEmpty():
        groups = stored(_components(links.unionByName(more)), "near-duplicate-groups")

    of_set = sets.join(groups, "set_id", "left").select("set_id", "first", F.coalesce("group", "set_id").alias("group"))
    smallest = of_set.groupBy("group").agg(F.min("first").alias("component"))
    of_set = of_set.join(smallest, "group").select("set_id", "component")
    found = described.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
