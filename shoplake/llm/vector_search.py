"""Exact top-k search by inner product over integer vectors.

Vectors that lie in similar directions stand together in blocks. A block keeps
the largest and smallest value of each component, which bound any query's score
in it. A query goes through blocks by falling bound and stops where no block
can reach its k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import stored

#: Rows of a block.
BLOCK = 128
#: Queries searched for at once; they are sent to all tasks. More queries take further passes.
QUERIES = 8192
#: Vectors that give each query its first lower bound.
PROBES = 2048


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where these hold every sum, else in integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return np.rint(a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**52 else a @ b


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return at[np.lexsort((ids[at], -scores[at]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of each query's best rows in ``blocks`` that reach its ``floor``."""
    high = np.stack([values.max(axis=0) for _, values in blocks])
    low = np.stack([values.min(axis=0) for _, values in blocks])
    bounds = _dot(np.maximum(queries, 0), high.T) + _dot(np.minimum(queries, 0), low.T)
    order = np.argsort(-bounds, axis=1, kind="stable")
    ids = [np.zeros(0, np.int64)] * len(queries)
    scores = [np.zeros(0, np.int64)] * len(queries)
    floor = floor.copy()
    live = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = order[live, turn]
        reach = bounds[live, block] >= floor[live]
        live, block = live[reach], block[reach]
        if not len(live):
            break
        for b in np.unique(block):
            own = live[block == b]
            block_ids, values = blocks[b]
            for q, found in zip(own, _dot(queries[own], values.T), strict=True):
                at = np.flatnonzero((found >= floor[q]) & (block_ids != query_ids[q]))
                if len(at):
                    all_ids, all_scores = np.r_[ids[q], block_ids[at]], np.r_[scores[q], found[at]]
                    best = _best(all_scores, all_ids, k)
                    ids[q], scores[q] = all_ids[best], all_scores[best]
                    if len(best) == k:
                        floor[q] = max(floor[q], scores[q][-1])
    for q in range(len(queries)):
        if len(ids[q]):
            yield q, ids[q], scores[q]


def _searcher(queries: Broadcast, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, values, floor = queries.value
        for part in parts:
            if not len(part):
                continue
            rows = np.stack(part["values"].to_numpy()).astype(np.int64)
            ids = part["vec_id"].to_numpy()
            blocks = [(ids[at : at + BLOCK], rows[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
            for q, found, scores in search_blocks(values, query_ids, floor, blocks, k):
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": found, "score": scores})

    return search


def integer_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """(vec_id, values): each component x as floor(scale * x); vectors that are null or hold null or non-finite components are left out."""
    x = F.col(column)
    sound = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.filter(sound & F.col("vec_id").isNotNull()).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("values"))


def top_k(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, values) where ``is_query`` holds, its ``k`` best other rows.

    Scores are integer inner products; ties go to the smaller ``vec_id``. Rows
    with the query's own id are no candidates, and vectors are compared with
    those of their own length only. A query with fewer candidates returns all;
    without queries the result is empty.
    """
    spark = vectors.sparkSession
    planes = np.random.default_rng(1).normal(size=(12, 4096))

    # Signs of a few random projections, so that neighbours in order point in similar directions.
    @F.pandas_udf("int")
    def direction(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in parts:
            lengths = values.map(len).to_numpy()
            ways = np.zeros(len(values), np.int32)
            for n in np.unique(lengths):
                at = lengths == n
                ways[at] = (np.stack(values[at].to_numpy()).astype(float) @ planes[:, np.arange(n) % 4096].T > 0) @ (1 << np.arange(12))
            yield pd.Series(ways)

    ordered = vectors.withColumn("length", F.size("values")).filter("length > 0").withColumn("way", direction("values"))
    ordered = stored(ordered, "vector-search").repartitionByRange("length", "way", "vec_id").sortWithinPartitions("length", "way", "vec_id")
    ordered = stored(ordered, "vector-blocks")
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for r in ordered.filter(is_query).groupBy("length").count().collect():
        rows = ordered.filter(F.col("length") == r["length"])
        probes = rows.orderBy(F.xxhash64("vec_id")).limit(PROBES).toPandas()
        passes = math.ceil(r["count"] / QUERIES)
        for i in range(passes):
            own = rows.filter(is_query).filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toPandas().drop_duplicates("vec_id")
            if not len(own):
                continue
            values, ids = np.stack(own["values"].to_numpy()).astype(np.int64), own["vec_id"].to_numpy()
            floor = np.full(len(ids), np.iinfo(np.int64).min)
            near = _dot(values, np.stack(probes["values"].to_numpy()).astype(np.int64).T)
            for q, line in enumerate(near):
                others = line[probes["vec_id"].to_numpy() != ids[q]]
                if len(others) >= k:
                    floor[q] = np.partition(others, -k)[-k]
            queries = spark.sparkContext.broadcast((ids, values, floor))
            found = found.union(rows.select("vec_id", "values").mapInPandas(_searcher(queries, k), found.schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
