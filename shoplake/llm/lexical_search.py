"""Rank documents for queries by their words, through an index in strata of equal length.

The score is BM25 in whole numbers. A document's length counts only through its
normaliser, so documents with the same one form a stratum. Within a stratum the
impact of a posting depends on nothing but how often the term occurs, and is
computed once for each such number. The largest impacts bound what a stratum can
give a query; strata are visited from the highest bound until none can change
the query's best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import plain_words, slices, stored

#: Bytes of query texts that are searched for at once, and so sent to all tasks; more take further passes.
QUERY_BYTES = 1 << 24
#: Documents of a stratum that are bounded together.
PIECE = 4096


def impact(tf: np.ndarray, normaliser: int) -> np.ndarray:
    """What a term adds for each unit of its weight, if a document holds it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * normaliser)


class Queries:
    """The terms of some queries: a number for each, and for each query its terms with their repeats."""

    def __init__(self, items: list[tuple[int, str]]):
        self.term_ids: dict[bytes, int] = {}
        self.ids, starts, terms, repeats = [], [], [], []
        for item, text in items:
            if own := Counter(plain_words(text)):
                self.ids.append(item)
                starts.append(len(terms))
                terms += [self.term_ids.setdefault(w, len(self.term_ids)) for w in own]
                repeats += own.values()
        self.starts, self.terms, self.repeats = (np.array(x, np.int64) for x in (starts, terms, repeats))
        self.ends = np.r_[self.starts[1:], len(terms)].astype(np.int64)
        self.weights = np.zeros(len(terms), np.int64)

    def weigh(self, held: dict[int, int], documents: int) -> None:
        """Set the terms' weights from the number of documents that hold each."""
        of_term = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(self.term_ids))]
        self.weights = np.array(of_term, np.int64)[self.terms] * self.repeats


class Stratum:
    """Postings of documents with one normaliser: by term, then from the most occurrences."""

    def __init__(self, normaliser: int, doc_ids: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        self.doc_ids = doc_ids
        term, tf = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.int64)
        order = np.lexsort((-tf, term))
        term, tf = term[order], tf[order]
        self.docs = np.repeat(np.arange(len(doc_ids)), [len(t) for t in terms])[order]
        kinds, kind = np.unique(tf, return_inverse=True)
        self.impacts = impact(kinds, normaliser)[kind]
        self.terms, self.starts = np.unique(term, return_index=True)
        self.ends = np.r_[self.starts[1:], len(term)]

    def bounds(self, queries: Queries) -> np.ndarray:
        """The most that any document here can score, for each query."""
        most = np.zeros(len(queries.term_ids), np.int64)
        most[self.terms] = self.impacts[self.starts]
        return np.add.reduceat(queries.weights * most[queries.terms], queries.starts)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every document."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        at, weights = at[held], weights[held]
        sizes = self.ends[at] - self.starts[at]
        posting = np.arange(sizes.sum()) + np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(out, self.docs[posting], self.impacts[posting] * np.repeat(weights, sizes))
        return out


def _strata(part: pd.DataFrame) -> Iterator[Stratum]:
    """The strata of rows that are in order of their normaliser."""
    m = part["normaliser"].to_numpy(np.int64)
    doc_ids, terms, counts = part["doc_id"].to_numpy(np.int64), part["terms"].tolist(), part["counts"].tolist()
    edges = np.r_[0, np.flatnonzero(m[1:] != m[:-1]) + 1, len(m)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        for at in range(start, end, PIECE):
            to = min(end, at + PIECE)
            yield Stratum(int(m[at]), doc_ids[at:to], terms[at:to], counts[at:to])


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        self.least = np.ones(len(queries.ids), np.int64)  # a score below it can't enter

    def visit(self, strata: list[Stratum]) -> None:
        bounds = np.array([s.bounds(self.queries) for s in strata])
        for q, order in enumerate(np.argsort(-bounds, axis=0, kind="stable").T):
            own = slice(self.queries.starts[q], self.queries.ends[q])
            for s in order:
                if bounds[s, q] < self.least[q]:
                    break
                scores = strata[s].scores(self.queries.terms[own], self.queries.weights[own])
                good = np.flatnonzero(scores >= self.least[q])
                if len(good):
                    self._add(q, strata[s].doc_ids[good], scores[good])

    def _add(self, q: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.r_[self.found[q][0], doc_ids], np.r_[self.found[q][1], scores]
        first = np.lexsort((doc_ids, -scores))[: self.k]
        self.found[q] = doc_ids[first], scores[first]
        if len(first) == self.k:
            self.least[q] = self.found[q][1][-1]


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every query."""
    sc = docs.sparkSession.sparkContext
    sent = sc.broadcast(queries.term_ids)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(parts):
            rows = []
            for text in part["text"]:
                words = plain_words(text)
                ids = np.fromiter(map(sent.value.get, words, repeat(-1)), np.int32, len(words))
                terms, counts = np.unique(ids[ids >= 0], return_counts=True)
                rows.append((len(words), terms, counts.astype(np.int32)))
            lengths, terms, counts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "length": lengths, "terms": terms, "counts": counts})

    forward = stored(docs.select("doc_id", "text").mapInPandas(read, "doc_id long, length long, terms array<int>, counts array<int>"), "lexical-documents")

    def held(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(sent.value), np.int64)
        for part in parts:
            if len(part):
                total += np.bincount(np.concatenate(part["terms"].tolist()), minlength=len(total))
        terms = np.flatnonzero(total)
        yield pd.DataFrame({"term": terms, "n": total[terms]})

    figures = forward.filter("length > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(1)).alias("words")).collect()[0]
    counts = forward.select("terms").mapInPandas(held, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    queries.weigh({r["term"]: r["n"] for r in counts.collect()}, figures["documents"])
    weighed = sc.broadcast(queries)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(weighed.value, k)
        for part in parts:
            if len(part):
                best.visit(list(_strata(part)))
        for item, (doc_ids, scores) in zip(weighed.value.ids, best.found, strict=True):
            if len(doc_ids):
                yield pd.DataFrame({"item_id": item, "doc_id": doc_ids, "score": scores})

    normaliser = F.expr(f"75 + (25 * length * {figures['documents']}L) div {figures['words']}L")
    indexed = forward.filter("doc_id is not null and size(terms) > 0").select("doc_id", normaliser.alias("normaliser"), "terms", "counts")
    indexed = indexed.repartitionByRange("normaliser", "doc_id").sortWithinPartitions("normaliser", "doc_id")
    return indexed.mapInPandas(search, "item_id long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score), ties to the smaller ``doc_id``.

    Only scores above 0 count, so an item can have fewer documents or none. Texts
    count whole; a null one has no words. Documents without id count in the
    corpus's figures, but aren't ranked; repeated rows are ranked each. Items
    without id or words find nothing, and of items with one id, that whose text
    sorts last counts. Without documents or items the result is empty.
    """
    texts = items.filter("item_id is not null and text is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    passes = math.ceil(size / QUERY_BYTES)
    schema = "item_id long, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for n in range(passes):
        queries = Queries([(r["item_id"], r["text"]) for r in texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()])
        if queries.ids:
            found = found.unionByName(stored(_search(docs, queries, k), "lexical-found"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
