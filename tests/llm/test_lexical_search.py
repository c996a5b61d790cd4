"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import pytest

from shoplake.llm import lexical_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    out = {}
    for item, text in items:
        scored = []
        for i, own in held:
            m, score = 75 + 25 * sum(own.values()) * len(held) // total, 0
            for w in terms(text):
                if own[w]:
                    df = sum(w in c for _, c in held)
                    score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (1_000_000_000 * own[w] // (1000 * own[w] + 12 * m))
            if score > 0 and i is not None:
                scored.append((-score, i))
        out |= {(item, n + 1): (i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("query_bytes", [1 << 24, 200])
def test_equals_scoring_every_document(spark, odd_docs, monkeypatch, query_bytes):
    """Made-up words; ties, repeated rows, common words, and queries in one pass or several."""
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "PIECE", 16)
    rnd = random.Random(6)
    vocabulary = [f"W{i}" if i % 2 else f"é{i}" for i in range(80)]
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs += [(100 + i, ", ".join(rnd.choices(vocabulary, range(1, 81), k=rnd.choice((3, 10, 10, 60))))) for i in range(300)]
    docs += [(i + 1000, t) for i, t in docs[20:60]]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.choice((1, 5, 30))))) for i in range(12)]
    items += [(50, "the same text"), (51, "unheard"), (52, ""), (53, "word word")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*items, (54, None), (None, "w1")], "item_id long, text string")
    got = lexical_search.top_documents(frame, benchmark, k=7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == ranking(docs, items, 7)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_without_documents_or_queries(no_docs, odd_docs):
    items = no_docs.selectExpr("doc_id as item_id", "text")
    assert lexical_search.top_documents(odd_docs, items).count() == 0
    assert lexical_search.top_documents(no_docs, odd_docs.selectExpr("doc_id as item_id", "text")).count() == 0
