"""The filter audit against a loop that runs every order of the filters over every text."""

import random
import re
from itertools import permutations

from shoplake.llm import filter_audit


def failures(docs):
    """What each (doc_id, source, text) fails."""
    out = []
    for doc_id, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = set()
        if len(words) < 50:
            bad.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            bad.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            bad.add("C")
        if re.search(r"[#$%&*|]", text):
            bad.add("D")
        if any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, _, t in docs):
            bad.add("E")
        out.append(bad)
    return out


def audit(docs, marks):
    failing, expected = failures(docs), {}
    for part in {s or "" for _, s, _ in docs}:
        rows = [(i, bad) for (i, s, _), bad in zip(docs, failing, strict=True) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                failed = [r for r in rows if name in r[1]]
                left = [r for r in left if name not in r[1]]
                lost = [sum(marks.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                expected[part, "".join(order), step] = [len(left), len(gone), len(failed) - len(gone), sum(r[1] == {name} for r in rows), *lost]
    return expected


def test_equals_a_loop_over_all_orders(spark, odd_docs):
    """Made-up texts that fail one, several or no filter, with copies and nulls."""
    rnd = random.Random(4)
    docs = [(r.doc_id, r.source, r.text) for r in odd_docs.collect()]
    for i in range(20, 120):
        words = [f"w{rnd.randrange(rnd.choice((20, 900)))}" for _ in range(rnd.choice((10, 49, 50, 80)))]
        text = " ".join(words) + rnd.choice(("", "", " #", " " + "X" * 30))
        docs.append((i, rnd.choice(("s0", "s1", None)), text))
        if rnd.random() < 0.3:
            docs.append((i + 1000, "s2", text))
    marks = {i: (rnd.choice((0, 1, None)), rnd.choice((0, 1))) for i, *_ in docs if i and i % 3}
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    labels = spark.createDataFrame([(i, a, b) for i, (a, b) in marks.items()], "doc_id long, good int, toxic int")
    rows = filter_audit.text_failures(frame).join(labels, "doc_id", "left")
    got = filter_audit.audit_filters(rows, filter_audit.TEXT_FILTERS, ["good", "toxic"]).collect()
    expected = audit(docs, marks)
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] for r in got} == expected
    for r in got:
        name = r.filter_order[r.step - 1]
        assert r.shapley == sum(v[1] for (part, order, step), v in expected.items() if part == r.part and order[step - 1] == name)


def test_no_documents(no_docs):
    rows = filter_audit.text_failures(no_docs)
    assert filter_audit.audit_filters(rows, filter_audit.TEXT_FILTERS, []).count() == 0
