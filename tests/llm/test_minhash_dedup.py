"""MinHash components against a comparison of all texts."""

import random

import numpy as np

from shoplake.llm import minhash_dedup as minhash
from shoplake.llm.shingling import overlap_reaches, word_shingles


def components(texts):
    sets = {i: word_shingles(t, 4) for i, t in texts}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and overlap_reaches(sets[a], sets[b], 80)]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_a_comparison_of_all(spark, monkeypatch):
    """Made-up texts of many lengths, each with edited copies; chains of edits, and texts with one passage in common."""
    monkeypatch.setattr(minhash, "CELL", 8)
    monkeypatch.setattr(minhash, "FAN", 4)
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = rnd.choices(vocabulary, k=50)
    texts = []
    for size in (1, 2, 4, 5, 9, 20, 60, 150, 400):
        first = rnd.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, size // 50, size // 30):
            own = list(first)
            for _ in range(edits):
                own[rnd.randrange(size)] = rnd.choice(vocabulary)
            texts.append(" ".join(own).upper() if rnd.random() < 0.3 else "\n".join(own))
            first = own if edits == 1 else first
        texts.append(" ".join(passage + rnd.choices(vocabulary, k=max(1, size // 8))))
    rows = list(enumerate([*texts, None, "", " "]))
    rnd.shuffle(rows)
    got = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = components(rows)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id for r in got if r.kept} == {i for i, c in expected.items() if i == c}
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(word_shingles(t, 4)) for i, t in rows}


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    for size in (5, 40, 500, 5000):
        agree, bits = [], []
        for _ in range(60):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            b = np.delete(a, rng.choice(size, size // 5, replace=False))
            one, two = minhash.places(a), minhash.places(b)
            agree.append((one == two).mean())
            bits.append(np.bitwise_count((minhash.last_bits(one) ^ minhash.last_bits(two)).view(np.uint64)).sum())
        assert abs(np.mean(agree) - 0.8) < 0.02
        assert max(bits) <= minhash.MOST_DIFFERENT


def test_odd_and_missing_documents(odd_docs, no_docs):
    got = minhash.near_copies(odd_docs).collect()
    assert len(got) == odd_docs.count()
    same = [r for r in got if r.n_shingles == 6 and r.component_id == 6]
    assert len(same) == 4 and sum(r.kept for r in same) == 3
    assert all(r.component_id == r.doc_id for r in got if r.n_shingles == 0)
    assert minhash.near_copies(no_docs).count() == 0
