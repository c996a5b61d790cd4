"""Near duplicates and vector search against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_near_duplicates
from shoplake.llm import near_duplicates as near
from shoplake.llm.common import in_slices
from shoplake.llm.vector_search import integer_vectors, top_k


def brute_components(texts):
    sets = {i: set(near.shingles(t).tolist()) for i, t in texts}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_brute_force(spark):
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rnd.choices(vocabulary, k=60)
    texts = []
    for size in (1, 3, 5, 6, 8, 12, 40, 100, 150, 400):
        first = rnd.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3, size // 40, size // 20):
            own = list(first)
            for _ in range(edits):
                own[rnd.randrange(size)] = rnd.choice(vocabulary)
            texts.append(" ".join(own).upper() if rnd.random() < 0.3 else "\n".join(own))
        texts.append(" ".join(passage + rnd.choices(vocabulary, k=size)))
    rows = list(enumerate([*texts, None, "", " "]))
    rnd.shuffle(rows)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert got == brute_components(rows)


def test_signatures_meet_for_all_linked_sets():
    rng = np.random.default_rng(9)
    common = np.zeros(near._BITS, bool)
    for size in [*range(1, 40), 63, 64, 65, 100, 127, 128, 700]:
        for _ in range(8):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            less = size - (75 * size + 99) // 100
            b = np.delete(a, rng.choice(len(a), less, replace=False))
            assert near.linked(a, b) and set(near.signatures(a, common)) & set(near.signatures(b, common))


def test_shared_signatures_are_found_and_hot_ones_are_not_gathered(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (3, 7), *[(9, i) for i in range(300)]], "signature long, set_id long")
    expected = sorted([(2, 5), (2, 6), *[(9, i) for i in range(300)]])
    assert near._hot_signatures(rows).count() == 0
    assert sorted(map(tuple, near._of_several_sets(rows).collect())) == expected
    monkeypatch.setattr(near, "HOT_SETS", 4)
    assert [r.signature for r in near._hot_signatures(rows).collect()] == [9]
    assert sorted(map(tuple, near._of_several_sets(rows).collect())) == expected


def test_sketches_differ_by_no_more_than_their_sets():
    rng = np.random.default_rng(11)
    for size, changes in ((1, 0), (1, 1), (30, 7), (300, 40), (300, 300), (9000, 2000)):
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        b = np.unique(np.r_[a[changes:], rng.integers(0, 2**64, changes, dtype=np.uint64)])
        bits = np.bitwise_count(near.sketch(a) ^ near.sketch(b)).sum()
        assert bits <= len(np.setxor1d(a, b)) and (bits > 0) == (changes > 0)


def test_odd_and_missing_documents(odd_docs, no_docs):
    got = near.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.n_shingles == 5} == {6}
    assert near.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up texts: repeated rows, rows without id, and two texts under one id."""
    a, b, c = ("the old mill by the river turns " + w for w in ("slowly in the summer", "fast when it rains", "no more since the war"))
    rows = [(5, a), (5, a), (None, a), (2, b), (7, b), (7, c), (None, "one text without id"), (None, "one text without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(5, a), (2, b), (7, c), (None, "one text without id")], key=str)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(30)]  # ties
    odd = [(900, None), (1000, [float("nan")] * 8), (1001, [None] * 8), (1100, [0.5]), (1200, [0.25]), (None, [1.0] * 8)]
    got = {}
    for r in top_k(integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")), "vec_id % 100 = 0", 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    sound = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in [*rows, *odd[3:5]]}
    expected = {}
    for q in (i for i in sound if i % 100 == 0):
        scores = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
        expected[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert {q: sorted(v) for q, v in got.items()} == expected
    assert top_k(integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")), "vec_id = 0").count() == 0


def test_slices_of_a_batch_keep_order_and_exact_numbers():
    """Made-up rows: an id beyond 2^53 stays exact beside a null, and no frame holds the whole batch."""
    ids, sizes = [(1 << 60) + 1, None, 3, 4, 5], []

    def work(frames):
        for frame in frames:
            sizes.append(len(frame))
            yield frame[["doc_id"]]

    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "text": list("abcde")})
    out = list(in_slices(work, pa.schema({"doc_id": pa.int64()}), rows=2)(iter([batch])))
    assert [x for b in out for x in b.column(0).to_pylist()] == ids
    assert sizes == [2, 2, 1]


def test_workers_get_texts_in_small_batches(spark, monkeypatch):
    class Seen(Exception):
        pass

    def largest(texts):
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
        raise Seen(max(r.n for r in sizes.collect()))

    monkeypatch.setattr(near, "_common", largest)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(setting)
    with pytest.raises(Seen, match="^2048$"):
        near.near_duplicates(spark.range(5000).coalesce(1).selectExpr("id as doc_id", "'a text' as text"))
    assert spark.conf.get(setting) == own
