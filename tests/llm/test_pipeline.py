"""All stages of the corpus pipeline in a row."""

import random

import corpus_pipeline
from shoplake.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string, target string, copies string, leaks string, lang_pred string"


def written(spark, docs):
    folder = new_run_dir(spark, "test-pipeline")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_clean_texts_and_every_column(spark):
    """Made-up texts with nulls, repeated ids, a copy, and columns named like those that stages add."""
    rnd = random.Random(1)
    words = {"en": "the river and a house with many old trees near".split(), "de": "der Fluss und ein Haus mit vielen alten Bäumen".split()}
    item = "which wheel turns the mill at night. the seventh wheel by the bridge turns it then."
    own = (-7.0, "large", "none", "two", "no", "none")
    texts = [(i, " ".join(rnd.choices(words[lang], k=40)), lang, f"s{i % 2}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    texts += [(100, texts[0][1], "en", "s0"), (7, "the trees and the river and an old house near many trees", "en", "s1")]
    texts += [(None, "a house with the old river near many trees and the house", "en", None), (101, None, None, "s0"), (102, "12 34", None, "s0"), (103, f"{texts[2][1]} {item}", "en", "s0")]
    folder = written(spark, spark.createDataFrame([(*t, *own) for t in texts], SCHEMA))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "shard", "slot"]
    rows = got.collect()
    assert {tuple(r)[4:10] for r in rows} == {own}
    assert {r.doc_id for r in rows} <= {*range(60), None}
    assert {r.text for r in rows} <= {t[1] for t in texts}
    sizes = [sum(r.shard == s for r in rows) for s in range(corpus_pipeline.SHARDS)]
    assert rows and max(sizes) - min(sizes) <= 1

    empty = written(spark, spark.createDataFrame([], SCHEMA))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
