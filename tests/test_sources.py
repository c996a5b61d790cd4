"""Readers of files on storage (all inputs made up for the tests)."""

import json

from shoplake.plans.runlog import flatten_run_results
from shoplake.plans.store import TableStore, publish_table
from shoplake.session import new_run_dir
from shoplake.sources import landing_csv as lc
from shoplake.sources.run_results_json import read_run_results_json


def test_csv_files_on_storage(spark):
    root = new_run_dir(spark, "test-csv-files")
    text = "\n".join(
        [
            "order_id,customer_id,order_date,shipping_address,order_status,payment_method,total_amount",
            '1,7,2024-01-01,"a,\nb",completed,paypal,1.00',
            "2,7,2024-01-01,x,completed,paypal,12.5O",
            "",
        ]
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/landing")
    good, bad = lc.read_csv(spark, f"{root}/landing", lc.ORDER_SCHEMA)
    rows = good.collect()
    assert [(r.order_id, r.shipping_address, r.line_no) for r in rows] == [(1, "a,\nb", 2)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(4, "bad_value")]


def test_run_results_documents(spark, tmp_path):
    docs = [
        {"metadata": {"generated_at": "2025-07-01T11:00:00Z"}, "results": [
            {"unique_id": "model.p.stg_orders", "status": "success", "execution_time": 1.5},
            {"unique_id": "test.p.not_null.x", "status": "fail", "execution_time": 0.2},
        ]},
        {"metadata": {"generated_at": "2025-07-02T11:00:00Z"}, "results": []},
    ]
    for i, d in enumerate(docs):
        (tmp_path / f"run_results_{i}.json").write_text(json.dumps(d, indent=2))
    runs = read_run_results_json(spark, str(tmp_path))
    assert runs.count() == 2
    log = flatten_run_results(runs).collect()
    assert sorted(r.model_name for r in log) == ["not_null", "stg_orders"]


def test_publish_table_trims_the_namespace(spark):
    root = new_run_dir(spark, "test-publish")
    df = spark.range(3)
    out = publish_table(df, "numbers", root, namespace="  analytics ")
    assert out.count() == 3
    assert spark.table("analytics_numbers").count() == 3
    assert TableStore(spark, f"{root}/analytics").read("numbers").count() == 3
    publish_table(spark.range(5), "numbers", root, namespace="analytics")
    assert TableStore(spark, f"{root}/analytics").read("numbers").count() == 5
