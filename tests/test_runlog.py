"""Flattening run results into run-log rows (run ids and statuses made up for the test)."""

import datetime as dt

from shoplake import schemas
from shoplake.plans.runlog import flatten_run_results, runs_without_results


def test_model_names_and_positions(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    entries = [("model.p.m", "success", 1.0), (None, "error", None), ("a.b", "skipped", 2.0), ("", "pass", 0.1), ("test.p.t.h", "fail", 3.0)]
    runs = spark.createDataFrame([(1, ts, entries), (2, ts, []), (3, ts, None)], schemas.RUN_RESULTS)
    log = flatten_run_results(runs).orderBy("entry_no").collect()
    assert [r.model_name for r in log] == ["m", "unknown", "unknown", "unknown", "t"]
    assert [r.entry_no for r in log] == [1, 2, 3, 4, 5]
    assert {r.batch_id for r in log} == {"1"}
    assert sorted(r.run_id for r in runs_without_results(runs).collect()) == [2, 3]
