import datetime as dt

from shoplake import schemas
from shoplake.plans.critical_path import critical_paths

READS = {"a": (), "b": (), "c": ("a", "b"), "d": ("c",)}


def paths(spark, runs):
    """``runs``: for each run, (model, status, seconds) entries."""
    now = dt.datetime(2025, 1, 1)
    rows = [(run, i, f"model.shop.{m}", m, status, s, now, "x") for run, entries in runs.items() for i, (m, status, s) in enumerate(entries)]
    return {r["run_id"]: (r["path"], r["path_seconds"], r["total_seconds"]) for r in critical_paths(spark.createDataFrame(rows, schemas.RUN_LOG), READS).collect()}


def test_slowest_chain_of_each_run(spark):
    found = paths(spark, {
        1: [("a", "success", 5.0), ("b", "success", 2.0), ("c", "success", 1.0), ("d", "success", 1.0)],
        2: [("a", "success", 2.0), ("b", "success", 2.0), ("c", "success", 1.0)],
        3: [("a", "success", 3.0), ("c", "skipped", 9.0), ("d", None, None), ("b", "error", float("nan"))],
        4: [("a", "success", 0.0), ("b", "success", -1.0)],
    })
    assert found == {
        1: (["a", "c", "d"], 7.0, 9.0),
        2: (["a", "c"], 3.0, 5.0),  # a tie with b, c
        3: (["a"], 3.0, 3.0),  # fewer models than a, c
    }
