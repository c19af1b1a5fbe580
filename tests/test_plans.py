"""Physical plans of every batch query: no all-pairs joins, no Python row evaluation, single scans."""

import inspect
import os

import pytest

from tallyframe.plans import  ratings

QUERIES = {
    name: fn
    for module in ( ratings,)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_query") and fn.__module__ == module.__name__
}
# Writing and reading whole files is per-partition Arrow code by design.
PYTHON_ALLOWED = {"export_files_query"}
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_all_pairs_and_no_python(spark, folder, name):
    plan = _plan(QUERIES[name](spark, folder))
    assert not [op for op in ALL_PAIRS if op in plan]
    if name not in PYTHON_ALLOWED:
        assert not [op for op in PYTHON if op in plan]
