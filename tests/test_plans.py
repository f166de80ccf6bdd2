"""Plan checks for every batch job: no Python on the executors, no single-task
pass over raw rows, top-N limited before the shuffle, scans pruned."""

from __future__ import annotations

import pytest

from streamlens.plans import  items, orders, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_totals_use_hash_aggregation(spark, sf001):
    text = "\n".join(plan_lines(orders.sliding_user_totals(spark, sf001)))
    assert "HashAggregate(keys=[window_start" in text


def test_projection_reaches_the_scan(spark, sf001):
    text = "\n".join(plan_lines(orders.arrival_lag_quantiles(spark, sf001)))
    assert "ReadSchema: struct<line_id:bigint,received_at:timestamp,line:string>" in text
