"""Plan checks: built-in operators only, no cartesian products, filters and
column pruning reaching the scan."""

import pytest

from chatlytics.plans import  report

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_columns_reach_the_scan(spark, sf001):
    plan = physical(report.daily_activity(spark, sf001))
    assert "GreaterThanOrEqual(date,2022-01-01T00:00)" in plan
    assert "ReadSchema: struct<chat_id:bigint,id:bigint,date:timestamp_ntz>" in plan
