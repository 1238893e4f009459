"""Physical-plan shape: no shuffle where none is needed, no Python in the hot path."""

from __future__ import annotations

from pledgeflow.operators import campaigns as C
from pledgeflow.plans import campaigns, features


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_preparation_is_one_projection(spark, small_dir):
    plan = physical(C.prepare(campaigns.raw_campaigns(spark, small_dir)))
    assert "Exchange" not in plan and "Sort" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_preparation_reads_only_needed_columns(spark, small_dir):
    plan = physical(C.prepare(campaigns.raw_campaigns(spark, small_dir)))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    for dropped in ("disable_communication", "backers_count", "state_changed_at"):
        assert dropped not in scan


def test_term_counting_stays_in_the_jvm(spark, small_dir):
    plan = physical(features.tf_idf(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
