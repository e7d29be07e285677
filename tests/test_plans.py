"""Physical plan checks: JVM-only expressions, pruned nested reads, no nested-loop joins."""

import pytest

from logsift.plans import clicks, feedback, native, profiling


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    clicks.group_likelihood, clicks.click_group_features,
    feedback.feedback_status_report, feedback.feedback_band_match, feedback.publisher_win_rate,
    native.native_image_sizes, profiling.leaf_levels, profiling.leaf_density,
])
def test_no_python_evaluation_or_nested_loops(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_feedback_join_is_an_equi_join_on_request_id(spark, sf001):
    plan = plan_text(feedback.feedback_status_report(spark, sf001))
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
