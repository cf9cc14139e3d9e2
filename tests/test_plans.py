"""Physical plans of the posting jobs: no Python stage and nothing gathered into one partition."""

from __future__ import annotations

import pytest

from openroles.operators import digest as D
from openroles.plans import jobs as J
from openroles.sources.send_log import read_send_log
from openroles.sources.tables import load

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _check(plan: str) -> None:
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "SinglePartition" not in plan, plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


@pytest.mark.parametrize("name", [
    "candidate_postings", "rank_by_recency", "drop_consecutive_company", "repost_history",
    "company_posting_counts", "deadline_calendar", "term_hits", "select_with_backfill",
])
def test_posting_jobs_stay_in_the_jvm_and_partitioned(spark, root_small, name):
    _check(_plan(getattr(J, name)(spark, root_small)))


def test_digest_selection_plan(spark, root_small):
    candidates = J._candidates(spark, root_small, J.AS_OF)
    history = read_send_log(load(spark, root_small, "send_runs"))
    stages = D.digest_stages(candidates, load(spark, root_small, "posting_status"), history)
    _check(_plan(stages.selection))
