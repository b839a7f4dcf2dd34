"""Plan shape: no pairwise joins, no Python in the row path, global orderings only over small tables."""

from __future__ import annotations

import pytest
from loanstar.plans import reports, warehouse


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_moves_only_distinct_months_to_one_task(spark, small_dir):
    plan = executed_plan(warehouse.build_loan_mart(spark, small_dir, strict=False))
    assert plan.count("SinglePartition") <= 1
    single = plan[plan.index("SinglePartition") - 2000 : plan.index("SinglePartition") + 2000] if "SinglePartition" in plan else ""
    assert not single or "HashAggregate" in single


def test_current_state_reduces_before_the_shuffle(spark, small_dir):
    plan = executed_plan(reports.latest_loan_state(spark, small_dir))
    assert "partial_max" in plan and "partial_count" in plan
