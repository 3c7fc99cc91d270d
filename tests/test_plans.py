"""Tests that every plan with reference SQL matches DuckDB's result on the same tables."""

import re
from contextlib import nullcontext

import pytest

from tests.stated_plans import REFERENCE_SQL_BY_PLAN
from tests.support import (
    as_if_large,
    assert_matches_sql,
    get_executed_plan,
    started_together,
)

# Each case is (warehouse fixture name, whether to treat the data as too large to broadcast).
CASES = {
    "sample": ("sample_dir", False),
    "odd": ("odd_dir", False),
    "odd_as_if_large": ("odd_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    warehouse, is_large = CASES[request.param]
    data_dir = request.getfixturevalue(warehouse)

    def check_plan(plan):
        result_df = plan(spark, data_dir)
        assert not re.search(
            "EvalPython|CartesianProduct|NestedLoopJoin", get_executed_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_PLAN[plan])

    with as_if_large(spark) if is_large else nullcontext():
        with started_together(request, "plan", check_plan) as futures:
            yield futures


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()
