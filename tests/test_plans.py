"""Test that every plan with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from inspect import getmodule

import pytest

from cachetally.plans import all_plans
from tests.comparing import assert_matches_sql

_PLANS_WITH_SQL = {
    name: (plan, sql)
    for name, plan in all_plans().items()
    if (sql := getattr(getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder):
    """Run the selected comparisons concurrently, since a small plan uses only one core."""

    def compare(plan, sql: str) -> None:
        assert_matches_sql(plan(spark, awkward_folder), sql, awkward_folder)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    plan_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, *_PLANS_WITH_SQL[name]) for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", _PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
