"""Tests that every plan with reference SQL matches it on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from helpsift.plans import all_plans, get_reference_sql
from helpsift.plans.tables import Tables
from tests.compare import assert_matches_sql
from tests.support import physical_plan

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def compare(tables, plan):
    result = plan(tables.spark, tables.folder)
    assert_matches_sql(result, get_reference_sql(plan), tables.folder)
    plan_text = physical_plan(result)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Yield futures for the selected comparisons, run concurrently because one small plan leaves most cores idle."""
    # Disable auto-broadcast so the edge-case dataset exercises the code paths for large inputs.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    datasets = {
        "sample": sample,
        "awkward": Tables(no_broadcast_spark, awkward.folder),
        "empty": empty,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (p["data"], p["name"]): pool.submit(
            compare, datasets[p["data"]], PLANS_WITH_SQL[p["name"]]
        )
        for p in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
