"""Compare each plan with its DuckDB reference query on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowguard.plans.registry import all_plans, sql_of
from tests.support import assert_matches_sql, get_executed_plan, session_settings

PLANS = all_plans()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Plans that switch join strategy when their lookup tables exceed the broadcast threshold.
SIZE_DEPENDENT_PLANS = (
    "access_flag",
    "caseload_only_filter",
    "check_primary_key",
    "duplicate_patient_clusters",
    "group_safe_extract",
    "merge_claim_files",
    "merge_crosswalk_changes",
    "point_in_time_access_audit",
    "protected_copy_drift",
    "request_decisions",
    "row_filter",
    "stacked_policy_read",
    "stream_hidden_request_counts",
    "stream_protected_claims",
    "validated_claims_load",
    "visibility_report",
)


def check(spark, plan, data_dir):
    result_df = plan(spark, data_dir)
    if reference_sql := sql_of(plan):
        assert_matches_sql(result_df, reference_sql, data_dir)
    executed_plan = get_executed_plan(result_df)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in executed_plan
    ]


@pytest.fixture(scope="module", params=["clinic_dir", "awkward_dir", "empty_dir"])
def checks(request, spark):
    """Check the selected plans concurrently, since a single plan leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    test_items = (
        item for item in request.session.items if item.originalname == "test_plan"
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check, spark, PLANS[name], data_dir) for name in plan_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, name):
    checks[name].result()


def test_results_match_above_broadcast_threshold(spark, clinic_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "600"}):
        with ThreadPoolExecutor(max_workers=6) as pool:
            futures = {
                name: pool.submit(check, spark, PLANS[name], clinic_dir)
                for name in SIZE_DEPENDENT_PLANS
            }
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


def test_every_plan_has_docstring():
    assert not [name for name, plan in PLANS.items() if not plan.__doc__]
