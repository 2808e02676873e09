"""Example-based tests for audits that detect ineffective exclusions and tags."""

from __future__ import annotations

from datetime import timedelta

import pytest

from rowguard.plans import catalog
from rowguard.plans.policies import catalog_policy_rollout
from rowguard.reports.catalog import find_ignored_corrections
from rowguard.reports.crosswalk import suggest_exclusion_repairs
from rowguard.reports.requests import (
    find_late_exclusion_requests,
    summarise_unenforced_requests,
)
from rowguard.schemas import (
    ACCESS_REQUESTS,
    CATALOG_TABLES,
    CROSSWALK,
    CROSSWALK_CHANGES,
    DEMOGRAPHICS,
    GROUP_MEMBERS,
    POLICY_CHANGES,
    ROW_POLICIES,
    TAG_ASSIGNMENTS,
)
from rowguard.sources.versioned import VersionedTable
from tests.awkward import BASE_TIMESTAMP
from tests.support import to_multiset, column, append_table_file, make_dataframe


def timestamp_at_hour(hour):
    return BASE_TIMESTAMP + timedelta(hours=hour)


def make_access_request(
    request_id, patient_id, hour=0, user="ann", table="clinic.claims"
):
    return (
        request_id,
        timestamp_at_hour(hour),
        timestamp_at_hour(hour),
        user,
        table,
        patient_id,
    )


def edit(change_id, patient_id, flag, effective_hour, arrival_hour):
    return (
        change_id,
        timestamp_at_hour(effective_hour),
        timestamp_at_hour(arrival_hour),
        "upsert",
        "S1",
        patient_id,
        flag,
        "ann",
    )


def test_late_exclusion_exposes_only_requests_not_already_blocked(spark):
    changes = [
        edit(1, "new", "1", 2, 6),
        edit(2, "barred before", "1", 2, 6),
        edit(3, "lifted", "1", 2, 6),
        edit(4, "lifted", "0", 3, 9),
        edit(5, "overtaken", "0", 0, 3),
        edit(6, "overtaken", "1", 1, 1),
        edit(7, "overtaken", "1", 2, 6),
    ]
    requests = [
        *(make_access_request(hour, "new", hour) for hour in (1, 2, 5, 6)),
        make_access_request(10, "barred before", 4),
        make_access_request(11, "lifted", 2),
        make_access_request(12, "lifted", 4),
        make_access_request(13, "overtaken", 4),
        make_access_request(14, None, 4),
    ]
    exposed_df = find_late_exclusion_requests(
        make_dataframe(spark, ACCESS_REQUESTS, requests * 2),
        make_dataframe(spark, CROSSWALK, [("S1", "barred before", "1", "ann")]),
        make_dataframe(spark, CROSSWALK_CHANGES, changes * 2),
    )
    assert to_multiset(exposed_df.select("request_id", "change_id")) == to_multiset(
        [(2, 1), (5, 1), (11, 3)]
    )


def test_policy_is_not_enforced_for_non_grantees(spark):
    requests = [
        make_access_request(1, "a"),
        make_access_request(2, "a", 1, "bob"),
        make_access_request(3, "b", 2, "bob"),
        make_access_request(4, "a", 3, table="lab.results"),
    ]
    report = summarise_unenforced_requests(
        make_dataframe(spark, ACCESS_REQUESTS, requests * 2),
        make_dataframe(
            spark, ROW_POLICIES, [(1, "clinic", "filter", "ward", "pii", "")]
        ),
        make_dataframe(spark, GROUP_MEMBERS, [("ward", "user", "ann")]),
        make_dataframe(
            spark, CROSSWALK, [("S1", "a", "1", "ann"), ("S2", "a", "1", "bob")]
        ),
    )
    assert to_multiset(report) == to_multiset(
        [
            ("clinic.claims", 1, 1, 1, timestamp_at_hour(1)),
            ("lab.results", 1, 1, 1, timestamp_at_hour(3)),
        ]
    )


def test_suggests_repairs_only_for_unambiguous_missing_exclusions(spark):
    exclusions = [
        (" p1", "ann"),
        ("P1", "ANN "),
        ("p2", "ann"),
        ("P2", "ann"),
        (" P3", "ann"),
        ("P4", "ann"),
        (" ", "ann"),
        ("P1", None),
    ]
    repairs = suggest_exclusion_repairs(
        make_dataframe(
            spark,
            CROSSWALK,
            [("S1", patient_id, "1", user) for patient_id, user in exclusions],
        ),
        make_dataframe(
            spark, GROUP_MEMBERS, [("ward", "user", "ann"), ("lab", "user", "ann")]
        ),
        make_dataframe(
            spark,
            DEMOGRAPHICS,
            [(p,) for p in ("P1", "P1", "P2", "P3", "p3", "", None)],
        ),
    )
    assert to_multiset(repairs) == to_multiset([("ann", "P1", 2)])


def test_reports_ignored_tag_corrections_unless_reverted(spark):
    assignments = [
        ("open", None, "abac", "false"),
        ("open", None, " abac", "TRUE"),
        ("restored", None, "abac", "true"),
        ("restored", None, "abac", "false"),
        ("restored", None, "abac", " True"),
        ("restored", "id", "abac_pii_types", "ssn"),
        ("restored", "id", "abac_pii_types", None),
    ]
    assignments_df = make_dataframe(
        spark, TAG_ASSIGNMENTS, [(n, *row) for n, row in enumerate(assignments)]
    )
    assert to_multiset(find_ignored_corrections(assignments_df)) == to_multiset(
        [
            ("open", None, "abac", "false", "true", 1, True),
            ("restored", "id", "abac_pii_types", "ssn", "", 6, False),
        ]
    )


@pytest.fixture
def small_catalog(spark, tmp_path):
    """Write a catalog: three tagged tables with a subject column (two with a policy), one untagged."""
    table_names = ["s.all", "s.ward", "s.bare", "s.other"]
    tags = [(None, "abac", "true"), ("id", "abac_pii_types", "ssn")]
    assignments = [(name, *tag) for name in table_names[:3] for tag in tags]
    policies = [("s.all", "p", "account users"), ("s.ward", "p", "ward")]
    members = [
        ("account users", "user", "*"),
        ("ward", "user", "ann"),
        ("ward", "group", "nights"),
        ("nights", "user", "bob"),
        ("nights", "user", "dee"),
    ]
    policy_changes = [
        (1, "drop", "s.all", "p"),
        (2, "create", "s.bare", "p", ["ward"], "abac_pii_types", "ssn"),
        (3, "create", "s.other", "p", ["ward"], "abac_pii_types", "ssn"),
        (4, "create", "s.ward", "p", ["no such group"], "no_such_tag", ""),
    ]
    exclusion_flags = {"ann": "1", "bob": "1", "cat": "1", "dee": "0"}
    append_table_file(
        tmp_path, CATALOG_TABLES, [(name, "s", ["id"]) for name in table_names]
    )
    append_table_file(
        tmp_path,
        TAG_ASSIGNMENTS,
        [(n, *assignment) for n, assignment in enumerate(assignments)],
    )
    append_table_file(
        tmp_path,
        ROW_POLICIES,
        [(n, *policy, *tags[1][1:]) for n, policy in enumerate(policies)],
    )
    append_table_file(tmp_path, GROUP_MEMBERS, members)
    append_table_file(tmp_path, POLICY_CHANGES, policy_changes)
    append_table_file(
        tmp_path,
        CROSSWALK,
        [("S1", "a", flag, user) for user, flag in exclusion_flags.items()],
    )
    return str(tmp_path)


def test_user_coverage_includes_only_applicable_policies(spark, small_catalog):
    for user, ward_status in (("ann", "protected"), ("bob", "exposed")):
        coverage = catalog.user_policy_coverage(spark, small_catalog, user=user)
        expected = {
            "s.all": "protected",
            "s.ward": ward_status,
            "s.bare": "exposed",
            "s.other": "open",
        }
        assert dict(coverage.select("table_name", "status").collect()) == expected


def test_policy_change_impact_excludes_rejected_statements(spark, small_catalog):
    expected = [
        ("s.all", "protected", "exposed"),
        ("s.bare", "exposed", "protected"),
        ("s.other", "open", "broken"),
    ]
    assert to_multiset(
        catalog.policy_change_impact(spark, small_catalog)
    ) == to_multiset(expected)


def test_grantee_covers_only_direct_members(spark, small_catalog):
    expected = [("account users", 1, 3, 0, 0), ("ward", 1, 1, 2, 1)]
    assert to_multiset(
        catalog.grantee_reach_audit(spark, small_catalog)
    ) == to_multiset(expected)


def test_tags_allow_any_key_but_policies_require_governed_keys(spark, small_catalog):
    def collect_findings(**governed):
        findings_df = catalog.check_governed_tags(
            spark, small_catalog, governed=governed
        )
        return to_multiset(findings_df.select("kind", "reason"))

    assert collect_findings(abac=["TRUE"], abac_pii_types=["ssn"]) == {
        ("statement", "ungoverned_key"): 1
    }
    assert collect_findings(abac=["false"], no_such_tag=[]) == {
        ("tag", "value_not_allowed"): 3,
        ("policy", "ungoverned_key"): 2,
        ("statement", "ungoverned_key"): 2,
    }


def test_rollout_preserves_policies_added_since_previous_run(spark, small_catalog):
    output_dir = f"{small_catalog}/output"
    policy_table = VersionedTable(spark, f"{output_dir}/row_policies", ROW_POLICIES.ddl)
    catalog_policy_rollout(spark, small_catalog, output_dir=output_dir)
    policy_table.write(
        policy_table.read().union(
            make_dataframe(spark, ROW_POLICIES, [(9, "s.other", "added")])
        )
    )
    catalog_policy_rollout(spark, small_catalog, output_dir=output_dir)
    assert column(policy_table.read(), "policy_name") == {
        "p": 2,
        "patient_row_filter": 3,
        "added": 1,
    }
