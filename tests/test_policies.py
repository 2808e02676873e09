"""Tests for tags and row-level policy enforcement."""

from __future__ import annotations

import pytest

from rowguard import Dataset, Policy, ProtectedSchema, Tag
from rowguard.errors import InvalidSettingError
from rowguard.governance.enforcement import AccessRules, filter_by_tag
from rowguard.jobs.protection import protect_tagged
from rowguard.operators.tags import PROTECTED_TABLE_TAG, SUBJECT_COLUMN_TAG
from rowguard.schemas import (
    CLAIMS,
    CROSSWALK,
    ENCOUNTERS,
    GROUP_MEMBERS,
    ROW_POLICIES,
    TAGS,
)
from tests.support import to_multiset, column, append_table_file, make_dataframe

VISITS = f"clinic.{ENCOUNTERS.name}"


@pytest.fixture
def data(spark, tmp_path):
    """Dataset where user u is excluded from patient a (visit 1's subject, visit 2's guarantor)."""
    append_table_file(tmp_path, CROSSWALK, [("S1", "a", "1", "u")])
    append_table_file(
        tmp_path, ENCOUNTERS, [(1, "a", None), (2, "b", "a"), (3, "b", None)]
    )
    append_table_file(tmp_path, CLAIMS, [("C1", "a"), ("C2", "b")])
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def visit_tags(spark):
    rows = [
        (VISITS, "subject_ref", "pii", "subject"),
        (VISITS, "guarantor_ref", "pii", "payer"),
        (VISITS, "dropped_column", "pii", "subject"),
        (VISITS, None, "pii", "subject"),
    ]
    return make_dataframe(spark, TAGS, rows)


def test_tags_are_normalised():
    assert Tag(" abac\t", " TRUE ") == Tag("abac", "true")
    assert Tag("abac", "SSN") != Tag("abac", "ssn")
    assert Tag("abac", None) == Tag("abac", " ") == Tag("abac")


@pytest.mark.parametrize("key", [None, " ", "2nd", "a-b", "a b", "é"])
def test_invalid_tag_keys_are_rejected(key):
    with pytest.raises(InvalidSettingError):
        Tag(key)


@pytest.mark.parametrize(
    ("policies", "visits"),
    [
        pytest.param([], {1, 2, 3}, id="no policy"),
        pytest.param([(VISITS, "all", "subject")], {2, 3}, id="on the table"),
        pytest.param([("clinic", "ward", "payer")], {1, 3}, id="on the schema"),
        pytest.param(
            [(VISITS, "all", "subject"), ("clinic", "ward", "payer")], {3}, id="stacked"
        ),
        pytest.param([(VISITS, "others", "subject")], {1, 2, 3}, id="another group"),
        pytest.param([("lab", "all", "subject")], {1, 2, 3}, id="another schema"),
        pytest.param([(VISITS, "all", "")], set(), id="two columns match"),
        pytest.param([(VISITS, "all", "unused")], set(), id="no column matches"),
    ],
)
def test_all_applicable_policies_are_enforced(
    spark, data, visit_tags, policies, visits
):
    rows = [
        (n, target, f"p{n}", group, "pii", v)
        for n, (target, group, v) in enumerate(policies)
    ]
    members = [("all", "user", "*"), ("ward", "user", "u"), ("others", "group", "u")]
    rules = AccessRules(
        visit_tags,
        make_dataframe(spark, ROW_POLICIES, rows),
        make_dataframe(spark, GROUP_MEMBERS, members),
        data[CROSSWALK],
    )
    table = rules.apply("clinic", {ENCOUNTERS.name: data[ENCOUNTERS]}, "u")[
        ENCOUNTERS.name
    ]
    assert set(column(table.visible(), "encounter_id")) == visits
    assert table.row_count().first()[0] == len(visits)


@pytest.mark.parametrize(("tag", "matches"), [(Tag("pii"), 2), (Tag("other"), 0)])
def test_ambiguous_or_unmatched_tag_logs_and_fails_closed(
    data, visit_tags, caplog, tag, matches
):
    assert filter_by_tag(
        data[ENCOUNTERS], VISITS, visit_tags, tag, data[CROSSWALK], "u"
    ).isEmpty()
    assert f"{matches} columns carry {tag.key}" in caplog.text


def test_tagged_tables_are_protected_regardless_of_column_name(spark, data, tmp_path):
    rules_dir = str(tmp_path / "rules")
    tables = [ENCOUNTERS.name, CLAIMS.name, CROSSWALK.name]
    schema = ProtectedSchema(data, rules_dir, withhold_tag=PROTECTED_TABLE_TAG)
    schema.set_tags(
        [
            (ENCOUNTERS.name, None, PROTECTED_TABLE_TAG),
            (ENCOUNTERS.name, "subject_ref", SUBJECT_COLUMN_TAG),
            (CLAIMS.name, None, PROTECTED_TABLE_TAG),
        ]
    )
    expected = [
        (VISITS, "protected", "subject_ref", 3, 2),
        ("clinic.patient_claims", "refused", None, 2, 0),
        ("clinic.staff_patient_crosswalk", "untagged", None, 1, 1),
    ]
    assert to_multiset(protect_tagged(schema, tables, "u")) == to_multiset(expected)
    assert [schema.read(table, "u").count() for table in tables[:2]] == [2, 0]
    reopened = ProtectedSchema(data, rules_dir)
    assert column(reopened.policies(), "target_name") == {VISITS: 1}
    query = "SELECT count(*) FROM patient_encounters"
    assert [reopened.sql(query, tables, user).first()[0] for user in "uv"] == [2, 3]


def test_policy_is_replaced_in_place_and_drop_removes_filter(data, tmp_path):
    schema = ProtectedSchema(data, str(tmp_path / "rules"))
    for value in ("ssn", "later"):
        schema.set_tags(
            [(CLAIMS.name, "patient_id", Tag(SUBJECT_COLUMN_TAG.key, value))]
        )
    assert schema.protect([CLAIMS.name])[CLAIMS.name].outcome == "created"
    policy_id = schema.policies().first().policy_id
    key_only_policy = Policy(Tag(SUBJECT_COLUMN_TAG.key))
    assert (
        schema.protect([CLAIMS.name], key_only_policy)[CLAIMS.name].outcome
        == "replaced"
    )
    assert to_multiset(
        schema.policies().select("policy_id", "tag_value")
    ) == to_multiset([(policy_id, "")])

    schema.drop_policy(key_only_policy.name)
    assert schema.read(CLAIMS.name, "u").count() == 1
    for _ in range(2):
        schema.drop_policy(key_only_policy.name, CLAIMS.name)
    assert schema.read(CLAIMS.name, "u").count() == 2
