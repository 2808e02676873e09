"""Tests for row-level access control via the DataFrame filter, visibility flag and SQL function."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowguard.errors import InvalidSettingError, InvalidFlagsError
from rowguard.governance.sql import register_access_function
from rowguard.operators.access import (
    bind_identity,
    filter_to_caseload,
    visible_rows,
    filter_for_group,
    with_visibility,
)
from rowguard.schemas import CROSSWALK, GROUP_MEMBERS
from tests.support import to_multiset, column, make_dataframe

CROSSWALK_SCHEMA = "staff_email string, patient_id string, is_excluded string"
PATIENT_ROWS_SCHEMA = "patient_id string, n int"


@pytest.mark.parametrize(
    ("links", "patient", "is_visible"),
    [
        pytest.param([], "k", True, id="no links"),
        pytest.param([("v", "k", "1")], "k", True, id="someone else is barred"),
        pytest.param([("u", "k", "0")], "k", True, id="linked"),
        pytest.param(
            [("u", "k", "0"), ("u", "k", "1")], "k", False, id="exclusion beats link"
        ),
        pytest.param([("u", "k", "1"), ("u", "k", "1")], "k", False, id="barred twice"),
        pytest.param([("u", None, "1")], None, True, id="null matches nothing"),
        pytest.param([("u", "", "1")], "", False, id="empty matches empty"),
        pytest.param(
            [(None, "k", "1"), ("u", "k", None)], "k", True, id="null email or flag"
        ),
        pytest.param(
            [("U", "k", "1"), ("u", "k ", "1")], "k", True, id="case and padding matter"
        ),
        pytest.param([("u", "k", " 01 ")], "k", False, id="padded flag"),
        pytest.param(
            [("u", "k", "2"), ("u", "k", "true")], "k", True, id="other flags"
        ),
    ],
)
def test_filter_visibility_flag_and_sql_function_agree(
    spark, links, patient, is_visible
):
    crosswalk = make_dataframe(spark, CROSSWALK_SCHEMA, links)
    df = make_dataframe(spark, PATIENT_ROWS_SCHEMA, [(patient, 1)] * 2)
    crosswalk.createOrReplaceTempView("own_links")
    register_access_function(spark, "own_links", "u")
    assert visible_rows(df, crosswalk, "u").count() == 2 * is_visible
    assert df.filter("check_patient_access(patient_id)").count() == 2 * is_visible
    assert column(with_visibility(df, crosswalk, "u"), "is_visible") == {is_visible: 2}
    assert to_multiset(df.selectExpr("check_patient_access(patient_id)")) == {
        (is_visible,): 2
    }


PATIENT_ID_STRATEGY = st.sampled_from(["a", "b", "c", "", None])
USERS = st.sampled_from("uv")
FLAGS = st.sampled_from("011")
CROSSWALK_ROWS_STRATEGY = st.lists(
    st.tuples(USERS, PATIENT_ID_STRATEGY, FLAGS), min_size=3
)


@given(
    st.lists(st.tuples(PATIENT_ID_STRATEGY, st.integers(0, 1)), min_size=5),
    CROSSWALK_ROWS_STRATEGY,
    CROSSWALK_ROWS_STRATEGY,
)
def test_filtering_is_exact_idempotent_and_monotone(spark, rows, links, extra_links):
    df = make_dataframe(spark, PATIENT_ROWS_SCHEMA, rows)
    crosswalk = make_dataframe(spark, CROSSWALK_SCHEMA, links)
    visible_df = visible_rows(df, crosswalk, "u")
    expected = to_multiset(
        row for row in rows if row[0] is None or ("u", row[0], "1") not in links
    )
    assert to_multiset(visible_df) == expected
    assert to_multiset(visible_rows(visible_df, crosswalk, "u")) == expected
    assert (
        to_multiset(
            visible_rows(
                df, make_dataframe(spark, CROSSWALK_SCHEMA, links + extra_links), "u"
            )
        )
        <= expected
    )


@pytest.mark.parametrize("user", [None, "", "  "])
def test_rejects_blank_user(spark, user):
    with pytest.raises(InvalidSettingError):
        visible_rows(
            make_dataframe(spark, PATIENT_ROWS_SCHEMA, []),
            make_dataframe(spark, CROSSWALK_SCHEMA, []),
            user,
        )


def test_strict_mode_raises_only_for_user_with_invalid_flag(spark):
    crosswalk = make_dataframe(
        spark, CROSSWALK_SCHEMA, [("u", "k", "yes"), ("v", "k", "2"), ("v", "k", None)]
    )
    df = make_dataframe(spark, PATIENT_ROWS_SCHEMA, [("k", 1)])
    with pytest.raises(InvalidFlagsError):
        visible_rows(df, crosswalk, "u", strict=True)
    assert visible_rows(df, crosswalk, "v", strict=True).count() == 1


def test_supports_custom_subject_column_name_and_type(spark):
    df = make_dataframe(
        spark, "`chart.no` bigint, codes array<string>", [(7, ["a"]), (8, [None])]
    )
    crosswalk = make_dataframe(
        spark, CROSSWALK_SCHEMA, [("u", "7", "1"), ("u", "not a number", "1")]
    )
    assert to_multiset(visible_rows(df, crosswalk, "u", "chart.no")) == to_multiset(
        [(8, [None])]
    )


def test_supports_numeric_crosswalk_ids_and_flags(spark):
    numeric_schema = "staff_email string, patient_id bigint, is_excluded smallint"
    df = make_dataframe(
        spark, PATIENT_ROWS_SCHEMA, [("7", 1), ("8", 1), ("not a number", 1)]
    )
    visible_df = visible_rows(
        df, make_dataframe(spark, numeric_schema, [("u", 7, 1)]), "u"
    )
    assert column(visible_df, "patient_id") == {"8": 1, "not a number": 1}


def test_supports_crosswalk_self_join(spark):
    crosswalk = make_dataframe(
        spark, CROSSWALK_SCHEMA, [("u", "a", "1"), ("v", "a", "0"), ("v", "b", "1")]
    )
    assert to_multiset(visible_rows(crosswalk, crosswalk, "u")) == to_multiset(
        [("v", "b", "1")]
    )


def test_registration_replaces_sql_function_and_escapes_user_name(spark):
    crosswalk = make_dataframe(spark, CROSSWALK_SCHEMA, [("o'neil\\", "k", "1")])
    for user, is_visible in (("o'neil\\", False), ("' OR '1'='1", True)):
        crosswalk.createOrReplaceTempView("own_links")
        register_access_function(spark, "own_links", user)
        assert spark.sql("SELECT check_patient_access('k')").first()[0] is is_visible


def test_bind_identity_updates_only_placeholder_email(spark):
    rows = [
        (" s003 ", "a", "1", None),
        ("S003\t", "a", "1", "x"),
        (None, "a", "1", "y"),
    ]
    bound_df = bind_identity(make_dataframe(spark, CROSSWALK, rows), "me")
    assert to_multiset(bound_df) == to_multiset([(" s003 ", "a", "1", "me"), *rows[1:]])
    assert to_multiset(bind_identity(bound_df, "me")) == to_multiset(bound_df)


def test_caseload_filter_denies_access_by_default(spark):
    crosswalk = make_dataframe(
        spark, CROSSWALK_SCHEMA, [("u", "a", None), ("u", "b", "0"), ("u", "b", "1")]
    )
    df = make_dataframe(
        spark, PATIENT_ROWS_SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)]
    )
    assert to_multiset(filter_to_caseload(df, crosswalk, "u")) == to_multiset(
        [("a", 1)]
    )
    assert filter_to_caseload(df, crosswalk, "stranger").isEmpty()


@pytest.mark.parametrize(
    ("group", "left"), [("one", "bc"), ("everyone", "c"), ("absent", "abc")]
)
def test_group_filter_keeps_rows_visible_to_all_members(spark, group, left):
    crosswalk = make_dataframe(
        spark, CROSSWALK_SCHEMA, [("u", "a", "1"), ("v", "b", "1"), (None, "c", "1")]
    )
    members = [("one", "user", "u"), ("one", "group", "v"), ("everyone", "user", "*")]
    df = make_dataframe(
        spark, PATIENT_ROWS_SCHEMA, [(patient_id, 1) for patient_id in "abc"]
    )
    visible_df = filter_for_group(
        df, crosswalk, make_dataframe(spark, GROUP_MEMBERS, members), group
    )
    assert sorted(column(visible_df, "patient_id")) == list(left)
