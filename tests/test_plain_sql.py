"""Test that plain SQL queries on a protected table match the API and reflect updates."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rowguard import JobSettings, Policy
from rowguard.errors import StatementRejectedError
from rowguard.jobs.crosswalk import store_crosswalk
from rowguard.jobs.protection import protect_tagged
from rowguard.operators.access import get_session_user
from rowguard.operators.tags import PROTECTED_TABLE_TAG, SUBJECT_COLUMN_TAG
from rowguard.schemas import CROSSWALK, GROUP_MEMBERS
from tests.support import column, get_executed_plan, session_settings, make_dataframe


@pytest.fixture
def settings(schema_name, tmp_path):
    return JobSettings("spark_catalog", schema_name, location=str(tmp_path))


@pytest.fixture
def schema(spark, settings):
    """Create visits for patients a, b and c, with a ward policy hiding a from the session user."""
    schema = settings.open_schema(spark)
    user = get_session_user(spark)
    schema.set_group_members(
        make_dataframe(spark, GROUP_MEMBERS, [("the ward's", "user", user)])
    )
    schema.set_tags(
        [("visits", None, PROTECTED_TABLE_TAG), ("visits", "who", SUBJECT_COLUMN_TAG)]
    )
    visits_df = make_dataframe(
        spark, "who string, payer string", [("a", "b"), ("b", "c"), ("c", "a")]
    )
    store_crosswalk(
        schema.source,
        make_dataframe(spark, CROSSWALK, [("S1", "a", "1", user)]),
        visits=visits_df,
    )
    protect_tagged(
        schema, ["visits"], user, policy=Policy(grantee_candidates=("the ward's",))
    )
    return schema


def get_visible_patients(spark, schema) -> str:
    sql_patients = column(spark.sql(f"SELECT * FROM {schema.name}.visits"), "who")
    assert sql_patients == column(schema.read("visits"), "who")
    return "".join(sorted(sql_patients.elements()))


def test_tagged_table_reflects_crosswalk_inserts_and_overwrites(spark, schema):
    crosswalk_table = schema.source.qualified(CROSSWALK.name)
    assert get_visible_patients(spark, schema) == "bc"
    spark.sql(f"INSERT INTO {crosswalk_table} VALUES ('S1', 'b', ' 1', current_user())")
    assert get_visible_patients(spark, schema) == "c"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store_crosswalk(
            schema.source, spark.table(crosswalk_table).filter("patient_id = 'b'")
        )
        assert get_visible_patients(spark, schema) == "ac"
        spark.sql(
            f"INSERT INTO {crosswalk_table} VALUES ('S1', 'c', '1', current_user())"
        )
        assert get_visible_patients(spark, schema) == "a"


def test_policy_applies_only_to_members_and_fails_closed_on_ambiguous_tag(
    spark, schema
):
    def set_group_member(user):
        schema.set_group_members(
            make_dataframe(spark, GROUP_MEMBERS, [("the ward's", "user", user)])
        )

    set_group_member("someone else")
    assert get_visible_patients(spark, schema) == "abc"
    set_group_member("*")
    assert get_visible_patients(spark, schema) == "bc"
    schema.set_tags([("visits", "payer", SUBJECT_COLUMN_TAG)])
    assert get_visible_patients(spark, schema) == ""
    set_group_member("someone else")
    assert get_visible_patients(spark, schema) == "abc"


def test_drop_policy_removes_row_filter_and_preserves_tags(spark, schema):
    schema.drop_policy(Policy().name, "visits")
    assert get_visible_patients(spark, schema) == "abc"
    assert schema.tagged(["visits"], PROTECTED_TABLE_TAG) == ["visits"]
    assert schema.tags().count() == 2


def test_open_schema_recreates_views_missing_from_catalog(spark, schema, settings):
    for table in spark.catalog.listTables(schema.name):
        if not table.isTemporary:
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {schema.name}.{table.name}"
            )
    spark.sql(f"DROP FUNCTION {schema.name}.check_patient_access")
    assert get_visible_patients(spark, settings.open_schema(spark)) == "bc"


def test_rejects_qualified_names_when_querying_as_another_user(spark, schema):
    assert schema.sql("FROM VISITS", ["visits"], "outsider").count() == 3
    for source in (
        f"{schema.name}.visits",
        f"spark_catalog . `{schema.name}`./* a remark */visits",
        f"IDENTIFIER('{schema.name}.' || 'visits')",
        f"visits WHERE who IN (SELECT who FROM {schema.name}.visits)",
        f"visits WHERE {schema.name}.check_patient_access(who)",
    ):
        with pytest.raises(StatementRejectedError, match="not for outsider"):
            schema.sql(f"SELECT * FROM {source}", ["visits"], "outsider")
    assert (
        schema.sql(f"FROM spark_catalog.{schema.name}.VISITS", ["visits"]).count() == 2
    )


def test_view_shuffles_table_only_for_user_with_many_exclusions(spark, schema):
    id_str = F.col("id").cast("string")
    visits_df = spark.range(60_000).select(
        id_str.alias("who"), F.md5(id_str).alias("payer")
    )

    def get_plan_with_exclusions(num_exclusions):
        email = F.when(F.col("id") < num_exclusions, F.current_user()).otherwise(
            "someone else"
        )
        crosswalk_df = spark.range(30_000).select(
            F.lit("S1"), id_str, F.lit("1"), email
        )
        store_crosswalk(
            schema.source, crosswalk_df.toDF(*CROSSWALK.columns), visits=visits_df
        )
        visible_df = spark.sql(f"SELECT who FROM {schema.name}.visits")
        assert visible_df.count() == 60_000 - num_exclusions
        return get_executed_plan(visible_df)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        few_exclusions_plan = get_plan_with_exclusions(3)
        many_exclusions_plan = get_plan_with_exclusions(29_000)
    assert (
        re.search("BroadcastHashJoin.*LeftAnti", few_exclusions_plan)
        and "hashpartitioning" not in few_exclusions_plan
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", many_exclusions_plan)
        and "BroadcastHashJoin" not in many_exclusions_plan
    )
