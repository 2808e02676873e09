"""Tests for SQL execution by trusted and untrusted users. All attack queries are synthetic."""

from __future__ import annotations

import pytest

from rowguard import Dataset, SqlSandbox, Warehouse
from rowguard.errors import StatementRejectedError
from rowguard.functions.text import sql_string
from rowguard.governance.sql import (
    register_access_function,
    run_sql,
    store_access_function,
)
from rowguard.operators.access import visible_rows, filter_tables_for_user
from rowguard.plans.reads import leak_proof_user_queries
from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS
from tests.support import to_multiset, append_table_file, session_settings

ERROR_PROBE = "SELECT claim_id FROM claims WHERE if(payer = 'secret', raise_error(claim_id), true)"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sql")
    append_table_file(data_dir, CROSSWALK, [("S1", "a", "1", "u")])
    append_table_file(
        data_dir,
        CLAIMS,
        [{"claim_id": "C1", "patient_id": "a", "payer": "secret"}, ("C2", "b")],
    )
    return Dataset(spark, str(data_dir))


def get_tables_visible_to_user(data, user):
    return filter_tables_for_user({"claims": data[CLAIMS]}, data[CROSSWALK], user)


@pytest.fixture(scope="module")
def sandbox(spark, data, tmp_path_factory):
    """Create a sandbox, plus every kind of shared object that could expose the hidden claim."""
    warehouse = Warehouse(spark, "spark_catalog", "outside")
    for table in (CLAIMS, CROSSWALK):
        warehouse.attach(table.name, data.path(table.name))
    store_access_function(warehouse)
    data[CLAIMS].createOrReplaceGlobalTempView("all_claims")
    data[CLAIMS].createOrReplaceTempView("session_claims")
    return SqlSandbox(
        spark,
        get_tables_visible_to_user(data, "u"),
        str(tmp_path_factory.mktemp("sandbox")),
    )


def test_user_views_are_isolated_within_session(spark, data):
    query = "WITH c AS (FROM claims) SELECT concat('{', max(claim_id), '}'), count(*) FROM c -- end"
    u_df, v_df = (
        run_sql(spark, query, get_tables_visible_to_user(data, user)) for user in "uv"
    )
    assert (to_multiset(u_df), to_multiset(v_df)) == (
        to_multiset([("{C2}", 1)]),
        to_multiset([("{C2}", 2)]),
    )
    assert not spark.catalog.tableExists("claims")


@pytest.mark.parametrize("limit", ["10m", "100", "-1"])
def test_access_checks_reflect_updates_at_any_broadcast_threshold(
    spark, data, schema_name, limit
):
    spark.sql(f"CREATE SCHEMA {schema_name}")
    data[CROSSWALK].write.saveAsTable(crosswalk := f"{schema_name}.links")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        register_access_function(spark, crosswalk, "u", "may_read")
        for expected_access, expected_count in ((True, 1), (False, 0)):
            assert spark.sql("SELECT may_read('b')").first()[0] is expected_access
            assert (
                visible_rows(data[CLAIMS], spark.table(crosswalk), "u").count()
                == expected_count
            )
            spark.catalog.refreshTable(crosswalk)
            spark.sql(f"INSERT INTO {crosswalk} VALUES ('S1', 'b', '1', 'u')")


def test_sql_string_round_trips_special_characters(spark):
    text = "it's \\ ${system:user.dir} {x} \\' -- \n"
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text


def test_lazy_filter_leaks_hidden_rows_in_error_messages(spark, data):
    with pytest.raises(Exception, match="C1"):
        run_sql(spark, ERROR_PROBE, get_tables_visible_to_user(data, "u")).collect()


def test_sandbox_does_not_leak_hidden_rows_in_error_messages(sandbox):
    assert to_multiset(sandbox.sql(ERROR_PROBE)) == to_multiset([("C2",)])


def test_sandbox_runs_valid_queries(sandbox):
    query = """
        WITH numbered AS (SELECT claim_id, explode(sequence(1, 3)) AS n FROM claims)
        SELECT lower(claim_id), sum(n) OVER (PARTITION BY claim_id ORDER BY n) FROM numbered
        WHERE n IN (SELECT id FROM range(3)) ORDER BY n DESC;
    """
    assert [tuple(row) for row in sandbox.sql(query).collect()] == [
        ("c2", 3),
        ("c2", 1),
    ]


@pytest.mark.parametrize(
    "attack",
    [
        "SELECT * FROM outside.patient_claims",
        "SELECT * FROM spark_catalog.outside.patient_claims",
        "SELECT * FROM IDENTIFIER('outside.' || 'patient_claims')",
        "SELECT (SELECT count(*) FROM outside.patient_claims)",
        "SELECT outside.check_patient_access('a', 'u')",
        "SELECT * FROM session_claims",
        "SELECT * FROM global_temp.all_claims",
        "SELECT * FROM claims WHERE EXISTS (SELECT 1 FROM GLOBAL_TEMP.all_claims)",
        "SELECT * FROM parquet.`{path}`",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT IDENTIFIER('JAVA_' || 'METHOD')('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT TRANSFORM (claim_id) USING 'ls {path}' AS name FROM claims",
        "SELECT (SELECT max(a) FROM (SELECT TRANSFORM (1) USING 'ls' AS a FROM claims))",
        "SELECT from_xml('<a/>', 'a INT', map('rowValidationXSDPath', '{path}'))",
        "SELECT 1 FROM claims GROUP BY ROLLUP ((SELECT max(payer) FROM global_temp.all_claims))",
        "WITH c AS (FROM global_temp.all_claims) SELECT * FROM claims, LATERAL (FROM c)",
        "SELECT _metadata.file_path FROM claims",
        "SET spark.sql.runSQLOnFiles = true",
        "CREATE TEMPORARY VIEW raw USING parquet OPTIONS (path '{path}')",
        "WITH c AS (SELECT 1) INSERT INTO claims SELECT * FROM claims",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "SELECT 1); DROP VIEW claims; (SELECT 1",
    ],
)
def test_sandbox_rejects_escape_attempts(sandbox, data, attack):
    with pytest.raises(StatementRejectedError):
        sandbox.sql(attack.format(path=data.path(CLAIMS.name)))


def test_table_options_cannot_override_sandbox_table_path(sandbox, data):
    query = f"SELECT claim_id FROM claims WITH ('path' = '{data.path(CLAIMS.name)}')"
    assert to_multiset(sandbox.sql(query)) == to_multiset([("C2",)])


def test_sandbox_partition_layout_is_independent_of_hidden_rows(spark, tmp_path):
    layouts = []
    for hidden_count in (0, 900):
        source_df = spark.range(-hidden_count, 100, numPartitions=4)
        sandbox = SqlSandbox(
            spark, {"t": source_df.filter("id >= 0")}, f"{tmp_path}/{hidden_count}"
        )
        layouts.append(
            to_multiset(
                sandbox.sql("SELECT id, monotonically_increasing_id(), rand(1) FROM t")
            )
        )
    assert layouts[0] == layouts[1]


def test_sandbox_disables_variable_substitution(sandbox):
    assert sandbox.sql("SELECT '${system:user.dir}'").first()[0] == "${system:user.dir}"


def test_table_is_materialized_lazily_and_reused_until_source_changes(spark, tmp_path):
    append_table_file(tmp_path, CROSSWALK, [("S1", "a", "1", "u")])
    append_table_file(tmp_path, DEMOGRAPHICS, [("a",), ("b",)])
    append_table_file(tmp_path, CLAIMS, [("C1", "a"), ("C2", "b"), ("C3", "c")])
    output_dir = tmp_path / "copies"

    def run_scalar_query(query, user="u"):
        options = {"user": user, "query": query, "output_dir": str(output_dir)}
        return leak_proof_user_queries(spark, str(tmp_path), **options).first()[0]

    assert run_scalar_query("SELECT count(*) FROM patient_claims") == 2
    original_files = set(output_dir.rglob("*.parquet"))
    assert {path.parent.name for path in original_files} == {CLAIMS.name}
    assert (
        run_scalar_query(
            "SELECT (SELECT min(claim_id) FROM IDENTIFIER('Patient_' || 'Claims'))"
        )
        == "C2"
    )
    assert set(output_dir.rglob("*.parquet")) == original_files
    assert run_scalar_query("SELECT count(*) FROM patient_claims", user="v") == 3
    append_table_file(tmp_path, CROSSWALK, [("S1", "b", "1", "u")])
    assert run_scalar_query("SELECT count(*) FROM patient_claims") == 1
