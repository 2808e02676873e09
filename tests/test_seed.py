"""Tests for seeding, protecting and verifying a small medical practice dataset."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from rowguard import (
    Dataset,
    JobSettings,
    Policy,
    Tag,
    seed_and_verify,
    seed_from_csv,
    seed_from_tables,
    seed_in_place,
    verify_schema,
)
from rowguard.errors import InvalidSettingError, PolicyRejectedError, InvalidInputError
from rowguard.jobs.crosswalk import update_stored_crosswalk
from rowguard.schemas import (
    CLAIMS,
    CROSSWALK,
    CROSSWALK_CHANGES,
    DEMOGRAPHICS,
    GROUP_MEMBERS,
    SOURCE_TABLES,
)
from tests.awkward import BASE_TIMESTAMP
from tests.practice import CLERK, LOADER, NURSE
from tests.support import (
    to_multiset,
    column,
    append_table_file,
    count_input_rows,
    make_dataframe,
)

CHART_COPY = "patient_demographics_with_abac"
CLAIM_COPY = "patient_claims_with_abac"


class SimulatedInterruption(Exception):
    pass


def stop_after(target_step):
    def listener(step):
        if step == target_step:
            raise SimulatedInterruption

    return listener


@pytest.fixture
def settings(schema_name, tmp_path):
    return JobSettings("spark_catalog", schema_name, LOADER, str(tmp_path / "schema"))


def test_each_user_sees_only_permitted_rows(
    spark, settings, practice_csv_dir, tmp_path
):
    report = seed_and_verify(
        spark, settings, practice_csv_dir, str(tmp_path / "report")
    )
    assert dict(report["loaded_counts"].collect()) == {
        "patient_demographics": 10,
        "patient_claims": 100,
        "staff_patient_crosswalk": 3,
        CHART_COPY: 9,
        CLAIM_COPY: 87,
    }
    expected = [
        ("patient_demographics", LOADER, 10, 1),
        ("patient_claims", LOADER, 100, 13),
        (CHART_COPY, LOADER, 9, 0),
        (CLAIM_COPY, LOADER, 87, 0),
    ]
    assert to_multiset(report["verified_counts"]) == to_multiset(expected)
    assert [report[f"lookup_{row[0]}"].count() for row in expected] == [1, 13, 0, 0]

    schema = settings.open_schema(spark)
    access_predicate = f"{settings.schema}.check_patient_access(patient_id, :user)"
    query = f"SELECT * FROM {settings.schema}.patient_claims WHERE {access_predicate}"
    for user, expected_count in (
        (NURSE, 100),
        (CLERK, 94),
        ("stranger@example.test", 100),
    ):
        assert schema.read(CLAIM_COPY, user).count() == expected_count
        assert spark.sql(query, args={"user": user}).count() == expected_count


def test_load_and_verify_reports_reuse_row_counts(
    spark, settings, practice_csv_dir, tmp_path
):
    # Synthetic edge cases: blank and missing patient IDs, duplicate claims, a duplicate exclusion.
    edge_case_rows = [
        (CLAIMS, "C0,\nC0\nC1,P0001\nC1,P0001\n"),
        (CROSSWALK, "S003,,1,\n" * 2),
    ]
    for table, csv_text in edge_case_rows:
        with Path(practice_csv_dir, f"{table.name}.csv").open("a") as file:
            file.write(csv_text)
    report = {}

    def run_combined_job():
        report.update(
            seed_and_verify(spark, settings, practice_csv_dir, str(tmp_path / "report"))
        )

    def run_without_load_counts():
        baseline = replace(
            settings, schema=f"{settings.schema}_b", location=str(tmp_path / "other")
        )
        seed_from_csv(spark, baseline, practice_csv_dir)
        for section_df in verify_schema(spark, baseline).sections().values():
            section_df.collect()

    extra_rows_read = count_input_rows(spark, run_combined_job) - count_input_rows(
        spark, run_without_load_counts
    )
    expected = {
        DEMOGRAPHICS.name: 10,
        CLAIMS.name: 104,
        CROSSWALK.name: 5,
        CHART_COPY: 9,
        CLAIM_COPY: 89,
    }
    assert to_multiset(report["loaded_counts"]) == to_multiset(expected.items())
    assert extra_rows_read < expected[CLAIMS.name]


def test_policies_match_identifiers_case_insensitively(
    spark, settings, practice_csv_dir
):
    seed_from_csv(spark, settings, practice_csv_dir)
    uppercase_schema = replace(settings, schema=settings.schema.upper()).open_schema(
        spark
    )
    assert uppercase_schema.read(CLAIM_COPY.upper(), LOADER).count() == 87
    query = f"SELECT * FROM {CLAIM_COPY.upper()}"
    assert uppercase_schema.sql(query, [CLAIM_COPY], LOADER).count() == 87


def test_identity_defaults_to_session_user_for_row_filtering(
    spark, settings, practice_csv_dir
):
    schema = seed_from_csv(
        spark, replace(settings, identity=None), practice_csv_dir
    ).schema
    claims_df = schema.source.read("patient_claims")
    assert schema.read(CLAIM_COPY).count() == 87
    assert (
        claims_df.filter(f"{settings.schema}.check_patient_access(patient_id)").count()
        == 87
    )


def test_direct_sql_on_protected_copy_enforces_policy(
    spark, settings, practice_csv_dir
):
    schema = seed_from_csv(
        spark, replace(settings, identity=None), practice_csv_dir
    ).schema
    qualified_name = f"`spark_catalog`.`{settings.schema}`.`{CLAIM_COPY}`"
    assert spark.sql(f"SELECT count(*) FROM {qualified_name}").first()[0] == 87
    assert spark.sql(
        f"SELECT * FROM {qualified_name} WHERE patient_id = 'P0007'"
    ).isEmpty()
    schema.drop_policy(Policy().name, CLAIM_COPY)
    assert spark.table(qualified_name).count() == 100


def test_crosswalk_update_applies_without_rewriting_claims(
    spark, settings, practice_csv_dir
):
    schema = seed_from_csv(spark, settings, practice_csv_dir).schema
    original_files = schema.source.read(CLAIM_COPY).inputFiles()
    changes = [
        (1, BASE_TIMESTAMP, BASE_TIMESTAMP, "delete", None, "P0007", None, LOADER),
        (2, BASE_TIMESTAMP, BASE_TIMESTAMP, "upsert", "S003", "P0001", "1", LOADER),
    ]
    for _ in range(2):
        update_stored_crosswalk(
            schema.source, make_dataframe(spark, CROSSWALK_CHANGES, changes)
        )
        assert schema.read(CLAIM_COPY, LOADER).count() == 89
    access_query = f"SELECT {settings.schema}.check_patient_access('P0001', '{LOADER}')"
    assert spark.sql(access_query).first()[0] is False
    assert schema.source.read(CLAIM_COPY).inputFiles() == original_files


def test_existing_tables_are_protected_in_place(
    spark, settings, practice_csv_dir, tmp_path
):
    source_dir = tmp_path / "source"
    append_table_file(source_dir, DEMOGRAPHICS, [("a",), ("b",)])
    append_table_file(source_dir, CLAIMS, [("C1", "a"), ("C2", "b"), ("C3", None)])
    append_table_file(source_dir, CROSSWALK, [("S003", "a", "1", None)])
    data = Dataset(spark, str(source_dir))
    settings = replace(settings, identity=None)
    for _ in range(2):
        schema = seed_in_place(spark, settings, data).schema
    assert schema.source.read(CLAIM_COPY).inputFiles() == data[CLAIMS].inputFiles()
    for visible_df in (
        schema.read(CLAIM_COPY),
        spark.table(f"{settings.schema}.{CLAIM_COPY}"),
    ):
        assert column(visible_df, "claim_id") == {"C2": 1, "C3": 1}

    seed_from_csv(spark, settings, practice_csv_dir)
    assert (schema.read(CLAIM_COPY).count(), data[CLAIMS].count()) == (87, 3)


def test_interrupted_load_fails_closed_and_completes_on_rerun(
    spark, settings, practice_csv_dir
):
    with pytest.raises(SimulatedInterruption):
        seed_from_csv(spark, settings, practice_csv_dir, on_step=stop_after("copies"))
    assert not spark.catalog.tableExists(f"{settings.schema}.{CLAIM_COPY}")
    assert settings.open_schema(spark).read(CLAIM_COPY, LOADER).isEmpty()
    assert spark.table(f"{settings.schema}.{CLAIM_COPY}").isEmpty()
    states = seed_from_csv(spark, settings, practice_csv_dir).copy_states()
    counts = states.select(
        "table_name", "stored_rows", "visible_rows", "tag_count", "policy_count"
    )
    assert to_multiset(counts) == to_multiset(
        [(CHART_COPY, 10, 9, 2, 1), (CLAIM_COPY, 100, 87, 2, 1)]
    )


def test_failed_reload_keeps_existing_rows_readable_and_filtered(
    spark, settings, practice_csv_dir
):
    settings = replace(settings, identity=None)
    warehouse = seed_from_csv(spark, settings, practice_csv_dir).schema.source
    tables = {
        table.name: warehouse.read(table.name).limit(1) for table in SOURCE_TABLES
    }
    tables[CLAIMS.name] = tables[CLAIMS.name].filter(
        "raise_error('made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        seed_from_tables(spark, settings, tables)
    names = (CROSSWALK.name, DEMOGRAPHICS.name, CLAIMS.name, CLAIM_COPY)
    assert [spark.table(warehouse.qualified(name)).count() for name in names] == [
        3,
        10,
        100,
        87,
    ]


def test_exclusions_apply_with_mixed_line_endings(spark, settings, practice_csv_dir):
    csv_text = "staff_id,patient_id,is_excluded,staff_email\nS1,P0001,1,a@x\r\nS1,P0003,1,a@x\n"
    Path(practice_csv_dir, f"{CROSSWALK.name}.csv").write_bytes(csv_text.encode())
    assert (
        seed_from_csv(spark, settings, practice_csv_dir)
        .schema.read(CLAIM_COPY, "a@x")
        .count()
        == 83
    )


def test_reload_preserves_original_tag_value(spark, settings, practice_csv_dir):
    results = []
    for value in ("ssn", "address", " "):
        retagged_settings = replace(settings, column_tag=Tag("pii", value))
        states = seed_from_csv(spark, retagged_settings, practice_csv_dir).copy_states()
        state = states.filter(states.table_name == CLAIM_COPY).first()
        results.append(
            (state.outcome, state.tag_value, state.policy_value, state.visible_rows)
        )
    assert results == [
        ("applied", "ssn", "ssn", 87),
        ("refused", "ssn", "ssn", 87),
        ("applied", "ssn", "", 87),
    ]


def test_load_fails_if_copy_would_have_no_policy(spark, settings, practice_csv_dir):
    settings.open_schema(spark).set_tags(
        [(CLAIM_COPY, "claim_id", settings.column_tag)]
    )
    with pytest.raises(PolicyRejectedError, match="2 columns"):
        seed_from_csv(spark, settings, practice_csv_dir)


def test_policy_grantee_is_first_existing_group(spark, settings, practice_csv_dir):
    schema = settings.open_schema(spark)
    schema.set_group_members(
        make_dataframe(spark, GROUP_MEMBERS, [("ward", "user", NURSE)])
    )
    with pytest.raises(PolicyRejectedError, match="none of the groups"):
        seed_from_csv(spark, settings, practice_csv_dir)
    wildcard_members = [
        (group, "user", "*") for group in ("account users", "All account users")
    ]
    schema.set_group_members(make_dataframe(spark, GROUP_MEMBERS, wildcard_members))
    schema.protect([CLAIM_COPY], Policy(name="attached_row_filter"))
    seed_from_csv(spark, settings, practice_csv_dir)
    assert column(schema.policies(), "grantee") == {"All account users": 2}
    assert column(schema.policies(), "policy_name") == {"patient_row_filter": 2}


def test_invalid_csv_fails_job_before_any_write(
    spark, settings, practice_csv_dir, tmp_path
):
    Path(practice_csv_dir, "staff_patient_crosswalk.csv").write_text(
        "staff_id,patient_id\n"
    )
    with pytest.raises(InvalidInputError, match="no data rows"):
        seed_and_verify(spark, settings, practice_csv_dir, str(tmp_path / "report"))
    assert [path.name for path in tmp_path.iterdir()] == ["csv"]


def test_verify_fails_for_unseeded_schema(spark, settings):
    with pytest.raises(InvalidInputError):
        verify_schema(spark, settings)


@pytest.mark.parametrize("blank", [{"catalog": " "}, {"schema": ""}, {"identity": " "}])
def test_blank_settings_are_rejected(settings, blank):
    with pytest.raises(InvalidSettingError):
        replace(settings, **blank)
