"""Test the outputs that batch jobs persist in addition to the rows they return."""

from __future__ import annotations

import pytest

from rowguard import Dataset
from rowguard.jobs.claims import upsert_claim_files
from rowguard.jobs.protection import roll_out_policy
from rowguard.operators.edits import apply_edits
from rowguard.operators.tags import resolve_effective_tags
from rowguard.plans import crosswalk, deliveries, policies, quality, reads, visibility
from rowguard.schemas import (
    CATALOG_TABLES,
    CLAIM_FILES,
    CLAIMS,
    CROSSWALK_CHANGES,
    GROUP_MEMBERS,
    ROW_POLICIES,
    TAG_ASSIGNMENTS,
)
from rowguard.sources.versioned import VersionedTable
from tests.support import to_multiset, column


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda plan, **options: plan(
        spark, awkward_dir, output_dir=str(tmp_path), **options
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_ingest_reports_files_without_records(run, stored, data):
    ingested_file_ids = set(column(run(deliveries.csv_ingest), "file_id"))
    empty_file_ids = set(column(data[CLAIM_FILES], "file_id")) - ingested_file_ids
    assert (
        empty_file_ids
        and set(column(stored("files_without_records"), "file_id")) == empty_file_ids
    )


def test_every_claim_is_loaded_or_quarantined_after_rerun(run, stored, data):
    for _ in range(2):
        loaded_df = run(deliveries.validated_claims_load).filter("verdict = 'loaded'")
    loaded_ids = column(stored("claims"), "claim_id")
    assert loaded_ids == column(loaded_df, "claim_id") and set(loaded_ids.values()) == {
        1
    }
    assert dict(stored("claims").dtypes) == {
        **CLAIMS.stored_types,
        **CLAIMS.declared_types,
    }
    quarantined = to_multiset(
        row[:9] for row in stored("quarantine").collect() for _ in range(row.copies)
    )
    assert quarantined == to_multiset(
        row for row in data[CLAIMS].collect() if row.claim_id not in loaded_ids
    )


def test_claim_file_upsert_is_idempotent(run, stored, data, tmp_path):
    merged_df = run(deliveries.merge_claim_files).drop("origin")
    rerun_df = upsert_claim_files(merged_df, data[CLAIM_FILES], str(tmp_path / "again"))
    assert to_multiset(rerun_df.drop("origin")) == to_multiset(merged_df)
    assert set(column(stored("records_without_id"), "claim_id")) <= {None, "", "  "}
    assert not stored("records_without_id").isEmpty()


def test_snapshot_refresh_clears_drift_without_modifying_source(run, data):
    original_claims = to_multiset(data[CLAIMS])
    assert not run(deliveries.protected_copy_drift).isEmpty()
    assert run(deliveries.protected_copy_drift).isEmpty()
    assert to_multiset(data[CLAIMS]) == original_claims


def test_apply_edits_is_idempotent(run, data):
    merged_df = run(crosswalk.merge_crosswalk_changes)
    assert to_multiset(apply_edits(merged_df, data[CROSSWALK_CHANGES])) == to_multiset(
        merged_df
    )


def test_typed_projection_persists_declared_types(run, stored):
    run(quality.typed_projection)
    assert ("date_of_birth", "date") in stored("patient_demographics").dtypes
    assert ("is_excluded", "smallint") in stored("staff_patient_crosswalk").dtypes


def test_every_tag_request_is_applied_ignored_or_reported(run, stored, data):
    valid_count = sum(
        1 + tag.ignored_requests for tag in run(policies.retag_keeps_first).collect()
    )
    invalid_key_counts = column(stored("invalid_requests"), "tag_key")
    assert set(invalid_key_counts) == {"a-b", "", "  ", None}
    assert valid_count + invalid_key_counts.total() == data[TAG_ASSIGNMENTS].count()


def test_rejected_statements_are_reported(run, stored):
    run(policies.apply_policy)
    reasons = set(column(stored("refused_statements"), "reason"))
    assert reasons == {"unknown_kind", "invalid_tag_key", "no_grantee"}
    assert set(column(stored("row_policies"), "policy_id").values()) == {1}
    failed_ids = column(
        run(policies.policy_grantee).filter("grantee IS NULL"), "statement_id"
    )
    assert (
        failed_ids and column(stored("failed_statements"), "statement_id") == failed_ids
    )


def test_rollout_updates_only_accepted_tables_and_is_idempotent(
    spark, run, data, tmp_path
):
    rollout = run(policies.catalog_policy_rollout).collect()
    accepted_keys = {
        (row.table_name, "patient_row_filter")
        for row in rollout
        if row.outcome != "refused"
    }
    table = VersionedTable(spark, str(tmp_path / "row_policies"), ROW_POLICIES.ddl)
    before = data[ROW_POLICIES].collect()
    after = table.read().collect()
    upserted = [row for row in after if row[1:3] in accepted_keys]
    assert to_multiset(row[1:6] for row in upserted) == to_multiset(
        (*key, "account users", "abac_pii_types", "ssn") for key in accepted_keys
    )
    assert to_multiset(after) - to_multiset(upserted) == to_multiset(
        row for row in before if row[1:3] not in accepted_keys
    )

    tags_df = resolve_effective_tags(data[TAG_ASSIGNMENTS])
    roll_out_policy(
        data[CATALOG_TABLES], tags_df, table.read(), data[GROUP_MEMBERS], str(tmp_path)
    )
    assert to_multiset(table.read()) == to_multiset(after)


def test_export_overwrites_previous_output_and_excludes_hidden_rows(
    spark, run, stored, awkward_dir
):
    run(visibility.user_extract_export, user="stranger@example.test")
    run(visibility.user_extract_export)
    exported_df = stored("patient_claims")
    assert to_multiset(exported_df.drop("service_month")) == to_multiset(
        reads.row_filter(spark, awkward_dir)
    )
    assert all("/service_month=" in path for path in exported_df.inputFiles())
