"""Storage schemas and declared constraints for rowguard's tables.

The three tables ingested from CSV are stored as strings, with no constraints enforced on load.
Their declared keys and types drive the checks in :mod:`rowguard.operators.quality`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table definition: name, stored column types and data quality constraints."""

    name: str
    stored_types: Mapping[str, str]
    subject_column: str | None = None
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    declared_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.stored_types)

    @property
    def ddl(self) -> str:
        """The storage schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_types.items()
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


DEMOGRAPHICS = Table(
    "patient_demographics",
    _string_columns(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "sex_at_birth",
        "race_ethnicity",
        "zip_code",
        "state",
        "phone",
        "insurance_member_id",
    ),
    subject_column="patient_id",
    primary_key="patient_id",
    required=("patient_id", "first_name", "last_name", "date_of_birth"),
    declared_types={"date_of_birth": "date"},
)

CLAIMS = Table(
    "patient_claims",
    _string_columns(
        "claim_id",
        "patient_id",
        "service_date",
        "procedure_code",
        "diagnosis_code",
        "billed_amount",
        "paid_amount",
        "payer",
        "claim_status",
    ),
    subject_column="patient_id",
    primary_key="claim_id",
    required=("claim_id", "patient_id", "service_date"),
    declared_types={
        "service_date": "date",
        "billed_amount": "decimal(12,2)",
        "paid_amount": "decimal(12,2)",
    },
)

CROSSWALK = Table(
    "staff_patient_crosswalk",
    _string_columns("staff_id", "patient_id", "is_excluded", "staff_email"),
    subject_column="patient_id",
    required=("staff_id", "patient_id", "is_excluded", "staff_email"),
    declared_types={"is_excluded": "smallint"},
)

SOURCE_TABLES = (DEMOGRAPHICS, CLAIMS, CROSSWALK)

ENCOUNTERS = Table(
    "patient_encounters",
    {
        "encounter_id": "bigint",
        **_string_columns("subject_ref", "guarantor_ref", "attending_id"),
        "started_at": "timestamp_ntz",
        "diagnosis_codes": "array<string>",
        "vitals": "struct<pulse:int,temperature_c:double>",
        "note": "string",
    },
    subject_column="subject_ref",
)

PATIENT_TABLES = (DEMOGRAPHICS, CLAIMS, ENCOUNTERS)

CLAIM_FILES = Table(
    "claim_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "sent_at": "timestamp_ntz",
        "csv_text": "string",
    },
)

CROSSWALK_CHANGES = Table(
    "crosswalk_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "change_kind": "string",
        **CROSSWALK.stored_types,
    },
)

ACCESS_REQUESTS = Table(
    "access_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **_string_columns(
            "user_email", "table_name", "patient_id", "channel", "review_outcome"
        ),
    },
)

GROUP_MEMBERS = Table(
    "group_members", _string_columns("group_name", "member_kind", "member_name")
)

CATALOG_TABLES = Table(
    "catalog_tables",
    {
        **_string_columns("table_name", "schema_name"),
        "column_names": "array<string>",
        "source_tables": "array<string>",
    },
)

TAG_ASSIGNMENTS = Table(
    "tag_assignments",
    {
        "assignment_id": "bigint",
        **_string_columns("table_name", "column_name", "tag_key", "tag_value"),
    },
)

TAGS = Table(
    "tags", _string_columns("table_name", "column_name", "tag_key", "tag_value")
)

ROW_POLICIES = Table(
    "row_policies",
    {
        "policy_id": "bigint",
        **_string_columns(
            "target_name", "policy_name", "grantee", "tag_key", "tag_value", "remark"
        ),
    },
)

POLICY_CHANGES = Table(
    "policy_changes",
    {
        "statement_id": "bigint",
        **_string_columns("change_kind", "target_name", "policy_name"),
        "grantee_candidates": "array<string>",
        **_string_columns("tag_key", "tag_value"),
    },
)
