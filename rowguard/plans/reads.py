"""Plans for reading patient tables with and without per-user row filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowguard.governance.enforcement import ProtectedTable
from rowguard.governance.sandbox import SqlSandbox
from rowguard.governance.sql import register_access_function, run_sql
from rowguard.jobs.verify import PROBE_PATIENT
from rowguard.operators import access
from rowguard.operators.rows import (
    prepend_literal_columns,
    row_count,
    filter_by_patient_ids,
    union_all,
)
from rowguard.plans.defaults import DEFAULT_LOADER, DEFAULT_READER
from rowguard.plans.fragments import (
    BOUND_CROSSWALK,
    EXCLUSIONS,
    VISIBLE_CLAIMS,
    is_excluded_sql,
    hidden,
)
from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS, ENCOUNTERS
from rowguard.sources.dataset import Dataset
from rowguard.sources.scratch import get_reusable_path


def row_filter(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """The claims that a user may see."""
    dataset = Dataset(spark, data_dir)
    return access.visible_rows(dataset[CLAIMS], dataset[CROSSWALK], user)


ROW_FILTER_SQL = f"SELECT * FROM {VISIBLE_CLAIMS}"


def exclusion_set(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return the IDs of patients hidden from the user."""
    return access.hidden_patients(Dataset(spark, data_dir)[CROSSWALK], user)


EXCLUSION_SET_SQL = (
    f"SELECT patient_id FROM {EXCLUSIONS} WHERE staff_email = '{DEFAULT_READER}'"
)


def access_flag(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return the patient ID of each demographics row with an `is_visible` flag for the user."""
    dataset = Dataset(spark, data_dir)
    return access.with_visibility(
        dataset[DEMOGRAPHICS].select("patient_id"), dataset[CROSSWALK], user
    )


ACCESS_FLAG_SQL = f"""
    SELECT patient_id, NOT {hidden('d.patient_id')} AS is_visible FROM patient_demographics d
"""


def caseload_only_filter(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return demographics visible to the user, treating the crosswalk as an allowlist."""
    dataset = Dataset(spark, data_dir)
    return access.filter_to_caseload(dataset[DEMOGRAPHICS], dataset[CROSSWALK], user)


CASELOAD_ONLY_FILTER_SQL = f"""
    SELECT * FROM patient_demographics d
    WHERE NOT {hidden('d.patient_id')} AND patient_id IN (
        SELECT patient_id FROM staff_patient_crosswalk WHERE staff_email = '{DEFAULT_READER}')
"""


def bind_identity(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_LOADER
) -> DataFrame:
    """Return the crosswalk with the placeholder staff ID's rows assigned to the user."""
    return access.bind_identity(Dataset(spark, data_dir)[CROSSWALK], user)


BIND_IDENTITY_SQL = f"SELECT * FROM {BOUND_CROSSWALK}"


def session_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the session user to the placeholder staff ID and return demographics visible to them."""
    dataset = Dataset(spark, data_dir)
    user = access.get_session_user(spark)
    crosswalk_df = access.bind_identity(dataset[CROSSWALK], user)
    return access.visible_rows(dataset[DEMOGRAPHICS], crosswalk_df, user)


SESSION_PRINCIPAL_SQL = f"""
    SELECT * FROM patient_demographics ANTI JOIN (
        SELECT patient_id FROM staff_patient_crosswalk
        WHERE upper(trim(staff_id, ' ')) = 'S003' AND {is_excluded_sql()}
    ) USING (patient_id)
"""


def preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return up to `rows` arbitrary records from the unfiltered claims table."""
    return Dataset(spark, data_dir)[CLAIMS].limit(rows)


def subject_lookup(
    spark: SparkSession, data_dir: str, *, patient_ids: Sequence[str] = (PROBE_PATIENT,)
) -> DataFrame:
    """Return claims for the given patients without applying the row filter."""
    return filter_by_patient_ids(Dataset(spark, data_dir)[CLAIMS], patient_ids)


SUBJECT_LOOKUP_SQL = "SELECT * FROM patient_claims WHERE patient_id = 'P0007'"


def protected_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    patient_ids: Sequence[str] = ("P0003", PROBE_PATIENT),
) -> DataFrame:
    """Return visible claims for `patient_ids`; hidden and missing IDs are indistinguishable."""
    dataset = Dataset(spark, data_dir)
    claims_df, crosswalk_df = (
        filter_by_patient_ids(dataset[t], patient_ids) for t in (CLAIMS, CROSSWALK)
    )
    return access.visible_rows(claims_df, crosswalk_df, user)


PROTECTED_LOOKUP_SQL = (
    f"SELECT * FROM {VISIBLE_CLAIMS} WHERE patient_id IN ('P0003', 'P0007')"
)


def base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all claims without applying the row filter."""
    return row_count(Dataset(spark, data_dir)[CLAIMS])


BASE_COUNT_SQL = "SELECT count(*) AS row_count FROM patient_claims"


def protected_count(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """The number of claims that a user may see."""
    dataset = Dataset(spark, data_dir)
    user_filter = access.RowFilter.for_user(dataset[CROSSWALK], user)
    return ProtectedTable(dataset[CLAIMS], user_filter, ("patient_id",)).row_count()


PROTECTED_COUNT_SQL = f"SELECT count(*) AS row_count FROM {VISIBLE_CLAIMS}"


def sql_access_function(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Use the SQL access function to filter encounters by subject and flag guarantor visibility."""
    dataset = Dataset(spark, data_dir)
    register_access_function(spark, dataset.sql_name(CROSSWALK.name), user)
    query = """
        SELECT encounter_id, subject_ref, check_patient_access(guarantor_ref) AS guarantor_visible
        FROM patient_encounters
        WHERE check_patient_access(subject_ref)
    """
    return run_sql(spark, query, {ENCOUNTERS.name: dataset[ENCOUNTERS]})


SQL_ACCESS_FUNCTION_SQL = f"""
    SELECT encounter_id, subject_ref, NOT {hidden('guarantor_ref')} AS guarantor_visible
    FROM patient_encounters WHERE NOT {hidden('subject_ref')}
"""

CLAIMS_BY_STATUS = """
    SELECT claim_status, sum(claims) AS claim_rows, count(*) AS patients
    FROM (
        SELECT claim_status, patient_id, count(*) AS claims
        FROM patient_claims GROUP BY claim_status, patient_id
    )
    JOIN (SELECT DISTINCT patient_id FROM patient_demographics) USING (patient_id)
    GROUP BY claim_status
"""


def protected_sql_session(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Sequence[str] = (
        "staff1@example.test",
        DEFAULT_READER,
        "nobody@example.test",
    ),
    query: str = CLAIMS_BY_STATUS,
) -> DataFrame:
    """Run a SQL query on each user's visible demographics and claims, and union the results."""
    dataset = Dataset(spark, data_dir)
    crosswalk_df = dataset[CROSSWALK]
    tables = {table.name: dataset[table] for table in (DEMOGRAPHICS, CLAIMS)}

    def run_query_for_user(user: str) -> DataFrame:
        visible_tables = access.filter_tables_for_user(tables, crosswalk_df, user)
        return prepend_literal_columns(
            run_sql(spark, query, visible_tables), user_email=user
        )

    return union_all(map(run_query_for_user, users))


PROTECTED_SQL_SESSION_SQL = " UNION ALL ".join(
    f"""
    SELECT {user} AS user_email, claim_status, count(*) AS claim_rows,
           count(DISTINCT patient_id) AS patients
    FROM patient_claims c
    WHERE NOT {hidden('c.patient_id', user)}
      AND patient_id IN (SELECT patient_id FROM patient_demographics)
    GROUP BY claim_status
    """
    for user in (
        "'staff1@example.test'",
        f"'{DEFAULT_READER}'",
        "'nobody@example.test'",
    )
)

CLAIMS_BY_STATE = """
    SELECT state, payer, sum(claims) AS claim_rows, count(patient_id) AS patients
    FROM (
        SELECT payer, patient_id, count(*) AS claims FROM patient_claims GROUP BY payer, patient_id
    )
    LEFT JOIN (
        SELECT patient_id, min(state) AS state FROM patient_demographics GROUP BY patient_id
    ) USING (patient_id)
    GROUP BY state, payer
"""


def leak_proof_user_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    query: str = CLAIMS_BY_STATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run untrusted SQL in a sandbox containing only the rows visible to the user.

    Filtered tables are materialized once per user and reused until an input table changes.
    """
    dataset = Dataset(spark, data_dir)
    tables = {table.name: dataset[table] for table in (DEMOGRAPHICS, CLAIMS)}
    visible_tables = access.filter_tables_for_user(tables, dataset[CROSSWALK], user)
    version = dataset.version(DEMOGRAPHICS, CLAIMS, CROSSWALK)
    sandbox_path = get_reusable_path(spark, "sandbox", user, version, parent=output_dir)
    return SqlSandbox(spark, visible_tables, sandbox_path, reuse=True).sql(query)


LEAK_PROOF_USER_QUERIES_SQL = f"""
    SELECT state, payer, count(*) AS claim_rows, count(DISTINCT patient_id) AS patients
    FROM {VISIBLE_CLAIMS}
    LEFT JOIN (
        SELECT patient_id, min(state) AS state FROM patient_demographics GROUP BY patient_id
    ) USING (patient_id)
    GROUP BY state, payer
"""
