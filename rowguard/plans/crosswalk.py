"""Crosswalk updates and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.edits import apply_edits, get_exclusion_periods
from rowguard.plans.defaults import resolve_output_folder
from rowguard.plans.fragments import (
    EDITED_CROSSWALK,
    EXCLUSIONS,
    is_excluded_sql,
    non_blank_sql,
    parse_flag_sql,
    hidden,
)
from rowguard.reports import crosswalk as reports
from rowguard.reports.visibility import compute_edit_impact
from rowguard.schemas import (
    CLAIMS,
    CROSSWALK,
    CROSSWALK_CHANGES,
    DEMOGRAPHICS,
    GROUP_MEMBERS,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.folders import write_folder


def merge_crosswalk_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's upserts and deletes to the crosswalk and write the result."""
    dataset = Dataset(spark, data_dir)
    merged_df = apply_edits(dataset[CROSSWALK], dataset[CROSSWALK_CHANGES])
    return write_folder(
        merged_df, f"{resolve_output_folder(spark, output_dir)}/{CROSSWALK.name}"
    )


MERGE_CROSSWALK_CHANGES_SQL = f"SELECT * FROM {EDITED_CROSSWALK}"


def exclusion_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the periods during which each patient was hidden from each user."""
    dataset = Dataset(spark, data_dir)
    periods = get_exclusion_periods(dataset[CROSSWALK], dataset[CROSSWALK_CHANGES])
    return write_folder(
        periods, f"{resolve_output_folder(spark, output_dir)}/exclusion_history"
    )


EXCLUSION_HISTORY_SQL = f"""
    WITH states AS (
        SELECT staff_email, patient_id, changed_at,
               arg_max(change_kind <> 'delete' AND {is_excluded_sql()}, change_id) AS barred
        FROM crosswalk_changes GROUP BY ALL
        UNION ALL
        SELECT staff_email, patient_id, NULL, true FROM {EXCLUSIONS}
    ), turns AS (
        SELECT * FROM states
        QUALIFY barred <> lag(barred, 1, false) OVER (
            PARTITION BY staff_email, patient_id ORDER BY changed_at NULLS FIRST)
    )
    SELECT staff_email, patient_id, changed_at AS valid_from, lead(changed_at) OVER (
        PARTITION BY staff_email, patient_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns QUALIFY barred
"""


def crosswalk_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the patients and claims each user would gain or lose access to after the edits."""
    dataset = Dataset(spark, data_dir)
    return compute_edit_impact(
        dataset[CROSSWALK], dataset[CROSSWALK_CHANGES], dataset[CLAIMS]
    )


CROSSWALK_EDIT_IMPACT_SQL = f"""
    SELECT staff_email, patient_id, if(is_hidden, 'hidden', 'revealed') AS effect,
           (SELECT count(*) FROM patient_claims c WHERE c.patient_id = e.patient_id) AS claim_rows
    FROM (
        SELECT *, {hidden('p.patient_id', 'p.staff_email')} AS was_hidden,
               {hidden('p.patient_id', 'p.staff_email', EDITED_CROSSWALK)} AS is_hidden
        FROM (SELECT DISTINCT staff_email, patient_id FROM crosswalk_changes) p
    ) e WHERE was_hidden <> is_hidden
"""


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-patient pairs with duplicate or conflicting links."""
    return reports.find_duplicate_links(Dataset(spark, data_dir)[CROSSWALK])


CROSSWALK_CONFLICTS_SQL = f"""
    SELECT staff_email, patient_id, count(*) AS link_rows,
           count(*) FILTER ({parse_flag_sql()} = 1) AS excluding_rows,
           count(*) FILTER ({parse_flag_sql()} = 0) AS allowing_rows,
           excluding_rows > 0 AND allowing_rows > 0 AS is_conflict
    FROM staff_patient_crosswalk WHERE {non_blank_sql('staff_email', 'patient_id')}
    GROUP BY staff_email, patient_id HAVING count(*) > 1
"""


def ineffective_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusions that have no effect due to a blank, mistyped or unknown email or patient."""
    dataset = Dataset(spark, data_dir)
    return reports.find_unmatched_exclusions(
        dataset[CROSSWALK], dataset[GROUP_MEMBERS], dataset[DEMOGRAPHICS]
    )


def _match_status_sql(expr: str, lookup_table: str) -> str:
    return f"""CASE
        WHEN NOT {non_blank_sql(expr)} THEN 'blank'
        WHEN {expr} IN (SELECT name FROM {lookup_table}) THEN 'ok'
        WHEN lower(trim({expr}, ' ')) IN (SELECT lower(trim(name, ' ')) FROM {lookup_table}) THEN 'near'
        ELSE 'unknown' END"""


_KNOWN_NAMES_CTES = """
    users AS (SELECT member_name AS name FROM group_members WHERE member_kind = 'user'),
    patients AS (SELECT patient_id AS name FROM patient_demographics)
"""

INEFFECTIVE_EXCLUSIONS_SQL = f"""
    WITH {_KNOWN_NAMES_CTES}
    SELECT *, count(*) AS row_count FROM (
        SELECT staff_email, patient_id, {_match_status_sql('staff_email', 'users')} AS email_status,
               {_match_status_sql('patient_id', 'patients')} AS patient_status
        FROM staff_patient_crosswalk WHERE {is_excluded_sql()}
    ) WHERE email_status <> 'ok' OR patient_status <> 'ok' GROUP BY ALL
"""


def exclusion_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected exclusions to add for those with case or whitespace mismatches."""
    dataset = Dataset(spark, data_dir)
    return reports.suggest_exclusion_repairs(
        dataset[CROSSWALK], dataset[GROUP_MEMBERS], dataset[DEMOGRAPHICS]
    )


def _corrected_value_sql(expr: str, lookup_table: str) -> str:
    return f"""if({expr} IN (SELECT name FROM {lookup_table}), {expr}, (
        SELECT if(count(DISTINCT name) = 1, min(name), NULL) FROM {lookup_table}
        WHERE lower(trim(name, ' ')) = lower(trim({expr}, ' '))))"""


EXCLUSION_REPAIRS_SQL = f"""
    WITH {_KNOWN_NAMES_CTES}
    SELECT *, count(*) AS mistyped_rows FROM (
        SELECT {_corrected_value_sql('x.staff_email', 'users')} AS staff_email,
               {_corrected_value_sql('x.patient_id', 'patients')} AS patient_id
        FROM staff_patient_crosswalk x
        WHERE {is_excluded_sql()} AND {non_blank_sql('x.staff_email', 'x.patient_id')}
    ) m
    WHERE staff_email IS NOT NULL AND patient_id IS NOT NULL
      AND NOT {hidden('m.patient_id', 'm.staff_email')}
    GROUP BY ALL
"""


def similar_caseload_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Find all staff pairs with similar caseloads (Jaccard), as candidates for a shared role."""
    return reports.find_similar_caseloads(
        Dataset(spark, data_dir)[CROSSWALK], threshold
    )


SIMILAR_CASELOAD_PAIRS_SQL = f"""
    WITH caseloads AS (
        SELECT staff_email, patient_id, count(*) OVER (PARTITION BY staff_email) AS n
        FROM staff_patient_crosswalk WHERE {non_blank_sql('staff_email', 'patient_id')}
        GROUP BY staff_email, patient_id HAVING NOT bool_or({is_excluded_sql()})
    )
    SELECT a.staff_email AS email_a, b.staff_email AS email_b, count(*) AS shared_patients,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM caseloads a JOIN caseloads b
      ON a.patient_id = b.patient_id AND a.staff_email < b.staff_email
    GROUP BY email_a, email_b, a.n, b.n HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))
"""
