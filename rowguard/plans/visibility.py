"""Per-user visibility reports and row-filtered extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.jobs.extracts import export_user_extract
from rowguard.operators.access import RowFilter, filter_for_group
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.plans.defaults import DEFAULT_READER, resolve_output_folder
from rowguard.plans.fragments import (
    EXCLUSIONS,
    STAFF,
    VISIBLE_CLAIMS,
    parse_amount_sql,
    day,
    is_excluded_sql,
    non_blank_sql,
    parse_flag_sql,
    hidden,
    total,
)
from rowguard.reports import visibility as reports
from rowguard.schemas import (
    CLAIMS,
    CROSSWALK,
    DEMOGRAPHICS,
    GROUP_MEMBERS,
    PATIENT_TABLES,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.folders import write_folder


def visibility_report(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Count the total, visible and hidden rows of each patient table for one user."""
    dataset = Dataset(spark, data_dir)
    row_filter = RowFilter.for_user(dataset[CROSSWALK], user)
    return union_all(
        prepend_literal_columns(
            reports.summarise_table_visibility(
                dataset[table], row_filter, table.subject_column
            ),
            table_name=table.name,
        )
        for table in PATIENT_TABLES
    )


VISIBILITY_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS total_rows,
           count(*) FILTER (NOT barred) AS visible_rows, count(*) FILTER (barred) AS hidden_rows,
           count(DISTINCT {table.subject_column}) FILTER (barred) AS hidden_patients
    FROM (SELECT *, {hidden(f't.{table.subject_column}')} AS barred FROM {table.name} t)
    """ for table in PATIENT_TABLES)


def all_user_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hidden patients, visible demographics rows and visible claims for every user."""
    dataset = Dataset(spark, data_dir)
    return reports.summarise_visibility_per_user(
        dataset[CROSSWALK],
        dataset[GROUP_MEMBERS],
        dataset[DEMOGRAPHICS],
        dataset[CLAIMS],
    )


def _visible_count_sql(table: str, user: str) -> str:
    return f"""((SELECT count(*) FROM {table}) - (
        SELECT count(*) FROM {table} JOIN {EXCLUSIONS} x USING (patient_id)
        WHERE x.staff_email = {user}))"""


ALL_USER_VISIBILITY_SQL = f"""
    SELECT user_email,
           (SELECT count(*) FROM {EXCLUSIONS} WHERE staff_email = user_email) AS hidden_patients,
           {_visible_count_sql('patient_demographics', 'user_email')} AS visible_demographics,
           {_visible_count_sql('patient_claims', 'user_email')} AS visible_claims
    FROM (
        SELECT staff_email AS user_email FROM staff_patient_crosswalk
        UNION SELECT member_name FROM group_members WHERE member_kind = 'user'
    ) WHERE {non_blank_sql('user_email')} AND user_email <> '*'
"""


def strict_flag_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's read outcome and visible claim count when invalid flags fail the read."""
    dataset = Dataset(spark, data_dir)
    return reports.evaluate_strict_reads(dataset[CROSSWALK], dataset[CLAIMS])


STRICT_FLAG_READ_SQL = f"""
    SELECT *, if(unreadable_flags > 0, 'refused', 'served') AS outcome,
           if(unreadable_flags > 0, NULL, {_visible_count_sql('patient_claims', 'u.staff_email')})
               AS visible_claims
    FROM (
        SELECT staff_email, count(is_excluded) - count({parse_flag_sql()}) AS unreadable_flags
        FROM staff_patient_crosswalk WHERE {non_blank_sql('staff_email')} GROUP BY staff_email
    ) u
"""


def visibility_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who have identical exclusions and can therefore share an extract."""
    return reports.compute_visibility_classes(Dataset(spark, data_dir)[CROSSWALK])


VISIBILITY_CLASSES_SQL = f"""
    SELECT staff_email, hidden_patients, min(staff_email) OVER same AS class_email,
           count(*) OVER same AS class_size
    FROM (
        SELECT staff_email, count(patient_id) AS hidden_patients,
               list(patient_id ORDER BY patient_id) AS patients
        FROM {STAFF} LEFT JOIN {EXCLUSIONS} USING (staff_email) GROUP BY staff_email
    ) WINDOW same AS (PARTITION BY patients)
"""


def patient_restriction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked and excluded staff per patient, flagging those hidden from all their staff."""
    dataset = Dataset(spark, data_dir)
    return reports.summarise_patient_restrictions(
        dataset[DEMOGRAPHICS], dataset[CROSSWALK], dataset[CLAIMS]
    )


PATIENT_RESTRICTION_REPORT_SQL = f"""
    SELECT d.patient_id, count(DISTINCT staff_email) AS linked_users,
           count(DISTINCT staff_email) FILTER ({is_excluded_sql()}) AS excluded_users,
           linked_users > 0 AND linked_users = excluded_users AS all_excluded,
           (SELECT count(*) FROM patient_claims c WHERE c.patient_id = d.patient_id) AS claim_rows
    FROM patient_demographics d
    LEFT JOIN staff_patient_crosswalk x ON x.patient_id = d.patient_id AND {non_blank_sql('staff_email')}
    WHERE {non_blank_sql('d.patient_id')} GROUP BY d.patient_id
"""


def all_user_payer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected payer totals for each user's protected dashboard."""
    dataset = Dataset(spark, data_dir)
    return reports.compute_payer_totals_per_user(dataset[CLAIMS], dataset[CROSSWALK])


ALL_USER_PAYER_TOTALS_SQL = f"""
    SELECT u.staff_email, payer, count(*) AS claim_rows, {total('paid')} AS paid_total
    FROM {STAFF} u, LATERAL (
        SELECT payer, paid
        FROM (SELECT patient_id, payer, {parse_amount_sql('paid_amount')} AS paid FROM patient_claims) c
        WHERE NOT {hidden('c.patient_id', 'u.staff_email')}
    )
    GROUP BY u.staff_email, payer
"""


def user_extract_export(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the demographics and claims visible to one user, and return the manifest."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return export_user_extract(
        dataset[DEMOGRAPHICS], dataset[CLAIMS], dataset[CROSSWALK], user, output_path
    )


USER_EXTRACT_EXPORT_SQL = f"""
    SELECT table_name, service_month, count(*) AS row_count FROM (
        SELECT 'patient_claims' AS table_name,
               coalesce(strftime({day('service_date')}, '%Y-%m'), 'unknown') AS service_month
        FROM {VISIBLE_CLAIMS}
        UNION ALL
        SELECT 'patient_demographics', 'all' FROM patient_demographics d
        WHERE NOT {hidden('d.patient_id')}
    ) GROUP BY ALL
"""


def group_safe_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "research_team",
    output_dir: str | None = None,
) -> DataFrame:
    """Export the claims visible to every member of a group."""
    dataset = Dataset(spark, data_dir)
    extract = filter_for_group(
        dataset[CLAIMS], dataset[CROSSWALK], dataset[GROUP_MEMBERS], group
    )
    return write_folder(
        extract, f"{resolve_output_folder(spark, output_dir)}/{CLAIMS.name}"
    )


GROUP_SAFE_EXTRACT_SQL = f"""
    SELECT * FROM patient_claims ANTI JOIN (
        SELECT patient_id FROM {EXCLUSIONS} JOIN group_members ON member_name IN (staff_email, '*')
        WHERE group_name = 'research_team' AND member_kind = 'user'
    ) USING (patient_id)
"""
