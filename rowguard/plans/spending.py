"""Claims analytics over the rows visible to a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.access import RowFilter
from rowguard.plans.defaults import DEFAULT_READER
from rowguard.plans.fragments import (
    VISIBLE_CLAIMS,
    parse_amount_sql,
    day,
    non_blank_sql,
    hidden,
    total,
)
from rowguard.reports import spending as reports
from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS, ENCOUNTERS, Table
from rowguard.sources.dataset import Dataset


def _read_visible_tables(
    dataset: Dataset, user: str, *tables: Table
) -> list[DataFrame]:
    row_filter = RowFilter.for_user(dataset[CROSSWALK], user)
    return [
        row_filter.visible(dataset[table], table.subject_column) for table in tables
    ]


_TYPED_CLAIMS = f"""(
    SELECT patient_id, payer, claim_status, {day('service_date')} AS served,
           {parse_amount_sql('billed_amount')} AS billed, {parse_amount_sql('paid_amount')} AS paid
    FROM {VISIBLE_CLAIMS}
)"""


def protected_patient_spend(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return a spending summary for each visible patient."""
    return reports.aggregate_patient_spend(
        *_read_visible_tables(Dataset(spark, data_dir), user, DEMOGRAPHICS, CLAIMS)
    )


PROTECTED_PATIENT_SPEND_SQL = f"""
    SELECT p.patient_id, state, count(c.patient_id) AS claim_rows,
           {total('billed')} AS billed_total, {total('paid')} AS paid_total,
           max(served) AS last_service_date
    FROM (
        SELECT patient_id, min(state) FILTER ({non_blank_sql('state')}) AS state
        FROM patient_demographics d WHERE {non_blank_sql('patient_id')} AND NOT {hidden('d.patient_id')}
        GROUP BY patient_id
    ) p LEFT JOIN {_TYPED_CLAIMS} c ON c.patient_id = p.patient_id
    GROUP BY p.patient_id, state
"""


def protected_payer_rollup(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Roll up visible claims by payer and month, with payer subtotals and a grand total."""
    return reports.compute_payer_rollup(
        *_read_visible_tables(Dataset(spark, data_dir), user, CLAIMS)
    )


PROTECTED_PAYER_ROLLUP_SQL = f"""
    SELECT CASE grouping(payer, service_month) WHEN 0 THEN 'month' WHEN 1 THEN 'payer'
                ELSE 'all' END AS grain,
           payer, service_month, count(*) AS claim_rows, count(DISTINCT patient_id) AS patients,
           count(*) FILTER (claim_status = 'denied') AS denied_rows, {total('paid')} AS paid_total
    FROM (SELECT *, strftime(served, '%Y-%m') AS service_month FROM {_TYPED_CLAIMS})
    GROUP BY ROLLUP (payer, service_month)
"""


def protected_top_patients(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return each payer's top ten visible patients by total paid amount."""
    return reports.rank_top_patients(
        *_read_visible_tables(Dataset(spark, data_dir), user, CLAIMS)
    )


PROTECTED_TOP_PATIENTS_SQL = f"""
    SELECT payer,
           (row_number() OVER (PARTITION BY payer ORDER BY sum(paid) DESC, patient_id))::INTEGER
               AS place,
           patient_id, {total('paid')} AS paid_total
    FROM {_TYPED_CLAIMS} WHERE {non_blank_sql('payer', 'patient_id')} AND paid IS NOT NULL
    GROUP BY payer, patient_id QUALIFY place <= 10
"""


def protected_running_paid(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Compute daily and year-to-date paid amounts for each visible patient."""
    return reports.compute_running_paid(
        *_read_visible_tables(Dataset(spark, data_dir), user, CLAIMS)
    )


PROTECTED_RUNNING_PAID_SQL = f"""
    SELECT *, (sum(day_paid) OVER (
        PARTITION BY patient_id, year(service_date) ORDER BY service_date
    ))::DECIMAL(22, 2) AS year_paid
    FROM (
        SELECT patient_id, served AS service_date, {total('paid')} AS day_paid
        FROM {_TYPED_CLAIMS} WHERE {non_blank_sql('patient_id')} AND served IS NOT NULL GROUP BY ALL
    )
"""


def protected_unbilled_encounters(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return visible encounters with no matching claim within the following seven days."""
    dataset = Dataset(spark, data_dir)
    return reports.find_unbilled_encounters(
        *_read_visible_tables(dataset, user, ENCOUNTERS, CLAIMS)
    )


PROTECTED_UNBILLED_ENCOUNTERS_SQL = f"""
    SELECT encounter_id, subject_ref, started_at FROM patient_encounters
    WHERE started_at IS NOT NULL AND {non_blank_sql('subject_ref')} AND NOT {hidden('subject_ref')}
      AND NOT EXISTS (
          SELECT 1 FROM {_TYPED_CLAIMS} WHERE patient_id = subject_ref
             AND served BETWEEN started_at::DATE AND started_at::DATE + 7)
"""


def approx_visible_amount_quantiles(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of visible billed amounts per payer."""
    return reports.estimate_billed_quantiles(
        *_read_visible_tables(Dataset(spark, data_dir), user, CLAIMS)
    )
