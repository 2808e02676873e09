"""Identity resolution for people with multiple IDs, and the exclusion gaps those IDs cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.plans.fragments import EXCLUSIONS, non_blank_sql, hidden
from rowguard.reports.charts import find_exclusion_gaps, resolve_patient_identities
from rowguard.reports.crosswalk import resolve_staff_identities
from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS
from rowguard.sources.dataset import Dataset


def _clusters_sql(memberships_sql: str) -> str:
    return f"""(
        WITH RECURSIVE holders(member, shared) AS ({memberships_sql}),
        reach(member, other) AS (
            SELECT member, member FROM holders
            UNION
            SELECT r.member, b.member FROM reach r
            JOIN holders a ON a.member = r.other JOIN holders b ON b.shared = a.shared
        )
        SELECT member, min(other) AS first_member, count(*) AS members FROM reach GROUP BY member
    )"""


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient ID to a canonical person ID."""
    return resolve_patient_identities(Dataset(spark, data_dir)[DEMOGRAPHICS])


_CHART_IDENTITIES = f"""
    SELECT DISTINCT patient_id, unnest([
        if({non_blank_sql('insurance_member_id')}, [insurance_member_id], NULL),
        if({non_blank_sql('first_name', 'last_name', 'date_of_birth')},
           [first_name, last_name, date_of_birth], NULL)])
    FROM patient_demographics WHERE {non_blank_sql('patient_id')}
"""

DUPLICATE_PATIENT_CLUSTERS_SQL = f"""
    SELECT member AS patient_id, first_member AS person_id, members AS chart_count
    FROM {_clusters_sql(_CHART_IDENTITIES)}
"""


def duplicate_chart_exclusion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charts a user can read despite being excluded from another chart of the same person."""
    dataset = Dataset(spark, data_dir)
    return find_exclusion_gaps(
        dataset[DEMOGRAPHICS], dataset[CROSSWALK], dataset[CLAIMS]
    )


DUPLICATE_CHART_EXCLUSION_GAPS_SQL = f"""
    WITH persons AS ({DUPLICATE_PATIENT_CLUSTERS_SQL})
    SELECT x.staff_email, other.patient_id, min(x.patient_id) AS hidden_patient_id,
           (SELECT count(*) FROM patient_claims c WHERE c.patient_id = other.patient_id)
               AS exposed_claims
    FROM {EXCLUSIONS} x
    JOIN persons barred ON barred.patient_id = x.patient_id
    JOIN persons other ON other.person_id = barred.person_id
    WHERE {non_blank_sql('x.staff_email')} AND NOT {hidden('other.patient_id', 'x.staff_email')}
    GROUP BY x.staff_email, other.patient_id
"""


def staff_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails by shared staff ID and count the cluster's exclusions each email lacks."""
    return resolve_staff_identities(Dataset(spark, data_dir)[CROSSWALK])


_STAFF_IDS = f"""
    SELECT DISTINCT staff_email, if({non_blank_sql('staff_id')}, staff_id, NULL)
    FROM staff_patient_crosswalk WHERE {non_blank_sql('staff_email')}
"""

STAFF_IDENTITY_CLUSTERS_SQL = f"""
    WITH users AS {_clusters_sql(_STAFF_IDS)}
    SELECT member AS staff_email, first_member AS cluster_email, members AS cluster_size, (
        SELECT count(DISTINCT x.patient_id)
        FROM users alias JOIN {EXCLUSIONS} x ON x.staff_email = alias.member
        WHERE alias.first_member = u.first_member AND NOT {hidden('x.patient_id', 'u.member')}
    ) AS missing_exclusions
    FROM users u
"""
