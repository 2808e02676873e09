"""Plans for auditing the access request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.access import get_exclusions
from rowguard.operators.sketches import BloomFilter
from rowguard.plans.defaults import resolve_output_folder
from rowguard.plans.fragments import (
    EDITED_CROSSWALK,
    DISTINCT_REQUESTS,
    is_excluded_sql,
    non_blank_sql,
    hidden,
)
from rowguard.reports import requests as reports
from rowguard.schemas import (
    ACCESS_REQUESTS,
    CROSSWALK,
    CROSSWALK_CHANGES,
    GROUP_MEMBERS,
    ROW_POLICIES,
)
from rowguard.sources.dataset import Dataset


def request_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged request against the stored policies, groups and crosswalk."""
    dataset = Dataset(spark, data_dir)
    return reports.evaluate_requests(
        dataset[ACCESS_REQUESTS],
        dataset[ROW_POLICIES],
        dataset[GROUP_MEMBERS],
        dataset[CROSSWALK],
    )


REQUEST_DECISIONS_SQL = f"""
    SELECT request_id, CASE
        WHEN NOT {non_blank_sql('user_email')} THEN 'no_identity'
        WHEN NOT EXISTS (
            SELECT 1 FROM row_policies JOIN group_members ON group_name = grantee
            WHERE target_name IN (table_name, split_part(table_name, '.', 1))
              AND member_kind = 'user' AND member_name IN (user_email, '*')
        ) THEN 'unfiltered'
        WHEN {hidden('r.patient_id', 'user_email')} THEN 'hidden'
        ELSE 'shown' END AS decision
    FROM {DISTINCT_REQUESTS} r
"""


def unenforced_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, by table, the requests for excluded patients that no policy filtered."""
    dataset = Dataset(spark, data_dir)
    return reports.summarise_unenforced_requests(
        dataset[ACCESS_REQUESTS],
        dataset[ROW_POLICIES],
        dataset[GROUP_MEMBERS],
        dataset[CROSSWALK],
    )


UNENFORCED_EXCLUSIONS_SQL = f"""
    SELECT table_name, count(*) AS requests, count(DISTINCT user_email) AS users,
           count(DISTINCT patient_id) AS patients, max(requested_at) AS last_requested_at
    FROM {DISTINCT_REQUESTS} asked JOIN ({REQUEST_DECISIONS_SQL}) USING (request_id)
    WHERE decision = 'unfiltered' AND {hidden('asked.patient_id', 'asked.user_email')}
    GROUP BY table_name
"""


def point_in_time_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's user-patient exclusion status, both at request time and currently."""
    dataset = Dataset(spark, data_dir)
    return reports.get_exclusions_at_request_time(
        dataset[ACCESS_REQUESTS], dataset[CROSSWALK], dataset[CROSSWALK_CHANGES]
    )


POINT_IN_TIME_ACCESS_AUDIT_SQL = f"""
    SELECT request_id, change_id,
           if(change_id IS NULL, {hidden('r.patient_id', 'r.user_email')},
              change_kind <> 'delete' AND {is_excluded_sql('c.is_excluded')}) AS excluded_then,
           {hidden('r.patient_id', 'r.user_email', EDITED_CROSSWALK)} AS excluded_now
    FROM {DISTINCT_REQUESTS} r LEFT JOIN crosswalk_changes c
      ON c.staff_email = r.user_email AND c.patient_id = r.patient_id
     AND c.changed_at <= r.requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
"""


def late_exclusion_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were allowed because the change excluding the patient arrived late."""
    dataset = Dataset(spark, data_dir)
    return reports.find_late_exclusion_requests(
        dataset[ACCESS_REQUESTS], dataset[CROSSWALK], dataset[CROSSWALK_CHANGES]
    )


LATE_EXCLUSION_EXPOSURE_SQL = f"""
    WITH edits AS (
        SELECT *, struct_pack(
            changed_at, change_id, bars := change_kind <> 'delete' AND {is_excluded_sql()}) AS edit
        FROM crosswalk_changes
    ), states AS (
        SELECT request_id, user_email, r.patient_id, requested_at, max(edit) AS due,
               max(edit) FILTER (e.received_at <= requested_at) AS known
        FROM access_requests r JOIN edits e
          ON staff_email = user_email AND e.patient_id = r.patient_id AND changed_at <= requested_at
        GROUP BY request_id, user_email, r.patient_id, requested_at
    )
    SELECT request_id, user_email, patient_id, requested_at, due.change_id FROM states s
    WHERE due.bars AND NOT coalesce(known.bars, {hidden('s.patient_id', 's.user_email')})
"""


def unlinked_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's requests for hidden, linked and unlinked patients."""
    dataset = Dataset(spark, data_dir)
    return reports.count_requests_by_relation(
        dataset[ACCESS_REQUESTS], dataset[CROSSWALK]
    )


UNLINKED_ACCESS_REPORT_SQL = f"""
    SELECT user_email, count(*) FILTER (barred) AS hidden_requests,
           count(*) FILTER (NOT linked) AS unlinked_requests,
           count(*) FILTER (linked AND NOT barred) AS linked_requests,
           count(DISTINCT patient_id) FILTER (NOT linked) AS unlinked_patients
    FROM (
        SELECT *, {hidden('r.patient_id', 'user_email')} AS barred, EXISTS (
            SELECT 1 FROM staff_patient_crosswalk x
            WHERE x.staff_email = user_email AND x.patient_id = r.patient_id) AS linked
        FROM {DISTINCT_REQUESTS} r WHERE {non_blank_sql('user_email', 'patient_id')}
    ) GROUP BY user_email
"""


def unused_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-excluded staff-patient links with no requests in the log's last 30 days."""
    dataset = Dataset(spark, data_dir)
    return reports.find_idle_links(dataset[CROSSWALK], dataset[ACCESS_REQUESTS])


UNUSED_LINKS_SQL = f"""
    SELECT x.staff_email, x.patient_id, max(requested_at) AS last_requested_at
    FROM staff_patient_crosswalk x
    LEFT JOIN access_requests r ON r.user_email = x.staff_email AND r.patient_id = x.patient_id
    WHERE {non_blank_sql('x.staff_email', 'x.patient_id')}
    GROUP BY x.staff_email, x.patient_id
    HAVING NOT bool_or({is_excluded_sql()}) AND coalesce(
        last_requested_at < (SELECT max(requested_at) FROM access_requests) - INTERVAL 720 HOUR,
        true)
"""


def approx_patients_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients requested by each user, per month and overall."""
    return reports.estimate_patients_per_user(Dataset(spark, data_dir)[ACCESS_REQUESTS])


def approx_most_requested_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who account for approximately 1% or more of all requests."""
    return reports.find_most_requested_patients(
        Dataset(spark, data_dir)[ACCESS_REQUESTS]
    )


def approx_exclusion_prefilter(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all exclusions and prefilter requested user-patient pairs with it."""
    dataset = Dataset(spark, data_dir)
    filter_path = f"{resolve_output_folder(spark, output_dir)}/exclusion_filter"
    bloom_filter = BloomFilter.build(get_exclusions(dataset[CROSSWALK]), filter_path)
    return reports.prefilter_requests(dataset[ACCESS_REQUESTS], bloom_filter)
