"""Plans that run streaming jobs until all available input files are processed.

Rerunning a plan with the same `output_dir` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from rowguard.plans.defaults import DEFAULT_READER, resolve_output_folder
from rowguard.plans.fragments import (
    CLAIM_COLUMNS,
    CLAIM_VERSIONS,
    EDITED_CROSSWALK,
    LATEST_EDITS,
    DISTINCT_REQUESTS,
    VISIBLE_CLAIMS,
    is_excluded_sql,
    non_blank_sql,
    hidden,
)
from rowguard.schemas import (
    ACCESS_REQUESTS,
    CLAIM_FILES,
    CLAIMS,
    CROSSWALK,
    CROSSWALK_CHANGES,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.scratch import get_reusable_path, get_scratch_root
from rowguard.streaming.claims import (
    ClaimUpsertJob,
    LiveVisibleClaimsJob,
    VisibleClaimsJob,
)
from rowguard.streaming.exclusions import CurrentExclusionsJob
from rowguard.streaming.extracts import BucketedClaims, ExtractMaintenanceJob
from rowguard.streaming.monitoring import (
    HiddenRequestCountsJob,
    RepeatedDenialAlertsJob,
    RequestsAfterExclusionJob,
)
from rowguard.streaming.sessions import UserSessionsJob


def stream_protected_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Append incoming claims visible to the user to their output folder."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return VisibleClaimsJob(
        dataset.stream(CLAIMS), dataset[CROSSWALK], user, output_path
    ).catch_up()


STREAM_PROTECTED_CLAIMS_SQL = f"SELECT * FROM {VISIBLE_CLAIMS}"


def stream_filter_live_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter incoming claims using the crosswalk updated with all changes received so far."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    # Disable the batch size limit so all pending changes are applied before the next claim.
    changes_stream = dataset.stream(CROSSWALK_CHANGES, bytes_per_batch=sys.maxsize)
    return LiveVisibleClaimsJob(
        dataset.stream(CLAIMS), changes_stream, dataset[CROSSWALK], user, output_path
    ).catch_up()


def stream_claim_file_upserts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert claims from incoming files, keeping the latest version of each claim."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return ClaimUpsertJob(dataset.stream(CLAIM_FILES), output_path).catch_up()


STREAM_CLAIM_FILE_UPSERTS_SQL = f"SELECT {CLAIM_COLUMNS}, file_id FROM {CLAIM_VERSIONS}"


def stream_exclusion_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain current exclusions for all users from the crosswalk change stream."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return CurrentExclusionsJob(
        dataset.stream(CROSSWALK_CHANGES), dataset[CROSSWALK], output_path
    ).catch_up()


STREAM_EXCLUSION_STATE_SQL = f"""
    SELECT DISTINCT staff_email, patient_id, change_id
    FROM {EDITED_CROSSWALK} x LEFT JOIN {LATEST_EDITS} USING (staff_email, patient_id)
    WHERE {is_excluded_sql('x.is_excluded')} AND staff_email IS NOT NULL AND patient_id IS NOT NULL
"""


def stream_extract_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the user's materialized claims extract as crosswalk changes arrive.

    Each run uses a snapshot of the claims as of the start of the run. The snapshot is shared by
    all users' extracts.
    """
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    snapshot_path = get_reusable_path(
        spark, "claims", dataset.version(CLAIMS), parent=get_scratch_root(spark)
    )
    changes_stream = dataset.stream(CROSSWALK_CHANGES)
    bucketed_claims = BucketedClaims(dataset[CLAIMS], snapshot_path)
    return ExtractMaintenanceJob(
        changes_stream, dataset[CROSSWALK], bucketed_claims, user, output_path
    ).catch_up()


STREAM_EXTRACT_MAINTENANCE_SQL = f"""
    SELECT * FROM patient_claims c WHERE NOT {hidden('c.patient_id', crosswalk=EDITED_CROSSWALK)}
"""


def stream_hidden_request_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count total requests and requests for hidden patients per table and hour."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return HiddenRequestCountsJob(
        dataset.stream(ACCESS_REQUESTS), dataset[CROSSWALK], output_path
    ).catch_up()


STREAM_HIDDEN_REQUEST_COUNTS_SQL = f"""
    SELECT table_name, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
           count(*) FILTER ({hidden('r.patient_id', 'user_email')}) AS hidden_requests
    FROM {DISTINCT_REQUESTS} r GROUP BY table_name, hour_start
"""


def stream_user_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's requests, starting a new session after a gap of over 30 minutes."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return UserSessionsJob(dataset.stream(ACCESS_REQUESTS), output_path).catch_up()


STREAM_USER_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, requested_at - lag(requested_at) OVER (
            PARTITION BY user_email ORDER BY requested_at) AS pause
        FROM {DISTINCT_REQUESTS} WHERE {non_blank_sql('user_email')}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
            PARTITION BY user_email ORDER BY requested_at) AS session_no
        FROM paused
    )
    SELECT user_email, min(requested_at) AS first_at, max(requested_at) AS last_at,
           count(*) AS requests, count(DISTINCT patient_id) AS patients
    FROM numbered GROUP BY user_email, session_no
"""


def stream_requests_after_exclusion(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect requests made within 24 hours after the patient was excluded for the user."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    requests_stream = dataset.stream(ACCESS_REQUESTS)
    changes_stream = dataset.stream(CROSSWALK_CHANGES)
    return RequestsAfterExclusionJob(
        requests_stream, changes_stream, output_path
    ).catch_up()


STREAM_REQUESTS_AFTER_EXCLUSION_SQL = f"""
    SELECT DISTINCT change_id, request_id, user_email, r.patient_id,
           (epoch_us(requested_at) - epoch_us(changed_at)) // 1000000 AS seconds_after
    FROM crosswalk_changes c JOIN access_requests r
      ON r.user_email = c.staff_email AND r.patient_id = c.patient_id
     AND requested_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
    WHERE change_kind <> 'delete' AND {is_excluded_sql()}
"""


def stream_repeated_denial_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Alert when a user makes three or more requests for hidden patients within ten minutes."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return RepeatedDenialAlertsJob(
        dataset.stream(ACCESS_REQUESTS), dataset[CROSSWALK], output_path
    ).catch_up()


STREAM_REPEATED_DENIAL_ALERTS_SQL = f"""
    SELECT request_id, user_email, requested_at, count(*) OVER (
        PARTITION BY user_email ORDER BY requested_at
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS recent_denials
    FROM {DISTINCT_REQUESTS} r WHERE {non_blank_sql('user_email')} AND {hidden('r.patient_id', 'user_email')}
    QUALIFY recent_denials >= 3
"""
