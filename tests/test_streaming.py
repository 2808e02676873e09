"""Streaming results depend neither on the order of arrival nor on where a job stopped."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowguard import Dataset
from rowguard.plans import streams
from rowguard.plans.registry import sql_of
from rowguard.schemas import (
    ACCESS_REQUESTS,
    CLAIM_FILES,
    CLAIMS,
    CROSSWALK,
    CROSSWALK_CHANGES,
)
from rowguard.streaming.claims import ClaimUpsertJob, VisibleClaimsJob
from rowguard.streaming.extracts import BucketedClaims, ExtractMaintenanceJob
from rowguard.streaming.sinks import DailyPartitionedEventLog, UpsertTable
from tests.awkward import READER_EMAIL, BASE_TIMESTAMP, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    column,
    append_table_file,
    get_executed_plan,
    session_settings,
    make_dataframe,
)

STREAMED_TABLES = {
    streams.stream_protected_claims: [CLAIMS],
    streams.stream_claim_file_upserts: [CLAIM_FILES],
    streams.stream_exclusion_state: [CROSSWALK_CHANGES],
    streams.stream_extract_maintenance: [CROSSWALK_CHANGES],
    streams.stream_hidden_request_counts: [ACCESS_REQUESTS],
    streams.stream_user_sessions: [ACCESS_REQUESTS],
    streams.stream_repeated_denial_alerts: [ACCESS_REQUESTS],
    streams.stream_requests_after_exclusion: [ACCESS_REQUESTS, CROSSWALK_CHANGES],
}


def crash_after_next_upsert(monkeypatch, run):
    """Fail a micro-batch once its rows are stored but before Spark has recorded it as done."""
    upsert = UpsertTable.upsert

    def upsert_and_fail(table, batch_id, rows):
        upsert(table, batch_id, rows)
        if batch_id >= 0:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_and_fail)
        run()


def edit(number, patient, flag, minutes=None):
    kind = "delete" if flag is None else "upsert"
    moment = BASE_TIMESTAMP + timedelta(minutes=number if minutes is None else minutes)
    return (number, moment, BASE_TIMESTAMP, kind, "S2", patient, flag, READER_EMAIL)


@pytest.mark.parametrize("plan", STREAMED_TABLES, ids=lambda plan: plan.__name__)
def test_shuffled_deliveries_and_a_crash_give_the_batch_result(
    spark, tmp_path, monkeypatch, plan
):
    inbox = tmp_path / "inbox"

    def run():
        return plan(spark, str(inbox), output_dir=str(tmp_path / "job"))

    for number in range(3):
        for table, rows in generate_edge_case_tables(seed=2):
            if table in STREAMED_TABLES[plan]:
                append_table_file(inbox, table, rows[number::3])
            elif number == 0:
                append_table_file(inbox, table, rows)
        if number == 1 and plan is not streams.stream_protected_claims:
            crash_after_next_upsert(monkeypatch, run)
        result = run()
        assert_matches_sql(result, sql_of(plan), inbox)
    assert not result.isEmpty()


def test_a_filter_resumes_after_its_exclusions_cross_the_broadcast_limit(
    spark, tmp_path
):
    append_table_file(tmp_path, CROSSWALK, [("S2", "a", "1", READER_EMAIL)])
    limits = ["10m", "100", "10m"]
    job = f"{tmp_path}/job"
    for limit in limits:
        append_table_file(tmp_path, CLAIMS, [("C", "a"), ("C", "b")])
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            passed = streams.stream_protected_claims(
                spark, str(tmp_path), output_dir=job
            )
    assert column(passed, "patient_id") == {"b": len(limits)}


def test_a_late_request_joins_two_sessions(spark, tmp_path):
    def arrive(*minutes):
        rows = [
            (
                m,
                BASE_TIMESTAMP + timedelta(minutes=m),
                BASE_TIMESTAMP,
                "u",
                "t",
                f"P{m % 60}",
            )
            for m in minutes
        ]
        append_table_file(tmp_path, ACCESS_REQUESTS, rows)
        return streams.stream_user_sessions(
            spark, str(tmp_path), output_dir=str(tmp_path / "job")
        )

    assert arrive(0, 60, 91).count() == 3
    assert to_multiset(arrive(30).select("requests", "patients")) == to_multiset(
        [(3, 2), (1, 1)]
    )


def test_claims_are_judged_by_the_edits_known_when_they_arrive(
    spark, tmp_path, monkeypatch
):
    def run():
        return streams.stream_filter_live_edits(
            spark, str(tmp_path), output_dir=f"{tmp_path}/job"
        )

    append_table_file(tmp_path, CROSSWALK, [("S2", "a", "1", READER_EMAIL)])
    overtaken = edit(3, "a", "1", minutes=0)
    for number, edits in enumerate(
        [[], [edit(1, "a", None), edit(2, "b", "1")], [overtaken]]
    ):
        append_table_file(tmp_path, CROSSWALK_CHANGES, edits)
        append_table_file(tmp_path, CLAIMS, [("C", "a"), ("C", "b")])
        if number == 1:
            crash_after_next_upsert(monkeypatch, run)
        else:
            passed = run()
    assert to_multiset(passed.select("batch_id", "patient_id")) == to_multiset(
        [(0, "b"), (1, "a"), (2, "a")]
    )


def test_an_extract_loses_hidden_rows_physically_and_keeps_its_other_files(
    spark, tmp_path
):
    data = Dataset(spark, str(tmp_path))
    extract = tmp_path / "job" / "extract"
    append_table_file(tmp_path, CROSSWALK, [])
    append_table_file(tmp_path, CLAIMS, [("C1", "a"), ("C2", "b"), ("C3", None)])

    def patients_after(edits, buckets=64):
        append_table_file(tmp_path, CROSSWALK_CHANGES, edits)
        claims = BucketedClaims(data[CLAIMS], str(tmp_path / "claims"), buckets)
        feeds = data.stream(CROSSWALK_CHANGES), data[CROSSWALK], claims
        ExtractMaintenanceJob(*feeds, READER_EMAIL, str(extract.parent)).catch_up()
        return column(spark.read.parquet(str(extract)), "patient_id")

    assert patients_after([]) == {"a": 1, "b": 1, None: 1}
    files = set(extract.rglob("*.parquet"))
    assert patients_after([edit(1, "a", "1")]) == {"b": 1, None: 1}
    assert len(files & set(extract.rglob("*.parquet"))) == 2
    assert patients_after([edit(2, "a", None)]) == {"a": 1, "b": 1, None: 1}
    assert patients_after([edit(3, "b", "1")], buckets=2) == {"a": 1, None: 1}


def test_extracts_share_one_snapshot_and_take_in_new_claims(spark, tmp_path):
    append_table_file(tmp_path, CROSSWALK, [("S1", "a", "1", "ann")])
    append_table_file(tmp_path, CROSSWALK_CHANGES, [])
    append_table_file(tmp_path, CLAIMS, [("C1", "a"), ("C2", "b")])

    def claims_of(user):
        options = {"user": user, "output_dir": str(tmp_path / user)}
        return streams.stream_extract_maintenance(
            spark, str(tmp_path), **options
        ).count()

    def snapshots():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("claims-*")))

    before = snapshots()
    assert (claims_of("ann"), claims_of("bob"), snapshots()) == (1, 2, before + 1)
    append_table_file(tmp_path, CLAIMS, [("C3", "a"), ("C4", "c")])
    assert claims_of("ann") == 2


def test_a_file_is_taken_in_however_old_it_is(spark, tmp_path):
    append_table_file(tmp_path, CROSSWALK, [])
    for number, days_old in enumerate((0, 365)):
        append_table_file(tmp_path, CLAIMS, [(f"C{number}", "a")])
        modified = time.time() - days_old * 86_400
        os.utime(
            tmp_path / f"{CLAIMS.name}.parquet" / f"part-{number}.parquet",
            (modified, modified),
        )
        passed = streams.stream_protected_claims(
            spark, str(tmp_path), output_dir=f"{tmp_path}/job"
        )
        assert passed.count() == number + 1


def test_records_without_an_id_are_set_aside_once(spark, tmp_path, monkeypatch):
    append_table_file(
        tmp_path,
        CLAIM_FILES,
        [(1, "f.csv", BASE_TIMESTAMP, "claim_id,payer\n ,lost\nC1,kept\n")],
    )
    job = ClaimUpsertJob(
        Dataset(spark, str(tmp_path)).stream(CLAIM_FILES), str(tmp_path / "job")
    )
    crash_after_next_upsert(monkeypatch, job.catch_up)
    assert column(job.catch_up(), "payer") == {"kept": 1}
    assert column(job.unidentified.read(), "payer") == {"lost": 1}


def test_a_started_job_keeps_taking_in_files(spark, tmp_path):
    append_table_file(tmp_path, CROSSWALK, [("S2", "a", "1", READER_EMAIL)])
    append_table_file(tmp_path, CLAIMS, [])
    data = Dataset(spark, str(tmp_path))
    job = VisibleClaimsJob(
        data.stream(CLAIMS), data[CROSSWALK], READER_EMAIL, str(tmp_path / "job")
    )
    query = job.start("100 milliseconds")
    try:
        for count in (1, 2):
            claims = make_dataframe(spark, CLAIMS, [("C1", "a"), ("C2", "b")])
            claims.write.mode("append").parquet(data.path(CLAIMS.name))
            query.processAllAvailable()
            assert column(job.result(), "patient_id") == {"b": count}
    finally:
        query.stop()


def test_micro_batches_are_planned_adaptively_so_hot_keys_are_split(
    spark, tmp_path, monkeypatch
):
    append_table_file(
        tmp_path, CLAIM_FILES, [(1, "f.csv", BASE_TIMESTAMP, "claim_id\nC1")]
    )
    job = ClaimUpsertJob(
        Dataset(spark, str(tmp_path)).stream(CLAIM_FILES), str(tmp_path)
    )
    plans = []
    monkeypatch.setattr(
        job, "update", lambda rows, _: plans.append(get_executed_plan(rows.distinct()))
    )
    job.catch_up()
    assert "AdaptiveSparkPlan" in plans[0]


def test_snapshots_keep_reads_short_and_history_readable(spark, tmp_path):
    ddl = "key int, version int"
    layout = {"clustered_by": "version", "deltas_per_snapshot": 2}
    table = UpsertTable(spark, str(tmp_path), ddl, ["key"], ["version"], **layout)
    for batch_id in range(5):
        table.upsert(
            batch_id, make_dataframe(spark, ddl, [(0, batch_id), (1, -batch_id)])
        )
    assert to_multiset(table.read()) == to_multiset([(0, 4), (1, 0)])
    assert to_multiset(table.read(before_batch=2)) == to_multiset([(0, 1), (1, 0)])
    assert {Path(name).parent.name for name in table.read().inputFiles()} == {
        "v4",
        "v5",
    }


def test_only_the_days_asked_for_are_read_from_a_log(spark, tmp_path):
    ddl = "moment timestamp_ntz"
    log = DailyPartitionedEventLog(spark, str(tmp_path), ddl, "moment")
    log.append(
        make_dataframe(
            spark, ddl, [[BASE_TIMESTAMP + timedelta(days=n)] for n in range(5)]
        )
    )
    wanted = make_dataframe(
        spark, ddl, [[BASE_TIMESTAMP], [BASE_TIMESTAMP - timedelta(days=9)]]
    )
    events = log.around(wanted, wanted.moment, wanted.moment)
    assert (
        to_multiset(events) == to_multiset([(BASE_TIMESTAMP,)])
        and len(events.inputFiles()) == 1
    )
