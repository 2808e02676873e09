"""Test model accuracy on held-out labels, data leakage and robustness to duplicates."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowguard import Dataset, visible_rows, with_visibility
from rowguard.models.anomalies import score_user_days
from rowguard.models.denials import score_denials
from rowguard.models.improper_access import score_requests
from rowguard.models.link_suggestions import find_teams, suggest_links
from rowguard.plans import models
from rowguard.plans.defaults import DEFAULT_READER
from rowguard.plans.fragments import (
    DISTINCT_REQUESTS,
    VISIBLE_CLAIMS,
    day,
    non_blank_sql,
)
from rowguard.schemas import ACCESS_REQUESTS, CLAIMS, CROSSWALK
from tests.support import to_multiset, query_duckdb, make_dataframe


def compute_roc_auc(labels_and_scores) -> float:
    scores_pdf = pd.DataFrame(list(labels_and_scores), columns=["positive", "score"])
    num_positives = scores_pdf.positive.sum()
    num_negatives = (~scores_pdf.positive).sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.positive].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def get_sorted_scores(rows) -> list[float]:
    return sorted(row[-1] for row in rows)


def test_predicts_denials_without_leaking_hidden_claims_or_future_labels(
    spark, clinic_dir
):
    scored = models.protected_denial_model(spark, clinic_dir).collect()
    expected_sql = f"""
        SELECT claim_id, patient_id, claim_status = 'denied' FROM {VISIBLE_CLAIMS}
        WHERE claim_status IN ('paid', 'adjusted', 'denied') AND year({day('service_date')}) = 2024
    """
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        query_duckdb(clinic_dir, expected_sql)
    )
    assert compute_roc_auc(row[2:] for row in scored) >= 0.75

    data = Dataset(spark, clinic_dir)
    is_excluded_from_training = ~F.col("is_visible") | F.col("service_date").startswith(
        "2024"
    )
    should_flip_label = is_excluded_from_training & (F.col("claim_status") == "paid")
    perturbed_df = with_visibility(
        data[CLAIMS], data[CROSSWALK], DEFAULT_READER
    ).withColumns(
        {
            "claim_status": F.when(should_flip_label, "denied").otherwise(
                F.col("claim_status")
            ),
            "paid_amount": F.lit("1"),
        }
    )
    rescored = score_denials(
        visible_rows(perturbed_df, data[CROSSWALK], DEFAULT_READER), 2023
    ).collect()
    assert get_sorted_scores(rescored) == pytest.approx(
        get_sorted_scores(scored), abs=1e-9
    )


def test_duplicate_claims_do_not_affect_scores(spark):
    def make_claim(payer, status, year=2023):
        return {"service_date": f"{year}-05-05", "payer": payer, "claim_status": status}

    claims = [
        make_claim("a", "paid"),
        make_claim("b", "denied"),
        make_claim("a", "paid", 2024),
    ]
    unique_df, duplicated_df = (
        make_dataframe(spark, CLAIMS, claims + claims[:1] * num_duplicates)
        for num_duplicates in (0, 500)
    )
    assert score_denials(duplicated_df, 2023).first()[-1] == pytest.approx(
        score_denials(unique_df, 2023).first()[-1]
    )


def test_single_class_training_data_yields_constant_scores(spark):
    dates = ["2023-05-05", "2024-05-05", "2024-06-06"]
    claims_df = make_dataframe(
        spark, CLAIMS, [{"service_date": d, "claim_status": "paid"} for d in dates]
    )
    assert get_sorted_scores(score_denials(claims_df, 2023).collect()) == pytest.approx(
        [1 / 3, 1 / 3]
    )


def test_predicts_improper_requests_without_leaking_future_labels(spark, clinic_dir):
    scored = models.improper_access_model(spark, clinic_dir).collect()
    expected_sql = f"SELECT request_id, review_outcome FROM {DISTINCT_REQUESTS} WHERE requested_at >= '2024-12-01'"
    assert to_multiset(row[:2] for row in scored) == to_multiset(
        query_duckdb(clinic_dir, expected_sql)
    )
    labels_and_scores = (
        (outcome == "improper", score) for _, outcome, score in scored if outcome
    )
    assert compute_roc_auc(labels_and_scores) >= 0.8

    data = Dataset(spark, clinic_dir)
    training_label = F.when(F.month("requested_at") < 12, F.col("review_outcome"))
    masked_df = data[ACCESS_REQUESTS].withColumn("review_outcome", training_label)
    rescored = score_requests(masked_df, data[CROSSWALK], date(2024, 12, 1)).collect()
    assert get_sorted_scores(rescored) == pytest.approx(
        get_sorted_scores(scored), abs=1e-9
    )


def test_detects_anomalous_days_without_labels(spark, clinic_dir):
    data = Dataset(spark, clinic_dir)
    scored_df = score_user_days(
        data[ACCESS_REQUESTS].drop("review_outcome"), data[CROSSWALK]
    )
    expected_sql = f"""
        SELECT user_email, requested_at::DATE, count(*), bool_or(review_outcome = 'improper')
        FROM {DISTINCT_REQUESTS} WHERE {non_blank_sql('user_email')} GROUP BY ALL
    """
    actual_rows = sorted(scored_df.collect())
    expected_rows = sorted(query_duckdb(clinic_dir, expected_sql))
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    labels_and_scores = (
        (expected[3], actual.anomaly_score)
        for actual, expected in zip(actual_rows, expected_rows)
        if expected[3] is not None
    )
    assert compute_roc_auc(labels_and_scores) >= 0.8


def test_edge_case_rows_get_valid_scores(spark, awkward_dir):
    denials_df = models.protected_denial_model(spark, awkward_dir)
    risks_df = models.improper_access_model(
        spark, awkward_dir, first_scored_day="2024-03-10"
    )
    for scored in (denials_df.collect(), risks_df.collect()):
        assert scored and all(0 <= score <= 1 for score in get_sorted_scores(scored))
    anomalies = models.access_anomaly_scores(spark, awkward_dir).collect()
    assert anomalies and all(abs(score) < 100 for score in get_sorted_scores(anomalies))


def test_suggested_links_are_new_and_meet_precision_threshold(spark, clinic_dir):
    suggestions_pdf = models.missing_link_suggestions(spark, clinic_dir).toPandas()
    valid_link_sql = non_blank_sql("staff_email", "patient_id")
    existing_links = query_duckdb(
        clinic_dir,
        f"SELECT staff_email, patient_id FROM staff_patient_crosswalk WHERE {valid_link_sql}",
    )
    popular_patients = query_duckdb(
        clinic_dir,
        """SELECT patient_id FROM access_requests GROUP BY 1
           HAVING count(*) >= 0.005 * (SELECT count(*) FROM access_requests)""",
    )
    assert not set(existing_links) & set(
        zip(suggestions_pdf.staff_email, suggestions_pdf.patient_id)
    )
    assert not suggestions_pdf.duplicated(["staff_email", "patient_id"]).any()
    ranks_by_user = suggestions_pdf.groupby("staff_email").place.apply(sorted)
    assert all(ranks == [1, 2, 3, 4, 5][: len(ranks)] for ranks in ranks_by_user)
    assert len(ranks_by_user) >= 0.9 * len(dict(existing_links))
    is_long_tail = ~suggestions_pdf.patient_id.isin(
        [patient for (patient,) in popular_patients]
    )
    assert suggestions_pdf.was_requested[is_long_tail].mean() >= 0.1


def test_accounts_linked_to_all_patients_do_not_merge_teams(spark):
    ward_links = [
        (f"{ward}/{n % 3}", f"{ward}/{n // 3}") for ward in range(20) for n in range(6)
    ]
    hub_links = [
        (f"account{account_id}", patient)
        for account_id in range(5)
        for _, patient in ward_links
    ]
    caseloads_df = make_dataframe(
        spark, "staff_email string, patient_id string", {*ward_links, *hub_links}
    )
    team_by_user = dict(find_teams(caseloads_df).collect())
    assert len({team_by_user[user] for user, _ in ward_links}) == 20


def test_held_out_link_ranks_first_for_user_with_many_links(spark):
    team_links = [
        (None, f"{team}{patient}", "0", f"{team}{user}")
        for team in "ab"
        for user in range(4)
        for patient in range(200)
    ]
    held_out_link = (None, "a7", "0", "a0")
    excluded_link = (None, "a8", "0", "a0")
    rows = [
        *(row for row in team_links if row not in (held_out_link, excluded_link)),
        (None, "a8", "1", "a0"),
    ]
    suggestions_df = suggest_links(make_dataframe(spark, CROSSWALK, rows)).where(
        "staff_email = 'a0'"
    )
    patients = [row.patient_id for row in suggestions_df.orderBy("place").collect()]
    assert patients[0] == "a7" and "a8" not in patients


def test_user_without_team_falls_back_to_most_common_unlinked_patients(spark):
    common_links = [
        ("S", f"p{n}", "0", f"user{k}") for n in range(8) for k in range(12 - n)
    ]
    exclusions = [("S", f"p{n}", "1", "loner") for n in range(5)]
    suggestions_df = suggest_links(
        make_dataframe(spark, CROSSWALK, common_links + exclusions)
    )
    user_suggestions_df = suggestions_df.where("staff_email = 'loner'").select(
        "patient_id", "place"
    )
    assert to_multiset(user_suggestions_df) == to_multiset(
        [("p5", 1), ("p6", 2), ("p7", 3)]
    )
