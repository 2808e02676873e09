"""Claims analytics. Pass row-filtered inputs so that aggregates exclude hidden patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.text import is_filled
from rowguard.functions.times import floor_div, month_of
from rowguard.functions.values import as_date, money_total
from rowguard.operators.joins import lookup_join
from rowguard.operators.quality import cast_to_declared_types
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.schemas import CLAIMS


def _cast_claims(claims: DataFrame) -> DataFrame:
    return cast_to_declared_types(claims, CLAIMS.declared_types)


def aggregate_patient_spend(demographics: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each patient's state, claim count, billed and paid totals, and last service date."""
    patients = (
        demographics.filter(is_filled("patient_id"))
        .groupBy("patient_id")
        .agg(F.min(F.when(is_filled("state"), F.col("state"))).alias("state"))
    )
    spend = (
        _cast_claims(claims)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_rows"),
            money_total("billed_amount").alias("billed_total"),
            money_total("paid_amount").alias("paid_total"),
            F.max("service_date").alias("last_service_date"),
        )
    )
    defaults = {
        name: F.zeroifnull(name)
        for name in ("claim_rows", "billed_total", "paid_total")
    }
    return patients.join(spend, "patient_id", "left").withColumns(defaults)


def compute_payer_rollup(claims: DataFrame) -> DataFrame:
    """Aggregate claims at three `grain` levels: per payer and month, per payer, and overall.

    Each grain is pre-aggregated by patient from the previous, finer grain. This counts distinct
    patients without expanding every claim into three rows, as ``rollup`` would.
    """
    measures = (
        F.zeroifnull(F.sum("claim_rows")).alias("claim_rows"),
        F.zeroifnull(F.sum("denied_rows")).alias("denied_rows"),
        money_total("paid_total").alias("paid_total"),
    )
    df = _cast_claims(claims).withColumns(
        {
            "service_month": month_of("service_date"),
            "claim_rows": F.lit(1),
            "denied_rows": (F.col("claim_status") == "denied").cast("int"),
            "paid_total": F.col("paid_amount"),
        }
    )
    rollups = []
    for grain, keys in (
        ("month", ["payer", "service_month"]),
        ("payer", ["payer"]),
        ("all", []),
    ):
        df = df.groupBy(*keys, "patient_id").agg(*measures)
        grain_totals = df.groupBy(*keys).agg(
            *measures, F.count("patient_id").alias("patients")
        )
        rollups.append(prepend_literal_columns(grain_totals, grain=grain))
    return union_all(rollups).select(
        "grain",
        "payer",
        "service_month",
        "claim_rows",
        "patients",
        "denied_rows",
        "paid_total",
    )


def rank_top_patients(claims: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each payer's `top_n` patients by paid total, breaking ties by lowest patient ID.

    For `top_n` up to 1,000, Spark applies the per-payer limit in each task before the shuffle, so
    a large payer's patients do not all end up in a single task.
    """
    totals = (
        _cast_claims(claims.filter(is_filled("payer", "patient_id")))
        .groupBy("payer", "patient_id")
        .agg(F.sum("paid_amount").alias("paid_total"))
        .filter(F.col("paid_total").isNotNull())
    )
    payer_window = Window.partitionBy("payer").orderBy(
        F.desc("paid_total"), "patient_id"
    )
    rank = F.row_number().over(payer_window).alias("place")
    return totals.select("payer", rank, "patient_id", "paid_total").filter(
        F.col("place") <= top_n
    )


def compute_running_paid(claims: DataFrame) -> DataFrame:
    """Return each patient's daily and year-to-date paid amounts by service date.

    The window runs over daily totals, so each window partition has at most 366 rows.
    """
    daily = (
        _cast_claims(claims.filter(is_filled("patient_id")))
        .filter(F.col("service_date").isNotNull())
        .groupBy("patient_id", "service_date")
        .agg(money_total("paid_amount").alias("day_paid"))
    )
    ytd_window = Window.partitionBy("patient_id", F.year("service_date")).orderBy(
        "service_date"
    )
    ytd_paid = (
        F.sum("day_paid").over(ytd_window).cast(daily.schema["day_paid"].dataType)
    )
    return daily.withColumn("year_paid", ytd_paid)


def find_unbilled_encounters(
    encounters: DataFrame, claims: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return encounters whose patient has no claim on that day or in the next `within_days` days.

    Days are bucketed by the window length, so a window spans at most two adjacent buckets. Only
    the last claim in the encounter's bucket and the first claim in the next need to be checked,
    which avoids a range join between encounters and claims.
    """
    bucket_days = within_days + 1
    day = F.col("day")
    bucket = floor_div(F.col("day"), bucket_days)
    claim_days = claims.select(
        "patient_id", F.unix_date(as_date("service_date")).alias("day")
    )
    is_same_bucket = F.col("block") == bucket
    bucket_bounds = (
        claim_days.withColumn("block", F.explode(F.array(bucket, bucket - 1)))
        .groupBy("patient_id", "block")
        .agg(
            F.max(F.when(is_same_bucket, day)).alias("last_in_block"),
            F.min(F.when(~is_same_bucket, day)).alias("first_in_next"),
        )
    )
    visits = encounters.filter(
        is_filled("subject_ref") & F.col("started_at").isNotNull()
    )
    visits = visits.withColumn("day", F.unix_date(F.col("started_at").cast("date")))
    is_billed = (F.col("last_in_block") >= day) | (
        F.col("first_in_next") <= day + within_days
    )
    return (
        lookup_join(
            visits, bucket_bounds, {"patient_id": "subject_ref", "block": bucket}
        )
        .filter(~is_billed.eqNullSafe(True))
        .select("encounter_id", "subject_ref", "started_at")
    )


def estimate_billed_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each payer's billed amount count and approximate percentiles (rank error <= 0.1%)."""
    fractions = [pct / 100 for pct in percentiles]
    payer_stats = (
        _cast_claims(claims)
        .groupBy("payer")
        .agg(
            F.count("billed_amount").alias("claim_rows"),
            F.percentile_approx("billed_amount", fractions, 1000).alias("amounts"),
        )
    )
    quantile_cols = (
        F.col("amounts")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    )
    return payer_stats.filter(F.col("claim_rows") > 0).select(
        "payer", "claim_rows", *quantile_cols
    )
