"""Row-filtered file extracts for users who must not read the base tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.functions.times import month_of
from rowguard.functions.values import as_date
from rowguard.operators.access import RowFilter
from rowguard.operators.rows import count_by_key, prepend_literal_columns, union_all
from rowguard.schemas import CLAIMS, DEMOGRAPHICS
from rowguard.sources.folders import write_folder


def export_user_extract(
    demographics: DataFrame,
    claims: DataFrame,
    crosswalk: DataFrame,
    user: str,
    output_dir: str,
) -> DataFrame:
    """Overwrite a user's extract, with claims partitioned by service month.

    Returns the manifest: the `row_count` read back for each `table_name` and `service_month`.
    """
    month = F.coalesce(month_of(as_date("service_date")), F.lit("unknown"))
    row_filter = RowFilter.for_user(crosswalk, user)
    visible_demographics = row_filter.visible(demographics, DEMOGRAPHICS.subject_column)
    visible_claims = row_filter.visible(claims, CLAIMS.subject_column).withColumn(
        "service_month", month
    )
    # Rebalance to coalesce small months into few files and split skewed months across tasks.
    visible_claims = visible_claims.hint("rebalance", "service_month")
    visible_demographics, visible_claims = run_concurrently(
        claims.sparkSession,
        partial(
            write_folder, visible_demographics, f"{output_dir}/{DEMOGRAPHICS.name}"
        ),
        partial(
            write_folder,
            visible_claims,
            f"{output_dir}/{CLAIMS.name}",
            ["service_month"],
        ),
    )
    outputs = {
        DEMOGRAPHICS.name: prepend_literal_columns(
            visible_demographics, service_month="all"
        ),
        CLAIMS.name: visible_claims,
    }
    return union_all(
        prepend_literal_columns(
            count_by_key(df, "service_month", "row_count"), table_name=name
        )
        for name, df in outputs.items()
    )
