"""Row-level access control.

The crosswalk is a deny list. A row is visible to a user unless some crosswalk row has that
user's `staff_email`, the row's patient as `patient_id`, and an `is_excluded` flag that parses as 1.
Emails and ids are compared as exact strings, and nulls never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError, InvalidFlagsError
from rowguard.functions.text import as_column, is_filled
from rowguard.functions.values import as_flag, excludes
from rowguard.operators.groups import EVERYONE, get_direct_users
from rowguard.operators.joins import (
    can_broadcast,
    hot_key_join,
    chain_hot_key_joins,
    lookup_join,
    add_match_flag,
)
from rowguard.operators.rows import count_by_key
from rowguard.session import get_broadcast_threshold

PAIR_COLUMNS = ("staff_email", "patient_id")

# Links with this staff id are assigned to the user who loads the tables.
PLACEHOLDER_STAFF_ID = "S003"

_ROW_COUNT_COLUMN = "_rows"

# Per-row overhead in the Spark planner's size estimates.
_BYTES_PER_ROW = 8


def require_user(user: str | None) -> str:
    """Reject a blank user, which would have no exclusions and could see every row."""
    if user is None or not user.strip():
        raise InvalidSettingError("the user must not be blank")
    return user


def get_session_user(spark: SparkSession) -> str:
    """Return the current user of the Spark session."""
    return spark.sql("SELECT current_user()").first()[0]


def bind_identity(
    crosswalk: DataFrame, user: str, staff_id: str = PLACEHOLDER_STAFF_ID
) -> DataFrame:
    """Assign a placeholder staff id's links to `user`, ignoring case and padding in the id."""
    is_placeholder = F.upper(F.trim("staff_id")) == staff_id.strip().upper()
    email = F.coalesce(F.when(is_placeholder, require_user(user)), "staff_email")
    return crosswalk.withColumn("staff_email", email)


def get_exclusions(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct excluded (`staff_email`, `patient_id`) pairs."""
    return crosswalk.filter(excludes()).select(*PAIR_COLUMNS).dropna().distinct()


def links(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct (`staff_email`, `patient_id`) pairs with an `is_hidden` flag."""
    pairs = crosswalk.dropna(subset=list(PAIR_COLUMNS)).groupBy(*PAIR_COLUMNS)
    return pairs.agg(F.bool_or(excludes()).alias("is_hidden"))


def get_caseloads(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct non-blank user-patient pairs that are linked and not excluded."""
    return (
        links(crosswalk)
        .filter(is_filled(*PAIR_COLUMNS) & ~F.col("is_hidden"))
        .select(*PAIR_COLUMNS)
    )


def filter_by_user(crosswalk: DataFrame, user: str) -> DataFrame:
    """Filter the crosswalk or its change feed to one user's rows."""
    return crosswalk.filter(F.col("staff_email") == require_user(user))


def find_invalid_flag_links(crosswalk: DataFrame) -> DataFrame:
    """Return rows with a non-null, non-integer flag, which may be a mistyped exclusion."""
    return crosswalk.filter(
        F.col("is_excluded").isNotNull() & as_flag("is_excluded").isNull()
    )


def _get_excluded_patients(crosswalk: DataFrame) -> DataFrame:
    return (
        crosswalk.filter(excludes())
        .dropna(subset=list(PAIR_COLUMNS))
        .select("patient_id")
    )


def hidden_patients(crosswalk: DataFrame, user: str) -> DataFrame:
    """Return the distinct `patient_id`s hidden from `user`."""
    return _get_excluded_patients(filter_by_user(crosswalk, user)).distinct()


def _subject_key(column: str) -> dict[str, Column]:
    """Build a join key that compares patient ids as strings, regardless of their stored type."""
    return {"patient_id": as_column(column).cast("string")}


def patient_id_bytes() -> Column:
    """Sum the estimated bytes of the `patient_id`s, to compare with the broadcast threshold."""
    length = F.zeroifnull(F.octet_length(F.col("patient_id").cast("string")))
    return F.zeroifnull(F.sum(length + _BYTES_PER_ROW))


class RowFilter:
    """Row-level filter for a set of hidden patients, sized once and reusable across tables.

    A row is visible if none of its subject columns references a hidden patient. If the set fits the
    broadcast threshold, the filtered table is not shuffled. Otherwise `hot_key_join` scans the
    subjects first and shuffles only rows that may be hidden, so prune a table before filtering it.

    The set is never materialized. At any size, the result is an ordinary lazy join over the files
    listed when `patients` was read. Reload and filter again after an edit.
    """

    def __init__(self, patients: DataFrame):
        patient_ids = patients.select(F.col("patient_id").cast("string"))
        # The planner estimates one user's rows to be as large as the full crosswalk, and
        # adaptive query execution corrects that only after the other side has been shuffled.
        threshold = get_broadcast_threshold(patient_ids.sparkSession)
        self.is_broadcast = (
            can_broadcast(patient_ids)
            or patient_ids.agg(patient_id_bytes()).first()[0] <= threshold
        )
        self.patients = (
            F.broadcast(patient_ids) if self.is_broadcast else patient_ids.distinct()
        )

    @classmethod
    def for_user(
        cls, crosswalk: DataFrame, user: str, *, strict: bool = False
    ) -> RowFilter:
        """Build the filter for `user`. Non-integer flags hide nothing, or raise if `strict`."""
        user_links = filter_by_user(crosswalk, user)
        if strict and not find_invalid_flag_links(user_links).isEmpty():
            raise InvalidFlagsError(f"the crosswalk has unreadable flags for {user}")
        return cls(_get_excluded_patients(user_links))

    def visible(self, df: DataFrame, *subject_columns: str) -> DataFrame:
        """Return the visible rows unchanged, including duplicates. `df` may be streaming."""
        return self._join(df, subject_columns, "left_anti")

    def matching(self, df: DataFrame, subject_column: str) -> DataFrame:
        """Return the rows whose subject is in the patient set."""
        return self._join(df, [subject_column], "left_semi")

    def marked(self, df: DataFrame, subject_column: str) -> DataFrame:
        """Add a non-null `is_visible` flag to every row."""
        patients = self.patients.distinct()
        join_key = _subject_key(subject_column)
        join_func = lookup_join if self.is_broadcast else hot_key_join
        flagged_df = add_match_flag(df, patients, join_key, "_is_hidden", join_func)
        return flagged_df.withColumn("is_visible", ~F.col("_is_hidden")).drop(
            "_is_hidden"
        )

    def visible_tally(self, df: DataFrame, *subject_columns: str) -> DataFrame:
        """Return partial counts of a narrow table's visible rows. Use only with `sum_row_counts`."""
        row_counts = (
            self._tally(df)
            if subject_columns
            else df.withColumn(_ROW_COUNT_COLUMN, F.lit(1))
        )
        for column in subject_columns:
            row_counts = lookup_join(
                row_counts, self.patients, _subject_key(column), "left_anti"
            )
        return row_counts

    def hidden_tally(self, df: DataFrame, subject_column: str) -> DataFrame:
        """Return partial counts of a narrow table's hidden rows. Use only with `sum_row_counts`."""
        join_key = _subject_key(subject_column)
        return lookup_join(self._tally(df), self.patients, join_key, "left_semi")

    def _join(
        self, df: DataFrame, subject_columns: Sequence[str], how: str
    ) -> DataFrame:
        join_keys = [_subject_key(column) for column in subject_columns]
        if not self.is_broadcast:
            return chain_hot_key_joins(df, self.patients, join_keys, how)
        for join_key in join_keys:
            df = lookup_join(df, self.patients, join_key, how)
        return df

    def _tally(self, df: DataFrame) -> DataFrame:
        """Add a row count, pre-aggregating duplicates to reduce skew if the join will shuffle."""
        if self.is_broadcast:
            return df.withColumn(_ROW_COUNT_COLUMN, F.lit(1))
        return count_by_key(df, df.columns, _ROW_COUNT_COLUMN)


def sum_row_counts(condition: Column | None = None) -> Column:
    """Sum the partial row counts from `RowFilter`, optionally only where `condition` holds."""
    row_count = (
        F.col(_ROW_COUNT_COLUMN)
        if condition is None
        else F.when(condition, F.col(_ROW_COUNT_COLUMN))
    )
    return F.zeroifnull(F.sum(row_count))


def visible_rows(
    df: DataFrame,
    crosswalk: DataFrame,
    user: str,
    subject_column: str = "patient_id",
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the rows of `df` that are visible to `user`."""
    return RowFilter.for_user(crosswalk, user, strict=strict).visible(
        df, subject_column
    )


def filter_tables_for_user(
    tables: Mapping[str, DataFrame], crosswalk: DataFrame, user: str
) -> dict[str, DataFrame]:
    """Filter each table on `patient_id` to the rows visible to `user`, keyed by table name."""
    row_filter = RowFilter.for_user(crosswalk, user)
    return {name: row_filter.visible(df, "patient_id") for name, df in tables.items()}


def with_visibility(
    df: DataFrame, crosswalk: DataFrame, user: str, subject_column: str = "patient_id"
) -> DataFrame:
    """Add a non-null `is_visible` flag indicating whether `user` may see each row."""
    return RowFilter.for_user(crosswalk, user).marked(df, subject_column)


def filter_to_caseload(
    df: DataFrame, crosswalk: DataFrame, user: str, subject_column: str = "patient_id"
) -> DataFrame:
    """Use the crosswalk as an allow list, keeping patients linked to `user` and not excluded."""
    allowed_links = links(filter_by_user(crosswalk, user)).filter(~F.col("is_hidden"))
    return RowFilter(allowed_links).matching(df, subject_column)


def filter_for_group(
    df: DataFrame,
    crosswalk: DataFrame,
    group_members: DataFrame,
    group: str,
    subject_column: str = "patient_id",
) -> DataFrame:
    """Return the rows that are visible to every direct member of `group`."""
    members = (
        get_direct_users(group_members)
        .filter(F.col("group_name") == group)
        .select("user_email")
    )
    if members.filter(F.col("user_email") == EVERYONE).isEmpty():
        crosswalk = hot_key_join(
            crosswalk, members, {"user_email": "staff_email"}, "left_semi"
        )
    return RowFilter(_get_excluded_patients(crosswalk)).visible(df, subject_column)
