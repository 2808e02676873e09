"""Change feed processing for crosswalk edits.

An edit applies to all rows of one user-patient pair: a delete removes them, and any other edit
replaces them with its own values. Edits are applied in order of `changed_at`, then `change_id`,
regardless of late or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.times import epoch_micros
from rowguard.functions.values import excludes
from rowguard.operators.access import PAIR_COLUMNS, get_exclusions
from rowguard.operators.joins import hot_key_join, add_match_flag, one_to_one_join
from rowguard.operators.rows import get_latest_per_key, union_all
from rowguard.operators.timeline import with_running_aggregate

EDIT_ORDER = ("changed_at", "change_id")
PAIR_STATE_DDL = (
    "staff_email string, patient_id string, is_hidden boolean, "
    "changed_at timestamp_ntz, change_id bigint"
)

_INITIAL_STATE_SENTINEL = -(2**62)


def is_exclusion_edit() -> Column:
    """Return whether the patient is hidden from the user after an edit. Never null."""
    return (F.col("change_kind") != "delete") & excludes()


def get_initial_states(crosswalk: DataFrame) -> DataFrame:
    """Convert the crosswalk's exclusions to initial pair states that sort before every edit."""
    return get_exclusions(crosswalk).withColumns(
        {
            "is_hidden": F.lit(True),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
        }
    )


def edits_to_states(changes: DataFrame) -> DataFrame:
    """Convert each edit to the resulting state of its user-patient pair."""
    return changes.select(
        *PAIR_COLUMNS, is_exclusion_edit().alias("is_hidden"), *EDIT_ORDER
    )


def get_latest_per_pair(edits: DataFrame) -> DataFrame:
    """Return the latest edit or state for each user-patient pair."""
    return get_latest_per_key(edits, PAIR_COLUMNS, EDIT_ORDER)


def apply_edits(crosswalk: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all edits to the crosswalk. Unedited pairs keep all their rows."""
    latest_edits = get_latest_per_pair(changes)
    unchanged_links = hot_key_join(
        crosswalk, latest_edits.select(*PAIR_COLUMNS), PAIR_COLUMNS, "left_anti"
    )
    upserts = latest_edits.filter(F.col("change_kind") != "delete")
    return union_all([unchanged_links, upserts]).select(*crosswalk.columns)


def find_visibility_changes(crosswalk: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the pairs whose visibility differs after applying all edits, with the final value
    of `is_hidden`."""
    final_states = get_latest_per_pair(edits_to_states(changes))
    comparison_df = add_match_flag(
        final_states,
        get_exclusions(crosswalk),
        PAIR_COLUMNS,
        "was_hidden",
        one_to_one_join,
    )
    return comparison_df.filter(F.col("is_hidden") != F.col("was_hidden")).select(
        *PAIR_COLUMNS, "is_hidden"
    )


def get_exclusion_periods(crosswalk: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the maximal contiguous periods during which each pair was hidden.

    `valid_from` is inclusive and null if the pair was initially excluded. `valid_to` is exclusive
    and null while the exclusion is active. Exclusion states ended by the same edit form one period.
    """
    edit_states = get_latest_per_key(
        edits_to_states(changes), [*PAIR_COLUMNS, "changed_at"], ["change_id"]
    )
    states = edit_states.unionByName(get_initial_states(crosswalk))
    unhidden_at = F.when(~F.col("is_hidden"), F.col("changed_at"))
    reverse_time_key = -F.coalesce(
        epoch_micros("changed_at"), F.lit(_INITIAL_STATE_SENTINEL)
    )
    states_with_end = with_running_aggregate(
        states, "valid_to", "min", unhidden_at, PAIR_COLUMNS, reverse_time_key
    )
    valid_from = F.when(F.count("changed_at") == F.count("*"), F.min("changed_at"))
    periods = states_with_end.filter("is_hidden").groupBy(*PAIR_COLUMNS, "valid_to")
    return periods.agg(valid_from.alias("valid_from")).select(
        *PAIR_COLUMNS, "valid_from", "valid_to"
    )
