"""Audits of the request log against policies and exclusions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import is_blank, is_filled
from rowguard.functions.times import interval, month_of
from rowguard.operators.access import PAIR_COLUMNS, get_caseloads, get_exclusions
from rowguard.operators.edits import (
    EDIT_ORDER,
    edits_to_states,
    is_exclusion_edit,
    get_initial_states,
)
from rowguard.operators.groups import EVERYONE, get_direct_users
from rowguard.operators.joins import (
    hot_key_join,
    lookup_join,
    add_match_flag,
    one_to_one_join,
)
from rowguard.operators.requests import (
    REQUEST_KEY_MAPPING,
    deduplicate_requests,
    with_hidden_flag,
    with_relation,
)
from rowguard.operators.rows import count_by_key
from rowguard.operators.sketches import (
    BloomFilter,
    estimate_distinct_counts,
    find_frequent_values,
)
from rowguard.operators.timeline import as_of_join
from rowguard.sources.scratch import materialize


def _find_covered_user_tables(
    requests: DataFrame, policies: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Find the (`user_email`, `table_name`) pairs in the log that are covered by a policy.

    Starts from the requested pairs and joins through each user's groups, because the cross product
    of a policy's members and tables can be far larger than the set of requested pairs.
    """
    user_table_keys = ["user_email", "table_name"]
    targets = F.array_distinct(
        F.array("table_name", F.substring_index("table_name", ".", 1))
    )
    requested_targets = (
        requests.select(*user_table_keys)
        .distinct()
        .withColumn("target_name", F.explode(targets))
    )
    grants = policies.select(
        "target_name", F.col("grantee").alias("group_name")
    ).distinct()
    grantees = grants.select("group_name").distinct()
    members = lookup_join(
        get_direct_users(group_members), grantees, "group_name", "left_semi"
    )

    wildcard_groups = members.filter(F.col("user_email") == EVERYONE).select(
        "group_name"
    )
    target_coverage = (
        add_match_flag(grants, wildcard_groups, "group_name", "for_everyone")
        .groupBy("target_name")
        .agg(F.bool_or("for_everyone").alias("for_everyone"))
    )
    candidates = lookup_join(requested_targets, target_coverage, "target_name", "inner")
    candidate_memberships = lookup_join(
        candidates.filter(~F.col("for_everyone")), members, "user_email", "inner"
    )
    covered_by_group = lookup_join(
        candidate_memberships, grants, ["target_name", "group_name"], "left_semi"
    )
    return (
        candidates.filter("for_everyone")
        .select(*user_table_keys)
        .union(covered_by_group.select(*user_table_keys))
        .distinct()
    )


def evaluate_requests(
    requests: DataFrame,
    policies: DataFrame,
    group_members: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Return the `decision` for each request: no_identity, unfiltered, hidden or shown."""
    flagged = with_hidden_flag(requests, crosswalk)
    deduplicated = deduplicate_requests(
        flagged, "user_email", "table_name", "is_hidden"
    )
    covered_pairs = _find_covered_user_tables(requests, policies, group_members)
    with_coverage = add_match_flag(
        deduplicated, covered_pairs, covered_pairs.columns, "is_filtered"
    )
    decision = (
        F.when(is_blank("user_email"), "no_identity")
        .when(~F.col("is_filtered"), "unfiltered")
        .when(F.col("is_hidden"), "hidden")
        .otherwise("shown")
    )
    return with_coverage.select("request_id", decision.alias("decision"))


def summarise_unenforced_requests(
    requests: DataFrame,
    policies: DataFrame,
    group_members: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Summarise, per table, the requests for excluded patients that no policy covered.

    These are the tables to protect first. Requests are filtered to excluded patients before the
    join to policies.
    """
    excluded_requests = with_hidden_flag(
        requests.filter(is_filled("user_email")), crosswalk
    ).filter("is_hidden")
    columns = ("user_email", "table_name", "patient_id", "requested_at")
    excluded_requests = materialize(deduplicate_requests(excluded_requests, *columns))
    covered_pairs = _find_covered_user_tables(
        excluded_requests, policies, group_members
    )
    unenforced = lookup_join(
        excluded_requests, covered_pairs, covered_pairs.columns, "left_anti"
    )
    return unenforced.groupBy("table_name").agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_email").alias("users"),
        F.count_distinct("patient_id").alias("patients"),
        F.max("requested_at").alias("last_requested_at"),
    )


def _summarise_pair_history(crosswalk: DataFrame, states: DataFrame) -> DataFrame:
    """Return each excluded or edited pair's initial state, first edit time and `last` state."""
    return (
        states.unionByName(get_initial_states(crosswalk))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.bool_or(F.col("changed_at").isNull()).alias("hidden_at_first"),
            F.min("changed_at").alias("first_edited_at"),
            F.max(F.struct(*EDIT_ORDER, "is_hidden")).alias("last"),
        )
    )


def get_exclusions_at_request_time(
    requests: DataFrame, crosswalk: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each request's effective edit and its point-in-time and current exclusion status.

    A single lookup resolves requests made before a pair's first edit or after its last. Only those
    in between need an as-of join against the pair's edit history.
    """
    as_of_columns = ["user_email", "patient_id", "requested_at"]
    states = edits_to_states(changes)
    pair_history = materialize(_summarise_pair_history(crosswalk, states))
    with_history = hot_key_join(requests, pair_history, REQUEST_KEY_MAPPING)
    is_after_last_edit = F.col("requested_at") >= F.col("last.changed_at")
    is_between_edits = (
        F.col("requested_at") >= F.col("first_edited_at")
    ) & ~is_after_last_edit
    was_hidden = F.when(is_after_last_edit, F.col("last.is_hidden")).otherwise(
        F.col("hidden_at_first")
    )
    lookup_results = materialize(
        with_history.select(
            "request_id",
            F.when(is_after_last_edit, F.col("last.change_id")).alias("change_id"),
            was_hidden.eqNullSafe(True).alias("excluded_then"),
            F.col("last.is_hidden").eqNullSafe(True).alias("excluded_now"),
            F.when(is_between_edits, F.struct(*as_of_columns)).alias("open"),
        ).distinct()
    )
    resolved = lookup_results.filter("open IS NULL").drop("open")
    unresolved = lookup_results.filter("open IS NOT NULL").select(
        "request_id", "excluded_now", "open.*"
    )
    edits = states.select(*PAIR_COLUMNS, *EDIT_ORDER, "is_hidden")
    versions = edits.toDF(*as_of_columns, "change_id", "excluded_then")
    as_of_results = as_of_join(
        unresolved, versions, ["user_email", "patient_id"], "requested_at"
    )
    return resolved.unionByName(as_of_results.drop(*as_of_columns))


def _filter_to_delay_windows(requests: DataFrame, edits: DataFrame) -> DataFrame:
    """Keep requests between a pair's first late exclusion taking effect and its last arriving."""
    pair_keys = ["user_email", "patient_id"]
    requested_at = F.col("requested_at")
    late_exclusions = edits.filter(
        F.col("is_hidden") & (F.col("received_at") > F.col("changed_at"))
    )
    delay_windows = late_exclusions.groupBy(*pair_keys).agg(
        F.min("changed_at").alias("since"), F.max("received_at").alias("until")
    )
    joined = hot_key_join(requests, materialize(delay_windows), pair_keys, "inner")
    requests_in_window = joined.filter(
        (requested_at >= F.col("since")) & (requested_at < F.col("until"))
    )
    return materialize(
        deduplicate_requests(requests_in_window, *pair_keys, "requested_at")
    )


def find_late_exclusion_requests(
    requests: DataFrame, crosswalk: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find requests that were allowed because their exclusion edit, `change_id`, arrived late.

    Each request is compared with two states of its user-patient pair: the state effective at
    request time, and the state known from the edits received by then.
    """
    pair_keys = ["user_email", "patient_id"]
    time_column = "requested_at"
    edits = changes.withColumns(
        {"user_email": F.col("staff_email"), "is_hidden": is_exclusion_edit()}
    )
    effective_versions = edits.select(
        *pair_keys,
        F.col("changed_at").alias(time_column),
        "change_id",
        "is_hidden",
        "received_at",
    )
    received_versions = edits.select(
        *pair_keys,
        F.greatest("changed_at", "received_at").alias(time_column),
        F.struct(*EDIT_ORDER, "is_hidden").alias("known"),
    )
    with_effective_state = as_of_join(
        _filter_to_delay_windows(requests, edits),
        effective_versions,
        pair_keys,
        time_column,
    )
    candidates = materialize(
        with_effective_state.filter(
            F.col("is_hidden") & (F.col("received_at") > F.col(time_column))
        )
    )
    with_known_state = as_of_join(
        candidates, received_versions, pair_keys, time_column, greatest=True
    )
    with_known_state = add_match_flag(
        with_known_state,
        get_exclusions(crosswalk),
        REQUEST_KEY_MAPPING,
        "hidden_at_first",
    )
    allowed_requests = with_known_state.filter(
        ~F.coalesce("known.is_hidden", "hidden_at_first")
    )
    return allowed_requests.select("request_id", *pair_keys, time_column, "change_id")


def count_requests_by_relation(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count each user's requests for hidden, unlinked and linked patients.

    Requests for unlinked patients pass a deny list but would be blocked by an allow list.
    """
    pair_keys = ["user_email", "patient_id"]
    deduplicated = deduplicate_requests(
        requests.filter(is_filled(*pair_keys)), *pair_keys
    )
    pair_counts = with_relation(
        count_by_key(deduplicated, pair_keys, "n"), crosswalk, one_to_one_join
    )
    totals = (
        F.sum(F.when(F.col("relation") == relation, F.col("n")).otherwise(0)).alias(
            f"{relation}_requests"
        )
        for relation in ("hidden", "unlinked", "linked")
    )
    unlinked_patients = F.count_if(F.col("relation") == "unlinked").alias(
        "unlinked_patients"
    )
    return pair_counts.groupBy("user_email").agg(*totals, unlinked_patients)


def find_idle_links(
    crosswalk: DataFrame,
    requests: DataFrame,
    idle_threshold: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find links never used, or last used more than `idle_threshold` before the end of the log."""
    latest_requests = requests.groupBy(
        F.col("user_email").alias("staff_email"), "patient_id"
    ).agg(F.max("requested_at").alias("last_requested_at"))
    cutoff = requests.agg(F.max("requested_at") - interval(idle_threshold)).scalar()
    last_requested_at = F.col("last_requested_at")
    usage = get_caseloads(crosswalk).join(latest_requests, list(PAIR_COLUMNS), "left")
    return usage.filter(last_requested_at.isNull() | (last_requested_at < cutoff))


def estimate_patients_per_user(requests: DataFrame) -> DataFrame:
    """Estimate the number of distinct `patients` each user requested, per month and overall."""
    valid_requests = requests.filter(is_filled("user_email", "patient_id"))
    estimates = estimate_distinct_counts(
        valid_requests, "user_email", month_of("requested_at"), "patient_id"
    )
    return estimates.withColumnRenamed("estimate", "patients")


def find_most_requested_patients(
    requests: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find patients accounting for at least `min_share` of all requests, with estimated `requests`.

    The threshold is lowered by 25% to avoid false negatives from estimation error.
    """
    valid_requests = requests.filter(is_filled("patient_id"))
    frequent_patients = find_frequent_values(
        valid_requests, "patient_id", "request_id", 0.75 * min_share
    )
    return frequent_patients.withColumnRenamed("estimate", "requests")


def prefilter_requests(requests: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Flag each requested user-patient pair as `maybe_hidden` if it needs an exact check."""
    pairs = requests.select("user_email", "patient_id").dropna().distinct()
    return bloom_filter.screen(pairs, pairs.columns, "maybe_hidden")
