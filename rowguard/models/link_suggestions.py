"""Recommendations for missing user-patient links, based on team caseloads.

Teams are inferred by label propagation on the bipartite graph of users and shared patients. This
is linear in the number of links and never generates user-user pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.text import is_filled
from rowguard.operators.access import PAIR_COLUMNS, links
from rowguard.operators.joins import lookup_join
from rowguard.operators.rows import count_by_key, prepend_literal_columns, union_all
from rowguard.operators.timeline import with_running_aggregate
from rowguard.sources.scratch import materialize

_TIE_BREAK_RANGE = 2**30

# Integer weights make sums order-independent, so task retries are deterministic.
_FULL_VOTE_WEIGHT = 1000

# Users are down-weighted once their caseload exceeds this multiple of the average.
_LARGE_CASELOAD_FACTOR = 2


def _build_weighted_edges(caseloads: DataFrame) -> DataFrame:
    """Return links to shared patients with a user weight (`say`) and patient weight (`evidence`).

    Users with very large caseloads and patients with many staff are down-weighted, so that a user
    linked to every patient, or a patient linked to every user, does not merge separate teams.
    """
    caseload_sizes = count_by_key(caseloads, "staff_email", "patients")
    size_threshold = caseload_sizes.agg(
        F.avg("patients") * _LARGE_CASELOAD_FACTOR
    ).scalar()
    user_weight = F.ceil(
        _FULL_VOTE_WEIGHT * F.least(size_threshold / F.col("patients"), F.lit(1))
    ).alias("say")
    weighted_links = lookup_join(
        caseloads, caseload_sizes.select("staff_email", user_weight), "staff_email"
    )
    patient_totals = weighted_links.groupBy("patient_id").agg(
        F.sum("say").alias("total")
    )
    other_users_weight = F.least(
        F.col("total") - F.col("say"), F.lit(_FULL_VOTE_WEIGHT)
    )
    patient_weight = F.ceil(
        _FULL_VOTE_WEIGHT * other_users_weight / F.col("total")
    ).alias("evidence")
    edges = lookup_join(weighted_links, patient_totals, "patient_id").select(
        *PAIR_COLUMNS, "say", patient_weight
    )
    return edges.filter(F.col("evidence") > 0)


def _select_plurality_team(votes: DataFrame, node_column: str) -> DataFrame:
    """Select the `team` with the highest total weight for each node, breaking ties by hash."""
    team_weights = votes.groupBy(node_column, "team").agg(
        F.sum("weight").alias("weight")
    )
    top_team = F.max_by("team", F.struct("weight", F.xxhash64("team")))
    return team_weights.groupBy(node_column).agg(top_team.alias("team"))


def find_teams(caseloads: DataFrame) -> DataFrame:
    """Assign a `team` to every `staff_email` that shares a patient with another user.

    Each iteration labels patients by a weighted vote of their staff, then users by a weighted vote
    of their patients, until no label changes. Convergence is guaranteed because edge weights are
    symmetric: every change increases the intra-team weight or breaks a tie in a fixed direction.
    """
    weight = (F.col("say") * F.col("evidence")).alias("weight")
    edges = materialize(_build_weighted_edges(caseloads).select(*PAIR_COLUMNS, weight))
    votes = edges.withColumn("team", F.col("staff_email"))
    checksums = []
    while len(checksums) < 2 or checksums[-1] != checksums[-2]:
        patient_teams = _select_plurality_team(votes, "patient_id")
        user_teams = materialize(
            _select_plurality_team(
                lookup_join(edges, patient_teams, "patient_id"), "staff_email"
            )
        )
        checksums.append(
            user_teams.agg(F.bit_xor(F.xxhash64(*user_teams.columns))).first()
        )
        votes = lookup_join(edges, user_teams, "staff_email")
    return user_teams


def _vote_sort_key(votes_column: str) -> Column:
    """Build a key that sorts patients by descending votes, with a deterministic hash tie-breaker."""
    return (
        F.pmod(F.xxhash64("patient_id"), F.lit(_TIE_BREAK_RANGE))
        - F.col(votes_column) * _TIE_BREAK_RANGE
    )


def _get_top_team_patients(
    users: DataFrame, vote_counts: DataFrame, votes_column: str, limit: int
) -> DataFrame:
    """Return enough top-ranked patients from each user's `team` to produce `limit` suggestions.

    A user with n `links` is already linked to at most n of them, so the top n + `limit` always
    include the best unlinked patients. Ranks are bucketed by powers of two to allow an equi-join.
    """
    ranked = with_running_aggregate(
        vote_counts,
        "rank",
        "sum",
        F.lit(1),
        ["team"],
        _vote_sort_key(votes_column),
        _TIE_BREAK_RANGE // 1024,
    )
    patient_tiers = ranked.select(
        *vote_counts.columns, F.ceil(F.log2("rank")).alias("tier")
    )
    max_tier = F.ceil(F.log2(F.col("links") + limit))
    user_tiers = users.withColumn("tier", F.explode(F.sequence(F.lit(0), max_tier)))
    return lookup_join(user_tiers, patient_tiers, ["team", "tier"], "inner").select(
        *PAIR_COLUMNS, votes_column
    )


def suggest_links(crosswalk: DataFrame, limit: int = 5) -> DataFrame:
    """Suggest up to `limit` unlinked patients per user, ranked by `place` (1 is most likely).

    If a user's team yields too few candidates, fall back to the patients with the most staff.
    """
    existing_links = materialize(links(crosswalk.filter(is_filled(*PAIR_COLUMNS))))
    caseloads = existing_links.filter(~F.col("is_hidden")).select(*PAIR_COLUMNS)
    users = count_by_key(existing_links, "staff_email", "links")
    teams = find_teams(caseloads)
    team_caseloads = lookup_join(caseloads, teams, "staff_email", "inner")
    team_votes = count_by_key(team_caseloads, ["team", "patient_id"], "team_votes")
    global_votes = existing_links.groupBy("patient_id").agg(
        F.count_if(~F.col("is_hidden")).alias("all_votes")
    )
    team_candidates = _get_top_team_patients(
        teams.join(users, "staff_email"), team_votes, "team_votes", limit
    )
    global_candidates = _get_top_team_patients(
        prepend_literal_columns(users, team="everyone"),
        prepend_literal_columns(global_votes, team="everyone"),
        "all_votes",
        limit,
    )
    candidates = (
        union_all([team_candidates, global_candidates])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.max("team_votes").alias("team_votes"),
            F.max("all_votes").alias("all_votes"),
        )
    )
    rank_window = Window.partitionBy("staff_email").orderBy(
        _vote_sort_key("team_votes").asc_nulls_last(),
        _vote_sort_key("all_votes"),
        "patient_id",
    )
    missing_links = candidates.join(existing_links, list(PAIR_COLUMNS), "left_anti")
    ranked = missing_links.select(
        *PAIR_COLUMNS, F.row_number().over(rank_window).alias("place")
    )
    return ranked.filter(F.col("place") <= limit)
