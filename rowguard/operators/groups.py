"""Account groups. A group exists if it has a member; the wildcard user ``*`` matches all users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.graphs import shortest_paths
from rowguard.operators.joins import lookup_join

EVERYONE = "*"


def list_groups(group_members: DataFrame) -> DataFrame:
    """Return each `group_name` with `covers_everyone`, true if user ``*`` is a direct member."""
    is_everyone = (F.col("member_kind") == "user") & (F.col("member_name") == EVERYONE)
    return group_members.groupBy("group_name").agg(
        F.bool_or(is_everyone).alias("covers_everyone")
    )


def get_direct_users(group_members: DataFrame) -> DataFrame:
    """Return direct user memberships as distinct (`group_name`, `user_email`) pairs."""
    users = group_members.filter(F.col("member_kind") == "user")
    return users.select(
        "group_name", F.col("member_name").alias("user_email")
    ).distinct()


def get_user_groups(group_members: DataFrame, user: str) -> DataFrame:
    """Return the distinct `group_name`s that have `user` or ``*`` as a direct member."""
    matches_user = (F.col("member_kind") == "user") & F.col("member_name").isin(
        user, EVERYONE
    )
    return group_members.filter(matches_user).select("group_name").distinct()


def nested_users(
    group_members: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return each group's direct and transitive users with their minimum `depth` (1 if direct).

    Traverses down from the `group_name`s in `groups` or, if omitted, up from the groups that have
    direct users. Only groups are traversed; users are joined once at the end.
    """
    group_edges = group_members.filter(F.col("member_kind") == "group").select(
        "group_name", "member_name"
    )
    direct = all_direct = get_direct_users(group_members)
    if groups is None:
        groups_with_users = all_direct.select(F.col("group_name").alias("node"))
        paths = shortest_paths(group_edges.toDF("target", "source"), groups_with_users)
        paths = paths.toDF("target", "source", "hops")
    else:
        groups = groups.select("group_name").distinct()
        paths = shortest_paths(
            group_edges.toDF("source", "target"), groups.toDF("node")
        )
        direct = lookup_join(all_direct, groups, "group_name", "left_semi")
    inherited = lookup_join(all_direct, paths, {"target": "group_name"}, "inner")
    inherited = inherited.select(
        F.col("source").alias("group_name"),
        "user_email",
        (F.col("hops") + 1).alias("depth"),
    )
    memberships = direct.withColumn("depth", F.lit(1)).unionByName(inherited)
    return memberships.groupBy("group_name", "user_email").agg(
        F.min("depth").alias("depth")
    )
