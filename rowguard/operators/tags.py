"""Table and column tags, stored as rows; a null `column_name` denotes a table-level tag.

Keys and values are trimmed, an empty value denotes a key-only tag, and only the values true and
false are case-insensitive. The first value assigned to a key wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.operators.joins import lookup_join
from rowguard.operators.rows import get_latest_per_key
from rowguard.schemas import TAGS

KEY_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
CASE_INSENSITIVE_VALUES = ("true", "false")
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

TAG_KEY_COLUMNS = ("table_name", "column_name", "tag_key")


@dataclass(frozen=True)
class Tag:
    """A validated, normalised tag. When used as a filter, a key-only tag matches any value."""

    key: str
    value: str | None = ""

    def __post_init__(self) -> None:
        key = (self.key or "").strip()
        value = (self.value or "").strip()
        if not re.fullmatch(KEY_PATTERN, key):
            raise InvalidSettingError(
                f"the tag key {self.key!r} does not match {KEY_PATTERN}"
            )
        if value.lower() in CASE_INSENSITIVE_VALUES:
            value = value.lower()
        object.__setattr__(self, "key", key)
        object.__setattr__(self, "value", value)

    def __str__(self) -> str:
        return f"{self.key}={self.value}" if self.value else self.key

    def matches(self) -> Column:
        """Return a predicate that matches this tag against normalised tag rows."""
        has_key = F.col("tag_key") == self.key
        return has_key & (F.col("tag_value") == self.value) if self.value else has_key


# Default tags that mark a table for protection and identify its subject column.
PROTECTED_TABLE_TAG = Tag("abac", "true")
SUBJECT_COLUMN_TAG = Tag("abac_pii_types", "ssn")


def normalise_tags(df: DataFrame) -> DataFrame:
    """Normalise `tag_key` and `tag_value` for storage and comparison."""
    value = F.btrim(F.coalesce("tag_value", F.lit("")), F.lit(WHITESPACE))
    normalised_value = F.when(
        F.lower(value).isin(*CASE_INSENSITIVE_VALUES), F.lower(value)
    ).otherwise(value)
    key = F.btrim("tag_key", F.lit(WHITESPACE))
    return df.withColumns({"tag_key": key, "tag_value": normalised_value})


def has_valid_key() -> Column:
    """Return a predicate that checks whether the trimmed `tag_key` is an identifier. Never null."""
    key = F.btrim("tag_key", F.lit(WHITESPACE))
    return key.isNotNull() & key.rlike(rf"\A{KEY_PATTERN}\z")


def resolve_effective_tags(assignments: DataFrame) -> DataFrame:
    """Return the first assignment of each tag, with a count of the later, ignored requests."""
    return (
        normalise_tags(assignments)
        .groupBy(*TAG_KEY_COLUMNS)
        .agg(
            F.min_by("tag_value", "assignment_id").alias("tag_value"),
            F.min("assignment_id").alias("assignment_id"),
            (F.count("*") - 1).alias("ignored_requests"),
        )
    )


def add_tags(stored_tags: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the stored tags plus valid assignments for keys that are not already set."""
    requested_tags = resolve_effective_tags(assignments.filter(has_valid_key()))
    candidates = stored_tags.select(
        *TAGS.columns, F.lit(True).alias("is_stored")
    ).unionByName(requested_tags.select(*TAGS.columns, F.lit(False).alias("is_stored")))
    return get_latest_per_key(candidates, TAG_KEY_COLUMNS, ["is_stored"]).drop(
        "is_stored"
    )


def find_tagged_tables(tags: DataFrame, tag: Tag) -> DataFrame:
    """Return one `table_name` row for each table that has `tag` as a table-level tag."""
    return tags.filter(F.col("column_name").isNull() & tag.matches()).select(
        "table_name"
    )


def explode_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Explode the catalog into one row per `table_name` and distinct `column_name`."""
    column_name = F.explode(F.array_distinct("column_names")).alias("column_name")
    return catalog.select("table_name", column_name)


def get_existing_column_tags(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the tags on columns that exist in the catalog."""
    return lookup_join(
        tags,
        explode_catalog_columns(catalog),
        ["table_name", "column_name"],
        "left_semi",
    )


def expand_tag_matchers(column_tags: DataFrame) -> DataFrame:
    """Expand each column tag into the forms a policy can match: its value and ``''`` (key-only)."""
    match_values = F.explode(F.array_distinct(F.array("tag_value", F.lit("")))).alias(
        "tag_value"
    )
    tags_with_key = column_tags.filter(F.col("tag_key").isNotNull())
    return tags_with_key.select("table_name", "column_name", "tag_key", match_values)


def single_column_or_null() -> Column:
    """Return an aggregate that yields `column_name` if the group has exactly one, else null."""
    return F.when(F.count("column_name") == 1, F.min("column_name"))
