"""Settings shared by the seed and verification jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowguard.governance.schema import ProtectedSchema
from rowguard.operators.access import (
    PLACEHOLDER_STAFF_ID,
    bind_identity,
    require_user,
    get_session_user,
)
from rowguard.operators.tags import PROTECTED_TABLE_TAG, SUBJECT_COLUMN_TAG, Tag
from rowguard.schemas import CLAIMS, DEMOGRAPHICS
from rowguard.sources.warehouse import Warehouse, require_name

# Maps each protected copy's name to its base table.
PROTECTED_COPIES = {
    f"{table.name}_with_abac": table for table in (DEMOGRAPHICS, CLAIMS)
}

# Subdirectory of the schema location that stores its tags, policies and groups.
RULES_FOLDER = "access-rules"


@dataclass(frozen=True)
class JobSettings:
    """The target schema, the job's user, and the tags that mark the protected copies.

    `identity` defaults to the session user. `location` is the directory used if the schema does
    not exist yet, by default under Spark's warehouse directory. Crosswalk rows for
    `placeholder_staff_id` are reassigned to the job's user; None stores the crosswalk unchanged.
    """

    catalog: str
    schema: str
    identity: str | None = None
    location: str | None = None
    table_tag: Tag = PROTECTED_TABLE_TAG
    column_tag: Tag = SUBJECT_COLUMN_TAG
    placeholder_staff_id: str | None = PLACEHOLDER_STAFF_ID

    def __post_init__(self) -> None:
        require_name(self.catalog, "catalog")
        require_name(self.schema, "schema")
        if self.identity is not None:
            require_user(self.identity)

    def user(self, spark: SparkSession) -> str:
        """Return the identity used for both crosswalk binding and row filtering."""
        return get_session_user(spark) if self.identity is None else self.identity

    def bound(self, crosswalk: DataFrame) -> DataFrame:
        """Return the crosswalk with the placeholder staff ID, if set, bound to the job's user."""
        if self.placeholder_staff_id is None:
            return crosswalk
        user = self.user(crosswalk.sparkSession)
        return bind_identity(crosswalk, user, self.placeholder_staff_id)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Open the schema for unfiltered access, creating it if it does not exist."""
        return Warehouse(
            spark, self.catalog, self.schema, self.location, PROTECTED_COPIES
        )

    def open_schema(self, spark: SparkSession) -> ProtectedSchema:
        """Open the schema with its stored access rules enforced."""
        warehouse = self.open_warehouse(spark)
        return ProtectedSchema(
            warehouse, f"{warehouse.location}/{RULES_FOLDER}", self.table_tag
        )
