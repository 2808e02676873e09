"""Default users and output locations for plans."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from rowguard.jobs.settings import JobSettings
from rowguard.sources.scratch import new_scratch_path
from rowguard.sources.warehouse import SESSION_CATALOG

# Example users for reading and loading protected tables.
DEFAULT_READER = "staff2@example.test"
DEFAULT_LOADER = "me@example.test"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path in the shared scratch space."""
    return output_dir or new_scratch_path(spark, "output")


def build_isolated_schema_settings(
    spark: SparkSession, output_dir: str | None, user: str = DEFAULT_LOADER
) -> JobSettings:
    """Build settings with a schema derived from the output path, so no other schema is modified."""
    output_path = resolve_output_folder(spark, output_dir)
    schema_name = f"rowguard_{uuid.uuid5(uuid.NAMESPACE_URL, output_path).hex}"
    return JobSettings(SESSION_CATALOG, schema_name, user, output_path)
