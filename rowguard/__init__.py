"""Per-user row-level security for patient tables on Apache Spark."""

from rowguard.governance.sandbox import SqlSandbox
from rowguard.governance.schema import ProtectedSchema
from rowguard.jobs.seed import seed_from_csv, seed_from_tables, seed_in_place
from rowguard.jobs.settings import JobSettings
from rowguard.jobs.verify import seed_and_verify, verify_schema
from rowguard.operators.access import hidden_patients, visible_rows, with_visibility
from rowguard.operators.policies import Policy
from rowguard.operators.tags import Tag
from rowguard.session import open_session
from rowguard.sources.dataset import Dataset
from rowguard.sources.warehouse import Warehouse

__all__ = [
    "Dataset",
    "JobSettings",
    "Policy",
    "ProtectedSchema",
    "SqlSandbox",
    "Tag",
    "Warehouse",
    "hidden_patients",
    "open_session",
    "seed_and_verify",
    "seed_from_csv",
    "seed_from_tables",
    "seed_in_place",
    "verify_schema",
    "visible_rows",
    "with_visibility",
]
