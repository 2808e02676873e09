"""Jobs that write and update a schema's crosswalk table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowguard.governance.views import refresh_exclusion_views
from rowguard.operators.edits import apply_edits
from rowguard.schemas import CROSSWALK
from rowguard.sources.warehouse import Warehouse


def store_crosswalk(
    warehouse: Warehouse, crosswalk: DataFrame, **together: DataFrame
) -> None:
    """Atomically overwrite the crosswalk, then overwrite any additional tables in `together`.

    Every protected read filters the crosswalk to one user, so each file is sorted by user. This
    needs no shuffle and lets Parquet statistics skip other users' pages.
    """
    sorted_df = crosswalk.sortWithinPartitions("staff_email")
    warehouse.overwrite_all({CROSSWALK.name: sorted_df, **together})
    refresh_exclusion_views(warehouse)


def update_stored_crosswalk(warehouse: Warehouse, changes: DataFrame) -> None:
    """Atomically apply a change feed, effective on the next read of any protected table.

    Readers never see a partially written crosswalk, which would expose restricted rows.
    """
    store_crosswalk(warehouse, apply_edits(warehouse.read(CROSSWALK.name), changes))
