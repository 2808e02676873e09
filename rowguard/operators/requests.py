"""Request log operators. A request may be delivered more than once, as an exact duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.access import PAIR_COLUMNS, get_exclusions, links
from rowguard.operators.joins import (
    JoinFunction,
    can_broadcast,
    hot_key_join,
    lookup_join,
    add_match_flag,
)

# Maps each crosswalk join key to the corresponding request column.
REQUEST_KEY_MAPPING = {"staff_email": "user_email", "patient_id": "patient_id"}


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `request_id`, shuffling only that column and `columns`."""
    return requests.select("request_id", *columns).distinct()


def with_hidden_flag(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add `is_hidden`, true if the patient is hidden from the user. Duplicate requests are kept.

    A small set of requests, such as a micro-batch, prefilters a large crosswalk during the scan
    to avoid shuffling it.
    """
    exclusions = get_exclusions(crosswalk)
    request_keys = requests.select("user_email", "patient_id").toDF(*PAIR_COLUMNS)
    if can_broadcast(request_keys) and not can_broadcast(exclusions):
        exclusions = get_exclusions(
            lookup_join(crosswalk, request_keys, PAIR_COLUMNS, "left_semi")
        )
    return add_match_flag(
        requests, exclusions, REQUEST_KEY_MAPPING, "is_hidden", hot_key_join
    )


def with_relation(
    requests: DataFrame, crosswalk: DataFrame, join: JoinFunction = lookup_join
) -> DataFrame:
    """Add the `relation` of the user to the requested patient: hidden, linked or unlinked."""
    is_hidden = F.col("is_hidden")
    relation = (
        F.when(is_hidden, "hidden").when(~is_hidden, "linked").otherwise("unlinked")
    )
    joined = join(requests, links(crosswalk), REQUEST_KEY_MAPPING)
    return joined.select(*requests.columns, relation.alias("relation"))
