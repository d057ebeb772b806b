"""Column-level helpers shared by every job: load dates, money, timestamps."""

from lakeshore.functions.dates import (
    date_parts,
    latest_load_date,
    load_date,
    parse_ref_date,
    reference_date,
    snapshot,
    snapshot_predicate,
    stamp,
)
from lakeshore.functions.values import (
    MONEY,
    cents,
    is_delivered,
    money,
    money_of,
    timestamp_of,
    timestamp_text,
    values_agree,
)

__all__ = [
    "MONEY",
    "cents",
    "date_parts",
    "is_delivered",
    "latest_load_date",
    "load_date",
    "money",
    "money_of",
    "timestamp_of",
    "parse_ref_date",
    "reference_date",
    "snapshot",
    "snapshot_predicate",
    "stamp",
    "timestamp_text",
    "values_agree",
]
