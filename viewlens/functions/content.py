"""Content type mappings and contract labels derived from viewing time per type."""

from collections.abc import Mapping
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    translate,
    trim,
    when,
)

# App codes per content type. Key order breaks ties for the most-watched type.
APP_CODES = {
    "Television": ("CHANNEL", "DSHD", "KPLUS", "KPlus"),
    "Feature film": ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    "Entertainment": ("RELAX",),
    "Kid": ("CHILD",),
    "Sport": ("SPORT",),
}
# Sentinel contract ID reported by set-top boxes with no subscriber.
ANONYMOUS_CONTRACT_ID = "0"
# A contract is highly active if its number of (type, day) pairs exceeds this threshold.
ACTIVENESS_THRESHOLD = 4

CONTENT_TYPES = tuple(APP_CODES)
KNOWN_APPS = tuple(code for codes in APP_CODES.values() for code in codes)
# Maps each content type to its profile column, in profile schema order.
TYPE_COLUMNS = {name: name.replace(" ", "_") for name in sorted(CONTENT_TYPES)}


def is_customer(contract: Column) -> Column:
    """Check whether a contract ID identifies a customer. '00' and '' do; '0' and null do not."""
    return contract.isNotNull() & (contract != ANONYMOUS_CONTRACT_ID)


def content_type(app: Column) -> Column:
    """Map an app code to its content type by exact match, or to null if the code is unknown."""
    return coalesce(
        *[when(app.isin(*codes), name) for name, codes in APP_CODES.items()]
    )


def normalized_content_type(app: Column) -> Column:
    """Map an app code to its content type, ignoring surrounding spaces and ASCII case."""
    app_upper = translate(trim(app), ascii_lowercase, ascii_uppercase)
    return coalesce(
        *[
            when(app_upper.isin(*map(str.upper, codes)), name)
            for name, codes in APP_CODES.items()
        ]
    )


def total_seconds(columns: Mapping[str, str] = TYPE_COLUMNS) -> Column:
    """Sum viewing time across content types; ``columns`` maps each type to its duration column."""
    return reduce(add, map(col, columns.values()))


def most_watch(columns: Mapping[str, str] = TYPE_COLUMNS) -> Column:
    """Return the type with the most viewing time, breaking ties by ``CONTENT_TYPES`` order."""
    seconds = array(*[columns[name] for name in CONTENT_TYPES])
    max_position = array_position(seconds, array_max(seconds)).cast("int")
    return element_at(lit(list(CONTENT_TYPES)), max_position)


def customer_taste(columns: Mapping[str, str] = TYPE_COLUMNS) -> Column:
    """Return the types with non-zero viewing time, sorted by name and joined by '-'; '' if none."""
    watched_types = [when(col(columns[name]) != 0, name) for name in sorted(columns)]
    return array_join(array(*watched_types), "-")


def activity_level(log_count: Column, threshold: int = ACTIVENESS_THRESHOLD) -> Column:
    """Return 'high' if the number of (type, day) pairs exceeds ``threshold``, otherwise 'low'."""
    return when(log_count > threshold, "high").otherwise("low")
