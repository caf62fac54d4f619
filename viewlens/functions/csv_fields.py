"""Strict parsing of single CSV lines, since ``from_csv`` silently repairs malformed quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, replace

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def _line_pattern(num_fields: int) -> str:
    return r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z"


def has_field_count(line: Column, num_fields: int) -> Column:
    """Check whether a line consists of exactly ``num_fields`` valid fields."""
    return line.rlike(_line_pattern(num_fields))


def parse_fields(line: Column, num_fields: int) -> list[Column]:
    """Parse and unquote a line's fields. Empty fields and all fields of invalid lines are null."""
    raw = [
        regexp_extract(line, _line_pattern(num_fields), i + 1)
        for i in range(num_fields)
    ]
    unquoted = [regexp_replace(field, r'\A"|"\z', "") for field in raw]
    return [nullif(replace(field, lit('""'), lit('"')), lit("")) for field in unquoted]
