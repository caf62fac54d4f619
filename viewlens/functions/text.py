"""Normalization of user-entered text: Unicode form, case, whitespace and accents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Spark has no Unicode normalization function, but it bundles ICU for its collations.
# Calling ICU keeps execution in the JVM and avoids a Python worker.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def _normalize_unicode(text: Column, method: str) -> Column:
    """Normalize with ICU, skipping the reflective call for ASCII, which is already normalized."""
    use_compatibility = lit(False)
    normalized = java_method(
        lit(_NORMALIZER_CLASS), lit(method), text, use_compatibility
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC, composing letters with their accents."""
    return _normalize_unicode(text, "compose")


def nfd(text: Column) -> Column:
    """Normalize text to Unicode NFD, separating accents from their base letters."""
    return _normalize_unicode(text, "decompose")


def normalize_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace and collapse each internal run to a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_keyword(text: Column) -> Column:
    """Normalize a keyword for comparison: apply NFC, lowercase it and normalize whitespace."""
    return normalize_whitespace(lower(nfc(text)))


def plain_form(text: Column) -> Column:
    """Lowercase text, strip its accents and normalize whitespace."""
    unaccented = regexp_replace(nfd(lower(text)), r"\p{Mn}+", "")
    return normalize_whitespace(translate(unaccented, "đ", "d"))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only ASCII spaces."""
    return text.isNull() | (trim(text) == "")


def words(text: Column) -> Column:
    """Tokenize text into sequences of letters, combining marks and digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
