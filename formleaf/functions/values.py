"""Strict parsing and validation of leaf values, which are always stored as strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return F.when(text != "", text)


def is_integer(text: Column) -> Column:
    """Check for an optional minus sign followed by one or more ASCII digits."""
    return is_full_match(text, r"-?[0-9]+")


def is_decimal(text: Column) -> Column:
    """Check for an integer followed by a decimal point and one or more digits."""
    return is_full_match(text, r"-?[0-9]+\.[0-9]+")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; otherwise return null."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z``, an offset or no zone (UTC); else return null."""
    with_timezone = F.when(
        is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN), text
    ).when(
        is_full_match(text, _DATE_PATTERN + _TIME_PATTERN), F.concat(text, F.lit("Z"))
    )
    return with_timezone.try_cast("timestamp")


def remove_spaces_and_upper(text: Column) -> Column:
    """Remove spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase + " ", string.ascii_uppercase)
