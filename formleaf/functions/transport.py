"""Decode payload transport encodings, and escape values for XML output."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formleaf.functions.values import is_full_match

TRANSPORTS = ("plain", "base64", "escaped")

# XML's predefined entities. The ampersand comes last, so that text is unescaped only once.
_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&amp;", "&"),
)

# Characters that must be escaped in a double-quoted attribute. The ampersand must come first.
_ATTRIBUTE_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    ('"', "&quot;"),
    ("\t", "&#9;"),
    ("\n", "&#10;"),
    ("\r", "&#13;"),
)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _decode_base64_strict(text: Column) -> Column:
    """Decode padded standard base64, or return null. Spark's decoder skips invalid characters."""
    stripped = F.regexp_replace(text, r"[ \t\r\n]+", "")
    is_valid = is_full_match(stripped, r"[A-Za-z0-9+/]*+={0,2}") & (
        F.octet_length(stripped) % 4 == 0
    )
    return F.when(is_valid, F.unbase64(stripped))


def decode_payload(payload: Column, transport: Column) -> Column:
    """Return a payload's XML bytes, or null if its transport is unknown or decoding fails."""
    text = payload.cast("string")
    return (
        F.when(transport == "plain", payload.cast("binary"))
        .when(transport == "base64", _decode_base64_strict(text))
        .when(
            transport == "escaped", _apply_replacements(text, _ENTITIES).cast("binary")
        )
    )


def format_xml_attributes(**attributes: Column) -> Column:
    """Format each attribute as `` name="value"``, omitting nulls."""
    formatted = [
        F.concat(
            F.lit(f' {name}="'),
            _apply_replacements(value, _ATTRIBUTE_ESCAPES),
            F.lit('"'),
        )
        for name, value in attributes.items()
    ]
    return F.concat_ws("", *formatted)
