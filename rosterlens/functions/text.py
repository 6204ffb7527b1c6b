"""String matching, formatting and normalization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire string matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty. Never returns null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def format_labelled_lines(fields: Mapping[str, Column | str]) -> Column:
    """Format one ``Label: value`` line per field, rendering nulls as ``null``."""
    return F.format_string(
        "\n".join(f"{label}: %s" for label in fields), *fields.values()
    )


def composite_key(columns: Sequence[Column]) -> Column:
    """Combine non-null strings into one key. Length prefixes distinguish ("a:b", "c") from ("a", "b:c")."""
    return F.concat_ws(":", *map(F.length, columns), *columns)


def lower_case(text: Column) -> Column:
    """Lowercase using locale-independent Unicode rules; plain ``lower`` depends on the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of spaces, tabs, line breaks and non-breaking spaces into one space, and trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\n\r\xA0]+", " "))
