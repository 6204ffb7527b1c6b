"""Column expressions that render HTML. Output never contains newlines, so a page can be stored as one line per row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\n": "&#10;"}


def escape(value: Column | str) -> Column:
    """Escape a value for use in an HTML element or double-quoted attribute. Null becomes an empty string."""
    text = F.concat_ws("", value)
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"\p{Cntrl}", " ")


def table_row(values: Iterable[Column | str]) -> Column:
    """Render a ``tr`` element with one escaped cell per value."""
    return F.format_string(
        "<tr><td>%s</td></tr>", F.concat_ws("</td><td>", *map(escape, values))
    )
