"""Office colours and the dashboard's office list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.reports.prepare import filter_offices

# Fallback colour and map layer for offices missing from the offices table.
DEFAULT_COLOR = "gray"
DEFAULT_LAYER = "BTO"


def lookup_office_style(
    df: DataFrame, offices: DataFrame, default: str | None = DEFAULT_COLOR
) -> DataFrame:
    """Add each row's ``color`` and map ``layer``. Spark broadcasts the offices table if it is small enough."""
    style_lookup = offices.select("office", "color", F.col("office").alias("layer"))
    return df.join(style_lookup, "office", "left").withColumns(
        {
            "color": F.coalesce("color", F.lit(default)),
            "layer": F.coalesce("layer", F.lit(DEFAULT_LAYER)),
        }
    )


def office_choices(sites: DataFrame, offices: DataFrame) -> DataFrame:
    """Return the distinct non-empty offices in the sheet, sorted by name, with their colours."""
    distinct_offices = filter_offices(sites).select("office").distinct()
    display_order = F.row_number().over(Window.orderBy("office")).cast("long")
    return lookup_office_style(distinct_offices, offices).select(
        display_order.alias("display_order"), "office", "color"
    )
