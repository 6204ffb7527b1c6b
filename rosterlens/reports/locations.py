"""Map data: active site counts per office and exact location."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import has_coordinates, has_plottable_coordinates
from rosterlens.functions.numbers import plain_decimal
from rosterlens.functions.projections import UNITED_STATES, Panel, map_position
from rosterlens.functions.text import format_labelled_lines
from rosterlens.operators.numbering import paginate_into_arrays
from rosterlens.reports.measures import aggregate_measures
from rosterlens.reports.offices import lookup_office_style
from rosterlens.reports.prepare import fill_missing_places, filter_offices
from rosterlens.schema import COORDINATES, LOCATION_KEYS

# Maps each label in a marker's description to its source column.
_DESCRIPTION_FIELDS = {
    "Office": "office",
    "City": "city",
    "State": "state",
    "Country": "country",
    "Count": "site_count",
}
_POINT_KEYS = ("office", "city", "state", *COORDINATES)


def static_locations(
    active: DataFrame, offices: DataFrame, sheet: Sequence[str] = ()
) -> DataFrame:
    """Build the batch report's map markers, dropping sites with no office, country or coordinates.

    ``active`` may be a streaming DataFrame.
    """
    located_sites = (
        fill_missing_places(active)
        .dropna(subset=["office", "country"])
        .filter(has_coordinates())
    )
    coordinates_text = F.concat_ws(
        ", ", *[plain_decimal(F.col(name)) for name in COORDINATES]
    )
    description = format_labelled_lines(
        {**_DESCRIPTION_FIELDS, "Location": coordinates_text}
    )
    return _aggregate_markers(located_sites, offices, sheet).withColumn(
        "description", description
    )


def interactive_locations(
    active: DataFrame,
    offices: DataFrame,
    selected_offices: Collection[str] | None = None,
) -> DataFrame:
    """Build the dashboard's map markers for the selected offices. Null place names are kept as groups."""
    markers = _aggregate_markers(filter_plottable(active, selected_offices), offices)
    return markers.drop("layer").withColumn(
        "description", format_labelled_lines(_DESCRIPTION_FIELDS)
    )


def export_points(
    active: DataFrame,
    offices: DataFrame,
    selected_offices: Collection[str] | None = None,
) -> DataFrame:
    """Build the points for the dashboard's map export. Unlike markers, they are not grouped by country."""
    points = lookup_office_style(_aggregate_points(active, selected_offices), offices)
    return points.select(*_POINT_KEYS, "site_count", "size", "color", "label")


def add_map_positions(
    points: DataFrame, panels: Sequence[Panel] = UNITED_STATES
) -> DataFrame:
    """Add each point's ``panel``, ``x`` and ``y`` on a composite map. All three are null if it is out of bounds."""
    projected_df = points.withColumn(
        "_position", map_position(F.col("latitude"), F.col("longitude"), panels)
    )
    return projected_df.withColumns(
        {name: F.col("_position")[name] for name in ("panel", "x", "y")}
    ).drop("_position")


def point_series(
    active: DataFrame,
    offices: DataFrame,
    selected_offices: Collection[str] | None = None,
    page_size: int = 200,
) -> DataFrame:
    """Return each office's export points in sheet order, paginated into parallel arrays."""
    array_cols = {
        "latitudes": "latitude",
        "longitudes": "longitude",
        "labels": "label",
        "sizes": "size",
    }
    points = _aggregate_points(active, selected_offices).select(
        "office", "first_row", *array_cols.values()
    )
    pages = paginate_into_arrays(
        points, ["office"], ["first_row"], array_cols, page_size
    )
    return lookup_office_style(pages, offices).select(
        "office", "page_no", "color", *array_cols
    )


def filter_plottable(
    sites: DataFrame, selected_offices: Collection[str] | None = None
) -> DataFrame:
    """Filter to the sites that the dashboard plots: those in a selected office with non-zero coordinates."""
    return filter_offices(sites, selected_offices).filter(has_plottable_coordinates())


def _aggregate_markers(
    sites: DataFrame, offices: DataFrame, sheet: Sequence[str] = ()
) -> DataFrame:
    counts = lookup_office_style(
        aggregate_measures(sites, [*sheet, *LOCATION_KEYS], ["site_count"]), offices
    )
    radius = (5 + F.col("site_count")).alias("radius")
    return counts.select(*sheet, *LOCATION_KEYS, "site_count", radius, "color", "layer")


def _aggregate_points(
    active: DataFrame, selected_offices: Collection[str] | None
) -> DataFrame:
    return (
        filter_plottable(active, selected_offices)
        .groupBy(*_POINT_KEYS)
        .agg(F.count("*").alias("site_count"), F.min("row_id").alias("first_row"))
        .withColumn("size", 8 + 2 * F.col("site_count"))
        .withColumn(
            "label", F.format_string("%s, %s (%s)", "city", "state", "site_count")
        )
    )
