"""Render the map and timeline of the report pages for all workbooks at once.

The render functions return HTML fragments: ``workbook_id``, a ``position`` sort key, and a line of ``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.html import escape

# Map size in the page template, the margin around the markers, and the largest radius that fits in that margin.
_WIDTH = 960
_HEIGHT = 480
_MARGIN = 40
_MAX_RADIUS = 36

# Maximum number of year labels on the timeline. A longer axis labels every nth year.
_MAX_YEAR_LABELS = 12


def to_html_fragments(df: DataFrame, position: Column, html: Column) -> DataFrame:
    """Convert each row to an HTML fragment."""
    return df.select(
        "workbook_id", position.cast("long").alias("position"), html.alias("html")
    )


def row_position(*order: Column | str) -> Column:
    """Return the row number within each workbook, sorted by ``order``."""
    return F.row_number().over(Window.partitionBy("workbook_id").orderBy(*order))


def render_legend(styled_df: DataFrame) -> DataFrame:
    """Render one legend entry per distinct office in each workbook."""
    entry = F.format_string(
        '<li><i style="background:%s"></i>%s</li>', escape("color"), escape("office")
    )
    return to_html_fragments(
        styled_df.select("workbook_id", "office", "color").distinct(),
        row_position("office"),
        entry,
    )


def render_map_markers(locations: DataFrame) -> DataFrame:
    """Render a circle per location with its description as a tooltip, drawing larger circles underneath.

    If a page's largest circle exceeds the maximum radius, all its circles are scaled down by the same factor.
    """
    radius_scale = F.least(
        _MAX_RADIUS / F.max("radius").over(Window.partitionBy("workbook_id")),
        F.lit(1.0),
    )
    circle = F.format_string(
        '<circle cx="%.1f" cy="%.1f" r="%.5g" fill="%s"><title>%s</title></circle>',
        _map_x(F.col("longitude")),
        _map_y(F.col("latitude")),
        F.col("radius") * radius_scale,
        escape("color"),
        escape("description"),
    )
    return to_html_fragments(
        _add_map_viewport(locations),
        row_position(F.desc("radius"), "description"),
        circle,
    )


def render_map_graticule(locations: DataFrame) -> DataFrame:
    """Render labelled meridians and parallels at the smallest standard interval that fits the labels."""
    viewports = (
        _add_map_viewport(locations)
        .select("workbook_id", "mid_latitude", "mid_longitude", "scale")
        .distinct()
    )
    step = F.array_min(
        F.filter(
            F.lit([1, 2, 5, 10, 30]), lambda degrees: degrees * F.col("scale") >= 60
        )
    )
    gridlines = viewports.withColumn(
        "degrees", F.explode(F.sequence(F.lit(-180), F.lit(180), step))
    )

    degrees = F.col("degrees")
    x, y = _map_x(degrees), _map_y(degrees)
    meridian = '<line x1="%1$.1f" x2="%1$.1f" y2="100%%"/><text x="%1$.1f" dx="3" y="12">%2$d°</text>'
    parallel = '<line y1="%1$.1f" y2="%1$.1f" x2="100%%"/><text y="%1$.1f" dy="-3" x="3">%2$d°</text>'
    html = F.concat_ws(
        "",
        F.when(x.between(0, _WIDTH - _MARGIN), F.format_string(meridian, x, degrees)),
        F.when(
            y.between(_MARGIN, _HEIGHT) & (F.abs(degrees) <= 90),
            F.format_string(parallel, y, degrees),
        ),
    )
    return to_html_fragments(gridlines, degrees, html).filter(F.col("html") != "")


def render_timeline_axis(timeline: DataFrame) -> DataFrame:
    """Render the timeline axis from first to last year, sizing each cell by the number of years it spans."""
    axis_bounds = (
        _add_axis_bounds(timeline)
        .select("workbook_id", "first_year", "last_year")
        .distinct()
    )
    step = F.ceil((F.col("last_year") - F.col("first_year") + 1) / _MAX_YEAR_LABELS)
    ticks = axis_bounds.withColumn(
        "year", F.explode(F.sequence("first_year", "last_year", step))
    )
    years_per_cell = F.least(step, F.col("last_year") - F.col("year") + 1)
    return to_html_fragments(
        ticks,
        F.col("year"),
        F.format_string('<b style="flex:%d">%d</b>', years_per_cell, "year"),
    )


def render_timeline_bars(timeline: DataFrame) -> DataFrame:
    """Render a labelled bar per cohort in its ``color``. A cohort with no start date shows as a tick at its end."""
    num_years = F.col("last_year") - F.col("first_year") + 1

    def to_axis_percent(timestamp: Column) -> Column:
        return (
            100
            * (F.year(timestamp) - F.col("first_year") + F.dayofyear(timestamp) / 366)
            / num_years
        )

    left = to_axis_percent(F.least("start_date", "planned_end"))
    right = to_axis_percent(F.col("planned_end"))
    bar = F.format_string(
        '<div class="lane" title="%s"><span>%s</span>'
        '<div class="bar" style="margin-left:%.2f%%;width:%.2f%%;background:%s"></div></div>',
        escape("description"),
        escape("label"),
        left,
        right - left,
        escape("color"),
    )
    return to_html_fragments(_add_axis_bounds(timeline), F.col("display_order"), bar)


def _add_map_viewport(locations: DataFrame) -> DataFrame:
    """Add the centre and scale (pixels per degree) that fit all of a workbook's coordinates, even out-of-range ones."""
    workbook_window = Window.partitionBy("workbook_id")
    center_cols, scales = {}, []
    for name, pixels in (("latitude", _HEIGHT), ("longitude", _WIDTH)):
        low = F.min(name).over(workbook_window)
        high = F.max(name).over(workbook_window)
        center_cols[f"mid_{name}"] = low / 2 + high / 2
        scales.append((pixels - 2 * _MARGIN) / F.greatest(high - low, F.lit(2)))
    return locations.withColumns({**center_cols, "scale": F.least(*scales)})


def _map_x(longitude: Column) -> Column:
    return _WIDTH / 2 + (longitude - F.col("mid_longitude")) * F.col("scale")


def _map_y(latitude: Column) -> Column:
    return _HEIGHT / 2 - (latitude - F.col("mid_latitude")) * F.col("scale")


def _add_axis_bounds(timeline: DataFrame) -> DataFrame:
    workbook_window = Window.partitionBy("workbook_id")
    bounds = {
        "first_year": F.min(F.least("start_date", "planned_end")),
        "last_year": F.max("planned_end"),
    }
    return timeline.withColumns(
        {name: F.year(bound.over(workbook_window)) for name, bound in bounds.items()}
    )
