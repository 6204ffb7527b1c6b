"""One self-contained HTML page per workbook: heading, site map, cohort timeline and both tables.

A page is never built as a single string. Each line is a row, which Spark sorts per workbook and commits to
files like any other output.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.dates import format_iso_day, format_long_date, start_of_day
from rosterlens.functions.html import escape, table_row
from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.reports import charts
from rosterlens.reports.offices import lookup_office_style
from rosterlens.schema import LOCATION_KEYS
from rosterlens.sinks.csv_files import COMPLETED_HEADERS, SUMMARY_HEADERS
from rosterlens.sinks.periods import PeriodOutputs, read_file_per_workbook
from rosterlens.sources.tables import create_literal_df

_LOCATION_HEADERS = {
    **{name: name.capitalize() for name in LOCATION_KEYS},
    "site_count": "Sites",
}

# The text writer always uses the .txt extension. The CSV writer accepts any three-letter extension, and writes
# a single column verbatim as long as it contains no control characters.
_RAW_HTML_OPTIONS = {
    "extension": "htm",
    "sep": "\x01",
    "quote": "",
    "escapeQuotes": False,
}


def write_report_pages(
    report: Mapping[str, DataFrame], offices: DataFrame, outputs: PeriodOutputs
) -> None:
    """Write one file ``pages/period=<key>/workbook_id=<id>/*.htm`` per workbook, overwriting the period partition.

    ``report`` is the result of :func:`rosterlens.reports.runs.run_workbook_reports`.
    """
    lines = _fill_template(
        report["workbooks"], _build_template_slots(report, offices, outputs.period)
    )
    outputs.write_file_per_workbook(
        "pages", lines, ["line_no", "position"], ["html"], **_RAW_HTML_OPTIONS
    )


def write_single_page(
    tables: Mapping[str, DataFrame],
    file_name: str,
    offices: DataFrame,
    outputs: PeriodOutputs,
) -> None:
    """Write the page for a single workbook's four tables, using ``workbook_id`` 1."""
    report = {
        section: table.withColumn("workbook_id", F.lit(1).cast("long"))
        for section, table in tables.items()
    }
    report["workbooks"] = create_literal_df(
        offices.sparkSession, [(1, file_name)], "workbook_id long, file_name string"
    )
    write_report_pages(report, offices, outputs)


def read_report_pages(spark: SparkSession, outputs: PeriodOutputs) -> DataFrame:
    """Read a period's pages as ``workbook_id``, ``period`` and the full ``html``."""
    pages = read_file_per_workbook(spark, outputs.path("pages"))
    return pages.select(
        "workbook_id",
        F.lit(outputs.period.key).alias("period"),
        F.col("value").alias("html"),
    )


def _build_template_slots(
    report: Mapping[str, DataFrame], offices: DataFrame, period: Period
) -> dict[str, DataFrame]:
    """Build the HTML fragments for each ``$name`` placeholder in the template."""
    workbooks = report["workbooks"]
    locations = report["locations"]
    timeline = lookup_office_style(report["timeline"], offices)
    completed = report["completed"].withColumn(
        "actual_end", format_iso_day("actual_end")
    )
    period_dates = [
        format_long_date(start_of_day(day), padded=True)
        for day in (period.start, period.end)
    ]
    heading = F.format_string(
        "<p>%s: cohorts active between %s and %s</p>",
        escape("file_name"),
        *period_dates,
    )
    return {
        "heading": charts.to_html_fragments(workbooks, F.lit(0), heading),
        "legend": charts.render_legend(
            locations.unionByName(timeline, allowMissingColumns=True)
        ),
        "graticule": charts.render_map_graticule(locations),
        "markers": charts.render_map_markers(locations),
        "locations": _table(
            workbooks, locations, _LOCATION_HEADERS, charts.row_position(*LOCATION_KEYS)
        ),
        "years": charts.render_timeline_axis(timeline),
        "bars": charts.render_timeline_bars(timeline),
        "summary": _table(
            workbooks, report["summary"], SUMMARY_HEADERS, F.col("display_order")
        ),
        "completed": _table(
            workbooks, completed, COMPLETED_HEADERS, F.col("display_order")
        ),
    }


def _table(
    workbooks: DataFrame, df: DataFrame, headers: Mapping[str, str], position: Column
) -> DataFrame:
    header = F.lit(f"<tr><th>{'</th><th>'.join(headers.values())}</th></tr>")
    body = charts.to_html_fragments(df, position, table_row(headers))
    return charts.to_html_fragments(workbooks, F.lit(0), header).unionByName(body)


def _fill_template(workbooks: DataFrame, slots: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per line of each page, with the ``line_no`` of its source line in the template."""
    template = (
        files(__package__)
        .joinpath("page.html")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    lines = workbooks.select(
        "workbook_id", F.posexplode(F.lit(template)).alias("line_no", "html")
    )
    slot_dfs = [
        df.withColumn("line_no", F.lit(template.index(f"${name}")))
        for name, df in slots.items()
    ]
    return union_all([lines.filter(~F.col("html").startswith("$")), *slot_dfs])
