"""Export every row of the sheet, unfiltered, as a JSON record for the dashboard to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import format_iso_timestamp, parse_iso_date
from rosterlens.functions.numbers import nan_to_null, parse_number
from rosterlens.schema import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    SHEET_HEADERS,
    conform_schema,
    is_string_column,
)
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.tables import create_literal_df, ensure_min_partitions
from rosterlens.storage import write_single_file


def write_json_records(
    sheet: DataFrame, outputs: PeriodOutputs, extra_columns: bool = False
) -> str:
    """Write one JSON line ``{"row_id": ..., "record": {...}}`` per row and return the output directory.

    Records are keyed by sheet header and include explicit nulls. Date columns keep only typed or ISO dates:
    free-form dates and text such as ``Pending`` become null. With ``extra_columns``, any additional columns
    of the sheet are appended under their original names.
    """
    sheet = conform_schema(sheet)
    records_df = ensure_min_partitions(sheet).select(
        "row_id", _record_struct(sheet, extra_columns).alias("record")
    )
    return outputs.write_files("records", records_df, "json", ignoreNullFields=False)


def write_json_array(
    sheet: DataFrame, outputs: PeriodOutputs, extra_columns: bool = False
) -> str:
    """Write the records in sheet order, without the ``row_id`` wrapper, as a single JSON array for the dashboard.

    Returns the file path. A rerun replaces the file only after the new one is fully written.
    """
    sheet, file_path = (
        conform_schema(sheet),
        f"{outputs.path('records_array')}/records.json",
    )
    first_row_ids = [
        row_id for [row_id] in sheet.select("row_id").orderBy("row_id").take(2)
    ]
    if len(set(first_row_ids) - {None}) < len(first_row_ids):
        raise ValueError(
            "row_id must be unique and never null, since it gives the order of the array"
        )

    separator = F.when(F.col("row_id").isin(first_row_ids[:1]), "").otherwise(",")
    line = F.concat(
        separator,
        F.to_json(_record_struct(sheet, extra_columns), {"ignoreNullFields": "false"}),
    ).alias("line")
    elements_df = ensure_min_partitions(sheet).select(
        F.lit(1).alias("section"), F.col("row_id").cast("long"), line
    )
    brackets_df = create_literal_df(
        sheet.sparkSession,
        [(0, 0, "["), (2, 0, "]")],
        "section int, row_id long, line string",
    )
    write_single_file(
        elements_df.union(brackets_df).orderBy("section", "row_id").select("line"),
        file_path,
    )
    return file_path


def _record_struct(sheet: DataFrame, extra_columns: bool) -> Column:
    extra_names = sheet.drop("row_id", *SHEET_HEADERS).columns if extra_columns else []
    known_fields = [
        _json_field(sheet, name).alias(header) for name, header in SHEET_HEADERS.items()
    ]
    return F.struct(
        *known_fields, *[F.col(f"`{name.replace('`', '``')}`") for name in extra_names]
    )


def _json_field(sheet: DataFrame, column_name: str) -> Column:
    column = F.col(column_name)
    is_string = is_string_column(sheet, column_name)
    if column_name in DATE_COLUMNS:
        return format_iso_timestamp(
            parse_iso_date(column) if is_string else column.cast("timestamp_ntz")
        )
    if column_name in NUMBER_COLUMNS and is_string:
        # Cast to variant so that the field can be a number in one record and a string in another.
        return F.coalesce(parse_number(column).cast("variant"), column.cast("variant"))
    return nan_to_null(column) if column_name in NUMBER_COLUMNS else column
