"""Export workbooks as JSON records with all source columns, including those outside the report schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.dates import start_of_day, span_duration
from rosterlens.functions.numbers import parse_number
from rosterlens.schema import DATE_COLUMNS, SHEET_HEADERS
from rosterlens.sinks.partitions import overwrite_partition, overwrite_table
from rosterlens.sources import xlsx
from rosterlens.sources.workbooks import DOWNLOAD_COLUMNS, decode_all_columns
from rosterlens.storage import cached


def write_workbook_records(downloads_df: DataFrame, folder: str) -> str:
    """Write one JSON line ``{"workbook_id": ..., "sheet_row": ..., "record": {...}}`` per row and return the directory.

    Fields follow the sheet's column order and include explicit nulls. Any previous export is overwritten.
    Unreadable downloads are recorded in ``<folder>/unreadable_workbooks``.
    """
    with cached(decode_all_columns(downloads_df)) as decoded_df:
        unreadable_df = decoded_df.filter(F.col("names").isNull()).select(
            *DOWNLOAD_COLUMNS, F.lit("unreadable").alias("status")
        )
        overwrite_table(unreadable_df, f"{folder}/unreadable_workbooks")
        record = F.map_from_arrays("names", F.transform("cells", _cell_to_json)).alias(
            "record"
        )
        records_df = decoded_df.filter(F.col("sheet_row") > 1).select(
            "workbook_id", "sheet_row", record
        )
        return overwrite_partition(
            records_df, f"{folder}/workbook_records", "copy", "current", "json"
        )


def read_workbook_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported records as one row per field, with the value in ``text_value`` or ``number_value``."""
    records_df = spark.read.json(
        path,
        "workbook_id long, sheet_row long, record map<string,variant>",
        mode="FAILFAST",
    )
    fields_df = records_df.select(
        "workbook_id",
        "sheet_row",
        F.posexplode("record").alias("place", "member", "value"),
    )
    is_text = F.schema_of_variant("value").isin("STRING", "BOOLEAN")
    return fields_df.select(
        "workbook_id",
        "sheet_row",
        (F.col("place") + 1).alias("column_no"),
        "member",
        F.when(is_text, F.col("value").cast("string")).alias("text_value"),
        F.when(~is_text, F.col("value").cast("double")).alias("number_value"),
    )


def _cell_to_json(text: Column, place: Column) -> Column:
    """Convert a cell to a JSON value. Date columns keep only date-typed cells; dates elsewhere become epoch millis."""
    cell_type = F.substring("kinds", place + 1, F.lit(1))
    is_date_header = F.col("names")[place].isin(
        [SHEET_HEADERS[name] for name in DATE_COLUMNS]
    )
    epoch_millis = span_duration(
        start_of_day(date(1970, 1, 1)), text.try_cast("timestamp_ntz")
    )
    number = parse_number(text)
    return (
        F.when(is_date_header, F.when(cell_type == xlsx.DATE, text).cast("variant"))
        .when(cell_type == xlsx.DATE, epoch_millis.cast("variant"))
        .when(
            cell_type == xlsx.NUMBER,
            F.coalesce(text.try_cast("long").cast("variant"), number.cast("variant")),
        )
        .when(cell_type == xlsx.BOOLEAN, (text == "TRUE").cast("variant"))
        .otherwise(text.cast("variant"))
    )
