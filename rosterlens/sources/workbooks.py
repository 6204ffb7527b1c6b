"""Decode, validate and read rosters from .xlsx workbooks.

A downloads table has the columns ``workbook_id``, ``file_name``, ``downloaded_at`` and ``file_bytes``.
:func:`decode_workbooks` opens each file once, in the task that scanned it; the other functions here
are plain DataFrame transformations of its result.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.functions.dates import parse_iso_date, parse_us_date
from rosterlens.schema import (
    DATE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEDULE_COLUMNS,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    MissingColumnsError,
)
from rosterlens.session import register_pickle_by_value
from rosterlens.sources import xlsx
from rosterlens.sources.tables import read_table, ensure_min_partitions, table_path
from rosterlens.storage import checkpoint, exists, list_scan_files

register_pickle_by_value(xlsx.__name__)

DOWNLOAD_COLUMNS = ("workbook_id", "file_name", "downloaded_at")

# Cell values treated as null. These match the default missing-value markers of pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``workbooks`` table from a data directory, falling back to the .xlsx files at the path."""
    if exists(spark, table_path(path, "workbooks")):
        return read_table(spark, path, "workbooks")
    return read_workbook_files(spark, path)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an .xlsx file, or a directory of them, as a downloads table. ``workbook_id`` is a hash of the file path."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    scanned = files.select(
        F.col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )
    # The scan skips zero-byte files. Add them back so that failed downloads are reported.
    listed = list_scan_files(files).withColumn(
        "uri", F.regexp_replace("uri", "^file:///", "file:/")
    )
    skipped = listed.join(scanned.select("uri"), "uri", "left_anti")
    escaped_name = F.replace(
        F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return scanned.unionByName(skipped, allowMissingColumns=True).select(
        F.xxhash64("uri").alias("workbook_id"),
        F.url_decode(escaped_name).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("downloaded_at"),
        F.col("content").alias("file_bytes"),
    )


def decode_workbooks(
    downloads: DataFrame, columns: Collection[str] = SHEET_COLUMNS
) -> DataFrame:
    """Decode the first sheet of each workbook into one row per sheet row, starting with the header row.

    ``cells`` holds the string values of the known columns. ``kinds`` has a one-letter type code per cell, and
    ``column_kinds`` one per column. Data rows are populated only for the given columns. If ``columns`` is empty, the
    whole sheet is still read, but only its header row is returned.
    """
    decode = partial(
        xlsx.known_columns,
        headers=_to_sheet_headers(SHEET_COLUMNS),
        required=_to_sheet_headers(REQUIRED_COLUMNS),
        wanted={header for name, header in SHEET_HEADERS.items() if name in columns},
        missing_markers=set(MISSING_MARKERS),
    )
    return _decode_downloads(downloads, decode, "last_row long, column_kinds string")


def decode_all_columns(downloads: DataFrame) -> DataFrame:
    """Like :func:`decode_workbooks`, but return every column in the sheet, with unique column ``names``.

    Missing-value markers become null.
    """
    return _decode_downloads(
        downloads, xlsx.all_columns, "names array<string>"
    ).withColumn("cells", _nullify_missing_markers())


def check_workbooks(decoded: DataFrame) -> DataFrame:
    """Return each workbook's status (``ok``, ``missing_columns`` or ``unreadable``), missing headers and row count."""

    def find_missing_headers(names: Sequence[str]) -> Column:
        return F.array_except(F.lit(sorted(_to_sheet_headers(names))), "cells")

    missing_required = find_missing_headers(REQUIRED_COLUMNS)
    status = (
        F.when(F.col("cells").isNull(), "unreadable")
        .when(F.size(missing_required) > 0, "missing_columns")
        .otherwise("ok")
    )
    return decoded.where(F.col("sheet_row") == 1).select(
        *DOWNLOAD_COLUMNS,
        status.alias("status"),
        missing_required.alias("missing_required"),
        find_missing_headers(OPTIONAL_COLUMNS).alias("missing_optional"),
        (F.col("last_row") - 1).alias("data_rows"),
    )


def get_valid_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the workbooks that are readable and have every required header."""
    return (
        check_workbooks(decoded)
        .where(F.col("status") == "ok")
        .select(*DOWNLOAD_COLUMNS)
    )


def rejected_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the reason in ``status``."""
    return check_workbooks(decoded).where(F.col("status") != "ok")


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the raw site table: the data rows of all valid workbooks, with their source file and row number."""
    return _extract_data_rows(decoded).select(
        "workbook_id", "file_name", "sheet_row", *SHEET_COLUMNS
    )


def parse_sheet_dates(decoded: DataFrame) -> DataFrame:
    """Return the rows of valid workbooks with ``row_id`` and typed schedule dates, as used by the batch report.

    A column containing only date cells is used as is. A column with any other values is treated as text,
    and only its manually entered date strings are parsed.
    """

    def parse_date_column(name: str) -> Column:
        return F.when(_has_mixed_types(name), parse_us_date(F.col(name))).otherwise(
            parse_iso_date(F.col(name))
        )

    rows = _extract_data_rows(decoded).withColumnRenamed("sheet_row", "row_id")
    return rows.withColumns(
        {name: parse_date_column(name) for name in SCHEDULE_COLUMNS}
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a single .xlsx file as a raw sheet, parsing the date columns that contain only date cells.

    Unlike a multi-file scan, this raises if the file is unreadable or lacks a required header.
    """
    decoded = checkpoint(decode_workbooks(read_workbook_files(spark, path)))
    if rejected := rejected_workbooks(decoded).first():
        if rejected.missing_required:
            raise MissingColumnsError(
                f"{path} lacks required columns: {', '.join(rejected.missing_required)}"
            )
        raise ValueError(f"{path} is not a readable workbook")
    rows = _extract_data_rows(decoded)
    is_mixed = rows.select(
        *[F.bool_or(_has_mixed_types(name)).alias(name) for name in DATE_COLUMNS]
    ).first()
    typed_df = rows.withColumns(
        {
            name: parse_iso_date(F.col(name))
            for name in DATE_COLUMNS
            if not is_mixed[name]
        }
    )
    return typed_df.select(F.col("sheet_row").alias("row_id"), *SHEET_COLUMNS)


def _decode_downloads(
    downloads: DataFrame, decode: Callable, sheet_fields: str
) -> DataFrame:
    fields = StructType.fromDDL(
        f"sheet_row long, {sheet_fields}, kinds string, cells array<string>"
    )
    schema = StructType([*downloads.select(*DOWNLOAD_COLUMNS).schema, *fields])
    decode_batches = partial(
        xlsx.decode_batches, decode=decode, fields=to_arrow_schema(fields)
    )
    return ensure_min_partitions(
        downloads.select(*DOWNLOAD_COLUMNS, "file_bytes")
    ).mapInArrow(decode_batches, schema)


def _extract_data_rows(decoded: DataFrame) -> DataFrame:
    """Return the data rows with ``cells`` expanded into named columns, all strings except ``participants``."""
    values = F.col("_values")
    columns = {name: values[index] for index, name in enumerate(SHEET_COLUMNS)}
    columns["participants"] = F.when(
        _cell_kind("participants") == xlsx.NUMBER,
        columns["participants"].try_cast("double"),
    )
    data_rows = decoded.where(F.col("sheet_row") > 1)
    return (
        data_rows.withColumn("_values", _nullify_missing_markers())
        .withColumns(columns)
        .drop("_values", "cells")
    )


def _nullify_missing_markers() -> Column:
    return F.transform("cells", lambda text: F.when(~text.isin(*MISSING_MARKERS), text))


def _has_mixed_types(name: str) -> Column:
    """Check whether a date column contains a non-date value anywhere in its sheet."""
    return _cell_kind(name, "column_kinds") != xlsx.DATE


def _cell_kind(name: str, kinds_column: str = "kinds") -> Column:
    return F.substring(kinds_column, SHEET_COLUMNS.index(name) + 1, 1)


def _to_sheet_headers(names: Sequence[str]) -> list[str]:
    return [SHEET_HEADERS[name] for name in names]
