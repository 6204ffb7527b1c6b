"""Read JSON site records: one object per site, keyed by the sheet headers."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_iso_date
from rosterlens.functions.numbers import parse_number
from rosterlens.schema import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    TABLE_SCHEMAS,
)
from rosterlens.sources.json_arrays import read_array_elements
from rosterlens.sources.tables import ensure_min_partitions

# Starting at the end of the previous match, skip strings and punctuation and capture the next numeric value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_records(
    records: DataFrame, columns: Collection[str] = SHEET_COLUMNS
) -> DataFrame:
    """Parse ``record_json`` into ``record``, which is null unless the text is exactly one JSON object.

    ``record`` has a string field for each of the given columns. ``record_json`` is kept only for rejected records.
    Spark's parser also rejects records nested about a thousand levels deep.
    """
    # Generate a random sentinel per query so that it can't collide with record contents.
    sentinel = f"m{uuid.uuid4().hex}"
    # from_json would convert numbers to doubles. Quote them with a sentinel prefix to preserve their exact text.
    quoted_json = F.regexp_replace(
        "record_json", _NEXT_NUMBER_PATTERN, f'$1"{sentinel}$2"'
    )
    # from_json also ignores trailing content after a complete value. An envelope turns that into a parse failure.
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), quoted_json, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    headers = [header for name, header in SHEET_HEADERS.items() if name in columns]
    schema = f"{sentinel} array<struct<{_string_fields_schema(headers)}, {sentinel}: boolean>>, damaged string"
    # Parse inside a generator so that it runs once per row. A projection would be re-evaluated in every filter.
    parsed = ensure_min_partitions(records).select(
        "*", F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    parsed = parsed.withColumnRenamed(sentinel, "items")

    def extract_field(header: str) -> Column:
        text = F.get("items", 0)[header]
        restored = F.regexp_replace(text, f'^{sentinel}|"{sentinel}([^"]*)"', "$1")
        return F.when(text.contains(sentinel), restored).otherwise(text).alias(header)

    is_well_formed = (
        F.col("damaged").isNull() & (F.size("items") == 2) & F.get("items", 1)[sentinel]
    )
    is_object = (is_well_formed & F.get("items", 0).isNotNull()).eqNullSafe(True)
    record = F.when(is_object, F.struct(*map(extract_field, headers)))
    rejected_text = F.when(~is_object, F.col("record_json"))
    return parsed.select(
        "row_id", record.alias("record"), rejected_text.alias("record_json")
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the ``row_id`` and raw JSON of records that are null, empty, truncated or not an object."""
    return parsed.filter(F.col("record").isNull()).select("row_id", "record_json")


def records_to_sites(parsed: DataFrame) -> DataFrame:
    """Convert the valid records to a typed site table. Unparseable dates and numbers become null."""
    parsers = {
        **dict.fromkeys(DATE_COLUMNS, parse_iso_date),
        **dict.fromkeys(NUMBER_COLUMNS, parse_number),
    }
    headers = parsed.schema["record"].dataType.names
    fields = {
        name: F.col(f"record.`{header}`")
        for name, header in SHEET_HEADERS.items()
        if header in headers
    }
    typed_columns = [
        (parsers[name](text) if name in parsers else text).alias(name)
        for name, text in fields.items()
    ]
    return parsed.filter(F.col("record").isNotNull()).select("row_id", *typed_columns)


def read_dashboard_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed site table from a ``.parquet`` table of records, a ``.json`` array of records, or an export."""
    if path.endswith(".parquet"):
        return records_to_sites(
            parse_records(
                spark.read.schema(TABLE_SCHEMAS["site_records"]).parquet(path)
            )
        )
    if path.endswith(".json"):
        return records_to_sites(parse_records(read_array_records(spark, path)))
    return read_exported_sites(spark, path)


def read_array_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the elements of a JSON array file as ``record_json``, with a 1-based ``row_id``."""
    return read_array_elements(spark, path).toDF("row_id", "record_json")


def read_exported_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`rosterlens.sinks.json_records.write_json_records` as a typed site table."""
    schema = (
        f"row_id long, record struct<{_string_fields_schema(SHEET_HEADERS.values())}>"
    )
    return records_to_sites(spark.read.schema(schema).json(path, mode="FAILFAST"))


def read_exported_raw_records(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read an export as ``row_id``, raw ``record_json``, the given columns as strings and a ``null_members`` count."""
    raw_df = spark.read.schema("row_id long, record string").json(path, mode="FAILFAST")
    members = F.col("members")
    return raw_df.withColumn(
        "members", F.from_json("record", "map<string,string>")
    ).select(
        "row_id",
        F.col("record").alias("record_json"),
        *[members[SHEET_HEADERS[name]].alias(name) for name in columns],
        F.size(F.filter(F.map_values(members), F.isnull)).alias("null_members"),
    )


def _string_fields_schema(headers: Iterable[str]) -> str:
    """Build an all-string DDL schema. Fields are cast later so that one bad value doesn't reject the whole record."""
    return ", ".join(f"`{header}`: string" for header in headers)
