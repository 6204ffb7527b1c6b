"""Helpers for building input tables from Python rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.schema import DATE_COLUMNS, NUMBER_COLUMNS, SHEET_COLUMNS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_RAW_FIELDS = {
    "row_id": _ID,
    **dict.fromkeys(SHEET_COLUMNS, _TEXT),
    "participants": pa.float64(),
}
_TYPED_FIELDS = {
    **_RAW_FIELDS,
    **dict.fromkeys(DATE_COLUMNS, _TIME),
    **dict.fromkeys(NUMBER_COLUMNS, pa.float64()),
}

SCHEMAS = {
    "sites": _TYPED_FIELDS,
    "sites_raw": _RAW_FIELDS,
    "site_records": {"row_id": _ID, "record_json": _TEXT},
    "workbooks": {
        "workbook_id": _ID,
        "file_name": _TEXT,
        "downloaded_at": _TIME,
        "file_bytes": pa.binary(),
    },
    "snapshot_sites": {"snapshot_id": _ID, **_TYPED_FIELDS},
    "snapshots": {"snapshot_id": _ID, "announced_at": _TIME},
    "report_requests": {
        "request_id": _ID,
        "requested_at": _TIME,
        "start_arg": _TEXT,
        "end_arg": _TEXT,
        "site_type": _TEXT,
        "chosen_offices": pa.list_(_TEXT),
    },
    "offices": {"office": _TEXT, "color": _TEXT},
}

OFFICES = [{"office": "BTO", "color": "#00AA00"}, {"office": "ITO", "color": "#0000AA"}]


def at(moment: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(moment)


def make_site(**overrides) -> dict:
    """Return an active implementation site that appears in every report, with the given fields overridden."""
    return {
        "office": "BTO",
        "cohort_name": "Alpha",
        "coach": "Ana",
        "city": "Denver",
        "state": "CO",
        "country": "USA",
        "latitude": 39.75,
        "longitude": -105.0,
        "start_date": at("2025-01-01"),
        "planned_end": at("2025-12-01"),
        "implementation": "Yes",
        "participants": 1.0,
        **overrides,
    }


def create_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the named schema. Missing fields are null; ``row_id`` defaults to the row number."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, pa.schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "sites"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    table = create_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def append_file(
    data_dir: Path, table_name: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Append one Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
