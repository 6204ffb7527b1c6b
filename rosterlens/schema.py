"""The roster's columns, the keys built from them, and the check that a sheet has what reports need."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Column names and the headers that they carry in row 1 of a roster sheet.
SHEET_HEADERS = {
    "office": "Office",
    "cohort_name": "Cohort Name",
    "coach": "Coach",
    "city": "City",
    "state": "State",
    "country": "COUNTRY",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "start_date": "Start",
    "planned_end": "Planned End Date",
    "actual_end": "Actual End Date",
    "implementation": "Implementation",
    "participants": "Participants",
    "recognition_date": "Date of Recognition",
    "completed": "Completed",
    "likelihood": "Likelihood of Recognition",
    "last_contact_date": "Date of last contact?",
    "anticipated_recognition_date": "Anticipated Recognition Date?",
    "site_name": "Site Name",
    "notes": "Notes",
}

SHEET_COLUMNS = tuple(SHEET_HEADERS)
OPTIONAL_COLUMNS = (
    "actual_end",
    "last_contact_date",
    "anticipated_recognition_date",
    "site_name",
    "notes",
)
REQUIRED_COLUMNS = tuple(name for name in SHEET_COLUMNS if name not in OPTIONAL_COLUMNS)

SCHEDULE_COLUMNS = ("start_date", "planned_end", "actual_end")
DATE_COLUMNS = (
    *SCHEDULE_COLUMNS,
    "recognition_date",
    "last_contact_date",
    "anticipated_recognition_date",
)
COORDINATES = ("latitude", "longitude")
NUMBER_COLUMNS = (*COORDINATES, "participants")

COHORT_KEYS = ("office", "cohort_name", "coach")
COMPLETED_COHORT_KEYS = (*COHORT_KEYS, "actual_end")
PLACE_KEYS = ("city", "state", "country")
LOCATION_KEYS = ("office", *PLACE_KEYS, *COORDINATES)

# The sheet has no site key and row numbers shift between its copies, so these names identify a site.
SITE_KEYS = ("office", "cohort_name", "site_name")

# Values of the implementation column and the track that each stands for.
TRACKS = {
    "Yes": "Implementation Track Sites",
    "No": "Training Only Sites",
    "Dropout": "Dropout Sites",
}

# The dashboard's site type filters and the implementation value that each keeps; None keeps all rows.
SITE_TYPES = {"all": None, "yes": "Yes", "no": "No"}

# What the batch report shows for a missing city or state.
UNKNOWN_PLACE = {"city": "Unknown City", "state": "Unknown State"}

# The types of a sheet with typed cells.
COLUMN_TYPES = {
    **dict.fromkeys(SHEET_COLUMNS, "string"),
    **dict.fromkeys(DATE_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
}

# The tables of a data folder that are read, or streamed, under a declared schema.
TABLE_SCHEMAS = {
    "sites": "row_id long, "
    + ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()),
    "site_records": "row_id long, record_json string",
    "workbooks": "workbook_id long, file_name string, downloaded_at timestamp_ntz, file_bytes binary",
    "snapshots": "snapshot_id long, announced_at timestamp_ntz",
    "report_requests": """
        request_id long, requested_at timestamp_ntz, start_arg string, end_arg string, site_type string,
        chosen_offices array<string>
    """,
    "offices": "office string, color string",
}


class MissingColumnsError(ValueError):
    """The input lacks columns that the job cannot do without."""


def is_string_column(table: DataFrame, name: str) -> bool:
    """Whether a column holds text rather than typed values."""
    return isinstance(table.schema[name].dataType, StringType)


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Fail before any work starts unless the table has every named column."""
    present = set(table.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def conform_schema(sheet: DataFrame) -> DataFrame:
    """Rename sheet headers to column names, check the required ones and add absent optional ones.

    ``row_id`` is required too: some results follow sheet order, which a DataFrame does not have.
    """
    headed = {
        header: name
        for name, header in SHEET_HEADERS.items()
        if header in sheet.columns
    }
    sheet = sheet.withColumnsRenamed(headed)
    require_columns(sheet, ("row_id", *REQUIRED_COLUMNS))
    absent = [name for name in OPTIONAL_COLUMNS if name not in sheet.columns]
    return sheet.withColumns(
        {name: F.lit(None).cast(COLUMN_TYPES[name]) for name in absent}
    )
