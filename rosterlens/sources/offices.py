"""Lookup table of offices and their colours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.schema import TABLE_SCHEMAS
from rosterlens.sources.tables import create_literal_df, read_table, table_path
from rosterlens.storage import exists

# Default programme offices and their map colours, used when the input has no offices table.
OFFICE_COLORS = {
    "BTO": "#94C155",
    "FEMP": "#185E25",
    "ITO": "#0C2E60",
    "SCEP": "#4FA6DC",
}


def default_offices(spark: SparkSession) -> DataFrame:
    """Return the default programme offices."""
    return create_literal_df(spark, OFFICE_COLORS.items(), TABLE_SCHEMAS["offices"])


def read_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``offices`` table from a data directory, falling back to the default offices if it is missing."""
    if exists(spark, table_path(data_dir, "offices")):
        return read_table(spark, data_dir, "offices")
    return default_offices(spark)
