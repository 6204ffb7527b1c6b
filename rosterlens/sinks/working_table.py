"""Maintain the working site table, which stores the latest complete snapshot of the sheet for reports to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.numbers import nan_to_null
from rosterlens.schema import NUMBER_COLUMNS, SHEET_COLUMNS, conform_schema
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sources.snapshots import Snapshots
from rosterlens.sources.tables import WORKING_TABLE


def replace_working_table(snapshots: Snapshots, folder: str) -> DataFrame:
    """Overwrite ``<folder>/working_sites`` with the latest complete snapshot and read it back.

    The schema is validated first, and the existing data is replaced only after the new data is fully written.
    """
    snapshot_df = conform_schema(snapshots.newest().rows).select(
        "snapshot_id", "row_id", *SHEET_COLUMNS
    )
    return write_working_table(
        snapshot_df.withColumns({name: nan_to_null(name) for name in NUMBER_COLUMNS}),
        folder,
    )


def write_working_table(sites_df: DataFrame, folder: str) -> DataFrame:
    """Write typed site rows as the working table, so that the named queries can use ``folder`` as their data folder.

    Files are range-partitioned by ``planned_end_day``, so a report skips the sites that ended before its period.
    Including ``row_id`` in the partitioning key spreads a skewed day across several files.
    """
    sort_columns = ["planned_end_day", "row_id"]
    partitioned_df = sites_df.withColumn(
        "planned_end_day", F.to_date("planned_end")
    ).repartitionByRange(*sort_columns)
    return overwrite_table(
        partitioned_df.sortWithinPartitions(*sort_columns), f"{folder}/{WORKING_TABLE}"
    )
