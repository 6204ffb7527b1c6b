"""Incrementally update the dashboard's office summary from a stream of JSON records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.reports.measures import SUMMARY_MEASURES, sums
from rosterlens.reports.prepare import filter_active
from rosterlens.reports.summary import (
    INTERACTIVE_SCHEMA,
    SUMMARY_COLUMNS,
    office_measures,
    format_interactive_summary,
)
from rosterlens.sinks.partitions import overwrite_partition
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sources.json_records import (
    parse_records,
    records_to_sites,
    rejected_records,
)
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import cached
from rosterlens.streaming.jobs import StreamJob


def record_summary_job(
    records_df: DataFrame, period_start: date, folder: str
) -> StreamJob:
    """Create a job that maintains the summary and quarantines malformed records in ``<folder>/rejected_records``.

    The published summary also serves as the job's state: each batch adds its measures to the previous version.
    """
    summary_table = VersionedTable(
        records_df.sparkSession, f"{folder}/table", INTERACTIVE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_records(batch_df, SUMMARY_COLUMNS)) as parsed_df:
            overwrite_partition(
                rejected_records(parsed_df),
                f"{folder}/rejected_records",
                "batch",
                batch_id,
            )
            delta_df = office_measures(
                filter_active(records_to_sites(parsed_df), period_start)
            )
            previous_df = (
                summary_table.read(before=batch_id)
                .filter(~F.col("is_total"))
                .select(*delta_df.columns)
            )
            measures_df = (
                delta_df.unionByName(previous_df)
                .groupBy("office")
                .agg(*sums(SUMMARY_MEASURES))
            )
            summary_table.replace(format_interactive_summary(measures_df), batch_id)

    empty_summary_df = format_interactive_summary(
        create_literal_df(records_df.sparkSession, [], INTERACTIVE_SCHEMA)
    )
    return StreamJob(
        records_df,
        folder,
        process_batch,
        lambda: summary_table.read_or(empty_summary_df),
    )
