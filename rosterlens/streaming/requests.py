"""Compute responses to a stream of dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.analytics.requests import cumulative_totals_by_filter, resolve_requests
from rosterlens.operators.from_day import index_totals_by_month, join_totals_as_of
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.storage import measured
from rosterlens.streaming.jobs import StreamJob

_HEADLINE_MEASURES = (
    "site_count",
    "implementation_sites",
    "recognized_sites",
    "total_participants",
)


def request_totals_job(
    requests_df: DataFrame, sites_df: DataFrame, folder: str
) -> StreamJob:
    """Create a job that stores the headline totals for each request's filters once, even if it is late or redelivered.

    Sites are read at job creation and pre-aggregated into totals per site type and day, which all batches share. The
    query is stateless: requests are deduplicated against the stored responses.
    """
    index_df = measured(
        index_totals_by_month(
            cumulative_totals_by_filter(sites_df, [], _HEADLINE_MEASURES), ["site_type"]
        )
    )

    def compute_responses(batch_df: DataFrame) -> DataFrame:
        resolved_df = resolve_requests(batch_df).select(
            "request_id", "is_valid", "period_start", "site_type"
        )
        default_total = F.when(F.col("is_valid"), 0)
        responses_df = join_totals_as_of(
            resolved_df, index_df, ["site_type"], "period_start"
        ).withColumns(
            {name: F.coalesce(name, default_total) for name in _HEADLINE_MEASURES}
        )
        return responses_df.withColumnRenamed("site_count", "record_count")

    table = VersionedTable(
        requests_df.sparkSession,
        f"{folder}/table",
        compute_responses(requests_df).schema,
        ["request_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_df = table.read(before=batch_id, only=batch_df.select("request_id"))
        table.upsert(
            compute_responses(batch_df.join(processed_df, "request_id", "left_anti")),
            batch_id,
        )

    return StreamJob(requests_df, folder, process_batch, table.read)
