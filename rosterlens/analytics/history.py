"""History tables that preserve data overwritten by newer snapshots of the sheet.

Updates are incremental: they read the stored table and merge pending snapshots in batches.
They are idempotent, and late-arriving snapshots are applied in the correct order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import days_between
from rosterlens.operators.joins import union_all
from rosterlens.reports.measures import is_recognized
from rosterlens.reports.timeline import SPAN_COLUMNS, cohort_spans
from rosterlens.schema import COHORT_KEYS, SITE_KEYS
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sources.snapshots import COPIES_PER_PASS, Snapshots
from rosterlens.sources.tables import create_literal_df

REGISTER_SCHEMA = """
    office string, cohort_name string, site_name string, first_snapshot long, last_snapshot long,
    is_current boolean, coach string, implementation string, planned_end timestamp_ntz,
    recognition_date timestamp_ntz, likelihood string, first_recognized_snapshot long
"""
SPAN_HISTORY_SCHEMA = """
    office string, cohort_name string, coach string, version_no long, from_snapshot long, to_snapshot long,
    start_date timestamp_ntz, planned_end timestamp_ntz, slip_days long
"""

_REGISTER_COLUMNS = (
    "coach",
    "implementation",
    "planned_end",
    "recognition_date",
    "likelihood",
)

# Takes the stored rows, the complete snapshots and the pending snapshot ids; returns the merged rows.
_MergeFn = Callable[[DataFrame, Snapshots, Sequence[int]], DataFrame]


def update_site_register(snapshots: Snapshots, folder: str) -> DataFrame:
    """Upsert new snapshots into the register of all sites ever listed, and return the stored register.

    Each site has the values from the latest snapshot containing it, and is retained after deletion from the sheet.
    """
    return _merge_pending_snapshots(
        snapshots, f"{folder}/site_register", REGISTER_SCHEMA, _merge_register
    )


def update_span_history(snapshots: Snapshots, folder: str) -> DataFrame:
    """Merge new snapshots into the SCD Type 2 history of cohort spans, and return the stored history.

    A version is valid from ``from_snapshot`` (inclusive) to ``to_snapshot`` (exclusive), the first snapshot in which
    the span differs or the cohort is absent. ``slip_days`` is the change in planned end from the previous version.
    """
    return _merge_pending_snapshots(
        snapshots, f"{folder}/span_history", SPAN_HISTORY_SCHEMA, _merge_span_history
    )


def _merge_pending_snapshots(
    snapshots: Snapshots, path: str, schema: str, merge_fn: _MergeFn
) -> DataFrame:
    """Merge pending snapshots in batches, writing the table before committing the merged ids.

    After a crash between the two writes, the next run redoes the merge. The version number is the count of
    merged snapshots.
    """
    spark = snapshots.downloads.sparkSession
    table = VersionedTable(spark, f"{path}/rows", schema)
    commit_log = VersionedTable(spark, f"{path}/merged_snapshots", "ids array<long>")
    merged_ids = [
        snapshot_id for row in commit_log.read().collect() for snapshot_id in row.ids
    ]
    while pending := sorted(set(snapshots.ids) - set(merged_ids))[:COPIES_PER_PASS]:
        stored = table.read(before=len(merged_ids) + 1)
        merged_ids = sorted(merged_ids + pending)
        merged_df = merge_fn(
            stored, Snapshots(tuple(merged_ids), snapshots.downloads), pending
        )
        table.replace(merged_df.select(*stored.columns), version=len(merged_ids))
        commit_log.replace(
            create_literal_df(spark, [[merged_ids]], commit_log.schema),
            version=len(merged_ids),
        )
    return table.read()


def _merge_register(
    stored: DataFrame, snapshots: Snapshots, pending: Sequence[int]
) -> DataFrame:
    """Merge pending snapshots into the register, using each site's lowest ``row_id`` within a snapshot."""
    snapshot_col = F.col("snapshot_id")
    updates_df = snapshots.only(pending).rows.dropna(subset=SITE_KEYS)
    updates_df = updates_df.withColumns(
        {"first_snapshot": snapshot_col, "last_snapshot": snapshot_col}
    )

    ordering_key = F.struct("last_snapshot", -F.col("row_id"))
    snapshot_if_recognized = F.when(is_recognized(updates_df), snapshot_col)
    recognized_snapshots = [
        F.min_by(
            snapshot_if_recognized, F.when(snapshot_col == snapshot_id, F.col("row_id"))
        )
        for snapshot_id in pending
    ]
    return (
        union_all([stored, updates_df])
        .groupBy(*SITE_KEYS)
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
            F.max_by(F.struct(*_REGISTER_COLUMNS), ordering_key).alias("latest"),
            F.least(F.min("first_recognized_snapshot"), *recognized_snapshots).alias(
                "first_recognized_snapshot"
            ),
        )
        .withColumn("is_current", F.col("last_snapshot") == snapshots.ids[-1])
        .select("*", "latest.*")
    )


def _merge_span_history(
    stored: DataFrame, snapshots: Snapshots, pending: Sequence[int]
) -> DataFrame:
    """Truncate the history at the oldest pending snapshot and rebuild it from there.

    Adds one interval per snapshot, then merges adjacent intervals with the same span.
    """
    cutoff_id = min(pending)
    retained_df = stored.filter(F.col("from_snapshot") < cutoff_id).withColumn(
        "to_snapshot", F.least("to_snapshot", F.lit(cutoff_id))
    )
    recomputed_df = cohort_spans(
        snapshots.rows.filter(F.col("snapshot_id") >= cutoff_id), by=["snapshot_id"]
    ).select(
        *COHORT_KEYS,
        *SPAN_COLUMNS,
        F.col("snapshot_id").alias("from_snapshot"),
        snapshots.following().alias("to_snapshot"),
    )

    # Window partitions stay small: a cohort has at most one interval per snapshot, regardless of its site count.
    cohort_window = Window.partitionBy(*COHORT_KEYS).orderBy("from_snapshot")
    previous_interval = F.lag(
        F.struct(*SPAN_COLUMNS, F.col("to_snapshot").alias("from_snapshot"))
    ).over(cohort_window)
    is_new_version = ~previous_interval.eqNullSafe(
        F.struct(*SPAN_COLUMNS, "from_snapshot")
    )
    return (
        recomputed_df.unionByName(retained_df.select(*recomputed_df.columns))
        .withColumn("version_no", F.count_if(is_new_version).over(cohort_window))
        .groupBy(*COHORT_KEYS, "version_no", *SPAN_COLUMNS)
        .agg(
            F.min("from_snapshot").alias("from_snapshot"),
            F.max_by("to_snapshot", "from_snapshot").alias("to_snapshot"),
        )
        .withColumn(
            "slip_days",
            days_between(F.lag("planned_end").over(cohort_window), "planned_end"),
        )
    )
