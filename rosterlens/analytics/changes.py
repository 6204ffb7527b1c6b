"""Change detection between consecutive complete snapshots of the sheet.

Snapshots are compared without a self-join: a single aggregation computes each key's state in every snapshot,
and consecutive states are then paired within the row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.hashing import row_hash
from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.reports.measures import categorize_implementation, aggregate_measures
from rosterlens.reports.prepare import coerce_numbers, filter_active
from rosterlens.schema import SHEET_COLUMNS, SITE_KEYS, TRACKS
from rosterlens.sources.snapshots import COPIES_PER_PASS, Snapshots


def summary_by_snapshot(snapshots: Snapshots, period: Period) -> DataFrame:
    """Return active site counts per office and snapshot, with deltas from the previous snapshot.

    An office that disappears is reported once with zero counts. Deltas are null for the first snapshot.
    """
    delta_names = {
        "site_count": "site_change",
        "implementation_sites": "implementation_change",
        "dropout_sites": "dropout_change",
        "recognized_sites": "recognized_change",
    }
    active_df = filter_active(snapshots.rows, period.start).dropna(subset="office")
    counts_df = aggregate_measures(active_df, ["snapshot_id", "office"], delta_names)
    pairs_df = compare_snapshots(
        counts_df,
        snapshots.ids,
        ["office"],
        lambda in_snapshot: F.max(F.when(in_snapshot, F.struct(*delta_names))),
    )

    def get_count(state_col: str, name: str) -> Column:
        return F.coalesce(f"{state_col}.{name}", F.lit(0))

    return pairs_df.select(
        "snapshot_id",
        "office",
        *[get_count("now", name).alias(name) for name in delta_names],
        *[
            F.when(
                _has_previous_snapshot(snapshots),
                get_count("now", name) - get_count("before", name),
            ).alias(delta_name)
            for name, delta_name in delta_names.items()
        ],
    )


def count_row_changes(snapshots: Snapshots) -> DataFrame:
    """Count kept, added and removed rows per snapshot and changed cohort name, comparing full rows as multisets.

    An update counts as one removal and one addition; row order is ignored. All rows in the first snapshot
    count as added.
    """
    hash_cols = row_hash(SHEET_COLUMNS)
    hashed_df = coerce_numbers(snapshots.rows).withColumns(hash_cols)
    return (
        compare_snapshots(
            hashed_df,
            snapshots.ids,
            ["office", "cohort_name", *hash_cols],
            lambda in_snapshot: F.sum(F.when(in_snapshot, 1)),
        )
        .fillna(0, ["now", "before"])
        .groupBy("snapshot_id", "office", "cohort_name")
        .agg(*row_change_aggregates())
        .filter(F.col("added_rows") + F.col("removed_rows") > 0)
    )


def row_change_aggregates() -> list[Column]:
    """Return aggregates for kept, added and removed rows, based on the ``now`` and ``before`` occurrence counts."""
    unchanged_count = F.least("now", "before")
    return [
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(F.col("now") - unchanged_count).alias("added_rows"),
        F.sum(F.col("before") - unchanged_count).alias("removed_rows"),
    ]


def track_transitions(snapshots: Snapshots) -> DataFrame:
    """Count sites per snapshot, office and track transition, using ``Absent`` for added or removed sites.

    If a site is duplicated within a snapshot, the row with the lowest ``row_id`` is used.
    """
    # Encode tracks as integers so Spark uses hash aggregation; strings would force sort-based aggregation.
    tracks = F.lit([*TRACKS.values(), "Other"])
    track_index = F.array_position(
        tracks, F.coalesce(categorize_implementation(), F.lit("Other"))
    ).cast("int")

    def decode_track(state_col: str) -> Column:
        return F.coalesce(F.try_element_at(tracks, state_col), F.lit("Absent"))

    valid_df = snapshots.rows.dropna(subset=SITE_KEYS)
    return (
        compare_snapshots(
            valid_df,
            snapshots.ids,
            SITE_KEYS,
            lambda in_snapshot: F.min_by(
                track_index, F.when(in_snapshot, F.col("row_id"))
            ),
        )
        .filter(_has_previous_snapshot(snapshots))
        .groupBy(
            "snapshot_id",
            "office",
            decode_track("before").alias("from_track"),
            decode_track("now").alias("to_track"),
        )
        .agg(F.count("*").alias("site_count"))
    )


def compare_snapshots(
    df: DataFrame,
    ids: Sequence[int],
    keys: Sequence[str],
    state: Callable[[Column], Column],
) -> DataFrame:
    """Return the current (``now``) and previous (``before``) state per key and ``snapshot_id``, if either exists.

    ``state`` takes a predicate matching the rows of one snapshot and returns an aggregate over those rows.
    The aggregate must be null when no rows match.
    """

    def compare_batch(start: int) -> DataFrame:
        batch_ids = [
            ids[start - 1] if start else None,
            *ids[start : start + COPIES_PER_PASS],
        ]
        states = F.array(
            *[state(F.col("snapshot_id") == snapshot_id) for snapshot_id in batch_ids]
        )
        exploded_ids = F.posexplode(F.lit(batch_ids[1:]).cast("array<long>")).alias(
            "step", "snapshot_id"
        )
        return (
            df.filter(F.col("snapshot_id").isin(batch_ids[0 if start else 1 :]))
            .groupBy(*keys)
            .agg(states.alias("states"))
            .select("*", exploded_ids)
            .withColumns(
                {
                    "before": F.get("states", "step"),
                    "now": F.get("states", F.col("step") + 1),
                }
            )
            .select("snapshot_id", *keys, "before", "now")
        )

    pairs_df = union_all(
        map(compare_batch, range(0, max(len(ids), 1), COPIES_PER_PASS))
    )
    return pairs_df.dropna(how="all", subset=["before", "now"])


def _has_previous_snapshot(snapshots: Snapshots) -> Column:
    return F.col("snapshot_id").isin(list(snapshots.ids[1:]))
