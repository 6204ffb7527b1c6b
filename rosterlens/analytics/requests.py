"""Batch-process a log of dashboard requests without scanning the sites once per request.

A request selects the sites of one type whose planned end is on or after its start date. Sites are
pre-aggregated once by type and day, so each request becomes a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import (
    format_long_date,
    latest_closed_quarter,
    parse_day_argument,
    period_key,
)
from rosterlens.operators.from_day import (
    index_totals_by_month,
    join_totals_as_of,
    reverse_cumulative_totals,
)
from rosterlens.operators.joins import join_lookup, union_all
from rosterlens.reports.locations import filter_plottable
from rosterlens.reports.measures import SUMMARY_MEASURES, aggregate_measures, sums
from rosterlens.reports.prepare import is_site_type
from rosterlens.reports.summary import format_interactive_summary
from rosterlens.schema import (
    COHORT_KEYS,
    COMPLETED_COHORT_KEYS,
    LOCATION_KEYS,
    SITE_TYPES,
)
from rosterlens.sources.snapshots import Snapshots
from rosterlens.storage import checkpoint

_VIEW_KEYS = ("period_start", "site_type")


def resolve_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate redelivered requests, validate their arguments and apply defaults.

    Omitted dates default to the latest closed quarter as of the request time. If a supplied date is malformed,
    ``is_valid`` is false and all resolved columns are null. ``requests`` may be a streaming DataFrame.
    """
    default_start, default_end = latest_closed_quarter("requested_at")
    start = F.col("period_start")
    end = F.col("period_end")
    site_type = F.when(
        F.col("site_type").isin(*SITE_TYPES), F.col("site_type")
    ).otherwise("all")
    deduplicated = requests.select(
        "request_id",
        *keep,
        _day_or_default("start_arg", default_start).alias("period_start"),
        _day_or_default("end_arg", default_end).alias("period_end"),
        site_type.alias("site_type"),
    ).dropDuplicates()

    is_valid = start.isNotNull() & end.isNotNull()
    resolved = {
        "period_start": start,
        "period_end": end,
        "period": period_key(start, end),
        "static_start": format_long_date(start, padded=True),
        "static_end": format_long_date(end, padded=True),
        "interactive_start": format_long_date(start, padded=False),
        "interactive_end": format_long_date(end, padded=False),
        "site_type": F.col("site_type"),
    }
    output_columns = [
        F.when(is_valid, value).alias(name) for name, value in resolved.items()
    ]
    return deduplicated.select(
        "request_id", *keep, is_valid.alias("is_valid"), *output_columns
    )


def cumulative_totals_by_filter(
    sites: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate measures per site type, key and ``from_day`` over the sites planned to end on or after that day."""
    return reverse_cumulative_totals(
        _aggregate_daily_measures(sites, keys, measures), ["site_type", *keys], measures
    )


def request_summaries(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the dashboard's office summary for each valid request, computing each distinct view only once."""
    valid_requests = checkpoint(_get_valid_requests(requests))
    views = valid_requests.select(*_VIEW_KEYS).distinct()
    index = index_totals_by_month(
        cumulative_totals_by_filter(sites, ["office"], SUMMARY_MEASURES),
        ["site_type", "office"],
    )
    summaries = format_interactive_summary(
        join_totals_as_of(views, index, ["site_type"], "period_start", "inner"), views
    )
    return join_lookup(valid_requests, summaries, _VIEW_KEYS).drop(*_VIEW_KEYS)


def request_view_counts(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the records, timeline bars, completed cohorts and map markers shown for each valid request.

    A bar, cohort or marker is visible up to the latest planned end among its sites. Counting it only on
    that day makes the distinct counts additive, like any other measure.
    """
    daily_count_dfs = [
        _aggregate_daily_measures(sites, [], ["site_count"]).withColumnRenamed(
            "site_count", "record_count"
        ),
        _count_groups(sites.dropna(subset="start_date"), COHORT_KEYS, "bar_count"),
        _count_groups(
            sites.dropna(subset="actual_end"), COMPLETED_COHORT_KEYS, "completed_rows"
        ),
        _count_groups(filter_plottable(sites), LOCATION_KEYS, "markers", by=["office"]),
    ]
    daily_counts = checkpoint(union_all(daily_count_dfs))
    count_cols = ("record_count", "bar_count", "completed_rows", "all_markers")
    daily_totals = (
        daily_counts.withColumnRenamed("markers", "all_markers")
        .groupBy("site_type", "from_day")
        .agg(*sums(count_cols))
    )

    request_counts = _look_up_daily_counts(
        _get_valid_requests(requests, keep=["chosen_offices"]),
        daily_totals,
        ["site_type"],
        count_cols,
    )
    request_offices = request_counts.withColumn(
        "office", F.explode_outer(F.array_distinct("chosen_offices"))
    )
    visible_markers = F.when(
        F.col("chosen_offices").isNull(), F.col("all_markers")
    ).otherwise(F.col("markers"))
    return (
        _look_up_daily_counts(
            request_offices,
            daily_counts.dropna(subset="markers"),
            ["site_type", "office"],
            ["markers"],
        )
        .groupBy("request_id", "record_count", "bar_count", "completed_rows")
        .agg(F.sum(visible_markers).alias("marker_count"))
    )


def replay_requests(
    requests: DataFrame, announcements: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return each valid request's counts from the snapshot published at request time and from the current one.

    The published snapshot is the highest id announced so far, so a late announcement of an older snapshot
    has no effect. Counts are null if no snapshot had been published yet.
    """
    snapshots = Snapshots.announced(announcements, downloads)
    keys = ["site_type", "snapshot_id"]
    measures = {"site_count": "sites", "recognized_sites": "recognized"}
    index = checkpoint(
        index_totals_by_month(
            cumulative_totals_by_filter(
                snapshots.rows, ["snapshot_id"], list(measures)
            ),
            keys,
        )
    )

    def add_counts(df: DataFrame, snapshot_id: Column, prefix: str) -> DataFrame:
        joined = join_totals_as_of(
            df.withColumn("snapshot_id", snapshot_id), index, keys, "period_start"
        )
        default_count = F.when(F.col("snapshot_id").isNotNull(), 0)
        counts = {
            f"{prefix}_{suffix}": F.coalesce(name, default_count)
            for name, suffix in measures.items()
        }
        return joined.withColumns(counts).drop(*measures)

    valid_requests = _get_valid_requests(requests, keep=["requested_at"])
    valid_requests = add_counts(
        valid_requests, F.lit(max(snapshots.ids, default=None)).cast("long"), "current"
    )
    valid_requests = add_counts(
        valid_requests,
        _snapshot_id_as_of(announcements, F.col("requested_at")),
        "shown",
    )
    return valid_requests.select(
        "request_id",
        "snapshot_id",
        "shown_sites",
        "shown_recognized",
        "current_sites",
        "current_recognized",
    )


def _day_or_default(arg_col: str, default: Column) -> Column:
    return F.when(F.col(arg_col).isNull(), default).otherwise(
        parse_day_argument(F.col(arg_col))
    )


def _get_valid_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return (
        resolve_requests(requests, keep)
        .filter("is_valid")
        .select("request_id", *keep, *_VIEW_KEYS)
    )


def _with_end_day(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("planned_end").isNotNull()).withColumn(
        "from_day", F.to_date("planned_end")
    )


def _aggregate_daily_measures(
    sites: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate measures per key and planned end date, counting each site under every ``site_type`` it matches."""
    matching_types = F.array(*[F.when(is_site_type(name), name) for name in SITE_TYPES])
    sites_by_type = (
        _with_end_day(sites)
        .withColumn("site_type", F.explode(matching_types))
        .dropna(subset="site_type")
    )
    return aggregate_measures(sites_by_type, ["site_type", *keys, "from_day"], measures)


def _count_groups(
    sites: DataFrame, group_keys: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count groups by site type and the date of their latest planned end."""
    latest_end_dates = [
        F.max(F.when(is_site_type(site_type), F.col("from_day"))).alias(site_type)
        for site_type in SITE_TYPES
    ]
    return (
        _with_end_day(sites)
        .groupBy(*group_keys)
        .agg(*latest_end_dates)
        .unpivot(list(by), list(SITE_TYPES), "site_type", "from_day")
        .dropna(subset="from_day")
        .groupBy("site_type", *by, "from_day")
        .agg(F.count("*").alias(output_col))
    )


def _look_up_daily_counts(
    requests: DataFrame,
    daily_counts: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    index = index_totals_by_month(
        reverse_cumulative_totals(daily_counts, keys, count_cols), keys
    )
    return join_totals_as_of(requests, index, keys, "period_start").fillna(
        0, list(count_cols)
    )


def _snapshot_id_as_of(announcements: DataFrame, timestamp: Column) -> Column:
    """Return the highest snapshot id announced as of ``timestamp``. Collects only one row per download."""
    first_announcements = (
        announcements.groupBy("snapshot_id")
        .agg(F.min("announced_at").cast("string"))
        .collect()
    )
    newest_first = [
        F.when(timestamp >= F.lit(announced_at).cast("timestamp_ntz"), snapshot_id)
        for snapshot_id, announced_at in sorted(first_announcements, reverse=True)
    ]
    return F.coalesce(*newest_first, F.lit(None)).cast("long")
