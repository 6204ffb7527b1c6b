"""Quarterly programme metrics.

A site can contribute to many quarters. Sites are pre-aggregated, so only the subtotals are exploded
into one row per quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import (
    start_of_day,
    period_key,
    quarter_end,
    quarter_start,
    quarters_between,
)
from rosterlens.functions.numbers import clamp
from rosterlens.operators.frequencies import count_values
from rosterlens.period import Period
from rosterlens.reports.measures import (
    SUMMARY_MEASURES,
    is_completed,
    aggregate_measures,
    sums,
)
from rosterlens.reports.prepare import filter_active
from rosterlens.reports.summary import office_measures, format_static_summary
from rosterlens.schema import COHORT_KEYS
from rosterlens.sinks.partitions import overwrite_partitions
from rosterlens.sinks.periods import read_all_periods
from rosterlens.sources.tables import create_literal_df

# Sets of quarters are encoded as bitmasks, with one long per block of this many quarters.
_QUARTERS_PER_BITMASK = 62


def quarter_summaries(sites: DataFrame, programme: Period) -> DataFrame:
    """Compute the batch report's office summary for every quarter of the programme in a single scan."""
    period = period_key("quarter_start", quarter_end("quarter_start")).alias("period")
    measures = (
        office_measures(_filter_reported_sites(sites, programme), by=["last_quarter"])
        .withColumn("quarter_start", _explode_reporting_quarters(programme))
        .groupBy(period, "office")
        .agg(*sums(SUMMARY_MEASURES))
    )
    period_rows = [[quarter.key] for quarter in programme.quarters()]
    return format_static_summary(
        measures, create_literal_df(sites.sparkSession, period_rows, "period string")
    )


def backfill_summaries(sites: DataFrame, programme: Period, folder: str) -> DataFrame:
    """Write :func:`quarter_summaries` to the report's summary table and return the backfilled periods' rows."""
    overwrite_partitions(
        quarter_summaries(sites, programme), f"{folder}/summary", "period"
    )
    period_keys = [quarter.key for quarter in programme.quarters()]
    return read_all_periods(sites.sparkSession, folder, "summary").filter(
        F.col("period").isin(period_keys)
    )


def running_by_quarter(sites: DataFrame, programme: Period) -> DataFrame:
    """Count the sites and cohorts running in each quarter, alongside the reported count, which includes later starts.

    The quarters in which a site runs are encoded as one bitmask per block. A cohort's bitmask is the bitwise OR
    of its sites' bitmasks, so cohorts can be counted without exploding them into one row per quarter.
    """

    def quarter_index(date_col: str) -> Column:
        return quarters_between(start_of_day(programme.start), date_col)

    def block_index(date_col: str) -> Column:
        return F.floor(quarter_index(date_col) / _QUARTERS_PER_BITMASK).cast("int")

    def quarter_bit(date_col: str, offset: int = 0) -> Column:
        position = clamp(
            quarter_index(date_col) + offset - _QUARTERS_PER_BITMASK * F.col("block"),
            0,
            _QUARTERS_PER_BITMASK,
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    range_mask = F.greatest(
        quarter_bit("last_quarter", offset=1) - quarter_bit("start_date"), F.lit(0)
    )
    running_mask = F.when(F.col("start_date") <= F.col("planned_end"), range_mask)
    reported_sites = (
        _filter_reported_sites(sites, programme)
        .dropna(subset="office")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), block_index("last_quarter")))
        )
        .withColumn("runs_in", running_mask)
    )
    cohorts = (
        reported_sites.dropna(subset=COHORT_KEYS)
        .groupBy(*COHORT_KEYS, "block")
        .agg(
            F.max("last_quarter").alias("last_quarter"),
            F.bit_or("runs_in").alias("runs_in"),
        )
    )

    def sum_if_running(name: str) -> Column:
        return F.sum(
            F.when(
                F.col("runs_in").bitwiseAND(quarter_bit("quarter_start")) != 0,
                F.col(name),
            )
        )

    group_keys = ["office", "last_quarter", "block", "runs_in"]
    return (
        aggregate_measures(
            reported_sites, group_keys, ["site_count", "total_participants"]
        )
        .unionByName(count_values(cohorts, *group_keys), allowMissingColumns=True)
        .withColumn("quarter_start", _explode_reporting_quarters(programme))
        .filter(block_index("quarter_start") == F.col("block"))
        .groupBy("quarter_start", "office")
        .agg(
            F.sum("site_count").alias("reported_sites"),
            sum_if_running("site_count").alias("running_sites"),
            sum_if_running("row_count").alias("running_cohorts"),
            sum_if_running("total_participants").alias("running_participants"),
        )
        .fillna(0)
    )


def quarterly_enrolments(sites: DataFrame) -> DataFrame:
    """Count sites and participants per office and start quarter. ``sites`` may be a streaming DataFrame."""
    return aggregate_measures(
        sites.dropna(subset=["office", "start_date"]),
        ["office", quarter_start("start_date").alias("quarter_start")],
        ["site_count", "implementation_sites", "total_participants"],
    )


def enrolment_flow(sites: DataFrame) -> DataFrame:
    """Count sites started, completed and recognized per office and quarter, with running totals."""
    events = {
        "started": F.col("start_date"),
        "completed": F.when(is_completed(), F.col("actual_end")),
        "recognized": F.col("recognition_date"),
    }
    cumulative_window = Window.partitionBy("office").orderBy("quarter_start")
    return (
        sites.select(
            "office",
            *[
                quarter_start(event_date).alias(name)
                for name, event_date in events.items()
            ],
        )
        .unpivot("office", list(events), "event", "quarter_start")
        .dropna()
        .groupBy("office", "quarter_start")
        .agg(*[F.count_if(F.col("event") == name).alias(name) for name in events])
        .withColumns(
            {f"{name}_to_date": F.sum(name).over(cumulative_window) for name in events}
        )
    )


def _explode_reporting_quarters(programme: Period) -> Column:
    first_quarter = quarter_start(start_of_day(programme.start))
    offsets = F.sequence(F.lit(0), quarters_between(first_quarter, "last_quarter"))
    return F.explode(
        F.transform(offsets, lambda offset: F.add_months(first_quarter, 3 * offset))
    )


def _filter_reported_sites(sites: DataFrame, programme: Period) -> DataFrame:
    """Filter to sites reported in at least one quarter, and add the last such quarter as ``last_quarter``."""
    reported_sites = filter_active(sites, Period.quarter_of(programme.start).start)
    return reported_sites.withColumn(
        "last_quarter",
        quarter_start(F.least("planned_end", start_of_day(programme.end))),
    )
