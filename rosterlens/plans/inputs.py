"""Shared inputs and defaults for the named queries. Default dates are based on the 2025 year-end run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlens.period import Period
from rosterlens.reports.prepare import filter_active
from rosterlens.sources.tables import read_roster

RUN_DATE = date(2025, 12, 31)
PERIOD = Period.latest_closed_quarter(RUN_DATE)

# Every closed quarter since the programme began.
PROGRAMME_PERIOD = Period(date(2020, 7, 1), PERIOD.end)


def read_active_sites(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Read the ``sites`` table, filtered to rows that are active at the start of the period."""
    return filter_active(read_roster(spark, data_dir), period.start)
