"""Geospatial queries over active sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import hubs, maps
from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD, read_active_sites
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sources.tables import read_roster
from rosterlens.storage import new_temp_path


def geography_rollup(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Roll up the summary measures by city, state and country, with subtotals."""
    return maps.geography_rollup(read_active_sites(spark, data_dir, period))


def map_tiles(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Write the site counts per web map tile and office, partitioned by zoom level."""
    tiles_df = maps.map_tiles(read_active_sites(spark, data_dir, period))
    return overwrite_table(
        tiles_df, f"{folder or new_temp_path(spark, 'map')}/tiles", partition_by="zoom"
    )


def marker_clusters(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return clusters of adjacent grid cells with high site density."""
    return maps.marker_clusters(read_active_sites(spark, data_dir, period))


def approx_busiest_locations(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the heavy-hitter coordinates that each account for at least 0.2% of active sites."""
    return maps.busiest_locations(read_active_sites(spark, data_dir, period))


def nearest_recognized_peer(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Find the nearest recognized peer within 50 km as a candidate mentor for each unrecognized implementation site."""
    return maps.nearest_recognized_peer(read_roster(spark, data_dir), period)


def training_hubs(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Cluster the active sites into twelve regional hubs and write each site's hub assignment."""
    return hubs.plan_hubs(
        read_active_sites(spark, data_dir, period),
        folder or new_temp_path(spark, "hubs"),
    )
