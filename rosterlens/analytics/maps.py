"""Spatial aggregations that keep maps readable with millions of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import (
    has_coordinates,
    has_usable_coordinates,
    mercator_tile,
)
from rosterlens.operators.components import (
    add_component_aggregates,
    label_connected_components,
)
from rosterlens.operators.joins import join_lookup
from rosterlens.operators.nearest import find_nearest_within_radius
from rosterlens.period import Period
from rosterlens.reports.measures import is_recognized, aggregate_measures, sums
from rosterlens.reports.prepare import (
    fill_missing_places,
    filter_active,
    filter_offices,
    filter_site_type,
)
from rosterlens.schema import COHORT_KEYS, COORDINATES
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import checkpoint, measured

# Web Mercator maps end just beyond this latitude.
_MERCATOR_MAX_LATITUDE = 85


def map_tiles(active_df: DataFrame, min_zoom: int = 2, max_zoom: int = 12) -> DataFrame:
    """Return the site count and mean coordinates per zoom level, Web Mercator tile and office.

    Sites are counted only at ``max_zoom``. Lower zoom levels roll up those counts, since halving a
    tile's indices gives those of its parent.
    """
    tile_x, tile_y = mercator_tile(F.col("latitude"), F.col("longitude"), max_zoom)
    max_zoom_df = (
        filter_offices(active_df)
        .filter(has_usable_coordinates(_MERCATOR_MAX_LATITUDE))
        .groupBy(tile_x.alias("tile_x"), tile_y.alias("tile_y"), "office")
        .agg(F.count("*").alias("site_count"), *sums(COORDINATES))
    )
    zoom_delta = max_zoom - F.col("zoom")
    ancestor_tile_cols = [
        F.call_function("shiftright", F.col(name), zoom_delta).alias(name)
        for name in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_df.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .groupBy("zoom", *ancestor_tile_cols, "office")
        .agg(
            *sums(["site_count"]),
            *[(F.sum(name) / F.sum("site_count")).alias(name) for name in COORDINATES],
        )
    )


def marker_clusters(active_df: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Cluster adjacent non-empty grid cells, including diagonals, and label each cluster by its first cell."""
    cell_y, cell_x = (F.floor(F.col(name) * cells_per_degree) for name in COORDINATES)
    geocoded_df = active_df.filter(has_usable_coordinates())
    cells_df = aggregate_measures(
        geocoded_df, [cell_y.alias("cell_y"), cell_x.alias("cell_x")], ["site_count"]
    )

    # Number cells in row-major order, padding each row so that cells are never adjacent across the antimeridian.
    row_stride = 360 * cells_per_degree + 2
    cells_df = checkpoint(
        cells_df.withColumn("cell", F.col("cell_y") * row_stride + F.col("cell_x"))
    )
    forward_neighbours = F.array(
        *[
            F.col("cell") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        ]
    )
    edges_df = cells_df.select(
        F.col("cell").alias("a"), F.explode(forward_neighbours).alias("b")
    ).join(cells_df.select(F.col("cell").alias("b")), "b", "left_semi")
    clustered_df = add_component_aggregates(
        label_connected_components(cells_df, "cell", edges_df),
        F.min("cell_y").alias("cluster_y"),
        F.min_by("cell_x", "cell").alias("cluster_x"),
        F.count("*").alias("cluster_cells"),
        F.sum("site_count").alias("cluster_sites"),
    )
    return clustered_df.drop("cell", "component")


def geography_rollup(active_df: DataFrame) -> DataFrame:
    """Roll up measures by city (``depth`` 3), state (2), country (1) and grand total (0, present even without sites).

    Pre-aggregating by cohort avoids skew on the grand total and allows cohorts to be counted.
    """
    levels = ("country", "state", "city")
    additive_measures = (
        "site_count",
        "implementation_sites",
        "recognized_sites",
        "total_participants",
    )
    exploded_df = fill_missing_places(active_df).withColumn(
        "depth", F.explode(F.lit([0, 1, 2, 3]))
    )
    rollup_cols = [
        F.when(F.col("depth") > level_index, F.col(name)).alias(name)
        for level_index, name in enumerate(levels)
    ]
    has_cohort_keys = (
        F.col("office").isNotNull()
        & F.col("cohort_name").isNotNull()
        & F.col("coach").isNotNull()
    )
    site_count, *other_sums = sums(additive_measures)
    return (
        aggregate_measures(
            exploded_df, ["depth", *rollup_cols, *COHORT_KEYS], additive_measures
        )
        .unionByName(
            create_literal_df(active_df.sparkSession, [[0]], "depth int"),
            allowMissingColumns=True,
        )
        .groupBy("depth", *levels)
        .agg(site_count, F.count_if(has_cohort_keys).alias("cohort_count"), *other_sums)
    )


def busiest_locations(active_df: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the exact coordinates that account for at least ``1 / one_in`` of all sites with coordinates."""
    locations_df = aggregate_measures(
        active_df.filter(has_coordinates()), COORDINATES, ["site_count"]
    )
    with_total_df = locations_df.withColumn(
        "total_sites", locations_df.select(F.sum("site_count")).scalar()
    )
    return with_total_df.filter(F.col("site_count") * one_in >= F.col("total_sites"))


def nearest_recognized_peer(
    sites_df: DataFrame, period: Period, radius_m: int = 50_000
) -> DataFrame:
    """Find the nearest recognized site within ``radius_m`` of each active, unrecognized implementation site.

    The search runs once per distinct coordinate pair, even when many sites are geocoded to the same town centre.
    """
    geocoded_df = sites_df.filter(has_usable_coordinates())
    peers_df = geocoded_df.filter(is_recognized(sites_df)).select(
        F.col("row_id").alias("target_id"), *COORDINATES
    )
    unrecognized_df = filter_site_type(
        filter_active(geocoded_df, period.start), "yes"
    ).filter(~is_recognized(sites_df))
    unrecognized_df = measured(unrecognized_df.select("row_id", *COORDINATES))
    matched_df = join_lookup(
        unrecognized_df,
        find_nearest_within_radius(unrecognized_df, peers_df, radius_m),
        COORDINATES,
        "left",
    )
    return matched_df.select(
        "row_id", F.col("target_id").alias("peer_row_id"), "distance_m"
    )
