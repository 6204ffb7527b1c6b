"""Place name standardization and coordinate repair, so that each site maps to the correct marker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import has_plottable_coordinates, has_usable_coordinates
from rosterlens.functions.text import is_non_empty, composite_key, lower_case
from rosterlens.operators.components import (
    add_component_aggregates,
    label_connected_components,
    build_edges_by_key,
)
from rosterlens.operators.frequencies import count_values, most_frequent
from rosterlens.operators.joins import join_lookup
from rosterlens.schema import COORDINATES, PLACE_KEYS, UNKNOWN_PLACE
from rosterlens.storage import checkpoint, measured


def has_valid_place() -> Column:
    """Check that city, state and country are all non-empty and none is a placeholder. Never evaluates to null."""
    is_complete = is_non_empty("city") & is_non_empty("state") & is_non_empty("country")
    return (
        is_complete
        & (F.col("city") != UNKNOWN_PLACE["city"])
        & (F.col("state") != UNKNOWN_PLACE["state"])
    )


def most_common_coordinates(sites_df: DataFrame) -> DataFrame:
    """Return the most frequent usable coordinate pair per place, and the number of sites that have it."""
    counts_df = count_values(
        sites_df.filter(has_valid_place() & has_usable_coordinates()),
        *PLACE_KEYS,
        *COORDINATES,
    )
    mode_df = counts_df.groupBy(*PLACE_KEYS).agg(
        most_frequent(*COORDINATES).alias("pair"),
        F.max("row_count").alias("donor_rows"),
    )
    return mode_df.select(*PLACE_KEYS, "pair.latitude", "pair.longitude", "donor_rows")


def fill_missing_coordinates(sites_df: DataFrame) -> DataFrame:
    """Return sites lacking usable coordinates, imputed with their place's most frequent pair, or null if it has none."""
    missing_df = sites_df.filter(~has_usable_coordinates()).select(
        "row_id", *PLACE_KEYS
    )
    imputed_df = join_lookup(
        missing_df, most_common_coordinates(sites_df), PLACE_KEYS, "left"
    )
    return imputed_df.select("row_id", *COORDINATES, "donor_rows").fillna(
        {"donor_rows": 0}
    )


def repair_coordinates(
    sites_df: DataFrame, max_degrees: float = 1.0, min_donors: int = 3
) -> DataFrame:
    """Find sites far from their place's most frequent coordinates, and correct swapped values or sign errors.

    ``fault`` names the first correction that brings a site within ``max_degrees`` of those reference coordinates.
    If none does, it is ``unexplained`` and the coordinates are null. A place is only checked if at least
    ``min_donors`` sites share its reference coordinates.
    """
    reference_df = most_common_coordinates(sites_df).filter(
        F.col("donor_rows") >= min_donors
    )
    reference_df = reference_df.select(
        *PLACE_KEYS, F.struct(*COORDINATES).alias("usual")
    )
    plottable_df = sites_df.filter(has_plottable_coordinates()).select(
        "row_id", *PLACE_KEYS, *COORDINATES
    )

    def is_near_reference(lat: Column, lon: Column) -> Column:
        # Wrap the longitude difference to handle the antimeridian.
        deltas = F.abs(lat - F.col("usual.latitude")), F.abs(
            F.pmod(lon - F.col("usual.longitude") + 180, 360) - 180
        )
        return F.greatest(*deltas) <= max_degrees

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    corrections = {
        "swapped": (longitude, latitude),
        "longitude_sign": (latitude, -longitude),
        "latitude_sign": (-latitude, longitude),
        "both_signs": (-latitude, -longitude),
    }
    candidate_repairs = [
        F.when(
            is_near_reference(*coords),
            F.struct(
                F.lit(fault).alias("fault"),
                coords[0].alias("north"),
                coords[1].alias("east"),
            ),
        )
        for fault, coords in corrections.items()
    ]
    return (
        plottable_df.join(measured(reference_df), list(PLACE_KEYS))
        .filter(~is_near_reference(latitude, longitude))
        .select("row_id", F.coalesce(*candidate_repairs).alias("repair"))
        .select("row_id", "repair.*")
        .toDF("row_id", "fault", *COORDINATES)
        .fillna({"fault": "unexplained"})
    )


def merge_place_variants(sites_df: DataFrame) -> DataFrame:
    """Group the spelling variants of each place and use the most frequent one as the canonical name.

    Spellings that match after trimming and lowercasing form one graph node. Nodes that share a
    coordinate pair are joined by an edge, and each connected component is a group.
    """
    coordinate_cols = [
        F.when(has_usable_coordinates(), F.col(name)).alias(name)
        for name in COORDINATES
    ]
    normalized_key = composite_key([lower_case(F.trim(name)) for name in PLACE_KEYS])
    counts_df = checkpoint(
        count_values(
            sites_df.filter(has_valid_place()), *PLACE_KEYS, *coordinate_cols
        ).withColumn("folded", normalized_key)
    )

    places_df = counts_df.groupBy("folded", *PLACE_KEYS).agg(
        F.sum("row_count").alias("site_count")
    )
    edges_df = build_edges_by_key(
        counts_df.dropna(subset=COORDINATES), "folded", COORDINATES
    )
    grouped_df = add_component_aggregates(
        label_connected_components(places_df, "folded", edges_df),
        most_frequent(*PLACE_KEYS, count="site_count").alias("main"),
        F.count("*").alias("group_places"),
        F.sum("site_count").alias("group_sites"),
    )
    canonical_cols = [
        F.col(f"main.{name}").alias(f"main_{name}") for name in PLACE_KEYS
    ]
    return grouped_df.select(
        *PLACE_KEYS, "site_count", *canonical_cols, "group_places", "group_sites"
    )
