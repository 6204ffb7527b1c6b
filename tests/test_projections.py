import math

import pytest
from pyspark.sql import functions as F

from rosterlens.functions.projections import UNITED_STATES, AlbersProjection, Panel
from rosterlens.plans.exports import project_map_points
from rosterlens.reports.locations import add_map_positions
from rosterlens.sources.tables import create_literal_df
from tests.support.compare import collect_sorted
from tests.support.small_roster import SITES
from tests.support.tables import append_file

AUSTRALIA = AlbersProjection((-18, -36), 132, anchor=(0, 132))


def create_points_df(spark, *points):
    return create_literal_df(spark, points, "latitude double, longitude double")


def project(spark, projection, *points):
    return (
        create_points_df(spark, *points)
        .select(*projection.project(F.col("latitude"), F.col("longitude")))
        .collect()
    )


def test_albers_projection_matches_snyder_manual_example(spark):
    [position] = project(
        spark, AlbersProjection((29.5, 45.5), -96, anchor=(23, -96)), (35, -75)
    )
    assert position == pytest.approx((0.2952720, 0.2416774), abs=1e-7)


@pytest.mark.parametrize(
    "projection", [*(panel.projection for panel in UNITED_STATES), AUSTRALIA]
)
def test_projection_preserves_area_and_orientation(spark, projection):
    step, longitude = 1e-4, projection.meridian + 25
    offsets = [(0, 0), (0, step), (step, 0)]
    points = [
        (latitude + d_lat, longitude + d_lon)
        for latitude in (-40, 5, 70)
        for d_lat, d_lon in offsets
    ]
    corners = project(spark, projection, *points)
    for (latitude, _), (x, y), east, north in zip(
        points[::3], corners[::3], corners[1::3], corners[2::3]
    ):
        projected_area = (east[0] - x) * (north[1] - y) - (east[1] - y) * (north[0] - x)
        spherical_area = (projection.radius * math.radians(step)) ** 2 * math.cos(
            math.radians(latitude)
        )
        assert projected_area / spherical_area == pytest.approx(1, abs=1e-5)


def test_assigns_containing_panel_or_null(spark):
    anchors = {(38.7, -96.6): ("main", 0, 0), (58.5, -156): ("alaska", -0.307, -0.201)}
    anchors[19.9, -160] = ("hawaii", -0.205, -0.212)
    assert [
        row[2:]
        for row in add_map_positions(create_points_df(spark, *anchors)).collect()
    ] == list(anchors.values())

    # Miami, Seattle, Attu (across the antimeridian), Honolulu, London, and invalid or missing coordinates.
    expected_panels = {
        (25.8, -80.2): "main",
        (47.6, -122.3): "main",
        (52.9, 173.2): "alaska",
        (21.3, -157.9): "hawaii",
    }
    expected_panels |= dict.fromkeys(
        [(51.5, -0.1), (141.3, -96.6), (38.7, 263.4), (None, -96.6), (38.7, math.nan)]
    )
    projected_rows = add_map_positions(
        create_points_df(spark, *expected_panels)
    ).collect()
    assert [row.panel for row in projected_rows] == list(expected_panels.values())
    assert all(
        (row.x is None) == (row.y is None) == (row.panel is None)
        for row in projected_rows
    )


def test_uses_first_matching_panel_with_inclusive_bounds(spark):
    panels = [
        Panel(name, AlbersProjection((20, 60), 0, (40, 10)), (0, 1), (-1, 0))
        for name in ("first", "second")
    ]
    assert collect_sorted(
        add_map_positions(create_points_df(spark, (40, 10), (40, 9.99)), panels),
        "panel",
    ) == [("first",), (None,)]


def test_project_map_points_applies_dashboard_filters(spark, tmp_path):
    append_file(tmp_path, "sites", SITES)
    projected_df = project_map_points(
        spark, str(tmp_path), site_type="yes", chosen=["OTHER", "FEMP"]
    )
    assert collect_sorted(projected_df, "label", "panel") == [("Salem, OR (1)", "main")]
