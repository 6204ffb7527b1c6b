"""Map projections as column expressions. Angles are in degrees; x increases eastward and y northward."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FloatPair = tuple[float, float]


@dataclass(frozen=True)
class AlbersProjection:
    """Spherical Albers equal-area conic projection, translated so that ``anchor`` maps to ``anchor_at``.

    ``anchor`` is a (latitude, longitude) pair and ``anchor_at`` is an (x, y) pair.
    """

    parallels: FloatPair
    meridian: float
    anchor: FloatPair
    anchor_at: FloatPair = (0, 0)
    radius: float = 1

    def __post_init__(self) -> None:
        if sum(self.parallels) == 0:
            raise ValueError(
                "parallels that mirror each other at the equator give no cone"
            )

    def project(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        """Project a latitude and longitude to x and y."""
        point = self._from_apex(latitude, longitude)
        anchor = self._from_apex(*map(F.lit, self.anchor))
        x, y = (
            coord - anchor_coord + target
            for coord, anchor_coord, target in zip(point, anchor, self.anchor_at)
        )
        return x, y

    def _from_apex(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        sin_lower, sin_upper = (
            math.sin(math.radians(parallel)) for parallel in self.parallels
        )
        cone_constant = (sin_lower + sin_upper) / 2
        rho = (
            self.radius
            / cone_constant
            * F.sqrt(
                1
                + sin_lower * sin_upper
                - 2 * cone_constant * F.sin(F.radians(latitude))
            )
        )
        dlon = longitude - self.meridian
        theta = cone_constant * F.radians(
            F.when(dlon > 180, dlon - 360).when(dlon < -180, dlon + 360).otherwise(dlon)
        )
        return rho * F.sin(theta), -rho * F.cos(theta)


@dataclass(frozen=True)
class Panel:
    """One panel of a composite map: a projection clipped to an inclusive bounding box."""

    name: str
    projection: AlbersProjection
    x_range: FloatPair
    y_range: FloatPair


# The standard composite map of the United States: the lower 48 states, with Alaska and Hawaii as insets.
UNITED_STATES = (
    Panel(
        "main",
        AlbersProjection((29.5, 45.5), -96, (38.7, -96.6)),
        (-0.455, 0.455),
        (-0.238, 0.238),
    ),
    Panel(
        "alaska",
        AlbersProjection((55, 65), -154, (58.5, -156), (-0.307, -0.201), 0.35),
        (-0.425, -0.214),
        (-0.234, -0.120),
    ),
    Panel(
        "hawaii",
        AlbersProjection((8, 18), -157, (19.9, -160), (-0.205, -0.212)),
        (-0.214, -0.115),
        (-0.234, -0.166),
    ),
)


def map_position(
    latitude: Column, longitude: Column, panels: Sequence[Panel] = UNITED_STATES
) -> Column:
    """Return ``panel``, ``x`` and ``y`` for the first panel containing a point; null if none does or it is invalid."""

    def project_to_panel(panel: Panel) -> Column:
        x, y = panel.projection.project(latitude, longitude)
        position = F.struct(
            F.lit(panel.name).alias("panel"), x.alias("x"), y.alias("y")
        )
        return F.when(x.between(*panel.x_range) & y.between(*panel.y_range), position)

    return F.when(
        latitude.between(-90, 90) & longitude.between(-180, 180),
        F.coalesce(*map(project_to_panel, panels)),
    )
