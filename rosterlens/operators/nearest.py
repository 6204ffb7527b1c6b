"""Exact great-circle nearest-neighbour search that avoids all-pairs comparison in dense areas.

This is a branch-and-bound search over successively finer grids of cubes. In each cube, the distance to one
representative target gives an upper bound, and the bounding box of all its targets gives a lower bound.
Only cubes that could improve the best match are expanded: into child cubes if dense, otherwise into
individual targets. Each query point therefore has a bounded number of candidates per expanded cube,
regardless of target density, and each level reads only the targets in cubes that have not been pruned.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import great_circle_distance, to_cartesian
from rosterlens.operators.joins import union_all
from rosterlens.storage import checkpoint, measured

_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MIN_CUBE_SIZE_M = 0.001
_MIN_ID = -(2**63)


def find_nearest_within_radius(
    points_df: DataFrame,
    targets_df: DataFrame,
    radius_m: int,
    split_threshold: int = 64,
) -> DataFrame:
    """Return the ``distance_m`` and ``target_id`` of the nearest target within the radius of each distinct point.

    Both inputs need ``latitude`` and ``longitude``. Distances are rounded to whole metres before comparison,
    and ties go to the lowest id. Points with no target in range are omitted. ``split_threshold`` is the
    target count above which a cube is subdivided; it affects performance but not the result.
    """
    targets_df = targets_df.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("target_id").alias("target_id")
    )
    targets_df = checkpoint(
        targets_df.withColumns(to_cartesian(*_COORDINATE_COLUMNS)).drop(
            *_COORDINATE_COLUMNS
        )
    )

    cutoff_m = radius_m + 1
    cube_size = 2.0 * cutoff_m + 1
    frontier_df = _initial_candidate_cubes(points_df, cutoff_m, cube_size)
    level_dfs = []
    while not level_dfs or not frontier_df.isEmpty():
        if level_dfs:
            open_cubes_df = measured(frontier_df.select("cube").distinct())
            targets_df = checkpoint(
                targets_df.join(
                    open_cubes_df, _cube_key(cube_size) == F.col("cube"), "left_semi"
                )
            )
        level_dfs.append(
            checkpoint(
                _search_level(frontier_df, _build_cube_index(targets_df, cube_size))
            )
        )
        cube_size /= _SPLIT_FACTOR
        should_split = (F.col("targets") > split_threshold) & F.lit(
            cube_size > _MIN_CUBE_SIZE_M
        )
        expanded_df = level_dfs[-1].select(
            *_COORDINATE_COLUMNS, *_AXES, "best", F.inline("open")
        )
        frontier_df = expanded_df.withColumn("is_crowded", should_split).drop(
            "bound", "targets"
        )

    matches_df = union_all(level_dfs).filter(F.col("best.distance_m") < cutoff_m)
    return (
        matches_df.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min("best").alias("best"))
        .select(*_COORDINATE_COLUMNS, "best.*")
    )


def _initial_candidate_cubes(
    points_df: DataFrame, cutoff_m: int, cube_size: float
) -> DataFrame:
    """Pair each point with every ``cube`` in its search box. Cubes are wider than the box, so its corners suffice."""
    corner_keys = [
        _cube_key(cube_size, offsets)
        for offsets in product((-cutoff_m, cutoff_m), repeat=len(_AXES))
    ]
    return (
        points_df.select(*_COORDINATE_COLUMNS)
        .distinct()
        .withColumns(to_cartesian(*_COORDINATE_COLUMNS))
        .withColumns(
            {
                "best": _match_sort_key(F.lit(cutoff_m), F.lit(_MIN_ID)),
                "is_crowded": F.lit(True),
            }
        )
        .withColumn("cube", F.explode(F.array_distinct(F.array(*corner_keys))))
    )


def _cube_key(cube_size: float, offsets: tuple[int, ...] = (0, 0, 0)) -> Column:
    indices_sql = ", ".join(
        f"floor(({axis} + {offset}) / {cube_size!r}D)"
        for axis, offset in zip(_AXES, offsets)
    )
    return F.expr(f"array({indices_sql})")


def _match_sort_key(distance: Column, target_id: Column) -> Column:
    """Return a struct that orders matches by rounded distance, then by target id."""
    return F.struct(
        F.floor(distance + 0.5).cast("long").alias("distance_m"),
        target_id.alias("target_id"),
    )


def _build_cube_index(targets_df: DataFrame, cube_size: float) -> DataFrame:
    """Index each cube's non-empty child cubes (used when ``is_crowded``) and individual targets (used otherwise).

    Each entry has its lowest target id, that target's position (``at_*``), and the bounding box of
    all its targets (``low_*`` and ``high_*``).
    """
    keyed_df = targets_df.withColumns(
        {"cube": _cube_key(cube_size), "part": _cube_key(cube_size / _SPLIT_FACTOR)}
    )
    child_cubes_df = keyed_df.groupBy("cube", "part").agg(
        F.lit(True).alias("is_crowded"),
        F.count("*").alias("targets"),
        F.min("target_id").alias("target_id"),
        *[F.min_by(axis, "target_id").alias(f"at_{axis}") for axis in _AXES],
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    point_bbox_cols = {
        f"{prefix}_{axis}": F.col(axis)
        for prefix in ("at", "low", "high")
        for axis in _AXES
    }
    leaves_df = keyed_df.withColumns(
        {"is_crowded": F.lit(False), "targets": F.lit(1), **point_bbox_cols}
    )
    return child_cubes_df.unionByName(leaves_df.drop(*_AXES))


def _search_level(frontier_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the ``best`` match so far and the unpruned (``open``) cubes for each point that can still improve."""
    target_offsets = [F.col(f"at_{axis}") - F.col(axis) for axis in _AXES]
    bbox_offsets = [
        F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)")
        for axis in _AXES
    ]
    scored_df = (
        frontier_df.join(index_df, ["cube", "is_crowded"])
        .withColumn(
            "bound",
            _match_sort_key(great_circle_distance(*bbox_offsets), F.col("target_id")),
        )
        .filter(F.col("bound") < F.col("best"))
        .withColumn(
            "best",
            F.least(
                "best",
                _match_sort_key(
                    great_circle_distance(*target_offsets), F.col("target_id")
                ),
            ),
        )
    )
    open_cube = F.when(
        F.col("bound") < F.col("best"),
        F.struct("bound", F.col("part").alias("cube"), "targets"),
    )
    return (
        scored_df.groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(F.min("best").alias("best"), F.collect_list(open_cube).alias("open"))
        .withColumn(
            "open", F.filter("open", lambda cube: cube["bound"] < F.col("best"))
        )
    )
