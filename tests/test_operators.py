"""Compare the distributed operators with brute-force results on multi-partition data."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterlens.operators.components import label_connected_components
from rosterlens.operators.edit_pairs import find_one_edit_pairs
from rosterlens.operators.from_day import (
    index_totals_by_month,
    join_totals_as_of,
    reverse_cumulative_totals,
)
from rosterlens.operators.nearest import find_nearest_within_radius
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.sources.tables import create_literal_df
from tests.support.compare import collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("within", [[], ["group"]])
def test_add_row_numbers_matches_window_row_number(spark, within):
    df = spark.range(5000).select(
        "id",
        F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS group"),
        (F.hash("id") % 9).alias("value"),
    )
    order_by = [F.desc("value"), "id"]
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert collect_sorted(
        add_row_numbers(df, order_by, "place", within)
    ) == collect_sorted(expected_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng, n_nodes = Random(1), 6000
    edges = [(node, node + 1) for node in range(2000)] + [
        (2500, node) for node in range(2100, 4000)
    ]
    edges += [
        (rng.randrange(4000, n_nodes), rng.randrange(4000, n_nodes))
        for _ in range(1000)
    ]
    expected = {node: {node} for node in range(n_nodes)}
    for a, b in edges:
        smaller, larger = sorted((expected[a], expected[b]), key=len)
        larger |= smaller
        expected |= dict.fromkeys(smaller, larger)

    actual = defaultdict(set)
    labelled_df = label_connected_components(
        spark.range(n_nodes), "id", create_literal_df(spark, edges, "a long, b long")
    )
    for node, component in labelled_df.collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.mark.parametrize("crowd", [2, 64])
def test_nearest_neighbours_in_dense_clusters_near_pole_and_across_antimeridian(
    spark, crowd
):
    rng = np.random.default_rng(1)

    def sample_points(count):
        clusters = [
            (40, -105, 1.0),
            (40, -105, 0.01),
            (40.2, -105, 0.00002),
            (89.8, 0, 0.05),
            (-16, 180, 0.3),
            (5, 5, 9),
        ]
        points = np.concatenate(
            [
                rng.normal((lat, lon), stddev, (count, 2))
                for lat, lon, stddev in clusters
            ]
        )
        points[3 * count : 4 * count, 1] *= 3000
        return np.column_stack(
            [np.minimum(points[:, 0], 90), (points[:, 1] + 180) % 360 - 180]
        )

    origins, targets = sample_points(100), rng.permutation(sample_points(150))
    origins = np.concatenate([origins, targets[:20]])
    (lat, lon), (target_lat, target_lon) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T,
    )
    haversine = np.sin((target_lat - lat) / 2) ** 2
    haversine += np.cos(lat) * np.cos(target_lat) * np.sin((target_lon - lon) / 2) ** 2
    distances_m = np.round(2 * 6_371_000 * np.arcsin(np.sqrt(haversine)))
    expected = [
        (*origin, row.min(), row.argmin())
        for origin, row in zip(origins.tolist(), distances_m)
        if row.min() <= 50_000
    ]

    point_schema = "latitude double, longitude double"
    target_rows = [
        (target_id, *target) for target_id, target in enumerate(targets.tolist())
    ]
    targets = create_literal_df(spark, target_rows, f"target_id long, {point_schema}")
    assert collect_sorted(
        find_nearest_within_radius(
            create_literal_df(spark, origins, point_schema), targets, 50_000, crowd
        )
    ) == sorted(expected)


def test_one_edit_pairs_match_brute_force_on_short_strings(spark):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    words = sorted(
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("a 😀", repeat=length)
    )
    df = create_literal_df(
        spark, [(0, "aaa"), *[(1, word) for word in words]], "group long, word string"
    )
    pairs = collect_sorted(
        find_one_edit_pairs(df, "word", ["group"]), "a.word", "b.word"
    )
    assert pairs == [pair for pair in combinations(words, 2) if levenshtein(*pair) == 1]


def test_one_edit_pairs_compare_long_strings_without_truncation(spark):
    prefix = "ab" * 2500
    df = create_literal_df(
        spark, [[prefix + suffix] for suffix in ("x", "y", "zzz")], "word string"
    )
    assert collect_sorted(find_one_edit_pairs(df, "word", []), "a.word", "b.word") == [
        (prefix + "x", prefix + "y")
    ]


def test_one_edit_pairs_handle_long_runs_of_repeated_characters(spark):
    padded = ["Reno" + " " * length for length in (5000, 5001, 5003)]
    df = create_literal_df(spark, zip(padded), "word string")
    assert collect_sorted(find_one_edit_pairs(df, "word", []), "a.word", "b.word") == [
        tuple(padded[:2])
    ]


def test_as_of_join_returns_reverse_cumulative_totals(spark):
    rng = Random(1)
    days = [
        date(year, 1, 1) + timedelta(rng.randrange(70))
        for year in (1970, 2025, 2099)
        for _ in range(20)
    ]
    daily_counts = [
        (key, day, rng.randrange(9))
        for key in (1, 2)
        for day in set(rng.sample(days, 30))
    ]
    lookups = [
        (key, day + timedelta(offset))
        for key in (1, 2, 3)
        for day in days
        for offset in (-1, 0, 1)
    ]

    totals_df = reverse_cumulative_totals(
        create_literal_df(spark, daily_counts, "key long, from_day date, n long"),
        ["key"],
        ["n"],
    )
    result_df = join_totals_as_of(
        create_literal_df(spark, lookups, "key long, day date"),
        index_totals_by_month(totals_df, ["key"]),
        ["key"],
        "day",
    )
    expected = [
        (key, start, sum(n for k, day, n in daily_counts if k == key and day >= start))
        for key, start in lookups
    ]
    assert collect_sorted(result_df.fillna(0)) == sorted(expected)
