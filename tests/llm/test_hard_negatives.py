import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm.cover_tree import (
    EXPANSION_BASE,
    NO_SCORE,
    QueryBatch,
    TopKSearch,
    build_tree,
)
from rosterlens.llm.hard_negatives import mine_hard_negatives
from rosterlens.sources.tables import create_literal_df
from tests.support.compare import collect_sorted


def run_mining(spark, rows, every=1, **options):
    df = create_literal_df(
        spark, rows, "vec_id long, label int, embedding array<double>"
    ).repartition(3)
    df = df.withColumns(
        dict.fromkeys(
            "row scaled vector query score rank low high".split(), F.lit("clash")
        )
    )
    return collect_sorted(
        mine_hard_negatives(df, F.col("vec_id") % every == 0, **options)
    )


def reference_hard_negatives(rows, every=1):
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in rows
    }
    triplets = []
    for anchor_id, (label, anchor) in vectors.items():
        if anchor_id % every:
            continue
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor, vector))
            for vec_id, (_, vector) in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if vectors[vec_id][0] == label
        ][:5]:
            low, high = 30 * scores[positive_id], 90 * scores[positive_id]
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if vectors[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    *rank_and_id,
                    scores[positive_id],
                    scores[rank_and_id[1]],
                )
                for rank_and_id in enumerate(negative_ids[:10], 1)
            ]
    return sorted(triplets)


def make_clustered_vectors(rng, n_rows, dim, spread):
    centroids = rng.normal(size=(40, dim)) * rng.uniform(0.7, 1, (40, 1))
    return np.floor(
        40
        * (
            centroids[rng.integers(40, size=n_rows)]
            + spread * rng.normal(size=(n_rows, dim))
        )
    )


@pytest.mark.parametrize(
    "width, options", [(3, {}), (64, {"tree_cells": 10_000, "block_bytes": 60_000})]
)
def test_mining_matches_brute_force(spark, as_on_a_cluster, width, options):
    rng = np.random.default_rng(width)
    vectors = make_clustered_vectors(rng, 1500, width, 0.5) / 2000
    vectors[rng.random(1500) < 0.33] = vectors[0]
    rows = [
        (i - 300, int(rng.integers(4)), vector)
        for i, vector in enumerate(vectors.tolist())
    ]
    assert (
        run_mining(spark, rows, 50, **options)
        == reference_hard_negatives(rows, 50)
        != []
    )


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1 / 256]),
        (1, 1, [100 / 256]),
        *[(score, 2, [score / 256]) for score in (29, 30, 90, 91)],
    ]
    assert run_mining(spark, rows, 1000) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, 1, [1.0, 0.5]),
        (2, 1, [1.0]),
        (3, 2, [0.5, 0.0, 9.0]),
        (4, 2, []),
        (5, 1, [0.0, 0.0]),
    ]
    valid_rows += [
        (6, 2, [-1.0, -0.001]),
        (7, 1, [8e6, 1.01]),
        (8, 1, [8e6 + 0.01, 1.03]),
        (9, 2, [5e6 + 0.3, 1.07]),
    ]
    invalid_rows = [
        (None, 1, [1.0]),
        (11, None, [1.0]),
        (12, 1, None),
        (13, 2, [0.5, None]),
        (14, 2, [0.5, math.nan]),
    ]
    invalid_rows += [
        (15, 1, [math.inf]),
        (16, 1, [1e300]),
        (17, 1, [9e6]),
        (1, 2, [0.9, 0.5]),
    ]
    assert (
        run_mining(spark, [*valid_rows, *invalid_rows, *valid_rows])
        == reference_hard_negatives(valid_rows)
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 1, [-1.0]), (3, 2, [-0.5])]]
)
def test_returns_no_rows_when_no_positive_scores_at_least_zero(spark, rows):
    assert run_mining(spark, rows, 2) == []


def test_cover_tree_satisfies_covering_and_separation_invariants():
    vectors = make_clustered_vectors(np.random.default_rng(1), 600, 5, 0.3).astype(
        np.int64
    )
    tree = build_tree(np.arange(600), np.zeros(600, np.int64), vectors, leaf_size=1)
    squared_norms = np.square(tree.vectors).sum(axis=1)
    points = (
        np.column_stack([tree.vectors, np.sqrt(squared_norms.max() - squared_norms)])
        / tree.norm
    )
    angles = np.arccos((points @ points.T).clip(-1, 1))

    assert sorted(tree.ids) == list(range(600))
    for node, (start, end) in enumerate(zip(tree.starts, tree.ends)):
        assert angles[start, start:end].max() <= tree.radii[node]
        if children := list(range(tree.children[node], tree.children[node + 1])):
            level_radius = EXPANSION_BASE ** math.floor(
                math.log(0.999 * angles[start, start:end].max(), EXPANSION_BASE)
            )
            assert tree.starts[children[0]] == start and tree.ends[children[-1]] == end
            assert tree.radii[children].max() <= level_radius + 1e-5
            assert all(
                angles[pair] > level_radius - 1e-5
                for pair in combinations(tree.starts[children], 2)
            )


def test_top_k_search_is_exact_and_prunes_most_points():
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng, 8000, 16, 0.05).astype(np.int64)
    ids = np.arange(8000)
    scores = vectors[:50] @ vectors.T
    lower_bounds = scores.max(axis=1) * 3 // 10
    upper_bounds = scores.max(axis=1) * 9 // 10
    search = TopKSearch(
        QueryBatch(
            ids[:50],
            ids[:50],
            np.zeros(50, bool),
            lower_bounds,
            upper_bounds,
            vectors[:50],
        ),
        k=10,
    )
    for shard in (slice(0, 4000), slice(4000, None)):
        search.visit(build_tree(ids[shard], ids[shard], vectors[shard]))

    for query, row in enumerate(scores):
        in_range_ids = ids[
            (row >= lower_bounds[query]) & (row <= upper_bounds[query]) & (ids != query)
        ]
        actual_ids = search.ids[query][search.scores[query] != NO_SCORE]
        assert (
            actual_ids.tolist()
            == sorted(in_range_ids, key=lambda vec_id: (-row[vec_id], vec_id))[:10]
        )
    assert search.n_verified < 0.35 * scores.size
