import math
from dataclasses import replace

import numpy as np
import pytest

from rosterlens.llm.lattice import LatticeHash, minimal_vectors, nearest_lattice_points
from rosterlens.llm.queries import near_duplicate_embeddings, read_corpus_table
from rosterlens.llm.vector_dedup import group_similar_vectors
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import collect_by_id
from tests.llm.graphs import min_reachable_ids

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_finds_nearest_lattice_point():
    values = np.random.default_rng(0).normal(0, 3, (2000, 8))
    points = nearest_lattice_points(values)
    neighbor_offsets = minimal_vectors()
    assert len(neighbor_offsets) == 240
    assert (points.sum(axis=1) % 2 == 0).all() and (
        points % 1 == points[:, :1] % 1
    ).all()
    assert ((values - points) @ neighbor_offsets.T <= 1).all()


@pytest.mark.parametrize("size", [8, 64, 768])
def test_pairs_at_similarity_threshold_collide(size):
    rng = np.random.default_rng(size)
    anchors = normalize(rng.normal(size=(3000, size)))
    noise = rng.normal(size=(3000, size))
    neighbors = 0.98 * anchors + math.sqrt(1 - 0.98**2) * normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cells_a, cells_b = (
        LatticeHash().cells(vectors, 0.2) for vectors in (anchors, neighbors)
    )
    assert ((cells_a == cells_b[:, :, :1]) | (cells_b == cells_a[:, :, :1])).any(
        axis=(1, 2)
    ).mean() >= 0.999


@pytest.mark.parametrize("tile_rows", [16, 256])
def test_links_match_brute_force(spark, as_on_a_cluster, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))[
        np.append(rng.integers(0, 60, 300), np.zeros(150, int))
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.2, (len(centroids), 1)
    )
    vectors = np.concatenate([vectors, vectors[-20:], vectors[-5:]])
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )

    vectors_df = create_literal_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    groups_df = group_similar_vectors(vectors_df, within="label", tile_rows=tile_rows)
    assert collect_by_id(groups_df, "n_links") == dict(
        enumerate(adjacency.sum(axis=1) - 1)
    )
    assert collect_by_id(groups_df, "component_id") == min_reachable_ids(
        list(range(len(vectors))), adjacency
    )


def test_recall_of_near_duplicates_injected_into_sample(spark, sample_dir, tmp_path):
    rows = (
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("embedding", "label")
        .collect()
    )
    vectors, labels = map(np.array, zip(*rows * 3))
    # At this noise level, similarities between copies of a vector fall on both sides of the threshold.
    vectors = normalize(vectors) + 0.14 * normalize(
        np.random.default_rng(2).normal(size=vectors.shape)
    )
    noisy_df = create_literal_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    noisy_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    expected = (
        (normalize(vectors) @ normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    n_links = collect_by_id(near_duplicate_embeddings(spark, str(tmp_path)), "n_links")
    actual = np.array([n_links[vec_id] for vec_id in range(len(vectors))])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() > 0


def test_collisions_per_vector_grow_sublinearly_for_correlated_vectors():
    rng = np.random.default_rng(3)
    collisions_per_vector = []
    vectors = normalize(rng.normal(size=(100_000, 64)) + 2)
    cosines = (vectors[:300] @ vectors[300:600].T).ravel()
    assert cosines.mean() == pytest.approx(0.8, abs=0.01)
    for n_vectors in (10_000, 100_000):
        lattice = LatticeHash().tuned(n_vectors, np.sqrt(2 - 2 * cosines) / 0.2, 256)
        reduced_lattice = replace(lattice, tables=3)
        cells = np.concatenate(
            [
                reduced_lattice.cells(batch, 0.2)
                for batch in np.split(vectors[:n_vectors], 50)
            ]
        )
        primary_cells = np.sort(cells[:, :, 0], axis=None)
        probe_cells = cells.ravel()
        collision_counts = np.searchsorted(
            primary_cells, probe_cells, "right"
        ) - np.searchsorted(primary_cells, probe_cells)
        collisions_per_vector.append(
            (collision_counts.sum() / n_vectors / 3 - 1) * lattice.tables
        )
    assert collisions_per_vector[1] < 2 * collisions_per_vector[0] < 100

    noise = rng.normal(size=(1000, 64))
    anchors, noise = vectors[:1000], noise - vectors[:1000] * (
        noise * vectors[:1000]
    ).sum(axis=1, keepdims=True)
    cells_a, cells_b = (
        lattice.cells(batch, 0.2)
        for batch in (
            anchors,
            0.98 * anchors + math.sqrt(1 - 0.98**2) * normalize(noise),
        )
    )
    assert (
        lattice.blocks > 2
        and ((cells_a == cells_b[:, :, :1]) | (cells_b == cells_a[:, :, :1]))
        .any(axis=(1, 2))
        .mean()
        >= 0.995
    )


def test_threshold_boundary_with_float32_vectors(spark):
    # The cosine similarity of the first two vectors is exactly 49 / 50.
    rows = [
        (1, [1.0, 0, 0, 0], 1),
        (2, [49.0, 7, 7, 1], 1),
        (3, [49.0, -7, -7, -1.00001], 1),
    ]
    groups_df = group_similar_vectors(
        create_literal_df(spark, rows, SCHEMA.replace("double", "float"))
    )
    assert collect_by_id(groups_df, "n_links", "component_id") == {
        1: (1, 1),
        2: (1, 1),
        3: (0, 3),
    }


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        *[(vector, 1) for vector in invalid_vectors * 2],
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (-3, [1.0, 0.0], 1),
        (-3, [1.0, 0.0], 1),
        (-2, [1e300, 1e290], 1),
        (-1, [1e-300, 0.0], 1),
    ]
    vectors_df = create_literal_df(
        spark,
        [
            *[(n, *row) for n, row in enumerate(isolated_rows)],
            *linked_rows,
            (None, [1.0, 0.0], 1),
        ],
        SCHEMA,
    )
    colliding_columns_df = vectors_df.selectExpr(
        "*", "'x' AS scope", "'x' AS point", "'x' AS n_links", "'x' AS name"
    )
    expected = {
        vec_id: (0, vec_id) for vec_id in range(len(isolated_rows))
    } | dict.fromkeys([-3, -2, -1], (2, -3))
    assert (
        collect_by_id(
            group_similar_vectors(colliding_columns_df, within="label"),
            "n_links",
            "component_id",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_literal_df(spark, [], SCHEMA)).isEmpty()
