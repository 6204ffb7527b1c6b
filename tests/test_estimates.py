"""Tests for approximate counts, hub clustering and predictions against exact results and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterlens.analytics import prediction
from rosterlens.analytics.hubs import plan_hubs, refine_centroids
from rosterlens.plans import maps, models, programme
from rosterlens.plans.catalog import load_sql
from rosterlens.sources.tables import create_literal_df, read_roster
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_by_position,
    collect_sorted,
)
from tests.support.tables import create_df, make_site


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_office_reach_is_within_tolerance_of_exact_counts(spark, any_dir):
    with connect_duckdb(any_dir) as connection:
        exact_rows = connection.sql(f"""
            SELECT coalesce(office, 'Total'), grouping(office) = 1, count(*),
                   count(DISTINCT (office, cohort_name, coach)) FILTER ({load_sql("is_named_cohort")}),
                   count(DISTINCT coach),
                   count(DISTINCT (latitude, longitude)) FILTER (isfinite(latitude + longitude))
            FROM sites WHERE office IS NOT NULL GROUP BY ROLLUP (office) ORDER BY ALL
        """).fetchall()
    for approx_row, exact_row in zip(
        collect_sorted(programme.approx_office_reach(spark, any_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        for approx_count, exact_count in zip(approx_row[3:], exact_row[3:]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hubs_are_cluster_centroids_and_beat_top_locations_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as connection:
        geocoded_sites = connection.sql(
            f"FROM ({load_sql('active_sites')}) WHERE {load_sql('is_usable')} ORDER BY row_id"
        ).df()
    points = geocoded_sites[["latitude", "longitude"]].to_numpy()
    hubs_df = maps.training_hubs(spark, data_dir, folder=str(tmp_path))
    hubs = np.array(
        collect_by_position(
            hubs_df, "hub_no", "latitude", "longitude", "site_count", "cost"
        )
    )

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    nearest_hub = squared_distances(hubs[:, :2]).argmin(axis=1)
    cost = squared_distances(hubs[:, :2]).min(axis=1)
    assert len(hubs) == 12 and hubs.tolist() == sorted(hubs.tolist())
    for hub_index, hub in enumerate(hubs):
        assert (
            np.linalg.norm(points[nearest_hub == hub_index].mean(axis=0) - hub[:2])
            <= 0.1
        )
        assert hub[2:] == pytest.approx(
            [(nearest_hub == hub_index).sum(), cost[nearest_hub == hub_index].sum()]
        )
    top_locations = np.array(
        list(geocoded_sites.value_counts(["latitude", "longitude"]).index[:12])
    )
    assert cost.sum() <= squared_distances(top_locations).min(axis=1).sum() / 2
    assignments_df = spark.read.parquet(str(tmp_path / "site_hubs"))
    assert collect_sorted(assignments_df, "row_id", "hub_no") == list(
        zip(geocoded_sites.row_id, nearest_hub + 1)
    )


@pytest.mark.parametrize("latitudes", [[], [0.1], [0.1, 0.1, 0.1, 0.1001, 7.3]])
def test_one_hub_per_location_when_fewer_locations_than_hubs(
    spark, tmp_path, latitudes
):
    hubs_df = plan_hubs(
        create_df(spark, [make_site(latitude=latitude) for latitude in latitudes]),
        str(tmp_path),
    )
    expected = [
        (latitude, latitudes.count(latitude), 0) for latitude in sorted(set(latitudes))
    ]
    assert (
        collect_by_position(hubs_df, "hub_no", "latitude", "site_count", "cost")
        == expected
    )


def test_missing_and_empty_clusters_are_reseeded(spark):
    schema = "latitude double, longitude double, site_count long"
    locations_df = create_literal_df(spark, [(n * n, 1, 1) for n in range(9)], schema)
    centroids = refine_centroids(locations_df, [(0.0, 0.0), (-80.0, 0.0)], count=5)
    assert len(set(centroids)) == 5 and all(
        0 <= latitude <= 64 for latitude, _ in centroids
    )


def run_forecast(sites_df, target, model_dir):
    return prediction.forecast(
        sites_df, target, models.TRAIN_CUTOFF, models.VALIDATION_CUTOFF, str(model_dir)
    )


def held_out(spark, data_dir, target, label_fn, model_dir):
    """Return the training labels, validation labels, validation predictions and reported metrics."""
    result = run_forecast(read_roster(spark, data_dir), target, model_dir)
    sites = pd.read_parquet(f"{data_dir}/sites.parquet").set_index("row_id")
    labels = label_fn(sites).astype(float)
    planned_ends = sites.planned_end
    y_true = labels[
        (planned_ends >= str(models.TRAIN_CUTOFF))
        & (planned_ends < str(models.VALIDATION_CUTOFF))
    ].dropna()
    predictions = result.scores.toPandas().set_index("row_id")[target.output]
    assert result.quality.check_rows == len(y_true)
    return (
        labels[planned_ends < str(models.TRAIN_CUTOFF)].dropna(),
        y_true,
        predictions[y_true.index],
        result.quality,
    )


def test_recognition_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    y_train, y_true, y_pred, metrics = held_out(
        spark,
        sample_dir,
        prediction.RECOGNITION,
        lambda sites: sites.recognition_date.notna(),
        tmp_path,
    )
    mse_ratio = ((y_pred - y_true) ** 2).mean() / (
        (y_train.mean() - y_true) ** 2
    ).mean()
    assert mse_ratio <= 0.85 and metrics.error_ratio == pytest.approx(mse_ratio)


def test_dropout_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    label_by_status = {"Dropout": 1, "Yes": 0, "No": 0}
    _, y_true, y_pred, metrics = held_out(
        spark,
        sample_dir,
        prediction.DROPOUT,
        lambda sites: sites.implementation.map(label_by_status),
        tmp_path,
    )
    pairwise_signs = np.sign(
        np.subtract.outer(
            y_pred[y_true == 1].to_numpy(), y_pred[y_true == 0].to_numpy()
        )
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc >= 0.65 and metrics.auc == pytest.approx(auc)


def test_overrun_model_beats_median_baseline(spark, sample_dir, tmp_path):
    def overrun_days(sites):
        return (
            sites.actual_end.dt.normalize() - sites.planned_end.dt.normalize()
        ).dt.days

    y_train, y_true, y_pred, metrics = held_out(
        spark, sample_dir, prediction.OVERRUN, overrun_days, tmp_path
    )
    mae_ratio = (y_pred - y_true).abs().mean() / (
        y_train.median() - y_true
    ).abs().mean()
    assert mae_ratio <= 0.9 and metrics.error_ratio == pytest.approx(mae_ratio)


def test_projected_cohort_ends_are_more_accurate_than_planned_ends(spark, sample_dir):
    cohorts = models.projected_cohort_ends(spark, sample_dir).collect()
    validation_rows = [
        row
        for row in cohorts
        if row.actual_end and row.planned_end.date() < models.VALIDATION_CUTOFF
    ]
    projected_error = sum(
        abs(row.actual_end.date() - row.projected_end).days for row in validation_rows
    )
    planned_error = sum(
        abs(row.actual_end.date() - row.planned_end.date()).days
        for row in validation_rows
    )
    assert len(validation_rows) > 100 and projected_error <= 0.8 * planned_error


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [models.predict_recognition, models.predict_dropout, models.predict_overrun],
)
def test_every_site_after_train_cutoff_gets_finite_prediction(
    spark, request, query, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted(query(spark, data_dir))
    sites = pd.read_parquet(f"{data_dir}/sites.parquet")
    assert [row_id for row_id, _ in rows] == sorted(
        sites.row_id[sites.planned_end >= str(models.TRAIN_CUTOFF)]
    )
    assert all(np.isfinite(value) for _, value in rows)


def test_saved_model_has_no_leakage_from_sites_after_train_cutoff(
    spark, awkward_dir, tmp_path
):
    sites_df = read_roster(spark, awkward_dir)
    target = prediction.RECOGNITION
    is_train = F.to_date("planned_end") < F.lit(models.TRAIN_CUTOFF)
    run_forecast(sites_df.where(is_train), target, tmp_path / "blind")
    assert_same_rows(
        prediction.score_sites(
            sites_df.where(~is_train), target, str(tmp_path / "blind")
        ).collect(),
        run_forecast(sites_df, target, tmp_path / "informed").scores.collect(),
    )
