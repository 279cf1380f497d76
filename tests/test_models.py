"""Evaluate models on held-out data and compare clusterings with the optimal solution."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    datediff,
    explode,
    hour,
    lit,
    mode,
    when,
)

from curbledger.dataset import Dataset
from curbledger.functions.dates import timestamp_ntz_literal
from curbledger.models import queries
from curbledger.models.centers import place_centers
from curbledger.models.forecast import forecast_volume
from curbledger.models.intake import (
    DURATION_MODEL,
    predict_durations,
    with_neighbor_age,
    with_time_features,
)
from curbledger.models.segments import segment_zips
from curbledger.models.unusual import compute_anomaly_scores
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_curated_df,
    make_raw_df,
    make_request,
    values,
    write_tables,
)

CUTOFF = queries.TRAINING_CUTOFF
PREDICTION_SPECS = {
    queries.predict_case_duration: ("predicted_days", np.inf),
    queries.predict_slow_closure: ("slow_probability", 1),
    queries.predict_duplicate_reports: ("duplicate_probability", 1),
    queries.forecast_daily_volume: ("forecast_requests", np.inf),
    queries.unusual_request_scores: ("unusual_score", np.inf),
    queries.service_centers: ("rms_distance_feet", np.inf),
    queries.zip_demand_segments: ("profile_distance", 2**0.5),
}


def table(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("job", PREDICTION_SPECS, ids=lambda job: job.__name__)
def test_predictions_stay_in_range_on_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, job
):
    column, upper_bound = PREDICTION_SPECS[job]
    result_df = job(spark, odd_dir)
    empty_df = job(spark, empty_dir)
    predictions = table(result_df)[column]
    assert (
        len(predictions)
        and np.isfinite(predictions).all()
        and predictions.between(0, upper_bound).all()
    )
    assert empty_df.count() == 0 and empty_df.dtypes == result_df.dtypes


def test_duration_model_beats_median_baseline(spark, sample):
    closed_pdf = table(sample.curated().where("case_duration_days >= 0"))
    median = closed_pdf[closed_pdf.created_date < CUTOFF].case_duration_days.median()
    scored_pdf = table(queries.predict_case_duration(spark, sample.folder))
    assert len(scored_pdf) == (closed_pdf.created_date >= CUTOFF).sum()

    def compute_log_mae(days):
        return np.abs(np.log1p(days) - np.log1p(scored_pdf.case_duration_days)).mean()

    assert compute_log_mae(scored_pdf.predicted_days) <= 0.55 * compute_log_mae(median)


def test_labels_after_cutoff_do_not_leak_into_training(sample, workspace):
    requests_df = sample.curated().where("case_duration_days >= 0")
    is_holdout = col("created_date") >= timestamp_ntz_literal(CUTOFF)
    altered_days = when(is_holdout, 999).otherwise(col("case_duration_days"))
    variants = {
        "true": requests_df,
        "altered": requests_df.withColumn("case_duration_days", altered_days),
    }
    predictions = [
        values(predict_durations(df, CUTOFF, workspace.folder(name)), "predicted_days")
        for name, df in variants.items()
    ]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-3)


def test_saved_model_scores_open_requests_with_unseen_types(spark, workspace):
    def make_closed_requests(type_desc, closed_date):
        return [
            make_request(
                type_desc=type_desc, created_date="2023-01-01", status_date=closed_date
            )
        ] * 200

    model_dir = workspace.folder("model")
    train_df = make_curated_df(
        spark,
        *make_closed_requests("quick", "2023-01-02"),
        *make_closed_requests("slow", "2023-02-20"),
    )
    predict_durations(train_df, CUTOFF, model_dir)
    open_requests = (
        make_request(type_desc=type_desc, status_desc="New")
        for type_desc in ("quick", "slow", "unseen")
    )
    scored_df = DURATION_MODEL.score(
        with_time_features(make_curated_df(spark, *open_requests)), model_dir
    )
    days_by_type = dict(values(scored_df, "type_desc", "predicted_days"))
    assert days_by_type == pytest.approx(
        {"quick": 1, "slow": 50, "unseen": 9}, rel=0.25
    )


def test_slow_closure_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = table(queries.predict_slow_closure(spark, sample_dir))
    assert compute_roc_auc(scored_pdf.is_slow, scored_pdf.slow_probability) >= 0.8
    assert scored_pdf.slow_probability.mean() == pytest.approx(
        scored_pdf.is_slow.mean(), abs=0.03
    )


def test_duplicate_model_meets_auc_threshold(spark, sample_dir):
    scored_pdf = table(queries.predict_duplicate_reports(spark, sample_dir))
    assert (
        compute_roc_auc(scored_pdf.is_duplicate, scored_pdf.duplicate_probability)
        >= 0.85
    )


def test_neighbor_age_uses_only_earlier_requests(spark):
    times = {"a": "10:00", "b": "10:00", "c": "10:30", "d": "15:00"}
    rows = [
        make_request(request_id=request_id, created_date=f"2024-03-01 {time}")
        for request_id, time in times.items()
    ]
    rows.append(make_request(request_id="e", location_lat=99.0))
    features_df = with_neighbor_age(make_curated_df(spark, *rows))
    ages = dict(values(features_df, "request_id", "neighbor_age"))
    assert ages == {"a": -1, "b": -1, "c": 0, "d": 2, "e": -1}


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_requests=[make_request(), make_request(created_date="2024-01-01")]
    )
    assert values(
        queries.predict_slow_closure(spark, data_dir), "slow_probability"
    ) == [0.5]
    assert values(queries.infer_missing_city(spark, data_dir), "predicted_city") == [
        None,
        None,
    ]


def test_city_inference_meets_accuracy_threshold(spark, sample_dir):
    scored_pdf = table(queries.infer_missing_city(spark, sample_dir))
    labeled_pdf = scored_pdf.dropna(subset="known_city")
    assert scored_pdf.predicted_city.notna().all()
    assert (labeled_pdf.predicted_city == labeled_pdf.known_city).mean() >= 0.96


def test_known_city_resolves_aliases_without_trimming(spark, tmp_path):
    spellings = ["vELM", "éstrel COVE", "velmarra ", None]
    rows = [make_request(created_date="2020-01-01", location_city="Éstrel Cove")]
    rows += [
        make_request(location_city=city, location_zip_code=None) for city in spellings
    ]
    data_dir = write_tables(
        tmp_path, raw_requests=rows, zip_areas=generate_edge_case_tables(0)["zip_areas"]
    )
    scored_df = queries.infer_missing_city(spark, data_dir)
    known_cities = dict(values(scored_df, "location_city", "known_city"))
    assert known_cities == dict(zip(spellings, ["VELMARRA", "Éstrel Cove", None, None]))
    assert set(values(scored_df, "predicted_city")) == {"Éstrel Cove"}


def test_forecast_beats_recent_mean_without_data_leakage(spark, large_sample_dir):
    requests_df = Dataset(spark, large_sample_dir).curated()
    start = date(2024, 3, 1)
    day_offset = datediff(col("created_date").cast("date"), lit(start))
    recent_counts = dict(
        requests_df.where(day_offset.between(-28, -1))
        .groupBy("method_received")
        .count()
        .collect()
    )
    forecast_pdf = table(forecast_volume(requests_df, start))
    baseline_error = (
        (
            forecast_pdf.method_received.map(recent_counts) / 28
            - forecast_pdf.actual_requests
        )
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 28 * len(recent_counts)
    assert (
        forecast_pdf.actual_requests.sum()
        == requests_df.where(day_offset.between(0, 27)).count()
    )
    assert (
        forecast_pdf.forecast_requests - forecast_pdf.actual_requests
    ).abs().sum() <= 0.85 * baseline_error
    history_only_forecast = values(
        forecast_volume(requests_df.where(day_offset < 0), start), "forecast_requests"
    )
    assert history_only_forecast == pytest.approx(
        sorted(forecast_pdf.forecast_requests)
    )


def test_forecast_is_robust_to_volume_spike_and_outlier_date(spark):
    start = date(2024, 3, 1)
    days = [start - timedelta(days_ago) for days_ago in range(1, 731)] * 10
    days += [date(2024, 2, 27)] * 500 + [date(1970, 1, 1)]
    requests_df = make_curated_df(
        spark, *(make_request(created_date=str(day)) for day in days)
    )
    forecast = values(forecast_volume(requests_df, start), "forecast_requests")
    assert forecast == pytest.approx([10] * 28, rel=0.05)


def test_injected_data_entry_errors_get_high_anomaly_scores(spark, large_sample_dir):
    requests_df = Dataset(spark, large_sample_dir).curated()
    common_type = requests_df.agg(mode("type_desc")).first()[0]
    typical_df = requests_df.where(
        (col("type_desc") == common_type)
        & (col("location_zip_code") == "00141")
        & (col("method_received") == "phone")
        & (hour("created_date") == 10)
    )
    errors = {
        "point_for_zip": {"location_lat": lit(-36.4)},
        "city_for_zip": {"location_city": lit("Nowhere")},
        "duration_for_type": {"case_duration_days": lit(36_500)},
    }
    for reason, overrides in errors.items():
        template_df = typical_df.orderBy("request_id").limit(1)
        requests_df = requests_df.union(
            template_df.withColumns({"request_id": lit(reason), **overrides})
        )
    scored_pdf = table(compute_anomaly_scores(requests_df))
    injected_pdf = scored_pdf[scored_pdf.request_id.isin(errors)]
    assert len(scored_pdf) == requests_df.count() and len(injected_pdf) == len(errors)
    assert (injected_pdf.main_reason == injected_pdf.request_id).all()
    assert (injected_pdf.unusual_score > scored_pdf.unusual_score.quantile(0.95)).all()


def brute_force_min_cost(points, weights, num_clusters):
    """Return the minimum weighted k-means cost over all possible cluster assignments."""
    labels = np.array(list(product(range(num_clusters), repeat=len(points))))
    explained_sum_squares = 0
    for cluster in range(num_clusters):
        member_weights = (labels == cluster) * weights
        explained_sum_squares += ((member_weights @ points) ** 2).sum(
            axis=1
        ) / np.maximum(member_weights.sum(axis=1), 1)
    return weights @ (points**2).sum(axis=1) - explained_sum_squares.max()


def check_centers_and_get_cost(spark, points, num_centers):
    valid_rows = (make_request(location_x=x, location_y=y) for x, y in points.tolist())
    invalid_rows = (
        make_request(location_x=x, location_y=0.0) for x in (0.0, None, np.nan, np.inf)
    )
    centers_pdf = table(
        place_centers(make_raw_df(spark, *valid_rows, *invalid_rows), num_centers)
    ).sort_values("center_no")
    centers = centers_pdf[["center_x", "center_y"]].to_numpy()
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    clusters = pd.DataFrame(points).groupby(squared_distances.argmin(axis=1))
    cost = squared_distances.min(axis=1).sum()
    assert list(centers_pdf.center_no) == list(
        range(1, min(num_centers, len(np.unique(points, axis=0))) + 1)
    )
    assert centers.tolist() == sorted(centers.tolist())
    assert list(centers_pdf.requests) == list(clusters.size())
    assert (
        centers_pdf.requests * centers_pdf.rms_distance_feet**2
    ).sum() == pytest.approx(cost)
    assert ((points - clusters.transform("mean")) ** 2).to_numpy().sum() >= 0.99 * cost
    return cost


@pytest.mark.parametrize("seed", range(3))
def test_centers_are_near_optimal(spark, seed):
    points = np.random.default_rng(seed).uniform(1, 1000, (9, 2))
    assert check_centers_and_get_cost(spark, points, 3) <= 1.1 * brute_force_min_cost(
        points, np.ones(9), 3
    )


def test_centers_cover_small_clusters_and_distant_outliers(spark):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal([2e6 + 1e4 * (n % 4), 7e6 + 1e4 * (n // 4)], 200, (size, 2))
        for n, size in enumerate([3000, *[40] * 9])
    ]
    outliers = np.array([[1e12, -1e12], [5.0, 7e6]])
    ground_truth_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert (
        check_centers_and_get_cost(spark, np.vstack([*clusters, outliers]), 12)
        <= 1.02 * ground_truth_cost
    )


def test_each_distinct_point_is_a_center_when_fewer_than_k(spark):
    points = np.array([[2061417.14, 0.1]] * 7 + [[2061417.15, 0.1]] * 3 + [[0.0, 7.7]])
    assert check_centers_and_get_cost(spark, points, 12) == 0


def check_segments_and_get_cost(spark, counts):
    requests_df = spark.createDataFrame(
        [
            (f"{zip_index:05}", f"type {type_index}")
            for (zip_index, type_index), n in np.ndenumerate(counts)
            for _ in range(n)
        ],
        ["location_zip_code", "type_desc"],
    )
    segments_pdf = table(segment_zips(requests_df)).sort_values("location_zip_code")
    profiles = counts / counts.sum(axis=1, keepdims=True)
    segment_totals = (
        pd.DataFrame(counts)
        .groupby(segments_pdf.segment.to_numpy())
        .transform("sum")
        .to_numpy()
    )
    distances = np.linalg.norm(
        profiles - segment_totals / segment_totals.sum(axis=1, keepdims=True), axis=1
    )
    num_segments = min(4, len(np.unique(profiles, axis=0)))
    assert list(segments_pdf.segment.unique()) == list(range(1, num_segments + 1))
    assert list(segments_pdf.requests) == list(counts.sum(axis=1))
    assert list(segments_pdf.profile_distance) == pytest.approx(distances, abs=1e-12)
    return segments_pdf.requests.to_numpy() @ distances**2


@pytest.mark.parametrize("seed", range(3))
def test_segments_are_near_optimal(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 200, 8)
    counts = rng.multinomial(sizes, rng.dirichlet([0.5] * 5, 8))
    optimal_cost = brute_force_min_cost(counts / sizes[:, None], sizes, 4)
    assert check_segments_and_get_cost(spark, counts) <= 1.1 * optimal_cost


def test_equal_profiles_share_a_segment(spark):
    assert (
        check_segments_and_get_cost(
            spark, np.array([[1, 2], [3, 6], [5, 0], [1, 0], [7, 14]])
        )
        == 0
    )


def test_segmentation_includes_low_volume_zip_codes(spark):
    counts = np.array(
        [[3, 0, 0, 0], [0, 3, 0, 0]] * 300 + [[0, 0, 1, 0], [0, 0, 0, 1]] * 20
    )
    assert check_segments_and_get_cost(spark, counts) == 0


def test_segmentation_accounts_for_total_weight_of_low_volume_zip_codes(spark):
    high_volume = np.tile(
        np.hstack([4 + 4 * np.eye(4, dtype=int), np.zeros((4, 3), int)]), (125, 1)
    )
    low_volume = np.tile(
        np.hstack([np.zeros((3, 4), int), 19 * np.eye(3, dtype=int)]), (200, 1)
    )
    assert check_segments_and_get_cost(
        spark, np.vstack([high_volume, low_volume])
    ) == pytest.approx(300)


def test_point_whose_squared_coordinate_overflows_gets_its_own_center(spark):
    x_coords = [1e200, 1000.0, 1002.0, 5000.0, 5004.0]
    raw_df = make_raw_df(
        spark, *(make_request(location_x=x, location_y=1.0) for x in x_coords)
    )
    centers = values(
        place_centers(raw_df, 3), "center_x", "requests", "rms_distance_feet"
    )
    assert centers == [(1001, 2, 1), (5002, 2, 2), (1e200, 1, 0)]


def run_channel_forecasts(spark, **daily_counts):
    """Return each channel's forecast for the 28 days following its daily count history."""
    start = date(2024, 3, 1)
    rows = [
        (channel, start - timedelta(len(counts) - day), int(count))
        for channel, counts in daily_counts.items()
        for day, count in enumerate(counts)
    ]
    counts_df = spark.createDataFrame(
        rows, "method_received string, created_date date, count int"
    )
    requests_df = counts_df.withColumn("copy", explode(array_repeat("count", "count")))
    forecast_pdf = table(forecast_volume(requests_df, start)).sort_values(
        "forecast_day"
    )
    return forecast_pdf.groupby("method_received").forecast_requests.apply(np.array)


def test_forecast_follows_trend_across_history_lengths(spark):
    history, actual = np.split(np.linspace(10, 200, 328).round(), [300])
    linear_trends = {
        f"days_{days}": np.linspace(10, 200, days).round() for days in (365, 366)
    }
    forecasts = run_channel_forecasts(spark, rising=history, **linear_trends)
    baseline_error = np.abs(history[-28:].mean() - actual).sum()
    assert np.abs(forecasts["rising"] - actual).sum() <= 0.5 * baseline_error
    assert forecasts["days_365"] == pytest.approx(forecasts["days_366"], rel=0.01)


def test_forecast_is_stable_when_history_gap_grows_slightly(spark):
    histories = {f"gap_{days}": [20] * 1000 + [0] * days + [1] for days in (360, 370)}
    forecasts = run_channel_forecasts(spark, **histories)
    assert forecasts["gap_360"] == pytest.approx(forecasts["gap_370"], rel=0.1)
