"""Queries that train models on the earlier part of the extract and apply them to the rest."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbledger.dataset import Dataset
from curbledger.models import centers, city, forecast, intake, segments, unusual
from curbledger.storage import new_scratch_path

TRAINING_CUTOFF = datetime(2023, 7, 1)
FORECAST_START = date(2024, 3, 1)


def predict_case_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual days to close for each holdout request."""
    requests = Dataset(spark, data_dir).curated()
    model_path = new_scratch_path(spark, "duration_model")
    return intake.predict_durations(requests, TRAINING_CUTOFF, model_path)


def predict_slow_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout request's probability of not closing within 14 days, and the outcome."""
    requests = Dataset(spark, data_dir).curated()
    model_path = new_scratch_path(spark, "slow_model")
    return intake.predict_slow_closures(requests, TRAINING_CUTOFF, model_path)


def predict_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout request's probability of being marked a duplicate, and the outcome."""
    requests = Dataset(spark, data_dir).curated()
    model_path = new_scratch_path(spark, "duplicate_model")
    return intake.predict_duplicates(requests, TRAINING_CUTOFF, model_path)


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily request counts per channel."""
    return forecast.forecast_volume(Dataset(spark, data_dir).curated(), FORECAST_START)


def infer_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the city of each raw row that is recent or has no recognizable city."""
    dataset = Dataset(spark, data_dir)
    city_lookup = city.build_city_lookup(
        dataset.table("city_aliases"), dataset.table("zip_areas")
    )
    return city.infer_cities(
        dataset.table("raw_requests"), city_lookup, TRAINING_CUTOFF
    )


def unusual_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's anomaly score from its type, location, time, channel and duration."""
    return unusual.compute_anomaly_scores(Dataset(spark, data_dir).curated())


def service_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve service centers, assigning each request to the nearest one."""
    return centers.place_centers(Dataset(spark, data_dir).table("raw_requests"))


def zip_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip codes into four segments by request type distribution."""
    return segments.segment_zips(Dataset(spark, data_dir).curated())
