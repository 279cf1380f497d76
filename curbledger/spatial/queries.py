"""Entry points that run the spatial jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.dataset import Dataset
from curbledger.spatial import areas, hot_spots, incidents


def locate_zip_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw request's zip code by coordinates and compare it to the entered one."""
    dataset = Dataset(spark, data_dir)
    requests_df = dataset.table("raw_requests").select(
        "request_id", "location_lat", "location_long", "location_zip_code"
    )
    return areas.locate_zips(requests_df, dataset.table("zip_areas"))


def repeat_location_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of repeated requests of the same type and location, with gaps of at most 30 days."""
    return incidents.repeat_episodes(Dataset(spark, data_dir).curated())


def match_duplicates_to_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each duplicate to the latest original of its type within 100 meters and the prior 72 hours."""
    return incidents.match_originals(Dataset(spark, data_dir).curated())


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into incidents by transitively linking those within 100 meters and 24 hours."""
    return incidents.cluster_incidents(Dataset(spark, data_dir).curated())


def hot_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with at least twice the mean request count into regions."""
    return hot_spots.hot_regions(Dataset(spark, data_dir).curated())
