"""Entry points that run the reports on the curated extract from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.dataset import Dataset
from curbledger.plans.queries import published
from curbledger.reports import dashboard, durations, locations, places, sampling, trends
from curbledger.sinks.folders import write_folder
from curbledger.storage import new_scratch_path


def monthly_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and the mean time to close per month and channel."""
    return dashboard.monthly_summary(Dataset(spark, data_dir).curated())


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of summary metrics over year, channel, status and county."""
    cube = dashboard.filter_cube(Dataset(spark, data_dir).curated())
    return write_folder(cube, new_scratch_path(spark, "filter_cube"))


def channel_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of requests per year and type."""
    return dashboard.channel_mix(Dataset(spark, data_dir).curated())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per channel, weekday and hour of day."""
    return dashboard.weekly_profile(Dataset(spark, data_dir).curated())


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for every dashboard chart from the published main table."""
    return dashboard.chart_data(published(Dataset(spark, data_dir)).read())


def top_types_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten request types per city and year."""
    return places.top_types(Dataset(spark, data_dir).curated())


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and open request counts by region, county, city and zip code."""
    return places.drill_down(Dataset(spark, data_dir).curated())


def zip_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly requests per 1,000 residents for each zip area."""
    dataset = Dataset(spark, data_dir)
    return places.rates_per_resident(dataset.curated(), dataset.table("zip_areas"))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and the most frequent type per grid cell at four zoom levels."""
    return places.grid_density(Dataset(spark, data_dir).curated())


def zip_type_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or under-represented each request type is in each zip code."""
    return places.type_concentration(Dataset(spark, data_dir).curated())


def type_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year trend in monthly volume for each request type."""
    return trends.year_over_year(Dataset(spark, data_dir).curated())


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per type and flag spikes relative to the trailing four weeks."""
    return trends.volume_spikes(Dataset(spark, data_dir).curated())


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of open requests per channel."""
    return trends.daily_backlog(Dataset(spark, data_dir).curated())


def duration_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 days to close per request type."""
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return durations.duration_percentiles(
        Dataset(spark, data_dir).curated(), percentiles
    )


def slow_case_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed requests whose duration is a high outlier for their type."""
    return durations.slow_cases(Dataset(spark, data_dir).curated())


def open_case_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open requests by type and age band."""
    return durations.open_aging(Dataset(spark, data_dir).curated())


def closure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each channel's requests still open, by days since creation."""
    return durations.survival_curve(Dataset(spark, data_dir).curated())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per year and channel."""
    return durations.closing_hour_quantiles(Dataset(spark, data_dir).curated())


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations per type, by year and overall, from stored yearly sketches."""
    sketches = locations.location_sketches(Dataset(spark, data_dir).curated())
    return locations.distinct_locations(
        write_folder(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by request count, including default map coordinates."""
    return locations.busiest_locations(Dataset(spark, data_dir).table("raw_requests"))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of requests, stratified by year and channel."""
    return sampling.stratified_sample(Dataset(spark, data_dir).curated())
