"""Validate sketch estimates and stratified samples against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, format_string, lit, when

from curbledger.dataset import Dataset
from curbledger.reports import queries
from curbledger.reports.locations import distinct_locations, location_sketches
from curbledger.reports.sampling import stratified_sample
from tests.support import settings, values


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def requests(spark, data_dir):
    return Dataset(spark, data_dir).curated().toArrow().to_pandas()


def test_distinct_locations(spark, data_dir, requests):
    groups = {
        (request_type, None): rows
        for request_type, rows in requests.groupby("type_desc")
    }
    groups |= dict(list(requests.groupby(["type_desc", "year"])))
    estimates = queries.approx_distinct_locations(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate.type_desc, estimate.year]
        exact_count = len(set(zip(rows.location_lat, rows.location_long)))
        assert estimate.requests == len(rows)
        assert estimate.approx_locations == pytest.approx(exact_count, rel=0.03)


def test_locations_are_deduplicated_across_years(spark):
    requests = spark.range(600_000).select(
        lit("a").alias("type_desc"),
        floor(col("id") / 200_000).alias("year"),
        (col("id") % 250_000 / 1e6).alias("location_lat"),
        when(col("id") < 300_000, 0.0).otherwise(-0.0).alias("location_long"),
    )
    report = distinct_locations(location_sketches(requests))
    estimates = dict(values(report, "year", "approx_locations"))
    assert estimates == pytest.approx(
        {None: 250_000, 0: 200_000, 1: 200_000, 2: 200_000}, rel=0.03
    )


def test_duration_quantiles_are_within_rank_error(spark, data_dir, requests):
    groups = requests[requests.status_desc == "Closed"].groupby(
        ["year", "method_received"]
    )
    estimates = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for year, channel, size, *quantiles in estimates:
        rows = groups.get_group((year, channel))
        hours = np.sort((rows.status_date - rows.created_date) / np.timedelta64(1, "h"))
        assert size == len(hours)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                math.floor((probability - 0.005) * size),
                math.ceil((probability + 0.005) * size),
            ]
            low, high = hours[np.clip(ranks, 1, size) - 1]
            assert low <= estimate <= high


def test_sample_size_is_exact_per_stratum(spark, data_dir, requests):
    strata = requests.groupby(["year", "method_received"]).request_id.agg(set)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sampled_rows = (
            queries.stratified_review_sample(spark, data_dir).toArrow().to_pandas()
        )
    samples = sampled_rows.sort_values("sample_no").groupby(["year", "method_received"])
    assert samples.ngroups == len(strata)
    for stratum, rows in samples:
        stratum_ids = strata[stratum]
        assert list(rows.sample_no) == list(
            range(1, math.ceil(len(stratum_ids) / 100) + 1)
        )
        assert list(rows.request_id) == sorted(set(rows.request_id) & stratum_ids)
        assert set(rows.stratum_size) == {len(stratum_ids)}
        assert rows.weight.sum() == pytest.approx(len(stratum_ids))


def test_sample_depends_only_on_seed(sample):
    requests = sample.curated()
    sampled_ids = values(stratified_sample(requests), "request_id")
    assert (
        values(stratified_sample(requests.union(requests).repartition(7)), "request_id")
        == sampled_ids
    )
    assert values(stratified_sample(requests, seed=1), "request_id") != sampled_ids


def test_sample_is_uniformly_distributed(spark):
    requests = spark.range(200_000).select(
        lit(2024).alias("year"),
        lit("app").alias("method_received"),
        format_string("%06d", "id").alias("request_id"),
    )
    sampled_ids = np.array(values(stratified_sample(requests), "request_id"), dtype=int)
    assert len(sampled_ids) == 2000
    assert np.abs(np.bincount(sampled_ids // 20_000) - 200).max() < 4 * math.sqrt(200)
