"""Check that proximity searches match brute-force pairwise comparison, even on dense input."""

import math
import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from curbledger.functions.dates import MICROS_PER_HOUR
from curbledger.spatial.links import build_spanning_edges
from curbledger.spatial.neighbors import find_latest_neighbors
from curbledger.spatial.reach import Proximity
from tests.support import find_connected_components

PROXIMITY_THRESHOLD = Proximity(100, timedelta(hours=24))
METERS_PER_DEGREE = 6_371_000 * math.pi / 180
Point = Row("type_desc", "request_id", "time", "lat", "lon")


def generate_clustered_points(seed, num_points, spread_meters, hours):
    """Generate clusters at mid-latitude, a pole and the antimeridian, with many ties and duplicates."""
    rng = random.Random(seed)
    spread_degrees = spread_meters / METERS_PER_DEGREE
    regions = [
        (36.25, -41.0, spread_degrees),
        (90.0, 0.0, 180),
        (-3.0, 180.0, spread_degrees),
    ]
    cluster_centers = [
        (
            lat + rng.uniform(-1, 0) * spread_degrees,
            lon + rng.uniform(-1, 1) * lon_spread,
            rng.random(),
        )
        for lat, lon, lon_spread in regions * 25
    ]
    points = []
    for i in range(num_points):
        lat, lon, time_fraction = rng.choice(cluster_centers)
        jitter = rng.choice([0, 30]) / METERS_PER_DEGREE
        points.append(
            Point(
                rng.choice("aaab"),
                f"SR-{i if rng.random() < 0.98 else i // 2}",
                (int(time_fraction * hours) - 40 + rng.randrange(12)) * MICROS_PER_HOUR,
                lat - rng.random() * jitter,
                (lon + rng.random() * jitter + 180) % 360 - 180,
            )
        )
    return points + points[:20]


def are_neighbors(a, b):
    if a.type_desc != b.type_desc or abs(a.time - b.time) > PROXIMITY_THRESHOLD.micros:
        return False
    lat_a, lat_b, delta_lon = map(math.radians, (a.lat, b.lat, a.lon - b.lon))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    distance_meters = 2 * 6_371_000 * math.asin(math.sqrt(haversine))
    return (
        a.request_id != b.request_id and distance_meters <= PROXIMITY_THRESHOLD.meters
    )


@pytest.mark.parametrize(
    ("leaf_size", "strictly_earlier"),
    [(10_000, False), (3, False), (3, True), (40, False)],
)
def test_latest_neighbors_match_brute_force(spark, leaf_size, strictly_earlier):
    points = generate_clustered_points(leaf_size, 900, spread_meters=400, hours=100)
    points += [Point(p.type_desc, "SR-0", *p[2:]) for p in points[::3]]
    expected = {}
    for probe in set(points):
        matches = [
            (probe.time - candidate.time, candidate.request_id)
            for candidate in points
            if probe.time - candidate.time >= strictly_earlier
            and are_neighbors(probe, candidate)
        ]
        if matches:
            expected[tuple(probe)] = min(matches)

    points_df = spark.createDataFrame(points)
    actual = find_latest_neighbors(
        points_df, points_df, PROXIMITY_THRESHOLD, strictly_earlier, leaf_size
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:-1]: tuple(row.match) for row in actual} == expected


@pytest.mark.parametrize("max_comparisons", [10_000, 1, 30])
def test_spanning_edges_preserve_connected_components(spark, max_comparisons):
    points = generate_clustered_points(
        max_comparisons, 1200, spread_meters=500, hours=120
    )
    all_edges = [
        (a.request_id, b.request_id)
        for a, b in combinations(points, 2)
        if are_neighbors(a, b)
    ]
    spanning_edges = build_spanning_edges(
        spark.createDataFrame(points), PROXIMITY_THRESHOLD, max_comparisons
    ).collect()
    assert find_connected_components(spanning_edges) == find_connected_components(
        all_edges
    )
    assert (
        len(find_connected_components(all_edges)) > 30
        and len(spanning_edges) < len(all_edges) / 3
    )


@pytest.fixture
def two_dense_blocks(spark):
    """Return 100,000 requests within one hour, in two clusters just over the search radius apart."""
    row_id = col("id")
    north_offset_meters = row_id % 2 * 111 + row_id * 7919 % 10_007 / 1000
    return spark.range(100_000).select(
        lit("a").alias("type_desc"),
        row_id.cast("string").alias("request_id"),
        (row_id * 36_000).alias("time"),
        (36 + north_offset_meters / METERS_PER_DEGREE).alias("lat"),
        (-41 + row_id * 104_729 % 9973 / 1000 / METERS_PER_DEGREE).alias("lon"),
    )


def test_spanning_edges_stay_sparse_on_dense_clusters(two_dense_blocks):
    edges = build_spanning_edges(two_dense_blocks, PROXIMITY_THRESHOLD).collect()
    assert len(edges) < 100_100 and sorted(
        map(len, find_connected_components(edges))
    ) == [50_000, 50_000]


def test_neighbor_search_is_exact_on_dense_clusters(two_dense_blocks):
    neighbors_df = find_latest_neighbors(
        two_dense_blocks, two_dense_blocks, PROXIMITY_THRESHOLD
    )
    assert neighbors_df.groupBy("match.gap").count().collect() == [(72_000, 99_998)]
