"""Cluster zip codes into segments with similar request type distributions."""

import json
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_set,
    count_if,
    expr,
    get,
    least,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from curbledger.functions.numbers import sum_where
from curbledger.models import kmeans
from curbledger.operators.joins import join_by_key
from curbledger.storage import keeps_only_result, materialize, materialize_with_metrics

_ZIP = "location_zip_code"
_SAMPLING_PASSES = 3
_SAMPLES_PER_SEGMENT = 6
_MIN_GAIN = 0.001


@keeps_only_result
def segment_zips(requests: DataFrame, count: int = 4, seed: int = 0) -> DataFrame:
    """Return each zip code's segment and the distance from its profile to the segment centroid.

    Uses k-means weighted by request count. Initialization and iterations run as joins on the sparse
    request type profiles of all zip codes. Each iteration lowers the cost, until convergence.
    """
    profiles_df = _build_zip_profiles(requests)
    assignments_df = _init_segments(profiles_df, count, seed)
    current_distance = col("own")
    min_distance = col("nearest")
    best_segment = (array_position("distances", min_distance) - 1).cast("int")
    while True:
        distances_df, num_reassigned, used_segments_json, cost, gain, worst_fit_zip = (
            materialize_with_metrics(
                _compute_segment_distances(profiles_df, assignments_df, count),
                count_if(col("segment") != best_segment),
                to_json(collect_set("segment")),
                F.sum(col("requests") * current_distance),
                F.sum(col("requests") * (current_distance - min_distance)),
                F.max(struct(col("requests") * current_distance, _ZIP))[_ZIP],
            )
        )
        empty_segments = sorted(set(range(count)) - set(json.loads(used_segments_json)))
        if num_reassigned and gain >= _MIN_GAIN * cost:
            segment = best_segment
        elif cost and empty_segments:
            segment = when(col(_ZIP) == worst_fit_zip, empty_segments[0]).otherwise(
                col("segment")
            )
        else:
            return _renumber_segments(distances_df)
        assignments_df = distances_df.select(_ZIP, segment.alias("segment"))


def _build_zip_profiles(requests: DataFrame) -> DataFrame:
    """Return the ``count`` per zip code and type, and its ``share`` of the zip's ``requests``."""
    return materialize(
        requests.groupBy(_ZIP, "type_desc")
        .count()
        .withColumn("requests", F.sum("count").over(Window.partitionBy(_ZIP)))
        .withColumn("share", col("count") / col("requests"))
    )


def _init_segments(profiles_df: DataFrame, count: int, seed: int) -> DataFrame:
    """Initialize segment assignments with scalable k-means++ (Bahmani et al., 2012).

    Each pass samples a few dozen zip codes as candidate centers, with probability proportional to
    their cost, and assigns every zip code to the ``cell`` of its nearest candidate so far. The cells
    summarize the full data and are clustered into segments by k-means with restarts and swaps.
    """
    squared_norm = _sum_of_squares("count") / F.pow("requests", 2)
    zips_df = profiles_df.groupBy(_ZIP, "requests").agg(squared_norm.alias("squares"))
    # 3.0 is a safe sentinel: the squared distance between two profiles is at most 2.
    zips_df = zips_df.withColumn(
        "home", struct(lit(3.0).alias("distance"), lit(0).alias("cell"))
    )
    sample_size = _SAMPLES_PER_SEGMENT * count
    for iteration in range(_SAMPLING_PASSES):
        uniform_draw = (
            pmod(xxhash64(lit(seed), lit(iteration), _ZIP), 2**40) + 0.5
        ) / 2**40
        sampling_key = -log(uniform_draw) / (col("requests") * col("home.distance"))
        candidates = (
            zips_df.filter("home.distance > 0")
            .orderBy(sampling_key, _ZIP)
            .take(sample_size)
        )
        if not candidates:
            break
        zips_df = materialize(
            _assign_to_nearest_center(
                zips_df, profiles_df, candidates, iteration * sample_size
            )
        )
    cells_df = zips_df.select(_ZIP, "requests", "home.cell")
    segment_by_cell = lit(_cluster_cells(cells_df, profiles_df, count, seed)).cast(
        "array<int>"
    )
    return cells_df.select(_ZIP, get(segment_by_cell, "cell").alias("segment"))


def _assign_to_nearest_center(
    zips_df: DataFrame,
    profiles_df: DataFrame,
    candidates: list[Row],
    first_cell_id: int,
) -> DataFrame:
    """Assign each zip code to the nearest of its current center and the new ``candidates``.

    Dot products use integer counts, so identical profiles get exactly the same distances.
    """
    zip_codes = [row[_ZIP] for row in candidates]
    counts = array(
        *(sum_where(col(_ZIP) == zip_code, col("count")) for zip_code in zip_codes)
    )
    by_type = profiles_df.filter(col(_ZIP).isin(zip_codes)).groupBy("type_desc")
    joined_df = join_by_key(
        profiles_df, by_type.agg(counts.alias("counts")), ["type_desc"], "left"
    )
    dot_products = ", ".join(
        f"sum(double(count) * counts[{index}])" for index in range(len(candidates))
    )
    dot_products = joined_df.groupBy(_ZIP).agg(
        expr(f"array({dot_products})").alias("products")
    )
    sizes, squared_norms = (
        lit([row[name] for row in candidates]) for name in ("requests", "squares")
    )

    def score_candidate(dot_product: Column, index: Column) -> Column:
        normalized_dot = zeroifnull(dot_product) / (
            col("requests").cast("double") * sizes[index]
        )
        distance = col("squares") + squared_norms[index] - 2 * normalized_dot
        return struct(distance.alias("distance"), (first_cell_id + index).alias("cell"))

    nearest_center = least("home", array_min(transform("products", score_candidate)))
    return (
        zips_df.join(dot_products, _ZIP)
        .withColumn("home", nearest_center)
        .drop("products")
    )


def _cluster_cells(
    cells_df: DataFrame, profiles_df: DataFrame, count: int, seed: int
) -> list[int]:
    """Cluster the cells and return their segments, indexed by cell ID.

    The Gram matrix of the cell profiles determines all pairwise distances.
    """
    cell_sizes = sorted(cells_df.groupBy("cell").agg(F.sum("requests")).collect())
    if not cell_sizes:
        return []
    cell_ids, weights = np.array(cell_sizes).T
    cell_counts = profiles_df.join(cells_df, _ZIP).groupBy("type_desc", "cell")
    cell_counts = cell_counts.agg(F.sum("count").cast("double").alias("count"))
    pairs_df = cell_counts.join(
        cell_counts.toDF("type_desc", "other", "other_count"), "type_desc"
    )
    dot_products_df = pairs_df.groupBy("cell", "other").agg(
        F.sum(col("count") * col("other_count"))
    )
    gram = np.zeros((cell_ids[-1] + 1, cell_ids[-1] + 1))
    for cell_id, other_id, dot_product in dot_products_df.collect():
        gram[cell_id, other_id] = dot_product
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[np.ix_(cell_ids, cell_ids)] / weights / weights[:, None]
    )
    points = eigenvectors * np.sqrt(eigenvalues.clip(min=0))
    centers = kmeans.fit_kmeans(points, weights.astype(float), count, seed)
    segment_by_cell = np.zeros(len(gram), int)
    segment_by_cell[cell_ids] = kmeans.squared_distances(points, centers).argmin(axis=0)
    return segment_by_cell.tolist()


def _compute_segment_distances(
    profiles_df: DataFrame, assignments_df: DataFrame, count: int
) -> DataFrame:
    """Compute each zip code's squared distance to its assigned (``own``) and ``nearest`` segments."""
    segment_cols = [f"segment_{index}" for index in range(count)]
    segment_counts = (
        sum_where(col("segment") == index, col("count")) for index in range(count)
    )
    type_counts_df = (
        profiles_df.join(assignments_df, _ZIP).groupBy("type_desc").agg(*segment_counts)
    )
    type_counts_df = materialize(type_counts_df.toDF("type_desc", *segment_cols))
    sizes, sums_of_squares = type_counts_df.agg(
        array(*map(F.sum, segment_cols)), array(*map(_sum_of_squares, segment_cols))
    ).first()
    return (
        profiles_df.join(type_counts_df, "type_desc")
        .groupBy(_ZIP, "requests")
        .agg(
            array(*map(_squared_distance, segment_cols, sizes, sums_of_squares)).alias(
                "distances"
            )
        )
        .join(assignments_df, _ZIP)
        .withColumn("own", get("distances", "segment"))
        .withColumn("nearest", array_min("distances"))
    )


def _squared_distance(
    name: str, size: int | None, all_squares: Decimal | None
) -> Column:
    """Build an aggregate for the squared distance from a zip code's profile to a segment centroid.

    Column ``name`` holds the segment's counts. Types missing from the zip code have no rows, so
    their contribution is the remainder of the segment's sum of squares. The remainder uses exact
    integer arithmetic, so identical profiles have a distance of exactly zero.
    """
    if not size:
        return lit(None).cast("double")
    present_term = F.sum(F.pow(col("share") - col(name) / size, 2))
    missing_term = (lit(all_squares) - _sum_of_squares(name)) / float(size) ** 2
    return present_term + missing_term


def _sum_of_squares(name: str) -> Column:
    decimal_col = col(name).cast("decimal(15,0)")
    return F.sum(decimal_col * decimal_col)


def _renumber_segments(distances_df: DataFrame) -> DataFrame:
    """Renumber the segments from 1, ordered by their lowest zip code."""
    min_zips = (
        distances_df.groupBy("segment").agg(F.min(_ZIP).alias("first_zip")).collect()
    )
    segment_order = [
        row.segment for row in sorted(min_zips, key=lambda row: row.first_zip)
    ]
    segment_id = array_position(
        lit(segment_order).cast("array<int>"), col("segment")
    ).cast("int")
    return distances_df.select(
        _ZIP,
        "requests",
        segment_id.alias("segment"),
        sqrt("own").alias("profile_distance"),
    )
