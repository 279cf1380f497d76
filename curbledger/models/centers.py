"""Choose crew base locations by k-means clustering of request coordinates."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan2,
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sqrt,
    var_pop,
)

from curbledger.functions.numbers import is_finite
from curbledger.models import kmeans

CENTER_SCHEMA = "center_no int, center_x double, center_y double, requests bigint, rms_distance_feet double"

_SECTORS = 16
_RING_RATIO = 1.4
_INNER_RING_FRACTION = 0.25
_MIN_GAIN = 0.008
_MAX_PASSES = 50
_SAFE_EXPONENT = 508


def place_centers(df: DataFrame, k: int = 12, seed: int = 0) -> DataFrame:
    """Find 2D centers that approximately minimize the sum of squared distances to the points.

    In each pass, Spark assigns all points to the current centers and aggregates them by ring and
    sector around each center. The summary has a few thousand cells regardless of input size and
    keeps distant points separate, so a thorough k-means search on it yields the next candidate
    centers. It takes about three passes for the improvement to drop below one percent.
    """
    x, y = col("location_x"), col("location_y")
    valid_df = df.where(is_finite(x) & is_finite(y) & ((x != 0) | (y != 0)))
    row_count, max_abs = valid_df.agg(
        count("*"), F.max(greatest(F.abs(x), F.abs(y)))
    ).first()
    if not row_count:
        return df.sparkSession.createDataFrame([], CENTER_SCHEMA)
    # Dividing by a power of two is exact, and keeps the sum of squared distances from overflowing.
    scale = 2.0 ** max(
        0, math.frexp(max_abs)[1] + row_count.bit_length() // 2 - _SAFE_EXPONENT
    )
    centers, cells = _optimize_centers(
        valid_df.select(x / scale, y / scale).toDF("x", "y"), k, seed
    )
    return df.sparkSession.createDataFrame(
        _build_centers_table(centers, cells, scale), CENTER_SCHEMA
    )


def _optimize_centers(
    points: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, pd.DataFrame]:
    """Refine the centers until convergence and return them with their cell summary."""
    *mean, variance = points.agg(
        avg("x"), avg("y"), var_pop("x") + var_pop("y")
    ).first()
    candidates = np.array([mean])
    radius = math.sqrt(variance)
    for _ in range(_MAX_PASSES):
        centers = np.unique(candidates, axis=0)
        cells = _summarize_cells(points, centers, radius)
        cell_means = cells[["x", "y"]].to_numpy()
        weights = cells["rows"].to_numpy(float)
        candidates = kmeans.fit_kmeans(cell_means, weights, k, seed, start=centers)
        cost = cells["cost"].sum()
        gain = kmeans.cost(cell_means, weights, centers) - kmeans.cost(
            cell_means, weights, candidates
        )
        if cost == 0 or (cells["center"].nunique() == k and gain <= _MIN_GAIN * cost):
            return centers, cells
        radius = math.sqrt(max(cost - gain, 0) / weights.sum())
    raise RuntimeError(f"the centers did not settle in {_MAX_PASSES} passes")


def _summarize_cells(
    points: DataFrame, centers: np.ndarray, radius: float
) -> pd.DataFrame:
    """Aggregate the row count, mean point and exact cost by center, ring and sector."""
    x, y, cost = col("x"), col("y"), col("cost")
    costs = array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centers.tolist())
    )
    center_x, center_y = (get(lit(axis), "center") for axis in centers.T.tolist())
    ring = floor(
        log(_RING_RATIO, greatest(sqrt(cost), lit(radius * _INNER_RING_FRACTION)))
    )
    sector = floor(atan2(y - center_y, x - center_x) / math.tau * _SECTORS)
    # Clamping makes the mean of identical points exactly that point.
    means = (least(greatest(avg(c), F.min(c)), F.max(c)).alias(c) for c in ("x", "y"))
    return (
        points.withColumn("costs", costs)
        .withColumn("cost", array_min("costs"))
        .withColumn("center", (array_position("costs", cost) - 1).cast("int"))
        .groupBy("center", ring.alias("ring"), sector.alias("sector"))
        .agg(count("*").alias("rows"), F.sum(cost).alias("cost"), *means)
        .toArrow()
        .to_pandas()
        .sort_values(["center", "ring", "sector"])
    )


def _build_centers_table(
    centers: np.ndarray, cells: pd.DataFrame, scale: float
) -> pa.Table:
    totals = cells.groupby("center")[["rows", "cost"]].sum()
    return pa.table(
        {
            "center_no": np.arange(1, len(totals) + 1),
            "center_x": scale * centers[totals.index, 0],
            "center_y": scale * centers[totals.index, 1],
            "requests": totals["rows"].to_numpy(),
            "rms_distance_feet": scale
            * np.sqrt(totals["cost"] / totals["rows"]).to_numpy(),
        }
    )
