"""Build a sparse edge set with the same connected components as the full request proximity graph.

Space and time are partitioned into cells small enough that all requests of the same type in a cell
are neighbors. Each request needs only one edge to its cell's leader (the lowest request ID), and
two cells need only one edge between their leaders if any of their requests are neighbors.
Bounding boxes and representative points resolve most cell pairs. The remaining pairs are compared
by brute force if they are small, and spatially subdivided otherwise.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    struct,
)

from curbledger.functions.numbers import floor_div
from curbledger.operators.joins import join_by_key
from curbledger.spatial.reach import AXES, Proximity, bounding_box, to_cartesian
from curbledger.storage import materialize, materialize_with_metrics

MAX_DIRECT_COMPARISONS = 4096

_CELL_KEYS = ["type_desc", "cell"]
_EDGE_COLUMNS = ["src", "dst"]
# At this depth a cell is about a nanometer wide, and any remaining points are compared by brute force.
_MAX_DEPTH = 36


def build_spanning_edges(
    points_df: DataFrame,
    proximity: Proximity,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Build ``src``-``dst`` edges between request IDs. All points must have valid coordinates."""
    point = struct("time", "lat", "lon")
    sites_df = points_df.withColumns(
        {"cell": _cell_index(point, proximity, depth=0), "first": point, "last": point}
    )
    cells_df = materialize(
        sites_df.groupBy(_CELL_KEYS).agg(
            F.min("request_id").alias("leader"), _cell_summary()
        )
    )
    multi_point_cells_df = cells_df.filter(col("extent.size") > 1).select(
        *_CELL_KEYS, "leader"
    )
    intra_cell_df = (
        join_by_key(sites_df, multi_point_cells_df, _CELL_KEYS)
        .select("request_id", "leader")
        .toDF(*_EDGE_COLUMNS)
    )
    inter_cell_dfs = _link_cell_pairs(
        _find_adjacent_cells(cells_df, proximity), sites_df, proximity, max_comparisons
    )
    return reduce(DataFrame.union, inter_cell_dfs, intra_cell_df).filter(
        col("src") != col("dst")
    )


def _cell_index(point: Column, proximity: Proximity, depth: int) -> Column:
    """Return the index of the cell containing ``point`` at the given depth.

    At depth 0 a cell is half the search radius wide, so its diagonal is shorter than the radius.
    """
    position = to_cartesian(point)
    cell_size = proximity.meters / 2 ** (depth + 1)
    return struct(
        floor_div(point["time"], proximity.micros).alias("period"),
        *(floor(position[axis] / cell_size).alias(axis) for axis in AXES),
    )


def _earliest_and_latest_points() -> list[Column]:
    """Return aggregates for the first and last points, the closest in time to earlier and later cells."""
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def _cell_summary() -> Column:
    """Return an aggregate struct of a cell's index, size, bounding box and representative points."""
    bbox = bounding_box(to_cartesian(col("first")))
    return struct(
        "cell", count("*").alias("size"), *bbox, *_earliest_and_latest_points()
    ).alias("extent")


def _find_adjacent_cells(cells_df: DataFrame, proximity: Proximity) -> DataFrame:
    """Return each pair of nearby cells once. The grid geometry bounds the number of cells per block."""
    later, earlier = col("later"), col("earlier")
    leaders_df = cells_df.select("type_desc", "leader", "extent")
    left_df = leaders_df.toDF("type_desc", "src", "later")
    right_df = leaders_df.toDF("type_desc", "dst", "earlier")
    earlier_block = proximity.block_of(earlier["low"], earlier["first"]["time"])
    return (
        proximity.with_blocks_in_reach(
            left_df, later["low"], later["high"], later["first"]["time"]
        )
        .join(right_df.withColumn("block", earlier_block), ["block", "type_desc"])
        .filter((later["cell"] > earlier["cell"]) & (col("src") != col("dst")))
        .drop("block")
    )


def _link_cell_pairs(
    pairs_df: DataFrame, sites_df: DataFrame, proximity: Proximity, max_comparisons: int
) -> Iterator[DataFrame]:
    """Yield edges for the cell pairs that contain neighboring requests."""
    later, earlier = col("later"), col("earlier")
    within_max_gap = (
        later["first"]["time"] - earlier["last"]["time"] <= proximity.micros
    )
    bbox_corners = later["low"], later["high"], earlier["low"], earlier["high"]
    may_link = within_max_gap & proximity.may_cover(*bbox_corners)
    is_linked = within_max_gap & proximity.covers(later["first"], earlier["last"])
    is_small = later["size"].cast("double") * earlier["size"] <= max_comparisons

    for depth in range(1, _MAX_DEPTH + 1):
        use_brute_force = is_small | lit(depth == _MAX_DEPTH)
        metrics = count_if(~is_linked), count_if(~is_linked & ~use_brute_force)
        pairs_df, num_unresolved, num_large_pairs = materialize_with_metrics(
            pairs_df.filter(may_link), *metrics
        )
        linked_df = pairs_df.filter(is_linked).select(_EDGE_COLUMNS)
        unresolved_df = pairs_df.filter(~is_linked)
        yield linked_df
        if not num_unresolved:
            return

        sites_df = materialize(_get_sites_in_cells(unresolved_df, sites_df))
        unresolved_df = unresolved_df.join(linked_df, _EDGE_COLUMNS, "anti")
        members_df = sites_df.select(*_CELL_KEYS, struct("first", "last"))
        yield _parts(unresolved_df.filter(use_brute_force), members_df).filter(
            is_linked
        ).select(_EDGE_COLUMNS).distinct()
        if not num_large_pairs:
            return

        subcell_columns = {
            "parent": col("cell"),
            "cell": _cell_index(col("first"), proximity, depth),
        }
        sites_df = sites_df.withColumns(subcell_columns)
        large_pairs_df = unresolved_df.filter(~use_brute_force)
        pairs_df = _parts(
            large_pairs_df,
            sites_df.groupBy(*_CELL_KEYS, "parent").agg(_cell_summary()).drop("cell"),
        )


def _get_sites_in_cells(pairs_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return one row per location in each paired cell. Only its first and last times affect links."""
    cells_df = pairs_df.select(
        "type_desc", explode(array("later.cell", "earlier.cell"))
    )
    return (
        join_by_key(sites_df, cells_df.toDF(*_CELL_KEYS).distinct(), _CELL_KEYS, "semi")
        .groupBy(*_CELL_KEYS, "first.lat", "first.lon")
        .agg(*_earliest_and_latest_points())
    )


def _parts(pairs_df: DataFrame, children_df: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of its children (subcells or sites).

    The columns of ``children_df`` must be request type, parent cell and child, in that order.
    """
    for side in ("later", "earlier"):
        keyed_df = pairs_df.withColumn("whole", col(side)["cell"]).drop(side)
        pairs_df = keyed_df.join(
            children_df.toDF("type_desc", "whole", side), ["type_desc", "whole"]
        )
    return pairs_df.drop("whole")
