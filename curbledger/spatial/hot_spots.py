"""Find regions of adjacent grid cells with unusually high request counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, min_by

from curbledger.functions import geo
from curbledger.operators.components import connected_components
from curbledger.operators.joins import join_by_key
from curbledger.storage import keeps_only_result, materialize

# The cell itself and half of its neighbors. Adjacency is symmetric, so the other half is redundant.
_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


@keeps_only_result
def hot_regions(requests: DataFrame, zoom: int = 8, times_mean: int = 2) -> DataFrame:
    """Return each cell with at least ``times_mean`` times the mean request count, and its region.

    A region is identified by its first cell in row-major order. The grid has ``2 ** zoom`` cells
    per degree.
    """
    cell_counts_df = materialize(
        requests.filter(geo.has_valid_point())
        .groupBy(
            geo.grid_cell_index(col("location_lat"), zoom).alias("cell_row"),
            geo.grid_cell_index(col("location_long"), zoom).alias("cell_col"),
        )
        .agg(count("*").alias("requests"))
    )
    row_stride = 1 << 32
    hot_cells_df = cell_counts_df.filter(
        col("requests") >= times_mean * cell_counts_df.agg(avg("requests")).scalar()
    )
    hot_cells_df = materialize(
        hot_cells_df.withColumn("node", col("cell_row") * row_stride + col("cell_col"))
    )

    neighbor_ids = array(
        *(
            col("node") + (d_row * row_stride + d_col)
            for d_row, d_col in _NEIGHBOR_OFFSETS
        )
    )
    edges_df = hot_cells_df.select(
        col("node").alias("src"), explode(neighbor_ids).alias("dst")
    ).join(hot_cells_df.select(col("node").alias("dst")), "dst", "semi")
    labeled_cells_df = hot_cells_df.join(connected_components(edges_df), "node")
    regions_df = labeled_cells_df.groupBy("component").agg(
        min_by("cell_row", "node").alias("region_row"),
        min_by("cell_col", "node").alias("region_col"),
        count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return join_by_key(labeled_cells_df, regions_df, ["component"]).drop(
        "component", "node"
    )
