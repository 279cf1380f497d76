"""Assign requests to postal areas with a point-in-polygon join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from curbledger.functions.numbers import is_finite
from curbledger.operators.joins import join_by_key

_CELL_KEYS = ["cell_row", "cell_col"]

# Cells at grid level n are 4 ** n degrees wide. Each area is indexed at the level where it spans
# two to eight cells. Cells at the finest level are about 10 cm wide.
_LEVEL_RATIO = 4.0
_FINEST_LEVEL = -10


def locate_zips(df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Add ``located_zip`` from the coordinates and a ``verdict`` comparing it to the entered zip."""
    lat = col("location_lat")
    lon = col("location_long")
    containing_areas = F.filter(
        "candidates", lambda area: _is_inside_polygon(lat, lon, area["edges"])
    )
    located_zip = col("located_zip")
    entered_zip = col("location_zip_code")
    verdict = (
        when(located_zip.isNull(), "unlocated")
        .when(entered_zip.isNull(), "filled")
        .when(entered_zip == located_zip, "agrees")
        .otherwise("differs")
    )
    has_coordinates = is_finite(lat) & is_finite(lon)
    return (
        with_candidate_areas(df, areas_df)
        .withColumn(
            "located_zip",
            when(has_coordinates, array_min(containing_areas["zip_code"])),
        )
        .select(*df.columns, "located_zip", verdict.alias("verdict"))
    )


def with_candidate_areas(df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Add ``candidates``: areas whose bounding box contains the point, with the edges in its grid row.

    Each polygon is indexed at a grid level suited to its extent, and each point is looked up once
    per level. A very large polygon therefore adds one candidate without coarsening the other grids.
    """
    polygons_df = areas_df.filter(
        (size("boundary") >= 3)
        & forall(
            "boundary",
            lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"]),
        )
    )
    axes = ("boundary.lat", "boundary.lon")
    half_extent = greatest(
        *(array_max(axis) / 2 - array_min(axis) / 2 for axis in axes)
    )
    polygon_level = greatest(floor(log(_LEVEL_RATIO, half_extent)), lit(_FINEST_LEVEL))
    levels = polygons_df.agg(collect_set(polygon_level)).first()[0] or [0]
    lat = col("location_lat")
    lon = col("location_long")
    area_columns = [f"areas_{index}" for index in range(len(levels))]
    for name, level in zip(area_columns, levels):
        cell_size = _LEVEL_RATIO**level
        cell_columns = {
            "cell_row": floor(lat / cell_size),
            "cell_col": floor(lon / cell_size),
        }
        grid_df = _build_grid_index(
            polygons_df.filter(polygon_level == level), cell_size
        ).withColumnRenamed("areas", name)
        df = join_by_key(
            df.withColumns(cell_columns), grid_df, _CELL_KEYS, "left"
        ).drop(*_CELL_KEYS)
    nearby_areas = flatten(array_compact(array(*area_columns)))
    candidates = F.filter(
        nearby_areas, lambda area: lon.between(area["west"], area["east"])
    )
    return df.withColumn("candidates", candidates).drop(*area_columns)


def _build_grid_index(polygons_df: DataFrame, cell_size: float) -> DataFrame:
    def get_cell_indexes(degrees: Column) -> Column:
        min_degrees = array_min(degrees)
        max_degrees = array_max(degrees)
        return sequence(floor(min_degrees / cell_size), floor(max_degrees / cell_size))

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get("boundary", (index + 1) % size("boundary"))
        return struct(
            least(vertex, next_vertex).alias("south"),
            greatest(vertex, next_vertex).alias("north"),
        )

    def crosses_row(edge: Column) -> Column:
        first_row, last_row = (
            floor(edge[end]["lat"] / cell_size) for end in ("south", "north")
        )
        return col("cell_row").between(first_row, last_row)

    lons = concat("edges.south.lon", "edges.north.lon")
    lon_bounds = array_min(lons).alias("west"), array_max(lons).alias("east")
    return (
        polygons_df.withColumn(
            "cell_row", explode(get_cell_indexes(col("boundary.lat")))
        )
        .withColumn("edges", F.filter(transform("boundary", build_edge), crosses_row))
        .withColumn("cell_col", explode(get_cell_indexes(lons)))
        .groupBy(_CELL_KEYS)
        .agg(collect_list(struct("zip_code", "edges", *lon_bounds)).alias("areas"))
    )


def _is_inside_polygon(lat: Column, lon: Column, edges: Column) -> Column:
    """Test containment by ray casting: an eastward ray from inside crosses an odd number of edges."""

    def intersects_ray(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        edge_fraction = try_divide(lat - south["lat"], north["lat"] - south["lat"])
        intersection_lon = south["lon"] + edge_fraction * (north["lon"] - south["lon"])
        return (south["lat"] <= lat) & (lat < north["lat"]) & (lon < intersection_lon)

    return size(F.filter(edges, intersects_ray)) % 2 == 1
