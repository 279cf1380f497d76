"""Request volumes by county, city, zip code and map grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from curbledger.functions import geo
from curbledger.functions.flags import OPEN, has_status
from curbledger.storage import materialize

PLACE_LEVELS = ("location_county", "location_city", "location_zip_code")
MAP_ZOOMS = (4, 6, 8, 10)


def top_types(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` request types per year and city, with each type's share of the total."""
    counts = _count_requests(requests, "year", "location_city", "type_desc")
    rank_window = Window.partitionBy("year", "location_city").orderBy(
        desc("requests"), "type_desc"
    )
    return counts.select(
        "year",
        "location_city",
        row_number().over(rank_window).alias("type_rank"),
        "type_desc",
        "requests",
        (col("requests") / _total_requests_over("year", "location_city")).alias(
            "city_share"
        ),
    ).filter(col("type_rank") <= top_n)


def drill_down(requests: DataFrame) -> DataFrame:
    """Roll up request counts over the region (depth 0), county, city and zip code hierarchy."""
    depth = len(PLACE_LEVELS) - bit_count(grouping_id())
    rollup_df = (
        _count_with_open(requests, *PLACE_LEVELS)
        .rollup(*PLACE_LEVELS)
        .agg(depth.alias("depth"), *_sum_counts())
    )
    parent_keys = [
        when(col("depth") > level, col(name))
        for level, name in enumerate(PLACE_LEVELS[:-1], start=1)
    ]
    parent_share = when(
        col("depth") > 0, col("requests") / _total_requests_over("depth", *parent_keys)
    )
    return rollup_df.select(
        "depth",
        *PLACE_LEVELS,
        "requests",
        "open_requests",
        parent_share.alias("parent_share")
    )


def rates_per_resident(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute yearly requests per 1,000 residents by zip area, including areas with no requests.

    Requests whose zip code matches no area are counted under a null ``zip_code``.
    """
    areas = areas.select("zip_code", "residents")
    counts = materialize(_count_requests(requests, "year", "location_zip_code"))
    joined_df = counts.join(areas, col("location_zip_code") == col("zip_code"), "left")
    zero_counts = areas.withColumn(
        "years", counts.agg(collect_set("year")).scalar()
    ).select(
        explode("years").alias("year"),
        "zip_code",
        "residents",
        lit(0).alias("requests"),
    )
    rate = when(col("residents") > 0, 1000 * col("requests") / col("residents"))
    return (
        zero_counts.unionByName(joined_df.drop("location_zip_code"))
        .groupBy("year", "zip_code", "residents")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("per_1000_residents", rate)
    )


def grid_density(requests: DataFrame, zooms: Sequence[int] = MAP_ZOOMS) -> DataFrame:
    """Compute request counts and the most frequent type per grid cell at each zoom level.

    Requests are aggregated only at the highest zoom. Its cells nest exactly in the coarser ones,
    so the other levels are rolled up from those counts.
    """
    max_zoom = max(zooms)
    fine_counts = _count_with_open(
        requests.filter(geo.has_valid_point()),
        geo.grid_cell_index(col("location_lat"), max_zoom).alias("fine_row"),
        geo.grid_cell_index(col("location_long"), max_zoom).alias("fine_col"),
        "type_desc",
    )
    cells = [
        struct(
            lit(zoom).alias("zoom"),
            shiftright("fine_row", max_zoom - zoom).alias("cell_row"),
            shiftright("fine_col", max_zoom - zoom).alias("cell_col"),
        )
        for zoom in zooms
    ]
    top_type = F.min(struct(-col("requests"), "type_desc"))["type_desc"]
    return (
        fine_counts.select("*", inline(array(*cells)))
        .groupBy("zoom", "cell_row", "cell_col", "type_desc")
        .agg(*_sum_counts())
        .groupBy("zoom", "cell_row", "cell_col")
        .agg(*_sum_counts(), top_type.alias("top_type"))
    )


def type_concentration(requests: DataFrame) -> DataFrame:
    """Compute the location quotient: a type's share in a zip code divided by its regional share.

    Values above 1 mean the type is over-represented in that zip code.
    """
    counts = _count_requests(requests, "location_zip_code", "type_desc")
    shares = {
        "local_share": col("requests") / _total_requests_over("location_zip_code"),
        "overall_share": _total_requests_over("type_desc")
        / counts.agg(F.sum("requests")).scalar(),
    }
    return counts.withColumns(shares).withColumn(
        "concentration", col("local_share") / col("overall_share")
    )


def _count_requests(requests: DataFrame, *keys: str) -> DataFrame:
    return requests.groupBy(*keys).agg(count("*").alias("requests"))


def _count_with_open(requests: DataFrame, *keys: str | Column) -> DataFrame:
    return requests.groupBy(*keys).agg(
        count("*").alias("requests"), count_if(has_status(OPEN)).alias("open_requests")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("requests", "open_requests")]


def _total_requests_over(*keys: str | Column) -> Column:
    return F.sum("requests").over(Window.partitionBy(*keys))
