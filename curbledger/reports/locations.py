"""Distinct location counts and top locations by request volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from curbledger.functions.numbers import is_finite

POINT_COLUMNS = ("location_lat", "location_long")

# 2**13 registers: at most about 8 kB per sketch, and a standard error of 1.2%.
SKETCH_PRECISION = 13


def location_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of locations per type and year that can be stored and merged."""
    return requests.groupBy("type_desc", "year").agg(
        count("*").alias("requests"),
        hll_sketch_agg(xxhash64(*POINT_COLUMNS), SKETCH_PRECISION).alias("sketch"),
    )


def distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per type and year, plus a per-type total with a null year."""
    all_years = sketches.groupBy("type_desc").agg(
        F.sum("requests").alias("requests"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "type_desc",
        "year",
        "requests",
        hll_sketch_estimate("sketch").alias("approx_locations"),
    )


def busiest_locations(requests: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` locations by request count.

    The counts are exact: addresses repeat, so partial aggregation keeps the shuffle small, and
    each task emits only its local top N. A frequent-items sketch could return too few results
    when there are no heavy hitters.
    """
    top_locations = (
        requests.filter(
            is_finite(col("location_lat")) & is_finite(col("location_long"))
        )
        .groupBy(*POINT_COLUMNS)
        .count()
        .orderBy(desc("count"), *POINT_COLUMNS)
        .limit(top_n)
    )
    ranking = sort_array(collect_list(struct(-col("count"), *POINT_COLUMNS, "count")))
    return (
        top_locations.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("index", "leader"))
        .select(
            (col("index") + 1).alias("location_rank"),
            *(f"leader.{name}" for name in POINT_COLUMNS),
            col("leader.count").alias("approx_requests"),
        )
    )
