"""Exact search for each request's most recent preceding neighbor of the same type.

A probe is compared by brute force only against blocks with few candidates. Dense blocks are
recursively split in time and space and searched by branch and bound: each child block provides a
few representative candidates, and a probe descends only into children that could improve on its
best match so far. At a location with many requests, each probe therefore needs only a short
descent instead of a comparison with every other request.

A *member* is a candidate assigned to its block. A *lookup* pairs a probe with a block in range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from curbledger.functions.numbers import floor_div
from curbledger.operators.joins import SizedTable, join_by_key
from curbledger.spatial.reach import AXES, Proximity, bounding_box, to_cartesian
from curbledger.storage import materialize

POINT_FIELDS = ("request_id", "time", "lat", "lon")
LEAF_SIZE = 256

_BLOCK_KEYS = ["block", "type_desc"]
_PARENT_KEYS = ["parent", "type_desc"]
_MATCH_TYPE = "struct<gap: bigint, neighbor_id: string>"
_TIME_SPLIT = 8
# At this depth a block is under a nanometer wide, and any remaining members are compared by brute force.
_MAX_DEPTH = 80


def find_latest_neighbors(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    proximity: Proximity,
    strictly_earlier: bool = False,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each distinct probe that has a neighbor, with its best ``match``.

    Both inputs must have valid coordinates. A neighbor has the probe's type and a different ID.
    ``match`` holds the smallest ``gap`` in microseconds, with ties broken by lowest ``neighbor_id``.
    """
    search = _NeighborSearch(
        proximity, min_gap=int(strictly_earlier), leaf_size=leaf_size
    )
    probe = col("probe")
    candidate = col("candidate")
    members_df = _pack_points(candidates_df, "candidate").withColumn(
        "block", proximity.block_of(to_cartesian(candidate), candidate["time"])
    )
    lookups_df = proximity.with_blocks_in_reach(
        _pack_points(probes_df, "probe"),
        to_cartesian(probe),
        to_cartesian(probe),
        probe["time"],
    )
    dense_blocks = SizedTable.measure(
        members_df.groupBy(_BLOCK_KEYS).count().filter(col("count") > leaf_size)
    )

    sparse_lookups_df, sparse_members_df = (
        dense_blocks.join_to(df, _BLOCK_KEYS, "anti") for df in (lookups_df, members_df)
    )
    match_dfs = [search.compare(sparse_lookups_df.join(sparse_members_df, _BLOCK_KEYS))]
    if not dense_blocks.table.isEmpty():
        match_dfs += search.descend(
            *(
                dense_blocks.join_to(df, _BLOCK_KEYS, "semi")
                for df in (lookups_df, members_df)
            )
        )
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("type_desc", *(f"probe.{name}" for name in POINT_FIELDS))
        .agg(F.min("match").alias("match"))
    )


@dataclass(frozen=True)
class _NeighborSearch:
    reach: Proximity
    min_gap: int
    leaf_size: int

    def compare(self, pairs_df: DataFrame) -> DataFrame:
        """Return the matches among probe-candidate pairs that are already joined by block."""
        return _select_matches(
            pairs_df.withColumn("match", self._match(col("candidate")))
        )

    def descend(
        self, lookups_df: DataFrame, members_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Search dense blocks level by level, yielding matches that include each probe's best."""
        lookups_df = lookups_df.distinct().withColumn(
            "best", lit(None).cast(_MATCH_TYPE)
        )
        members_df = _keep_first_two_per_point(members_df)
        for depth in range(1, _MAX_DEPTH + 1):
            members_df = materialize(self._split(members_df, depth))
            lookups_df = materialize(self._enter_parts(lookups_df, members_df))
            yield _select_matches(lookups_df)

            lookups_df = lookups_df.filter("promising")
            members_df = join_by_key(
                members_df,
                lookups_df.select(*_BLOCK_KEYS, "size").distinct(),
                _BLOCK_KEYS,
            )
            is_leaf = (col("size") <= self.leaf_size) | lit(depth == _MAX_DEPTH)
            leaf_members_df = members_df.filter(is_leaf).select(
                *_BLOCK_KEYS, "candidate"
            )
            yield self.compare(
                join_by_key(lookups_df.filter(is_leaf), leaf_members_df, _BLOCK_KEYS)
            )

            lookups_df, members_df = (
                df.filter(~is_leaf).drop("size") for df in (lookups_df, members_df)
            )
            if lookups_df.isEmpty():
                return

    def _match(self, candidate: Column) -> Column:
        probe = col("probe")
        gap = probe["time"] - candidate["time"]
        is_neighbor = (
            gap.between(self.min_gap, self.reach.micros)
            & (probe["request_id"] != candidate["request_id"])
            & self.reach.covers(probe, candidate)
        )
        return when(is_neighbor, _match_struct(gap, candidate["request_id"]))

    def _split(self, members_df: DataFrame, depth: int) -> DataFrame:
        """Assign members to child blocks.

        Time is split faster than space because a recent match prunes the most blocks.
        """
        child_micros = max(1, self.reach.block_micros // _TIME_SPLIT**depth)
        child_meters = self.reach.block_meters / 2 ** (depth // 2)
        position = to_cartesian(col("candidate"))
        child_block = xxhash64(
            "block",
            *(floor(position[axis] / child_meters) for axis in AXES),
            floor_div(col("candidate.time"), child_micros),
        )
        return members_df.withColumns({"parent": col("block"), "block": child_block})

    def _enter_parts(self, lookups_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Expand each lookup to the child blocks that contain its best match or could improve on it."""
        probe, latest = col("probe"), col("latest")
        probe_id = probe["request_id"]
        position = to_cartesian(probe)
        min_id = col("first.request_id")
        max_id = col("last.request_id")
        gap_to_latest = probe["time"] - latest["time"]
        may_match = (
            (probe["time"] - col("earliest_time") >= self.min_gap)
            & (gap_to_latest <= coalesce(col("best.gap"), lit(self.reach.micros)))
            & ((min_id != probe_id) | (max_id != probe_id))
            & self.reach.may_cover(position, position, col("low"), col("high"))
        )
        lower_bound = when(
            gap_to_latest >= self.min_gap,
            _match_struct(gap_to_latest, latest["request_id"]),
        ).otherwise(_match_struct(lit(self.min_gap).cast("long"), min_id))
        representative_match = least(
            *(self._match(col(name)) for name in ("latest", "first", "last"))
        )
        probe_window = Window.partitionBy("probe.time", "probe", "type_desc")
        best_match = F.min(least("match", "best")).over(probe_window)
        return (
            join_by_key(
                lookups_df.withColumnRenamed("block", "parent"),
                _summaries(members_df),
                _PARENT_KEYS,
            )
            .filter(may_match)
            .withColumns({"match": representative_match, "best_possible": lower_bound})
            .withColumn("best", best_match)
            .withColumn(
                "promising", isnull("best") | (col("best_possible") < col("best"))
            )
            .filter(col("promising") | (col("match") == col("best")))
            .select(*_BLOCK_KEYS, "probe", "size", "match", "best", "promising")
        )


def _summaries(members_df: DataFrame) -> DataFrame:
    """Compute each child block's size, bounds and representative candidates.

    The representatives are the latest member and those with the lowest and highest request IDs.
    If the block contains any request other than the probe, one of the last two is such a request.
    """
    candidate = col("candidate")
    return members_df.groupBy(*_PARENT_KEYS, "block").agg(
        count("*").alias("size"),
        *bounding_box(to_cartesian(candidate)),
        F.min(candidate["time"]).alias("earliest_time"),
        min_by(candidate, struct(-candidate["time"], candidate)).alias("latest"),
        F.min(candidate).alias("first"),
        F.max(candidate).alias("last"),
    )


def _keep_first_two_per_point(members_df: DataFrame) -> DataFrame:
    """Keep the two lowest request IDs per type, location and time.

    Ties go to the lowest ID, so the second is needed only when the lowest is the probe itself.
    """
    point_window = Window.partitionBy(
        "candidate.time", "candidate.lat", "candidate.lon", "type_desc"
    ).orderBy("candidate.request_id")
    ranked_df = members_df.distinct().withColumn(
        "rank", row_number().over(point_window)
    )
    return ranked_df.filter(col("rank") <= 2).drop("rank")


def _pack_points(points_df: DataFrame, struct_name: str) -> DataFrame:
    return points_df.select("type_desc", struct(*POINT_FIELDS).alias(struct_name))


def _match_struct(gap: Column, request_id: Column) -> Column:
    return struct(gap.alias("gap"), request_id.alias("neighbor_id"))


def _select_matches(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("match")).select("type_desc", "probe", "match")
