"""Proximity predicates and a spatiotemporal grid index for finding nearby requests."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)

from curbledger.functions import dates, geo
from curbledger.functions.numbers import floor_div

AXES = ("x", "y", "z")

Corner = Mapping[str, Column] | Column

# Bounding boxes are only a prefilter. The tolerance stops floating-point error from pruning a true match.
_TOLERANCE_METERS = 0.001
_RADII_PER_BLOCK = 8
_GAPS_PER_BLOCK = 2


def select_valid_points(requests_df: DataFrame) -> DataFrame:
    """Select the type and :func:`point_fields` of each request with valid coordinates."""
    return requests_df.filter(geo.has_valid_point()).select(
        "type_desc", *point_fields()
    )


def point_fields() -> list[Column]:
    """Return columns for the request ID, creation time in epoch microseconds and coordinates."""
    return [
        col("request_id"),
        dates.epoch_micros(col("created_date")).alias("time"),
        col("location_lat").alias("lat"),
        col("location_long").alias("lon"),
    ]


def to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a struct with ``lat`` and ``lon`` to Earth-centered Cartesian coordinates."""
    return geo.cartesian_meters(point["lat"], point["lon"])


def bounding_box(position: Corner) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
    ]


@dataclass(frozen=True)
class Proximity:
    """Inclusive thresholds on great-circle distance (``meters``) and time difference (``max_gap``)."""

    meters: float
    max_gap: timedelta

    @property
    def micros(self) -> int:
        return dates.timedelta_to_micros(self.max_gap)

    @property
    def block_meters(self) -> float:
        return self.meters * _RADII_PER_BLOCK

    @property
    def block_micros(self) -> int:
        return self.micros * _GAPS_PER_BLOCK

    def covers(self, a: Column, b: Column) -> Column:
        """Check whether the exact distance between two ``lat``/``lon`` structs is within the radius."""
        return (
            geo.great_circle_meters(a["lat"], a["lon"], b["lat"], b["lon"])
            <= self.meters
        )

    def may_cover(
        self, low_a: Corner, high_a: Corner, low_b: Corner, high_b: Corner
    ) -> Column:
        """Prefilter two bounding boxes: false only if no point in one is within range of the other."""
        axis_gaps = (
            greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0))
            for axis in AXES
        )
        return (
            sum(F.pow(gap, 2) for gap in axis_gaps)
            <= (self.meters + _TOLERANCE_METERS) ** 2
        )

    def block_of(self, position: Corner, time: Column) -> Column:
        """Return the hash key of the coarse spatiotemporal block that contains a point."""
        indexes = (floor(position[axis] / self.block_meters) for axis in AXES)
        return xxhash64(*indexes, floor_div(time, self.block_micros))

    def with_blocks_in_reach(
        self, df: DataFrame, low: Corner, high: Corner, time: Column
    ) -> DataFrame:
        """Explode each row into one per ``block`` in range of its bounding box, at or before ``time``.

        Blocks are large relative to the proximity thresholds, so the fan-out is about three.
        """
        margin = self.meters + _TOLERANCE_METERS
        block_ranges = {
            f"block_{axis}": (
                floor((low[axis] - margin) / self.block_meters),
                floor((high[axis] + margin) / self.block_meters),
            )
            for axis in AXES
        }
        block_ranges["block_time"] = (
            floor_div(time - self.micros, self.block_micros),
            floor_div(time, self.block_micros),
        )
        for name, (first, last) in block_ranges.items():
            df = df.withColumn(name, explode(sequence(first, last)))
        return df.withColumn("block", xxhash64(*block_ranges)).drop(*block_ranges)
