"""Match duplicate requests and group reports of the same problem into incidents and episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    when,
)

from curbledger.functions import dates, geo
from curbledger.functions.flags import DUPLICATE, has_status
from curbledger.functions.numbers import floor_div
from curbledger.operators.components import connected_components
from curbledger.operators.joins import join_by_key
from curbledger.spatial.links import build_spanning_edges
from curbledger.spatial.neighbors import find_latest_neighbors
from curbledger.spatial.reach import Proximity, select_valid_points
from curbledger.storage import keeps_only_result, materialize

DUPLICATE_PROXIMITY = Proximity(meters=100, max_gap=timedelta(hours=72))
INCIDENT_PROXIMITY = Proximity(meters=100, max_gap=timedelta(hours=24))
EPISODE_GAP = timedelta(hours=720)

_SITE_KEYS = ("location_lat", "location_long", "type_desc")
_REPORT_COLUMNS = ("request_id", "created_date", *_SITE_KEYS)


@keeps_only_result
def match_originals(
    requests: DataFrame, reach: Proximity = DUPLICATE_PROXIMITY
) -> DataFrame:
    """Match each flagged duplicate to the latest preceding non-duplicate of its type within ``reach``."""
    reports_df = materialize(
        requests.select(*_REPORT_COLUMNS, has_status(DUPLICATE).alias("is_duplicate"))
    )
    duplicates_df = reports_df.filter("is_duplicate")
    originals_df = reports_df.filter(~col("is_duplicate"))
    matches_df = find_latest_neighbors(
        select_valid_points(duplicates_df), select_valid_points(originals_df), reach
    )
    return (
        matches_df.select("request_id", "match")
        .unionByName(duplicates_df.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.min("match")["neighbor_id"].alias("original_id"),
            (F.min("match")["gap"] / dates.MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


@keeps_only_result
def cluster_incidents(
    requests: DataFrame, reach: Proximity = INCIDENT_PROXIMITY
) -> DataFrame:
    """Assign each request to an incident: a connected component of nearby requests of the same type."""
    reports_df = materialize(requests.select(*_REPORT_COLUMNS))
    components_df = connected_components(
        build_spanning_edges(select_valid_points(reports_df), reach)
    )
    incidents_df = components_df.groupBy("component").agg(
        F.min("node").alias("incident_id"), count("*").alias("incident_size")
    )
    clustered_df = join_by_key(
        components_df, incidents_df, ["component"]
    ).withColumnRenamed("node", "request_id")
    return (
        reports_df.select("request_id")
        .distinct()
        .join(clustered_df, "request_id", "left")
        .select(
            "request_id",
            coalesce("incident_id", "request_id").alias("incident_id"),
            coalesce("incident_size", lit(1)).alias("incident_size"),
        )
    )


@keeps_only_result
def repeat_episodes(requests: DataFrame, max_gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize requests by type and exact location, returning episodes with multiple requests.

    Time is bucketed into slots of length ``max_gap``, so episodes can only split between slots.
    The window therefore sorts each site's slots rather than its individual requests.
    """
    gap_micros = dates.timedelta_to_micros(max_gap)
    created_date = col("created_date")
    reports_df = materialize(
        requests.filter(geo.has_valid_point()).select(
            *_REPORT_COLUMNS,
            floor_div(dates.epoch_micros(created_date), gap_micros).alias("slot")
        )
    )
    site_window = Window.partitionBy(*_SITE_KEYS).orderBy("slot")
    merges_with_previous = (
        dates.micros_between(lag("last").over(site_window), col("first")) <= gap_micros
    )
    merges_with_next = (
        dates.micros_between(col("last"), lead("first").over(site_window)) <= gap_micros
    )
    slots_df = (
        reports_df.groupBy(*_SITE_KEYS, "slot")
        .agg(
            F.min(created_date).alias("first"),
            F.max(created_date).alias("last"),
            count("*").alias("rows"),
        )
        .withColumn("start", when(merges_with_previous, None).otherwise(col("first")))
        .withColumn(
            "has_company", (col("rows") > 1) | merges_with_previous | merges_with_next
        )
        .filter("has_company")
        .select(
            *_SITE_KEYS, "slot", F.max("start").over(site_window).alias("first_created")
        )
    )
    return (
        join_by_key(reports_df, slots_df, [*_SITE_KEYS, "slot"])
        .groupBy(*_SITE_KEYS, "first_created")
        .agg(
            F.max(created_date).alias("last_created"),
            count_distinct("request_id").alias("requests"),
        )
        .filter(col("requests") > 1)
    )
