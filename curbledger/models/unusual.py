"""Compute per-request anomaly scores to surface data entry errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    hour,
    inline,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from curbledger.functions import geo
from curbledger.functions.dates import calendar_days_between
from curbledger.operators.joins import SizedTable

_EPSILON_BITS = 1e-9
_HOURS_PER_BAND = 3


def compute_anomaly_scores(requests: DataFrame) -> DataFrame:
    """Return each request with its ``unusual_score`` in bits and its top contributing feature.

    Each feature measures how rare a value is given a context, such as a location given its zip
    code. Its score is the value's surprisal in excess of the context's entropy, so nothing stands
    out in a context where all values are equally likely.
    """
    features = _build_feature_hashes()
    surprisals = SizedTable.measure(_compute_surprisals(requests, features))
    scored_df = requests
    for name, hashes in features.items():
        keyed_df = scored_df.withColumn("pair", hashes["pair"])
        scored_df = surprisals.with_names("pair", name).join_to(
            keyed_df, ["pair"], "left"
        )
    is_top_feature = {name: col(name) == greatest(*features) for name in features}
    return scored_df.select(
        "request_id",
        "created_date",
        "type_desc",
        "location_zip_code",
        "method_received",
        "case_duration_days",
        sum(coalesce(name, lit(0.0)) for name in features).alias("unusual_score"),
        coalesce(*(when(is_top_feature[name], name) for name in features)).alias(
            "main_reason"
        ),
    )


def _build_feature_hashes() -> dict[str, Column]:
    """Map each feature name to the hashes of its ``context`` and its context-value ``pair``."""
    type_col = "type_desc"
    zip_col = "location_zip_code"
    channel_col = "method_received"
    days_to_status = calendar_days_between(col("created_date"), col("status_date"))
    duration_bucket = when(days_to_status < 0, -1).otherwise(
        floor(log2(col("case_duration_days") + 1))
    )
    feature_specs = {
        "rare_type": (lit(""), type_col),
        "zip_for_type": (type_col, zip_col),
        "channel_for_type": (type_col, channel_col),
        "duration_for_type": (type_col, duration_bucket),
        "hour_for_channel": (
            channel_col,
            floor(hour("created_date") / _HOURS_PER_BAND),
        ),
        "city_for_zip": (zip_col, "location_city"),
        "point_for_zip": (zip_col, geo.grid_cell_label(zoom=4)),
    }
    return {
        name: struct(
            xxhash64(lit(name), context).alias("context"),
            xxhash64(lit(name), context, value).alias("pair"),
        )
        for name, (context, value) in feature_specs.items()
    }


def _compute_surprisals(requests: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Return the context-value pairs with positive excess surprisal, computed in a single scan."""
    context_window = Window.partitionBy("context")
    share = col("share")
    return (
        requests.select(inline(array(*features.values())))
        .groupBy("context", "pair")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(context_window))
        .withColumn(
            "bits", F.sum(share * log2(share)).over(context_window) - log2(share)
        )
        .filter(col("bits") > _EPSILON_BITS)
        .select("pair", "bits")
    )
