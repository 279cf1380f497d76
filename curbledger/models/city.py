"""Infer a request's city from its zip code, coordinates and county."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)

from curbledger.functions import dates, geo
from curbledger.operators.joins import SizedTable
from curbledger.operators.lookup import Lookup

_FALLBACK_FEATURE = "anywhere"


def build_city_lookup(aliases: DataFrame, areas: DataFrame) -> Lookup:
    """Map lowercase spellings and aliases to the canonical city names in the postal areas."""
    cities = areas.groupBy(lower("city").alias("name")).agg(
        F.min("city").alias("known_city")
    )
    aliases = aliases.select(
        lower("spelling").alias("spelling"), lower("city").alias("name")
    )
    by_alias = aliases.join(cities, "name").groupBy("spelling").agg(F.min("known_city"))
    by_name = cities.withColumnRenamed("name", "spelling").join(
        aliases, "spelling", "anti"
    )
    return Lookup.from_table(by_name.union(by_alias))


def infer_cities(raw_df: DataFrame, city_lookup: Lookup, cutoff: datetime) -> DataFrame:
    """Train on rows with a known city created before ``cutoff``, and predict for all other rows.

    Each feature value votes for its most frequent city in the training data, and the vote with the
    highest confidence wins. Confidence is smoothed, so rare values rank below well-supported ones.
    Rows with no known feature value fall back to the most common city.
    """
    df = raw_df.withColumns({"spelling": lower("location_city"), **_build_features()})
    df = city_lookup.find(df, {"known_city": "spelling"})
    is_before_cutoff = coalesce(
        col("created_date") < dates.timestamp_ntz_literal(cutoff), lit(False)
    )
    is_training = isnotnull("known_city") & is_before_cutoff
    votes = SizedTable.measure(_compute_feature_votes(df.filter(is_training)))

    scored = df.filter(~is_training)
    for feature in _build_features():
        scored = votes.with_names(feature, f"{feature}_vote").join_to(
            scored, [feature], "left"
        )
    best_vote = greatest(*(f"{feature}_vote" for feature in _build_features()))
    return scored.select(
        "request_id",
        "location_city",
        "known_city",
        best_vote["city"].alias("predicted_city"),
    )


def _build_features() -> dict[str, Column]:
    """Return features by name, prefixing values with that name so one table can hold all votes."""
    features = {
        "zip_code": col("location_zip_code"),
        "map_cell": geo.grid_cell_label(zoom=6),
        "county": upper(trim("location_county")),
        _FALLBACK_FEATURE: lit(""),
    }
    return {name: concat(lit(name), value) for name, value in features.items()}


def _compute_feature_votes(train_df: DataFrame) -> DataFrame:
    top_city = F.min(struct(-col("count"), "known_city"))["known_city"]
    smoothed_share = F.max("count") / (F.sum("count") + 1)
    confidence = when(col("clue") == _FALLBACK_FEATURE, 0.0).otherwise(smoothed_share)
    return (
        train_df.select("known_city", explode(array(*_build_features())).alias("clue"))
        .dropna(subset="clue")
        .groupBy("clue", "known_city")
        .count()
        .groupBy("clue")
        .agg(
            struct(confidence.alias("confidence"), top_city.alias("city")).alias("vote")
        )
    )
