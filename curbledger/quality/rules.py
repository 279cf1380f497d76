"""Coverage reporting and alias suggestions for maintaining the curation rule tables."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from curbledger.operators.curate import (
    OTHER_CHANNEL,
    CurationRules,
    drop_incomplete,
    title_case_city,
)
from curbledger.operators.joins import join_by_key
from curbledger.schemas import TEXT_COLUMNS

MAX_EDIT_DISTANCE = 2


def rule_coverage(raw_df: DataFrame, rules: CurationRules) -> DataFrame:
    """Report each value looked up during curation, whether it matched, and its output value.

    Outside the city column, the ``city`` rule set lists only values changed by a city alias.
    """
    text_df = title_case_city(drop_incomplete(raw_df)).select(*TEXT_COLUMNS)
    unpivoted_df = text_df.unpivot([], list(TEXT_COLUMNS), "column_name", "entered")
    column = col("column_name")
    is_alias = isnotnull("city")
    value_counts = (
        rules.cities.find(unpivoted_df, {"city": "entered"})
        .filter(
            is_alias
            | column.isin("location_city", "status_desc", "method_received_desc")
        )
        .groupBy("column_name", "entered", "city")
        .agg(count("*").alias("row_count"))
        .withColumn("after_aliases", coalesce("city", "entered"))
        .transform(rules.statuses.find, {"status": "after_aliases"})
        .transform(rules.channels.find, {"channel": "after_aliases"})
    )
    input_value = col("entered")
    resolved_value = col("after_aliases")
    lookup_results = array(
        when(
            is_alias | (column == "location_city"),
            _lookup_result("city", input_value, input_value),
        ),
        when(
            column == "status_desc",
            _lookup_result("status", resolved_value, resolved_value),
        ),
        when(
            column == "method_received_desc",
            _lookup_result("channel", resolved_value, lit(OTHER_CHANNEL)),
        ),
    )
    return (
        value_counts.select(
            "column_name", "row_count", inline(array_compact(lookup_results))
        )
        .groupBy("rule_set", "column_name", "input_value", "matched", "output_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def alias_suggestions(
    raw_df: DataFrame,
    aliases: DataFrame,
    areas: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return unknown city spellings with the closest city within ``max_distance`` edits, if any.

    Each city name is split into ``max_distance + 1`` segments, so by the pigeonhole principle at
    least one is unchanged in any match. Spellings are aggregated first, and the segments act as
    blocking keys: each spelling is compared only with the cities it shares a segment with.
    """
    cities = areas.select("city", _normalize_name("city").alias("name")).distinct()
    known_df = (
        cities.select("name")
        .union(aliases.select(_normalize_name("spelling")))
        .toDF("spelling")
    )
    unmatched_df = (
        raw_df.groupBy(_normalize_name("location_city").alias("spelling"))
        .agg(count("*").alias("row_count"))
        .filter(col("spelling") != "")
        .join(known_df, "spelling", "anti")
    )
    probes = unmatched_df.withColumn(
        "piece", explode(_candidate_segments(max_distance))
    )
    candidates = join_by_key(
        probes, _split_name_segments(cities, max_distance), ["piece"], "left"
    )
    distance = levenshtein("spelling", "name", max_distance)
    suggestion = struct("edit_distance", col("city").alias("suggested_city"))
    return (
        candidates.withColumn("edit_distance", distance)
        .groupBy("spelling", "row_count")
        .agg(F.min(when(col("edit_distance") >= 0, suggestion)).alias("best"))
        .select("spelling", "row_count", "best.suggested_city", "best.edit_distance")
    )


def _split_name_segments(cities: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per city name segment, with its hashed blocking key in ``piece``.

    Very short names have empty segments, which match every short spelling. If no other segment
    matches, all names of that length are equally distant, so only the first is kept for that key.
    """
    index, length = col("number"), F.length("name")
    segment = _segment_substring("name", length, index, lit(0), max_distance)
    return (
        cities.withColumn("number", explode(sequence(lit(0), lit(max_distance))))
        .groupBy(
            xxhash64(length, index, segment).alias("piece"),
            when(segment != "", col("name")),
        )
        .agg(F.min(struct("city", "name")).alias("first"))
        .select("piece", "first.*")
    )


def _candidate_segments(max_distance: int) -> Column:
    """Build the blocking keys a spelling could share with a name within ``max_distance`` edits."""
    deltas = range(-max_distance, max_distance + 1)

    def hash_segment(length_diff: int, index: int, shift: int) -> Column:
        length = greatest(F.length("spelling") - length_diff, lit(0))
        segment = _segment_substring(
            "spelling", length, lit(index), lit(shift), max_distance
        )
        return xxhash64(length, lit(index), segment)

    # Prune the shifts: at least one unchanged segment has at most `index` edits before it and at
    # most `max_distance - index` edits after it.
    segment_hashes = (
        hash_segment(length_diff, index, shift)
        for length_diff, index, shift in product(
            deltas, range(max_distance + 1), deltas
        )
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    )
    return array_distinct(array(*segment_hashes))


def _segment_substring(
    column: str, length: Column, index: Column, shift: Column, max_distance: int
) -> Column:
    """Slice ``column`` at segment ``index`` of a ``length``-character name, offset by ``shift``."""
    start, end = (
        (bound * length / (max_distance + 1)).cast("int")
        for bound in (index, index + 1)
    )
    return substr(column, start + shift + 1, end - start)


def _lookup_result(rule_set: str, value: Column, default: Column) -> Column:
    return struct(
        lit(rule_set).alias("rule_set"),
        value.alias("input_value"),
        isnotnull(rule_set).alias("matched"),
        coalesce(rule_set, default).alias("output_value"),
    )


def _normalize_name(column: str) -> Column:
    return lower(trim(column))
