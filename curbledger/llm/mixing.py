"""Mix sources to target weights, so that every contiguous range of the mix approximates them.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots. Slot i gets the i-th golden-ratio point, the cumulative
weights map that point to a source, and a source's n-th slot is assigned its n-th block.
Only ids and sizes are shuffled, never texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from curbledger.llm.corpus import null_to_empty
from curbledger.operators.joins import SizedTable, join_by_key
from curbledger.operators.running import with_rank, with_exclusive_running_sum
from curbledger.session import get_parallelism
from curbledger.storage import materialize, materialize_with_metrics

Weights = Mapping[str, float] | Sequence[float]

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_NUM_STRIDE_CANDIDATES = 16
_POINTS_PER_CELL = 1024
_SOURCES_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class MixPolicy:
    """Allocates ``budget`` times the total word count by weight, up to ``max_epochs`` per source.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources, sorted by code point with the null source last.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """``documents`` lists each input ``row``, and ``schedule`` lists the spans sampled from them.

    Each schedule row places a span of ``words`` words, starting at a document's ``first_word``, at
    an ``offset`` in a ``slot``. Only the last block of a source can be partial.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, source details and number of words ``taken``."""
        words_used = self.schedule.groupBy("row").agg(F.sum("words").alias("taken"))
        rows = self.documents.join(words_used, "row", "left").fillna(0, ["taken"])
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_sources(docs: DataFrame, policy: MixPolicy) -> Mixture:
    """Build a mix from ``doc_id``, ``source`` and ``text`` that meets each source's word target.

    Text is split on ASCII whitespace, and targets are met exactly. Null or blank texts are never
    sampled; a long text spans several blocks. Null is treated as a regular source. Every row is a
    separate document, even if it is a duplicate or has no id. Other columns are ignored, and empty
    input gives an empty mix. The result depends only on the rows and the policy.
    """
    size = regexp_count(null_to_empty("text"), lit(r"\S+")).cast("long").alias("size")
    rows = docs.select(col("doc_id").cast("long"), col("source").cast("string"), size)
    # Derive a non-null join key that sorts the null source last.
    key = coalesce(concat(lit("+"), "source"), lit("~"))
    rows = materialize(
        rows.withColumns({"key": key, "row": monotonically_increasing_id()})
    )
    source_sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = SizedTable.measure(
        _with_targets(with_rank(source_sizes, "number", "key"), policy)
    )
    documents = sources.join_to(rows, ["key"])
    slots = _assign_slots(sources.table, policy.block_words)
    schedule = _split_into_blocks(documents, policy).join(slots, ["number", "block"])
    columns = (
        "slot",
        "offset",
        "source",
        "doc_id",
        "row",
        "epoch",
        "first_word",
        "words",
    )
    return Mixture(documents, schedule.select(*columns))


def find_golden_stride(n_slots: int) -> int:
    """Find a stride g near ``n_slots`` / φ such that i * g mod ``n_slots`` is a permutation.

    These are the golden-ratio points on a grid, so a source gets exactly as many slots as it has
    blocks. Their discrepancy depends on the continued fraction terms of g / n_slots, so the
    candidate with the smallest sum of terms is chosen.
    """

    def sum_partial_quotients(numerator: int, denominator: int = n_slots) -> int:
        quotient, remainder = divmod(denominator, numerator)
        return quotient + (
            sum_partial_quotients(remainder, numerator) if remainder else 0
        )

    ideal_stride = round(n_slots * _GOLDEN_FRACTION)
    candidates = (ideal_stride + sign * step for step in count() for sign in (1, -1))
    coprime = (
        stride for stride in candidates if stride > 0 and math.gcd(stride, n_slots) == 1
    )
    return min(islice(coprime, _NUM_STRIDE_CANDIDATES), key=sum_partial_quotients)


def _with_targets(sources: DataFrame, policy: MixPolicy) -> DataFrame:
    """Allocate word targets by water-filling until the budget is used or all sources are capped."""
    if isinstance(policy.weights, Mapping):
        keys = [f"+{name}" for name in policy.weights]
        values = list(policy.weights.values())
        weight = try_element_at(map_from_arrays(lit(keys), lit(values)), "key")
    else:
        weight = lit(list(policy.weights))[
            (col("number") % len(policy.weights)).cast("int")
        ]
    sources = sources.withColumn("weight", zeroifnull(weight.cast("double")))
    sources, n_words = materialize_with_metrics(
        sources, zeroifnull(F.sum("source_size"))
    )
    weight = col("weight")
    cap = policy.max_epochs * col("source_size")
    level, next_level = -1.0, 0.0
    while next_level > level:
        level = next_level
        is_capped = weight * next_level >= cap
        totals = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals.first()
        next_level = (
            (policy.budget * n_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
    targets = sources.withColumn("target", least(weight * level, cap)).drop("weight")
    return targets.withColumn("quota", F.round("target").cast("long"))


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block``, its rank within that source."""
    spark = sources.sparkSession
    n_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    sliced = sources.withColumn("slice", expr(f"number div {_SOURCES_PER_SLICE}"))
    ranges = with_exclusive_running_sum(
        sliced.filter("quota > 0"), "low", n_blocks, [], ["slice", "number"]
    )
    ranges = ranges.select("number", "low", (col("low") + n_blocks - 1).alias("high"))
    cells = expr(f"sequence(low div {_POINTS_PER_CELL}, high div {_POINTS_PER_CELL})")
    n_slots = sources.agg(F.sum(n_blocks)).first()[0] or 1
    points = spark.range(n_slots, numPartitions=get_parallelism(spark)).selectExpr(
        "id AS slot",
        f"id * {4 * get_parallelism(spark)} div {n_slots} AS slice",
        f"bigint(CAST(id AS decimal(19)) * {find_golden_stride(n_slots)} % {n_slots}) AS point",
        f"point div {_POINTS_PER_CELL} AS cell",
    )
    slots = join_by_key(points, ranges.withColumn("cell", explode(cells)), ["cell"])
    slots = slots.filter("point BETWEEN low AND high").select("slot", "slice", "number")
    return with_exclusive_running_sum(
        slots, "block", lit(1), ["number"], ["slice", "slot"]
    ).drop("slice")


def _split_into_blocks(documents: DataFrame, policy: MixPolicy) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source, up to its quota."""
    epochs = sequence(lit(0), expr("(quota - 1) div source_size"))
    bits = (4 * get_parallelism(documents.sparkSession)).bit_length()
    shuffled = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(policy.seed), "epoch", "doc_id", "size"))
        .withColumn(
            "slice", shiftleft("epoch", bits) + shiftrightunsigned("draw", 64 - bits)
        )
    )
    sort_columns = ["slice", "draw", "doc_id", "size", "row"]
    spans = (
        with_exclusive_running_sum(
            shuffled, "start", col("size"), ["number"], sort_columns
        )
        .filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
    )
    block_words = policy.block_words
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    span_start = greatest("start", col("block") * block_words)
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "offset": span_start % block_words,
            "first_word": span_start - col("start"),
            "words": least("end", (col("block") + 1) * block_words) - span_start,
        }
    )
