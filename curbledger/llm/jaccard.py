"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Group sets that share a PartEnum signature into candidate buckets, so the row count scales with
   the number of sets rather than the number of pairs.
3. Shuffle only the sets that have candidates, and compare them exactly.
4. Compute the connected components of the resulting links.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from curbledger.llm.arrays import (
    Batches,
    distinct,
    list_array,
    look_up,
    splitmix64,
    sizes_to_offsets,
)
from curbledger.llm.corpus import select_id_and_text, small_batches
from curbledger.llm.overlaps import BLOCK_SETS, link_similar_sets
from curbledger.llm.partenum import PartEnum
from curbledger.llm.words import Words, slice_text_batches
from curbledger.operators.components import connected_components
from curbledger.operators.joins import SizedTable, join_by_key
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import keeps_only_result, materialize, materialize_with_metrics

# Common signatures are detected on a 1-in-N document sample, and the number broadcast is capped.
# These settings only affect performance; the result does not depend on which ones are found.
_SAMPLING_MODULUS = 32
_MIN_COMMON_FREQUENCY = 3
_MAX_COMMON_SIGNATURES = 500_000

_TEXT_KEY = ["doc_id", "text_hash"]


@small_batches()
@keeps_only_result
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct sequences of ``shingle_words`` words, identified by a 64-bit hash; a shorter text is a
    single shingle. Two rows are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the minimum id in the row's connected component, and ``n_links`` is the
    number of other rows it is directly linked to.

    Null or blank texts have no links. Rows with duplicate ids stay separate, rows with a null id
    are dropped, and empty input gives empty output. Other columns are ignored.
    """
    register_pickle_by_value()
    texts = select_id_and_text(docs).dropna().withColumn("text_hash", xxhash64("text"))
    profiles = _build_set_profiles(texts, shingle_words, PartEnum(percent))
    rows = _with_set_ids(profiles)
    sets = rows.filter(col("row") == col("set_id"))
    candidates = _with_shingles(
        texts, sets, _find_candidate_buckets(sets), shingle_words
    )
    links = materialize(link_similar_sets(candidates, percent, block_sets))

    components = connected_components(links.select("set_id", "root").toDF("src", "dst"))
    linked_sets = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = linked_sets.join(components.toDF("set_id", "component"), "set_id")
    rows = join_by_key(rows, linked_sets, ["set_id"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "set_id").alias("component"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    min_ids = (
        rows.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min("doc_id").alias("first"))
    )
    return join_by_key(rows, min_ids, ["component"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("first", "doc_id").alias("component_id"),
        "n_links",
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(texts)
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.sizes), shingle_words), 0
    )
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    starts = sizes_to_offsets(words.sizes + shingle_words)
    return [
        distinct(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Compute the shingle set ``size``, ``digest`` and rare ``signatures`` of each ``row``.

    Common signatures are never shuffled. Their labels are stored in ``crowds`` instead.
    """
    common_signatures = _find_common_signatures(texts, shingle_words, scheme)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_signatures)

    def build_profiles(batches: Batches) -> Batches:
        common, frequencies, common_labels = common_broadcast.value
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            signatures = [
                scheme.signatures(shingles, common, frequencies) for shingles in sets
            ]
            set_labels = [look_up(common, common_labels, sigs) for sigs in signatures]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _TEXT_KEY},
                    "size": list(map(len, sets)),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signatures": _to_list_array(
                        [
                            sigs[labels == 0]
                            for sigs, labels in zip(signatures, set_labels)
                        ]
                    ),
                    "crowds": _to_list_array(
                        [labels[labels != 0] for labels in set_labels]
                    ),
                }
            )

    schema = (
        "doc_id long, text_hash long, size long, digest binary,"
        " signatures array<long>, crowds array<long>"
    )
    indexed = texts.mapInArrow(build_profiles, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    profiles = materialize(indexed)
    common_broadcast.destroy()
    return profiles


def _find_common_signatures(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> list[np.ndarray]:
    """Return the sorted common signatures, their sample frequencies and their labels.

    Each label is negative and derived from the hash of one text that has the signature.
    """

    def compute_signatures(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            signatures = list(
                map(
                    scheme.all_signatures,
                    build_shingle_sets(batch["text"], shingle_words),
                )
            )
            yield pa.record_batch(
                {"holder": batch["text_hash"], "all": _to_list_array(signatures)}
            )

    common = (
        texts.filter(pmod(xxhash64(*_TEXT_KEY), _SAMPLING_MODULUS) == 0)
        .mapInArrow(compute_signatures, "holder long, all array<long>")
        .select("holder", explode("all").alias("signature"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("uses"),
            F.min("holder").bitwiseOR(-(2**63)).alias("label"),
        )
        .filter(col("uses") >= _MIN_COMMON_FREQUENCY)
    )
    common, total_frequency = materialize_with_metrics(
        common, zeroifnull(F.sum("uses"))
    )
    most_common = common.filter(
        col("uses") > total_frequency // _MAX_COMMON_SIGNATURES
    ).toArrow()
    return [column.to_numpy() for column in most_common.sort_by("signature").columns]


def _with_set_ids(profiles: DataFrame) -> DataFrame:
    """Add ``set_id`` (the first row with the same shingle set) and ``copies`` (the row count)."""
    sets = profiles.filter("size > 0").groupBy("digest")
    sets = sets.agg(F.min("row").alias("set_id"), F.count("*").alias("copies"))
    rows = SizedTable.measure(sets.filter("copies > 1")).join_to(
        profiles, ["digest"], "left"
    )
    return rows.withColumn("set_id", coalesce("set_id", "row")).fillna(1, ["copies"])


def _find_candidate_buckets(sets: DataFrame) -> DataFrame:
    """Return the sorted bucket ids (``neighborhoods``) of each set that has candidates.

    Sets that share a signature share a bucket. Each signature is labelled with its minimum set id.
    Near-duplicates still share dozens of labels, so each label is then replaced by the minimum
    label across all of its sets.
    """
    window = Window.partitionBy("signature")
    shared_label = when(F.count("*").over(window) > 1, F.min("set_id").over(window))
    labels = (
        sets.select("set_id", explode("signatures").alias("signature"))
        .select("set_id", shared_label.alias("label"))
        .dropna()
        .union(sets.select("set_id", explode(array_distinct("crowds"))))
        .distinct()
        .withColumn("least", F.min("label").over(Window.partitionBy("set_id")))
    )
    labels = materialize(labels)
    buckets = labels.groupBy("label").agg(
        F.min("least").alias("name"), F.count("*").alias("sets")
    )
    members = join_by_key(labels, buckets.filter("sets > 1").drop("sets"), ["label"])
    return members.groupBy("set_id").agg(
        sort_array(collect_set("name")).alias("neighborhoods")
    )


def _with_shingles(
    texts: DataFrame, sets: DataFrame, buckets: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles for the few candidate texts, which is cheaper than storing all sets."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles = _to_list_array(build_shingle_sets(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    candidates = sets.select("set_id", "copies", "size", *_TEXT_KEY).join(
        buckets, "set_id"
    )
    members = (
        join_by_key(texts, candidates, _TEXT_KEY)
        .drop(*_TEXT_KEY)
        .dropDuplicates(["set_id"])
    )
    schema = f"{members.drop('text').schema.toDDL()}, shingles array<long>"
    return materialize(members.mapInArrow(add_shingles, schema))


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays).view(np.int64), list(map(len, arrays)))
