"""Detect benchmark contamination by finding documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from curbledger.llm.phrase_index import PhraseIndex
from curbledger.storage import keeps_only_result, new_scratch_table_path

WINDOW_WORDS = 10
SLOP_WORDS = 2

_ROW_KEY = ["segment", "place"]


@keeps_only_result
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Build a temporary phrase index and run :func:`build_contamination_report` against it."""
    index = PhraseIndex.build(docs, new_scratch_table_path(docs.sparkSession))
    return build_contamination_report(index, items, window, slop)


def build_contamination_report(
    index: PhraseIndex,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``n_near`` and ``item_ids`` for each indexed row.

    ``n_hit`` counts the words covered by exact matches of the items' n-grams of ``window`` words,
    and ``item_ids`` lists the sorted, distinct IDs of those items. ``n_near`` counts the additional
    words covered by near matches with up to ``slop`` intervening words. Items with a null ID still
    match but are not listed. Empty ``items`` gives zero matches, and an empty index gives no rows.
    """
    preceding_rows = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_new_words(end: Column) -> Column:
        return greatest(
            end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
        )

    is_exact = col("is_exact")
    spans_df = index.search(items, window, slop).withColumns(
        {
            "hit": count_new_words(when(is_exact, col("end"))),
            "covered": count_new_words(col("end")),
        }
    )
    match_stats_df = spans_df.groupBy(*_ROW_KEY).agg(
        F.sum("hit").alias("n_hit"),
        (F.sum("covered") - F.sum("hit")).alias("n_near"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
    )
    report_df = (
        index.documents()
        .join(match_stats_df, _ROW_KEY, "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    return report_df.withColumn("item_ids", coalesce("item_ids", array())).drop(
        *_ROW_KEY
    )
