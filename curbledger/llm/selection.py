"""Apply per-document-id selection decisions to documents, preserving all their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    to_json,
)

from curbledger.operators.joins import SizedTable, join_by_key


def replicate_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, looked up by ``doc_id``. Unlisted rows are kept once."""
    copy_counts = decisions.filter("copies != 1").select(
        _null_safe_key(), col("copies").cast("int")
    )
    joined = join_by_key(_with_join_key(docs), copy_counts, ["key"], "left")
    return joined.select(inline(array_repeat("doc", coalesce("copies", lit(1)))))


def deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate the rows listed in ``ids`` by id and text. Other rows are not shuffled."""
    duplicate_ids = SizedTable.measure(ids.select(_null_safe_key()))
    keyed_docs = _with_join_key(docs)
    if duplicate_ids.table.isEmpty():
        return docs
    groups = duplicate_ids.join_to(keyed_docs, ["key"], "semi").groupBy(
        "key", "doc.text"
    )
    deduplicated = groups.agg(min_by("doc", to_json("doc")).alias("doc")).select(
        "doc.*"
    )
    return (
        duplicate_ids.join_to(keyed_docs, ["key"], "anti")
        .select("doc.*")
        .union(deduplicated)
    )


def _null_safe_key() -> Column:
    """Wrap ``doc_id`` in a struct so that null ids match each other in a join."""
    return struct(col("doc_id").cast("long").alias("id")).alias("key")


def _with_join_key(docs: DataFrame) -> DataFrame:
    return docs.select(_null_safe_key(), struct("*").alias("doc"))
