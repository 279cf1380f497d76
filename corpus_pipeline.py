"""Pipeline that turns raw documents into a token stream for training.

Every stage takes a SparkSession, the previous stage's output and the folder of input tables.
All stages except the last preserve the input columns. A stage's decision for a ``doc_id``
applies to all rows with that id, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, zeroifnull

from curbledger.llm import queries
from curbledger.llm.contamination import find_contamination
from curbledger.llm.corpus import read_table
from curbledger.llm.jaccard import jaccard_components
from curbledger.llm.language import LanguageIdentifier
from curbledger.llm.mixing import mix_sources
from curbledger.llm.selection import deduplicate_by_id, replicate_rows
from curbledger.session import start_session
from curbledger.storage import keeps_only_result, temporary_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    The identifier is trained on the documents' own labels. If there are no labels, only
    documents with no letters are dropped.
    """
    identifier = LanguageIdentifier.train(docs)
    if not identifier.automata:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identifier.predict(col("text")).score >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``.

    Documents with no words or a null id belong to no cluster and are retained.
    """
    components = jaccard_components(docs, shingle_words=5, percent=80)
    is_representative = col("doc_id") == col("component_id")
    copy_counts = components.groupBy("doc_id").agg(
        count_if(is_representative).alias("copies")
    )
    retained_docs = replicate_rows(docs, copy_counts.filter("copies = 0"))
    return deduplicate_by_id(retained_docs, copy_counts.filter("copies > 1"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have an exact word n-gram match with a benchmark item."""
    report = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), slop=0)
    contaminated_ids = report.filter("n_hit > 0").select("doc_id").distinct()
    return replicate_rows(docs, contaminated_ids.withColumn("copies", lit(0)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero, one or two copies of each document.

    Documents are never truncated, so the one that crosses a source's target is included if at
    least half of it is sampled.
    """
    usage_by_doc = mix_sources(docs, queries.MIX_POLICY).usage().groupBy("doc_id")
    num_copies = F.round(try_divide(F.sum("taken"), F.sum("size")))
    return replicate_rows(
        docs, usage_by_doc.agg(zeroifnull(num_copies).alias("copies"))
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to a new token store and return a listing read back from its files.

    Null text is encoded as just the end-of-document token. If ``folder`` is omitted, the store
    is created under the shared root.
    """
    return queries.write_and_check_tokens(docs, folder)


STAGES = [
    ("identify_languages", keep_identified_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_to_weights", mix_to_weights),
    ("pack_tokens", pack_tokens),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, pack_stage) = STAGES
    for _, stage in selection_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return pack_stage(spark, docs, sf_dir, token_folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--tokens", required=True, help="new folder for the token store"
    )
    options = parser.parse_args(argv)
    spark = start_session()
    with temporary_tables(spark):
        packed_docs = run(spark, options.data, options.tokens)
        packed_docs.agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
