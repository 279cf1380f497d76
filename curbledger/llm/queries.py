"""Queries that run each corpus operator on a data directory's tables and summarize the result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from curbledger.llm import secret_scan
from curbledger.llm.contamination import find_contamination
from curbledger.llm.corpus import in_fold, null_to_empty, read_table
from curbledger.llm.jaccard import jaccard_components
from curbledger.llm.language import LanguageIdentifier
from curbledger.llm.mixing import MixPolicy, mix_sources
from curbledger.llm.ngram_model import Corpus, NgramModel
from curbledger.llm.prefix_forest import PrefixForest
from curbledger.llm.surrogates import replace_personal_data
from curbledger.llm.token_store import write_tokens
from curbledger.llm.unigram_model import UnigramModel
from curbledger.storage import (
    keeps_only_result,
    new_scratch_path,
    new_scratch_table_path,
)

SURROGATE_KEY_SETTING = "spark.curbledger.surrogateSecret"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MIX_POLICY = MixPolicy(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using regex rules and the randomness model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.RandomnessModel.train(
        secret_scan.generate_training_samples(docs)
    )
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_for_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_findings, rule_kinds),
        sha2(_format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        count_findings(secret_scan.RANDOM_CANDIDATE_RULE.kind),
    )


@keeps_only_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and n-gram models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    join_key = struct("doc_id", xxhash64(null_to_empty("text"))).alias("key")
    docs = docs.select(join_key, "doc_id", in_fold(2, 7).alias("held_out"), "text")
    corpus = Corpus(docs, in_training=~col("held_out"))
    unigram_model = UnigramModel.train(docs.filter("NOT held_out"))
    ngram_model = NgramModel.train(corpus, new_scratch_table_path(spark))
    # Score separately: chaining both models in one stage would need two Python workers per task.
    ngram_scores = ngram_model.score(corpus)
    ngram_scores = ngram_scores.groupBy("key").agg(F.max("score").alias("score"))
    scored = unigram_model.score(docs).join(ngram_scores, "key")
    return scored.withColumn(
        "train_tokens", lit(unigram_model.tokens).cast("long")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report their spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, None)
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        _format_spans(col("replaced")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageIdentifier.train(docs.filter(~held_out)).predict(col("text"))
    with_predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return with_predictions.select("doc_id", "held_out", "guess.*")


@keeps_only_result
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for every fiftieth embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    forest = PrefixForest.build(vectors, new_scratch_table_path(spark))
    return forest.search(vectors.filter(col("vec_id") % 50 == 0), k=5)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    return write_and_check_tokens(read_table(spark, data_dir, "documents"))


@keeps_only_result
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word usage in a weighted mix of 1.5 times the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIX_POLICY).usage()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its link count."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=4, percent=85)


def write_and_check_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store, by default under the shared root, and summarize each stored document."""
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    stored_docs = write_tokens(docs, path, tokenizer_path, END_ID).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")
