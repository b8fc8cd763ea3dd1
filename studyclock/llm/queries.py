"""Queries that run each operator on a directory of tables and return metrics per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from studyclock.llm.corpus import read_table, text_or_empty, resolve_tokenizer_path
from studyclock.llm.decontamination import find_contamination
from studyclock.llm.embeddings import SimilaritySearchConfig, cluster_embeddings
from studyclock.llm.mixing import MixtureConfig, count_repetitions, cyclic_weights
from studyclock.llm.sharding import assign_shards
from studyclock.llm.simhash import cluster_by_simhash
from studyclock.llm.substrings import remove_repeated_substrings
from studyclock.llm.token_counts import count_tokens
from studyclock.llm.token_files import read_token_files, write_token_files
from studyclock.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from studyclock.session import new_scratch_path

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
N_SHARDS, ROW_OVERHEAD_BYTES = 40, 16
BENCHMARK_NGRAM_SIZE = 10
MIN_REPEAT_BYTES = 100
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
ENCODING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MIN_COSINE = 0.98


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity_model(documents, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    documents = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("repetitions")).alias("taken")
    return count_repetitions(documents, build_mixture_config(documents)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "repetitions"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    documents = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, so `grown_shard` is always null.
    """
    text = text_or_empty().cast("binary")
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(digests_df, N_SHARDS).select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, BENCHMARK_NGRAM_SIZE).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a digest of its deduplicated text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return the index obtained by reading them back."""
    return round_trip_token_files(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, near-duplicate cluster and whether deduplication keeps it."""
    clusters_df = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), SimilaritySearchConfig(MIN_COSINE)
    )
    return clusters_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on the labels in `data_dir`, holding out a quarter for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def build_mixture_config(documents: DataFrame) -> MixtureConfig:
    return MixtureConfig(cyclic_weights(documents, SOURCE_WEIGHTS), MAX_EPOCHS)


def round_trip_token_files(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, read them back and checksum each document's token ids.

    `path` defaults to a new shared scratch directory.
    """
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    write_token_files(
        documents, path, resolve_tokenizer_path(ENCODING_TOKENIZER), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
