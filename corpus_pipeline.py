"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. Its result is materialized as Parquet, so no stage is recomputed.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES DESTINATION
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from studyclock.llm import queries
from studyclock.llm.corpus import read_table
from studyclock.llm.decontamination import drop_contaminated
from studyclock.llm.mixing import mix_sources
from studyclock.llm.simhash import drop_near_duplicates
from studyclock.llm.toxicity import drop_toxic
from studyclock.session import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(
        docs, queries.fit_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have n-gram overlap with the `benchmark` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_NGRAM_SIZE
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its mixture target. Repeated documents keep their id."""
    return mix_sources(docs, queries.build_mixture_config(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return queries.round_trip_token_files(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", resample_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    `destination` must be a new directory and defaults to one in the session's checkpoint directory.
    Each stage writes a table there under its own name, and token files are written to `tokens`.
    """
    destination = destination or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"path": f"{destination}/tokens"} if stage is encode else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            f"{destination}/{name}"
        )
        docs = spark.read.parquet(f"{destination}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "destination", help="a new folder for each stage's table and the tokens"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables, options.destination)
