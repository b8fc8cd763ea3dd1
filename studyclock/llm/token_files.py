"""Store a corpus as token ids in compressed files that support random access by document.

`<path>/data` holds seekable Zstandard files with one checksummed frame of little-endian token ids
per document, sorted by document id. Each file has JSON metadata with its `doc_ids` and `id_type`.
`<path>/manifest` is a Parquet table listing the files in order. Each task attempt writes to unique
file names and only files in the manifest are read, so retries after an executor failure cannot
create duplicates.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    iter_run_slices,
)
from studyclock.llm.corpus import text_or_empty
from studyclock.llm.encoding import Encoder
from studyclock.llm.seekable import SeekableReader, SeekableWriter
from studyclock.session import shuffle_partitions

DOCUMENTS_PER_FILE = 100_000
_MANIFEST_SCHEMA = "task int, number int, file string, first_id long, last_id long, n_docs int, n_tokens long"


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each row, append `end_id` and write it. `path` must not already contain a manifest.

    A null or empty text is stored as just `end_id`. Rows with duplicate ids each get a frame,
    ordered by text hash, and null ids sort last. Other columns are ignored, and an empty input
    produces an empty manifest. All executors must be able to open `path` with `pyarrow.fs`.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < _get_cached_encoder(definition).n_ids:
        raise ValueError(f"the tokenizer has no id {end_id}")
    broadcast_definition = spark.sparkContext.broadcast(definition)
    data_uri = _resolve_data_uri(spark, path)
    docs_per_file = DOCUMENTS_PER_FILE

    def write_partition(batches: Batches) -> Iterator[tuple]:
        encoder = _get_cached_encoder(broadcast_definition.value)
        end_bytes = encoder.pack([end_id])
        encoded_docs = (
            (doc_id, token_ids + end_bytes)
            for batch in split_batches_by_bytes(batches, "text", 4 << 20)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        partition_id = TaskContext.get().partitionId()
        for file_index, first_doc in enumerate(encoded_docs):
            name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.zst"
            file_docs = chain([first_doc], islice(encoded_docs, docs_per_file - 1))
            file_stats = _write_file(data_uri, name, file_docs, encoder.id_type)
            yield tuple(
                [value] for value in (partition_id, file_index, name, *file_stats)
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA)
    start = F.sum("n_tokens").over(Window.orderBy("task", "number")) - F.col("n_tokens")
    manifest.withColumn("start", start).drop("task", "number").write.parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each stored document.

    `start` is the document's token offset in the corpus, and `ids` are little-endian unsigned
    32-bit integers. If `doc_ids` is given, only the files and frames containing those documents are
    read. A corrupt frame fails the job.
    """
    data_uri = _resolve_data_uri(spark, path)
    requested_ids = None if doc_ids is None else sorted(doc_ids)

    def is_range_requested(min_id: int | None, max_id: int | None) -> bool:
        if requested_ids is None or min_id is None:
            return requested_ids is None
        return bisect_left(requested_ids, min_id) < bisect_right(requested_ids, max_id)

    def read_partition(batches: Batches) -> Iterator[tuple]:
        filesystem, root = FileSystem.from_uri(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if is_range_requested(entry["first_id"], entry["last_id"]):
                with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _read_file(
                        SeekableReader(file), entry["start"], is_range_requested
                    )

    manifest = spark.read.parquet(f"{path}/manifest").repartition(
        shuffle_partitions(spark), "start"
    )
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return an encoder shared by a worker's tasks, so they reuse its word cache."""
    return Encoder(definition)


def _resolve_data_uri(spark: SparkSession, path: str) -> str:
    """Resolve the data directory's URI as Spark does. PyArrow treats a bare path as local disk."""
    data_dir = spark._jvm.org.apache.hadoop.fs.Path(path, "data")
    filesystem = data_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    return (
        filesystem.makeQualified(data_dir)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_file(
    data_uri: str, name: str, documents: Iterator[tuple], id_type: np.dtype
) -> tuple:
    """Write one file and return its min and max document id, document count and token count."""
    filesystem, root = FileSystem.from_uri(data_uri)
    filesystem.create_dir(root)
    doc_ids, n_bytes = [], 0
    with filesystem.open_output_stream(
        f"{root}/{name}", None, buffer_size=1 << 20
    ) as file:
        writer = SeekableWriter(file)
        for doc_id, token_ids in documents:
            writer.add(token_ids)
            doc_ids.append(doc_id)
            n_bytes += len(token_ids)
        writer.finish(json.dumps({"id_type": id_type.str, "doc_ids": doc_ids}).encode())
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    return non_null_ids[0], non_null_ids[-1], len(doc_ids), n_bytes // id_type.itemsize


def _read_file(
    reader: SeekableReader, start: int, is_range_requested
) -> Iterator[tuple]:
    metadata = json.loads(reader.note())
    doc_ids = metadata["doc_ids"]
    id_type = np.dtype(metadata["id_type"])
    token_counts = reader.sizes // id_type.itemsize
    offsets = start + np.cumsum(token_counts) - token_counts
    frame_indices = np.flatnonzero(
        [is_range_requested(doc_id, doc_id) for doc_id in doc_ids]
    )
    for batch_slice in iter_run_slices(np.cumsum(token_counts[frame_indices]) >> 20):
        batch_indices = frame_indices[batch_slice].tolist()
        token_ids = [
            np.frombuffer(reader.content(i), id_type).astype("<u4").tobytes()
            for i in batch_indices
        ]
        yield [doc_ids[i] for i in batch_indices], offsets[batch_indices], token_counts[
            batch_indices
        ], token_ids
