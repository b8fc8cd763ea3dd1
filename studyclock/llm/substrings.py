"""Deduplicate long substrings across a corpus using suffix arrays, keeping the first occurrence.

The suffix array of a whole corpus does not fit on one machine, so it is built in partitions. Only
suffixes that share their first `length` bytes need to be compared, and those have the same anchor
(see `minimizers`). A span is a run of consecutive `length`-byte windows with the same anchor.

1. Shuffle span metadata by anchor, without the text. Exact duplicates, identified by two 64-bit
   hashes, are reduced to the earliest. A span whose anchor is then unique contains no repeats.
2. Shuffle the bytes of the remaining spans by anchor. Each task suffix-sorts them in small blocks.
   Among adjacent suffixes with a common prefix of `length` bytes, all but the earliest are repeats.
3. Hot anchors are salted across tasks. Windows that are the first occurrence within their task are
   split again on longer anchors, up to the whole window, and go back to step 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.llm.batches import (
    Batches,
    to_byte_buffer,
    changes,
    from_bytes,
    split_batches_by_bytes,
    map_batches,
    concat_ranges,
    rebatch_by_group,
)
from studyclock.llm.corpus import to_keyed_bytes
from studyclock.llm.minimizers import compute_window_spans
from studyclock.llm.steps import (
    fits_broadcast,
    salted_join,
    checkpoint_and_free_shuffles,
)
from studyclock.llm.suffix_array import compute_lcp_array, suffix_array
from studyclock.operators.stack import union_by_name

GROUP_SIZE = 1024
_SPAN_SCHEMA = "id long, digest long, start int, windows int, anchor long"
_CANDIDATE_SCHEMA = f"{_SPAN_SCHEMA}, content long, status tinyint"
_CORPUS_ORDER = [(column, "ascending") for column in ("id", "digest", "start")]

# Span status: unique anchor, first span of a shared anchor, subsequent span, or exact duplicate.
_ALONE, _FIRST, _FURTHER, _COPY = range(4)


def remove_repeated_substrings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and remaining UTF-8 bytes (`kept`).

    A byte is removed if it is part of a `length`-byte substring that also occurs earlier, either in
    a document with a smaller id or at a lower offset in the same document. `spans` are the maximal
    removed ranges, with `start` and exclusive `end`; they may split a multi-byte character. Null and
    empty texts produce empty bytes. Rows with the same id and text are treated as one document and
    get the same result. Other rows that share an id are ordered by text hash, and null ids sort
    last. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts_df = to_keyed_bytes(documents)
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    repeats = _find_repeated_windows(texts_df, length).groupBy(
        F.struct("id", "digest").alias("key")
    )
    repeats = repeats.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return map_batches(
        texts_df.join(repeats, "key", "left").select("key.id", "text", "spans"),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


def _find_repeated_windows(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the spans in which every window also occurs earlier in the corpus."""
    kmers_per_window = max(1, length * 2 // 3)
    candidates_df = checkpoint_and_free_shuffles(
        _find_candidate_spans(texts_df, length, length - kmers_per_window + 1)
    )
    pending_df = _with_span_bytes(
        _assign_bounded_groups(candidates_df.filter("anchor IS NOT NULL")),
        texts_df,
        length,
    )
    repeat_dfs = [candidates_df.filter("anchor IS NULL")]
    while True:
        kmers_per_window = max(1, kmers_per_window // 6)
        compare_fn = partial(
            _compare_spans,
            length=length,
            next_anchor_length=length - kmers_per_window + 1,
        )
        partitioned_df = pending_df.repartition("group").sortWithinPartitions("group")
        compared_df = checkpoint_and_free_shuffles(
            map_batches(partitioned_df, compare_fn, f"{_SPAN_SCHEMA}, text binary")
        )
        repeat_dfs.append(compared_df.filter("anchor IS NULL"))
        unresolved_df = compared_df.filter("anchor IS NOT NULL")
        if unresolved_df.isEmpty():
            return union_by_name(repeat_dfs)
        pending_df = _assign_bounded_groups(unresolved_df)


def _find_candidate_spans(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return exact duplicate spans (with a null anchor) and distinct spans that share an anchor.

    Duplicates are marked map-side first, so each batch shuffles only one span per anchor to that
    anchor's partition.
    """

    def extract_spans(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", 8 << 20):
            data, text_offsets = to_byte_buffer(batch["text"])
            spans = compute_window_spans(data, text_offsets, length, anchor_length)
            byte_starts = text_offsets[spans.row] + spans.start
            slices = map(
                slice,
                byte_starts.tolist(),
                (byte_starts + spans.windows + length - 1).tolist(),
            )
            hashes = map(
                xxhash.xxh3_64_intdigest, map(data.tobytes().__getitem__, slices)
            )
            columns = dict(
                zip(("id", "digest"), batch["key"].take(spans.row).flatten())
            )
            columns |= {
                "start": spans.start,
                "windows": spans.windows,
                "anchor": spans.anchor,
            }
            columns["content"] = np.fromiter(hashes, np.uint64).view(np.int64)
            columns["status"] = np.where(spans.periodic, _FIRST, _ALONE)
            yield _mark_batch_duplicates(pa.record_batch(columns)).columns

    def filter_candidates(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "meeting", rows=10_000):
            batch = _mark_batch_duplicates(batch.drop_columns("meeting"))
            yield batch.filter(batch["status"].to_numpy() != _ALONE).columns

    status, anchor = F.col("status"), F.col("anchor")
    partition_key = F.when(status <= _FIRST, anchor).otherwise(
        F.xxhash64("id", "digest", "start")
    )
    spans_df = map_batches(texts_df, extract_spans, _CANDIDATE_SCHEMA).repartition(
        partition_key
    )
    sorted_df = spans_df.withColumn("meeting", partition_key).sortWithinPartitions(
        "meeting"
    )
    candidates_df = map_batches(sorted_df, filter_candidates, _CANDIDATE_SCHEMA)
    return candidates_df.withColumn("anchor", F.when(status != _COPY, anchor)).drop(
        "content", "status"
    )


def _mark_batch_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Update each span's `status` against the rest of its batch. A status never decreases."""
    anchor, content_hash, status = (
        batch[name].to_numpy() for name in ("anchor", "content", "status")
    )
    order = np.argsort(anchor)
    is_anchor_start = changes(anchor[order])
    rows = order[~(is_anchor_start & np.roll(is_anchor_start, -1))]
    if not len(rows):
        return batch

    sort_keys = [column[rows] for column in _corpus_order_keys(batch)]
    order = np.lexsort([*sort_keys[::-1], content_hash[rows], anchor[rows]])
    rows, sort_keys = rows[order], [column[order] for column in sort_keys]
    is_anchor_start = changes(anchor[rows])
    is_original = changes(anchor[rows], content_hash[rows])
    position_id = np.cumsum(changes(*sort_keys))
    is_duplicate = position_id > position_id[is_original][np.cumsum(is_original) - 1]
    is_variant = (is_original & ~is_anchor_start) | np.isin(
        status[rows], (_FIRST, _FURTHER)
    )
    has_variants = np.logical_or.reduceat(is_variant, np.flatnonzero(is_anchor_start))[
        np.cumsum(is_anchor_start) - 1
    ]

    status = status.copy()
    batch_status = np.select(
        [is_duplicate, has_variants & is_anchor_start, has_variants],
        [_COPY, _FIRST, _FURTHER],
        _ALONE,
    )
    status[rows] = np.maximum(status[rows], batch_status)
    return batch.drop_columns("status").append_column("status", pa.array(status))


def _corpus_order_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the keys that sort spans in corpus order. All but the last identify the document."""
    columns = (
        batch["id"].is_null(),
        batch["id"].fill_null(0),
        batch["digest"],
        batch["start"],
    )
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def _assign_bounded_groups(rows: DataFrame) -> DataFrame:
    """Replace `anchor` with a size-bounded `group` key, and flag salted anchors as `split`."""
    hot_anchors_df = checkpoint_and_free_shuffles(
        rows.groupBy("anchor").count().filter(F.col("count") > GROUP_SIZE)
    )
    if fits_broadcast(hot_anchors_df, F.lit(64)):
        joined_df = rows.join(F.broadcast(hot_anchors_df), "anchor", "left")
    else:
        joined_df = salted_join(rows, hot_anchors_df, "anchor", "left")
    salt = F.pmod(
        F.xxhash64("id", "digest", "start"), F.ceil(F.col("count") / GROUP_SIZE)
    )
    group_columns = {
        "group": F.xxhash64("anchor", salt),
        "split": F.col("count").isNotNull(),
    }
    return joined_df.withColumns(group_columns).drop("anchor", "count")


def _with_span_bytes(rows: DataFrame, texts_df: DataFrame, length: int) -> DataFrame:
    span_set = F.collect_set(F.struct("start", "windows", "group", "split")).alias(
        "wanted"
    )
    document_spans_df = rows.groupBy(F.struct("id", "digest").alias("key")).agg(
        span_set
    )
    joined_df = texts_df.dropDuplicates(["key"]).join(document_spans_df, "key")
    span_bytes = F.substring("text", F.col("start") + 1, F.col("windows") + length - 1)
    return joined_df.select("key.*", F.inline("wanted"), "text").withColumn(
        "text", span_bytes
    )


def _compare_spans(
    batches: Batches, length: int, next_anchor_length: int
) -> Iterator[tuple]:
    """Yield repeated spans with a null anchor, and unresolved spans with their next anchor."""
    for block in rebatch_by_group(batches, "group"):
        block = block.take(pc.sort_indices(block, _CORPUS_ORDER))
        starts = block["start"].to_numpy()
        window_counts = block["windows"].to_numpy()
        rows = np.repeat(np.arange(block.num_rows), window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
        is_repeated = _find_earlier_occurrences(block, rows, offsets, length)

        run_rows, run_offsets, run_lengths = _merge_adjacent_windows(
            rows[is_repeated], offsets[is_repeated]
        )
        keys = block.select(["id", "digest"])
        yield *keys.take(run_rows).columns, starts[
            run_rows
        ] + run_offsets, run_lengths, *[pa.nulls(len(run_rows))] * 2

        is_unresolved = (
            ~is_repeated & block["split"].to_numpy(zero_copy_only=False)[rows]
        )
        if is_unresolved.any():
            run_rows, run_offsets, run_lengths = _merge_adjacent_windows(
                rows[is_unresolved], offsets[is_unresolved]
            )
            unresolved_texts = _slice_texts(
                block["text"], run_rows, run_offsets, run_lengths + length - 1
            )
            subspans = compute_window_spans(
                *to_byte_buffer(unresolved_texts), length, next_anchor_length
            )
            start = (starts[run_rows] + run_offsets)[subspans.row] + subspans.start
            text = _slice_texts(
                unresolved_texts,
                subspans.row,
                subspans.start,
                subspans.windows + length - 1,
            )
            yield *keys.take(
                run_rows[subspans.row]
            ).columns, start, subspans.windows, subspans.anchor, text


def _find_earlier_occurrences(
    block: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, length: int
):
    """Return a mask of the windows that also occur earlier in `block`, which must be in corpus order.

    Span texts are dictionary-encoded, so identical spans are suffix-sorted only once.
    """
    encoded = block["text"].dictionary_encode()
    text, text_offsets = to_byte_buffer(encoded.dictionary)
    sorted_suffixes = suffix_array(text, length)
    prefix_ids = np.empty(len(text), np.int64)
    prefix_ids[sorted_suffixes] = (
        np.cumsum(compute_lcp_array(text, sorted_suffixes, length) < length) - 1
    )
    prefix_ids = prefix_ids[text_offsets[encoded.indices.to_numpy()][rows] + offsets]

    *document_keys, start = _corpus_order_keys(block)
    positions = (np.cumsum(changes(*document_keys)) << 32 | start)[rows] + offsets
    first_positions = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, prefix_ids, positions)
    return positions > first_positions[prefix_ids]


def _merge_adjacent_windows(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, start offset and window count of each run of consecutive windows."""
    run_starts = np.flatnonzero(changes(rows, offsets - np.arange(len(offsets))))
    return rows[run_starts], offsets[run_starts], np.diff(run_starts, append=len(rows))


def _slice_texts(
    texts: pa.Array, rows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data, text_offsets = to_byte_buffer(texts)
    return from_bytes(
        data[concat_ranges(text_offsets[rows] + offsets, sizes)],
        np.append(0, np.cumsum(sizes)),
    )


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches_by_bytes(batches, "text", 4 << 20):
        texts, merged_spans = batch["text"].to_pylist(), [
            [] for _ in range(batch.num_rows)
        ]
        for row in np.flatnonzero(batch["spans"].is_valid()).tolist():
            starts, ends = (
                field.to_numpy() for field in batch["spans"][row].values.flatten()
            )
            ends = np.maximum.accumulate(ends)
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)].tolist()
            ends = ends[np.append(has_gap, True)].tolist()
            merged_spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][lo:hi] for lo, hi in zip([0, *ends], [*starts, None])
            )
        yield batch["id"], pc.binary_length(batch["text"]), merged_spans, texts
