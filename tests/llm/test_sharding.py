"""Test that shards are balanced, have contiguous slots and are stratified by source."""

from collections import Counter

import pyarrow.parquet as pq

from studyclock.llm import queries
from studyclock.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.texts import (
    assert_no_python_udfs,
    make_edge_case_rows,
    make_documents_df,
)


def assert_balanced(shard_slots: list[tuple[int, int]], n_shards: int) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_shards_are_stratified_by_source(spark):
    sources = 900 * ["hot"] + 300 * [None] + 300 * ["b"] + 47 * ["c"] + list("defgh")
    rows = [(doc_id, "", source) for doc_id, source in enumerate(sources)]

    def collect_assignments(df, seed=0):
        return sorted(
            assign_shards(df, 7, seed)["shard", "slot", "source", "doc_id"].collect()
        )

    assignments = collect_assignments(make_documents_df(spark, rows))
    assert_balanced([row[:2] for row in assignments], 7)
    sizes = Counter(sources)
    seen = Counter()
    max_fraction = 0
    for row in assignments:
        max_fraction = max(max_fraction, seen[row.source] / sizes[row.source])
        seen[row.source] += 1
        assert max_fraction <= seen[row.source] / sizes[row.source]
    counts = Counter((row.shard, row.source) for row in assignments)
    assert all(
        abs(counts[n, s] - size / 7) <= 3 for s, size in sizes.items() for n in range(7)
    )

    assert (
        collect_assignments(make_documents_df(spark, rows[::-1], partitions=5))
        == assignments
    )
    assert collect_assignments(make_documents_df(spark, rows), seed=1) != assignments


def test_single_row_sources_are_spread_across_shards(spark):
    rows = [
        (doc_id, "", "hot" if doc_id % 2 else f"site {doc_id}")
        for doc_id in range(2000)
    ]
    hot_counts = (
        assign_shards(make_documents_df(spark, rows), 4)
        .filter("source = 'hot'")
        .groupBy("shard")
        .count()
    )
    assert [abs(count - 250) < 30 for _, count in hot_counts.collect()] == 4 * [True]


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, make_edge_case_rows()), str(tmp_path / "shards"), 3
    )
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    shard_slots = [(row["shard"], row["slot"]) for row in written_rows]
    assert_balanced(shard_slots, 3)
    assert shard_slots == sorted(shard_slots)
    assert_same_rows(
        [(r["doc_id"], r["text"], r["source"]) for r in written_rows],
        make_edge_case_rows(),
    )
    assert {(row["row"], row["key"]) for row in written_rows} == {("row", "key")}


def test_handles_more_shards_than_rows(spark):
    result = assign_shards(make_documents_df(spark, [(1, "a"), (2, "b")]), 5)
    assert_balanced([tuple(row) for row in result["shard", "slot"].collect()], 5)
    assert assign_shards(make_documents_df(spark, []), 5).isEmpty()


def test_sample_is_split_into_forty_shards(spark, sample, sample_documents):
    result = queries.shard_assignment(spark, sample)
    rows = sorted(result.collect())
    assert_balanced([(row.shard, row.slot) for row in rows], 40)
    assert [row[:2] for row in rows] == [
        (d[0], len(d[1].encode()) + 16) for d in sample_documents
    ]
    assert_no_python_udfs(result)
