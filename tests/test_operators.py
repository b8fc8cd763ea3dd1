"""Test that the skew-resistant operators match their naive, non-scalable equivalents."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from studyclock.operators import keyset, timeline
from studyclock.operators.asof import join_next_event
from studyclock.operators.calendar import fill_missing_days, fill_missing_hours
from studyclock.operators.components import connected_components
from studyclock.operators.keyset import KeySet
from studyclock.operators.latest import latest_non_null
from studyclock.operators.markov import compute_expected_rewards
from studyclock.operators.pairs import find_frequent_pairs
from studyclock.operators.sessions import merge_sessions, build_partial_sessions
from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.operators.timeline import apply_over_timelines
from studyclock.session import create_local_df
from tests.compare import assert_same_rows, collect_by_key
from tests.rows import at

EVENT_SCHEMA = "key bigint, created_at timestamp_ntz, id bigint, value bigint"
EVENT_ORDER = ["created_at", "id"]


def random_events(count: int, seed: int) -> list[tuple]:
    """Generate events with tied and sub-second timestamps, about half of them on key 1."""
    rng = Random(seed)
    return [
        (
            rng.choice([1, 1, 1, 1, 2, 3, None, 10 + id]),
            at(rng.randrange(20), microseconds=rng.randrange(2)),
            id,
            rng.randrange(-5, 50),
        )
        for id in range(count)
    ]


def make_events_df(spark, events: list[tuple]):
    """Build an events DataFrame, repartitioned so that tasks, not the optimiser, evaluate it."""
    return create_local_df(spark, events, EVENT_SCHEMA).repartition(3)


def max_partition_share(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast and AQE disabled, so even small tables are shuffled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_latest_non_null_skips_nulls_and_breaks_ties_by_id(spark):
    events = [
        (1, at(0), 9, 10),
        (1, at(1), 2, 20),
        (1, at(1), 3, 30),
        (1, at(2), 4, None),
    ]
    events_df = create_local_df(spark, [*events, (2, at(0), 5, None)], EVENT_SCHEMA)
    latest_df = events_df.groupBy("key").agg(
        latest_non_null(F.col("value")).alias("value")
    )
    assert collect_by_key(latest_df, "key", "value") == {1: 30, 2: None}


@pytest.mark.parametrize("slice_rows", [1, 7, 10**9])
def test_timelines_match_native_window_functions(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(timeline, "SLICE_ROWS", slice_rows)
    events = random_events(300, seed=1)
    value = F.col("value")

    def add_window_columns(tl):
        tl = tl.with_next("id", "created_at")
        return tl.with_running_sum("sum", value).with_running_max("max", value).rows

    duplicated_df = make_events_df(spark, events + events[::3])
    result_df = apply_over_timelines(
        duplicated_df, ["key"], EVENT_ORDER, add_window_columns, drop_copies=True
    )

    window = Window.partitionBy("key").orderBy(*EVENT_ORDER)
    window_exprs = [F.lead("id"), F.lead("created_at"), F.sum(value), F.max(value)]
    assert_same_rows(
        result_df.select("id", "next.id", "next.created_at", "sum", "max").collect(),
        make_events_df(spark, events)
        .select("id", *[c.over(window) for c in window_exprs])
        .collect(),
    )


def test_timeline_is_split_across_partitions_when_all_timestamps_tie(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 50)
    events_df = make_events_df(
        shuffling_spark, [(1, at(), id, 0) for id in range(4_000)]
    )
    result_df = apply_over_timelines(
        events_df, ["key"], EVENT_ORDER, lambda tl: tl.with_next("id").rows
    )
    assert max_partition_share(result_df) < 0.25


def test_timelines_handle_max_split_points(spark, monkeypatch):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 1)
    count = 2 * timeline.MAX_SPLIT_POINTS
    result_df = apply_over_timelines(
        spark.range(count).withColumn("key", F.lit(1)),
        keys=["key"],
        order=["id"],
        calculate=lambda tl: tl.with_next("id").with_running_sum("n", F.lit(1)).rows,
    )
    assert result_df.filter("n = id + 1 and next.id = id + 1").count() == count - 1


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_matches_regular_join(shuffling_spark, how):
    events_df = make_events_df(shuffling_spark, 2 * random_events(300, seed=2))
    lookup_df = create_local_df(
        shuffling_spark, [(1, "a"), (3, "c"), (4, "d")], "key bigint, name string"
    )
    hot_keys = find_hot_keys(events_df, "key", crowded_rows=20)
    assert set(hot_keys) == {1, 2, 3, None}
    assert_same_rows(
        skew_join(events_df, lookup_df, "key", how, hot_keys).collect(),
        events_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("content", ["id", "0"], ids=["different rows", "copies"])
def test_skew_join_distributes_hot_key_across_partitions(shuffling_spark, content):
    skewed_df = shuffling_spark.range(4_000, numPartitions=32).selectExpr(
        "id div 4000 as key", content
    )
    lookup_df = shuffling_spark.range(5).toDF("key")
    assert max_partition_share(skew_join(skewed_df, lookup_df, "key", crowded=[])) == 1
    assert (
        max_partition_share(skew_join(skewed_df, lookup_df, "key", crowded=[0])) < 0.35
    )


@pytest.mark.parametrize(
    ("keys", "max_broadcast", "kept"),
    [([2, 5, None], 2, [2, 5]), ([2, 5], 1, [2, 3, 4, 5]), ([], 2, [])],
    ids=["few keys", "too many to broadcast", "no keys"],
)
def test_key_set_broadcasts_only_within_key_limit(
    spark, monkeypatch, keys, max_broadcast, kept
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_KEYS", max_broadcast)
    key_set = KeySet(create_local_df(spark, [(key,) for key in keys], "k bigint"), "k")
    assert (
        sorted(row.id for row in key_set.narrow(spark.range(9), "id").collect()) == kept
    )


@pytest.mark.parametrize("strays", [[0, 9_000_000], [-(2**63), 2**63 - 1]])
def test_outlier_keys_do_not_widen_key_set_range(spark, monkeypatch, strays):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_KEYS", 1)
    keys_df = create_local_df(
        spark, [(key,) for key in [*strays, 500_000, 500_002]], "k bigint"
    )
    filtered_df = KeySet(keys_df, "k").narrow(
        spark.range(1_000_000).union(keys_df), "id"
    )
    assert {row.id for row in filtered_df.collect()} == {
        *strays,
        500_000,
        500_001,
        500_002,
    }


@pytest.mark.parametrize("slice_rows", [5, 10**9])
def test_join_next_event_finds_first_strictly_later_event(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", slice_rows)
    probes, events = ([e for e in random_events(150, seed) if e[0]] for seed in (3, 4))
    joined_df = join_next_event(
        make_events_df(spark, probes), make_events_df(spark, events), "key", "next"
    )
    expected = {
        id: min(
            [(t, i) for k, t, i, _ in events if k == key and t > time],
            default=(0, None),
        )[1]
        for key, time, id, _ in probes
    }
    assert collect_by_key(joined_df, "id", "next.id") == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:], strict=False), *[(500, n) for n in range(501, 600)]]
    edges += [(700, 701), (701, 700), (700, 700)]
    labels_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    expected = [list(range(200)), list(range(500, 600)), [700, 701]]
    assert sorted(nodes for _, nodes in components) == expected


def test_frequent_pairs_match_brute_force_count(spark):
    rng = Random(6)
    baskets = [rng.choices("aaabbcdefghij", k=rng.randrange(5)) for _ in range(60)]
    itemsets = [sorted(set(basket)) for basket in baskets if basket]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (
            a,
            b,
            support,
            item_counts[a],
            item_counts[b],
            support * len(itemsets) / item_counts[a] / item_counts[b],
        )
        for (a, b), support in pair_counts.items()
        if support >= 2
    ]
    weighted_baskets = [(basket, 1) for basket in [*baskets, None]]
    baskets_df = create_local_df(
        spark, weighted_baskets, "items array<string>, weight bigint"
    )
    assert_same_rows(find_frequent_pairs(baskets_df, 2).collect(), expected)


def test_session_continues_when_inactivity_equals_gap(spark):
    times = [at(0), at(29), at(59), at(89, microseconds=1), at(200), at(200)]
    events_df = create_local_df(
        spark, [(1, time, id, 0) for id, time in enumerate(times)], EVENT_SCHEMA
    )
    gap = timedelta(minutes=30)
    assert_same_rows(
        merge_sessions(
            build_partial_sessions(events_df, "key", gap), "key", gap
        ).collect(),
        [(1, at(0), at(59), 3), (1, times[3], times[3], 1), (1, at(200), at(200), 2)],
    )


@pytest.mark.parametrize("last_block", [100, 0], ids=["in one block", "state by state"])
def test_expected_rewards_of_markov_chain_with_self_loop(spark, last_block):
    transitions = [("a", "b", 3), ("a", "lost", 1), ("b", "b", 1), ("b", "won", 999)]
    rewards_df = compute_expected_rewards(
        create_local_df(
            spark, transitions, "state string, target string, count bigint"
        ),
        {"wins": F.col("target") == "won", "steps": F.lit(1)},
        last_block,
    )
    steps_from_b = 1000 / 999
    expected = [("a", 4, 0.75, 1 + 0.75 * steps_from_b), ("b", 1000, 1.0, steps_from_b)]
    assert_same_rows(rewards_df.collect(), expected)


def test_expected_rewards_are_exact_for_large_chain_with_slowly_absorbing_cycle(spark):
    transitions = [("a", "b", 1000), ("b", "a", 999), ("b", "won", 1)]
    transitions += [(f"s{n}", target, 1) for n in range(2000) for target in ("a", None)]
    rewards_df = compute_expected_rewards(
        create_local_df(
            spark, transitions, "state string, target string, count bigint"
        ),
        {"wins": F.col("target").eqNullSafe("won"), "steps": F.lit(1)},
    )
    expected = [("a", 1000, 1.0, 2000.0), ("b", 1000, 1.0, 1999.0)]
    assert_same_rows(
        rewards_df.collect(),
        expected + [(f"s{n}", 2, 0.5, 1001.0) for n in range(2000)],
    )


def test_fills_missing_days_and_hours_with_zeros(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)]
    daily_df = create_local_df(
        spark, [(1, days[0], 5), (1, days[2], 7)], "key int, date date, n bigint"
    )
    filled_df = fill_missing_days(daily_df, "key", F.lit(days[3]))
    assert collect_by_key(filled_df, "date", "n") == dict(
        zip(days, [5, 0, 7, 0], strict=True)
    )

    hourly_df = create_local_df(
        spark, [(at(0), 5), (at(120), 7)], "hour timestamp_ntz, n bigint"
    )
    assert collect_by_key(fill_missing_hours(hourly_df, "hour"), "hour", "n") == {
        at(0): 5,
        at(60): 0,
        at(120): 7,
    }
