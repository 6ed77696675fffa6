"""Compare operators with brute-force results, using low skew limits to exercise every hot-key code path."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from finmart.functions.dates import epoch_micros
from finmart.operators.asof import asof_join, daily_asof_join
from finmart.operators.graph import connected_components
from finmart.operators.lookup import constant_key, lookup_key, with_unknown_member
from finmart.operators.merge import replace_by_key, schema_changes, upsert
from finmart.operators.previous import with_previous
from finmart.operators.ranking import latest_per_key, most_frequent_per_key
from finmart.operators.series import DailySeries
from finmart.operators.sessions import merge_sessions, build_partial_sessions
from finmart.operators.skew import (
    DEFAULT_LIMITS,
    SALT,
    SkewLimits,
    find_hot_keys,
    assign_range_buckets,
    salt_hot_keys,
    skew_join,
)
from finmart.operators.trailing import add_rolling_aggregates
from tests.support import to_multiset, make_df

LOW_SKEW_LIMITS = SkewLimits(rows_per_part=10, max_hot_keys=2, broadcast_rows=0)
START = datetime(2025, 3, 8)


@pytest.fixture
def dice():
    return random.Random(7)


def sample_skewed_key(rng):
    return rng.choice([0, 0, 0, 1, None, rng.randrange(2, 30)])


def test_latest_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", 1.0),
        ("a", None),
        (None, 2.0),
        (None, 3.0),
        ("n", float("nan")),
        ("n", float("inf")),
    ]
    latest = latest_per_key(make_df(spark, "k string, v double", rows), ["k"], ["v"])
    assert to_multiset(latest.selectExpr("k", "CAST(v AS string)")) == to_multiset(
        [("a", "1.0"), (None, "3.0"), ("n", "NaN")]
    )


def test_latest_per_key_reduces_before_shuffle(spark, capsys):
    latest_per_key(
        spark.range(100).selectExpr("id % 3 AS k", "id"), ["k"], ["id"]
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_most_frequent_per_key_counts_column_combinations(spark):
    rows = [
        ("m", "x", 1),
        ("m", "x", 2),
        ("m", "x", 3),
        ("m", "y", 9),
        ("m", "y", 9),
        ("t", None, 1),
        ("t", "z", 2),
    ]
    most_frequent = most_frequent_per_key(
        make_df(spark, "k string, c string, p int", rows), ["k"], ["c", "p"]
    )
    assert to_multiset(most_frequent) == to_multiset([("m", "y", 9), ("t", "z", 2)])


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(spark):
    facts = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 0 WHEN id >= 200 THEN id END AS k", "id"
    )
    hot_keys = find_hot_keys(facts, ["k"], LOW_SKEW_LIMITS)
    salted_facts, replicated_lookup = salt_hot_keys(
        facts, make_df(spark, "k bigint", [(0,), (250,)]), ["k"], "id", hot_keys
    )
    assert salted_facts.groupBy("k", SALT).count().agg(F.max("count")).first()[0] <= 25
    assert to_multiset(replicated_lookup.select("k")) == {(0,): 10, (250,): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, dice, how):
    facts = make_df(
        spark, "k int, id int", [(sample_skewed_key(dice), n) for n in range(200)]
    )
    lookup = make_df(
        spark,
        "k int, label string",
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (99, "e")],
    )
    joined = skew_join(
        facts, lookup, ["k"], how, spread_by="id", lookup_rows=5, limits=LOW_SKEW_LIMITS
    )
    assert to_multiset(joined) == to_multiset(facts.join(lookup, "k", how))


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


def test_lookups_never_match_unknown_member(spark):
    members = make_df(spark, "key string, code string, size int", [("k1", "USD", 3)])
    dimension = with_unknown_member(members, "key", {"code": "UNK"})
    facts = make_df(spark, "paid_in string", [("USD",), ("UNK",), ("XTS",), (None,)])
    result = lookup_key(
        facts, "paid_in", dimension, "code", "key", role="paid", attributes=["size"]
    )
    assert result.columns == ["paid_in", "paid_key", "size"]
    assert to_multiset(result) == to_multiset(
        [("USD", "k1", 3), ("UNK", "-1", None), ("XTS", "-1", None), (None, "-1", None)]
    )
    constant_keys = [
        constant_key(dimension, "code", code, "key") for code in ("USD", "GBP")
    ]
    assert tuple(facts.select(constant_keys).first()) == ("k1", "-1")


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, LOW_SKEW_LIMITS])
def test_asof_join_matches_brute_force(spark, dice, limits):
    facts = [
        (n, sample_skewed_key(dice), dice.choice([None, *range(40)]))
        for n in range(300)
    ]
    intervals = [(5, 10), (10, 15), (25, None)]
    versions = [
        (key, start, end) for key in (0, 1, 3, None) for start, end in intervals
    ]

    def find_interval(key, ts):
        if key not in (0, 1, 3) or ts is None:
            return None, None
        return next(
            (
                (start, end)
                for start, end in intervals
                if start <= ts and (end is None or ts < end)
            ),
            (None, None),
        )

    joined = asof_join(
        make_df(spark, "id int, k int, t int", facts),
        make_df(spark, "k int, opened int, closed int", versions),
        ["k"],
        at="t",
        since="opened",
        until="closed",
        spread_by="id",
        limits=limits,
    )
    assert to_multiset(joined) == to_multiset(
        [(n, key, ts, *find_interval(key, ts)) for n, key, ts in facts]
    )


def test_daily_asof_join_forward_fills_gaps_and_past_last_date(spark):
    friday = date(2025, 1, 3)
    monday = date(2025, 1, 6)
    series = make_df(
        spark,
        "k string, since date, v int",
        [("a", friday, 1), ("a", monday, 2), ("b", friday, 9)],
    )
    expected = [
        ("a", date(2025, 1, 2), None),
        ("a", date(2025, 1, 5), 1),
        ("a", monday, 2),
        ("a", date(2030, 1, 1), 2),
        ("b", monday, 9),
        ("a", None, None),
        ("c", monday, None),
    ]
    facts = make_df(spark, "k string, day date", [row[:2] for row in expected])
    joined = daily_asof_join(
        facts, series, "k", ["a", "b", "c"], on="day", since="since"
    )
    assert to_multiset(joined.select("k", "day", "v")) == to_multiset(expected)


def test_upsert_writes_nulls_preserves_omitted_columns_and_never_matches_null_keys(
    spark,
):
    target_rows = [("a", 1, "x"), ("b", 2, "y"), ("b", 3, "z"), (None, 4, "n")]
    batch = make_df(spark, "k string, v int", [("b", None), ("c", 5), (None, 6)])
    merged = upsert(
        make_df(spark, "k string, v int, note string", target_rows), batch, ["k"]
    )
    updated_rows = [("a", 1, "x"), ("b", None, "y"), ("b", None, "z"), (None, 4, "n")]
    assert to_multiset(merged) == to_multiset(
        [*updated_rows, ("c", 5, None), (None, 6, None)]
    )


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, LOW_SKEW_LIMITS])
def test_upsert_updates_each_hot_key_row_once(spark, limits):
    target = spark.range(0, 90, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "0 AS v"
    )
    merged = upsert(
        target,
        make_df(spark, "k bigint, v int", [(-1, 1), (99, 2)]),
        ["k"],
        batch_rows=2,
        limits=limits,
    )
    assert to_multiset(merged.select("v")) == {(0,): 60, (1,): 30, (2,): 1}


def test_replace_by_key_matches_null_keys_and_uses_delta_schema(spark):
    target = make_df(
        spark, "k string, v int, old string", [("a", 1, "x"), (None, 2, "y")]
    )
    delta = make_df(spark, "k string, v bigint, new string", [(None, 3, "z")])
    merged = replace_by_key(target, delta, ["k"])
    assert merged.dtypes == delta.dtypes
    assert to_multiset(merged) == to_multiset([("a", 1, None), (None, 3, "z")])
    assert (
        str(schema_changes(dict(target.dtypes), dict(delta.dtypes)))
        == "added: new; removed: old; retyped: v"
    )


def test_incremental_series_update_matches_full_recompute(spark, dice):
    series = DailySeries(keys=("k",), date="day", value="v", ranking=("loaded", "v"))
    schema = "k int, day int, v int, loaded int"

    def generate_versions(count, first_day):
        return [
            (
                dice.randrange(6),
                dice.randrange(first_day, 60),
                dice.choice([None, 1, 2, 3]),
                dice.randrange(3),
            )
            for _ in range(count)
        ]

    initial_rows = generate_versions(200, 0)
    new_rows = [*generate_versions(30, 20), (9, 1, 1, 0)]
    target = series.resolve(make_df(spark, schema, initial_rows))
    changes = series.splice(target, make_df(spark, schema, new_rows)).collect()
    merged = {row[:2]: row for row in [*target.collect(), *changes]}
    assert to_multiset(list(merged.values())) == to_multiset(
        series.resolve(make_df(spark, schema, initial_rows + new_rows))
    )
    assert len(changes) <= 2 * len(new_rows)


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, LOW_SKEW_LIMITS])
def test_rolling_aggregates_match_brute_force(spark, dice, limits):
    def sample_timestamp():
        return START + timedelta(
            minutes=15 * dice.randrange(250), microseconds=dice.choice([0, 0, 1, -1])
        )

    events = [
        (
            n,
            sample_skewed_key(dice) or 0,
            sample_timestamp(),
            dice.choice([None, -3, 4, 10]),
        )
        for n in range(400)
    ]
    durations = {"hour": timedelta(hours=1), "day": timedelta(days=1)}

    def compute_expected(key, event_time):
        history = [
            (time, value)
            for _, event_key, time, value in events
            if event_key == key and time <= event_time
        ]
        windows = [
            [value for time, value in history if event_time - time < duration]
            for duration in durations.values()
        ]
        non_null_values = [
            [value for value in window if value is not None] for window in windows
        ]
        previous_time = max(
            (time for time, _ in history if time < event_time), default=None
        )
        gap_seconds = previous_time and (event_time - previous_time) // timedelta(
            seconds=1
        )
        return (
            *map(len, windows),
            *(sum(values) if values else None for values in non_null_values),
            gap_seconds,
        )

    events_df = make_df(spark, "id int, k int, t timestamp_ntz, v int", events)
    result = add_rolling_aggregates(events_df, "k", "t", "v", durations, limits=limits)
    assert to_multiset(result) == to_multiset(
        [(*event, *compute_expected(event[1], event[2])) for event in events]
    )


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, LOW_SKEW_LIMITS])
def test_with_previous_handles_bucket_boundaries_and_ties(spark, dice, limits):
    events = [
        (
            sample_skewed_key(dice) or 0,
            START + timedelta(minutes=5 * dice.randrange(200)),
            n,
        )
        for n in range(300)
    ]
    expected, previous_by_key = [], {}
    for key, time, event_id in sorted(events):
        expected.append((key, time, event_id, previous_by_key.get(key)))
        previous_by_key[key] = time, event_id

    result = with_previous(
        make_df(spark, "k int, t timestamp_ntz, id int", events),
        "k",
        "t",
        ["id"],
        limits=limits,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_incremental_sessionization_matches_sequential_scan(spark, dice):
    gap = timedelta(minutes=30)
    events = [
        (dice.randrange(3), START + timedelta(minutes=10 * dice.randrange(300)))
        for _ in range(250)
    ]
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])

    first_batch, late_batch = (
        build_partial_sessions(
            make_df(spark, "k int, t timestamp_ntz", batch), "k", "t", gap
        )
        for batch in (events[:150], events[150:])
    )
    assert to_multiset(
        merge_sessions(
            merge_sessions(first_batch, "k", gap).unionByName(late_batch), "k", gap
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("chain_length", "limits"), [(400, DEFAULT_LIMITS), (8, LOW_SKEW_LIMITS)]
)
def test_connected_components_finds_shuffled_chain_star_and_pair(
    spark, scratch, dice, chain_length, limits
):
    chain = dice.sample(range(1000), chain_length)
    star = range(2000, 2040)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in star),
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
    ]
    labels = connected_components(
        make_df(spark, "src int, dst int", edges), scratch, limits
    )
    components = (
        labels.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        sorted(chain),
        list(star),
        [3000, 3001],
    ]


def test_connected_components_is_empty_without_edges(spark, scratch):
    assert connected_components(
        make_df(spark, "src int, dst int", []), scratch
    ).isEmpty()


@pytest.mark.parametrize("burst_micros", [60_000_000, 1])
def test_burst_within_one_minute_or_timestamp_is_bucketed_by_row_count(
    spark, dice, burst_micros
):
    burst_events = [
        (0, START + timedelta(microseconds=dice.randrange(burst_micros)))
        for _ in range(200)
    ]
    background_events = [
        (dice.randrange(20), START + timedelta(minutes=30 * dice.randrange(-4, 5)))
        for _ in range(400)
    ]
    events = sorted(
        (key, time, event_id)
        for event_id, (key, time) in enumerate(burst_events + background_events)
    )
    events_df = make_df(spark, "k int, t timestamp_ntz, id int", events)
    hour = timedelta(hours=1)

    def compute_expected(key, time):
        window_ids = [
            event_id
            for k, t, event_id in events
            if k == key and time - hour < t <= time
        ]
        previous_time = max(
            (t for k, t, _ in events if k == key and t < time), default=None
        )
        return (
            len(window_ids),
            sum(window_ids),
            previous_time and (time - previous_time) // timedelta(seconds=1),
        )

    result = add_rolling_aggregates(
        events_df, "k", "t", "id", {"hour": hour}, limits=LOW_SKEW_LIMITS
    )
    assert to_multiset(result) == to_multiset(
        [(*event, *compute_expected(*event[:2])) for event in events]
    )
    previous_events = [
        None,
        *(a[1:] if a[0] == b[0] else None for a, b in zip(events, events[1:])),
    ]
    result = with_previous(events_df, "k", "t", ["id"], limits=LOW_SKEW_LIMITS)
    assert to_multiset(result) == to_multiset(
        [(*event, previous) for event, previous in zip(events, previous_events)]
    )

    micros_df = events_df.withColumn("micros", epoch_micros(F.col("t")))
    buckets = micros_df.filter("k = 0").select(
        assign_range_buckets(micros_df, "k", ["micros", "id"], LOW_SKEW_LIMITS).number
    )
    assert max(to_multiset(buckets).values()) < 50


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, LOW_SKEW_LIMITS])
def test_daily_asof_join_supports_full_date_range(spark, limits):
    series = make_df(
        spark, "k string, since date, v int", [("a", date.min, 1), ("a", date.max, 2)]
    )
    expected = [
        ("a", date.min, 1),
        ("a", date(2025, 1, 1), 1),
        ("a", date(9999, 12, 30), 1),
        ("a", date.max, 2),
    ]
    facts = make_df(spark, "k string, day date", [row[:2] for row in expected])
    joined = daily_asof_join(
        facts, series, "k", ["a"], on="day", since="since", limits=limits
    )
    assert to_multiset(joined.select("k", "day", "v")) == to_multiset(expected)
