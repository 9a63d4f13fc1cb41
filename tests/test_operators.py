"""Tests for skew-aware operators against brute-force results, with and without hot keys."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from careloom.operators import timelines
from careloom.operators.components import connected_components
from careloom.operators.intervals import count_events_in_intervals, join_as_of
from careloom.operators.narrowing import MAX_RANGES, compute_key_ranges, prefilter
from careloom.operators.observations import IDS_PER_CHUNK, pack_obs
from careloom.operators.shaping import conform_to_schema, layout
from careloom.operators.sizing import broadcast_if_small, is_small
from careloom.operators.skew import HotKeys, find_hot_keys, salted_join
from careloom.sources.catalog import Sources
from careloom.tuning import BLOOM_FILTER_WORDS, SMALL_TABLE_BYTES
from tests.clinic import create_df, make_observation, values

with_and_without_hot_keys = pytest.mark.parametrize(
    "hot", ["plain", "split"], indirect=True
)


@pytest.fixture
def hot(spark, request) -> HotKeys:
    if getattr(request, "param", "split") == "plain":
        return HotKeys()
    return HotKeys(
        create_df(spark, [(1, 7), (None, 3)], "key long, pieces int"), pieces=7
    )


def generate_skewed_rows(seed: int, size: int = 300) -> list[tuple]:
    """Generate (person_id, time, id, value) rows, about a third for person 1, with many tied times."""
    rng = Random(seed)
    return [
        (
            rng.choice([1, 1, 1, None, 2, 3, 4, 5, 6]),
            rng.randint(0, 12),
            row_id,
            rng.choice([None] * 12 + [0, 1, 2]),
        )
        for row_id in range(size)
    ]


def create_skewed_df(spark, rows):
    return create_df(spark, rows, "person_id long, time int, id long, value int")


@with_and_without_hot_keys
def test_running_values_match_brute_force(spark, hot):
    rows = generate_skewed_rows(seed=1)
    expected = []
    for person_id, time, row_id, value in rows:
        timeline = sorted(
            (t, n, v) for p, t, n, v in rows if p == person_id and v is not None
        )
        preceding = [v for t, n, v in timeline if (t, n) < (time, row_id)]
        cumulative = [v for t, n, v in timeline if (t, n) <= (time, row_id)]
        following = [v for t, n, v in timeline if (t, n) > (time, row_id)]
        expected.append(
            (
                ([None] + cumulative)[-1],
                (cumulative + [None])[0],
                2 if 2 in cumulative else (cumulative + [None])[0],
                1 if 1 in cumulative else value,
                ([None] + preceding)[-1],
                (following + [None])[0],
                cumulative.count(0),
            )
        )
    value = F.col("value")
    columns = {
        "carried": timelines.forward_fill(value),
        "stuck": timelines.running_first(value),
        "upgraded": timelines.running_first_with_override(value, 2),
        "ever": timelines.cumulative_flag(value),
        "earlier": timelines.previous_value(value),
        "later": timelines.next_value(value),
        "zeros": timelines.running_count(value == 0),
    }
    grouped = timelines.Timelines.of(create_skewed_df(spark, rows), hot)
    result = grouped.running(["time", "id"], **columns)
    assert values(result.rows(), *columns, by="id") == expected


def test_hot_timeline_is_sliced_when_all_times_are_equal(spark, hot):
    df = spark.range(2000).selectExpr("1L AS person_id", "0 AS time", "id")
    ranked = timelines.Timelines.of(df, hot).running(
        ["time", "id"], rank=timelines.running_count(F.lit(True))
    )
    assert max(values(ranked.hot.groupBy("_slice").count(), "count")) < 500
    assert ranked.rows().where("rank <> id + 1").isEmpty()


@with_and_without_hot_keys
def test_counts_events_in_overlapping_intervals(spark, hot):
    intervals = generate_skewed_rows(seed=2)
    events = generate_skewed_rows(seed=3, size=60)
    expected = []
    for person_id, start, *_ in intervals:
        event_times = [
            t for p, t, *_ in events if p == person_id and start < t <= start + 3
        ]
        expected.append((len(event_times), min(event_times, default=None)))
    intervals_df = create_skewed_df(spark, intervals).selectExpr(
        "*", "time + 3 AS ending"
    )
    result = count_events_in_intervals(
        intervals_df,
        "id",
        "time",
        "ending",
        create_skewed_df(spark, events),
        "time",
        hot,
    )
    assert values(result, "events", "first_event_at", by="id") == expected


@with_and_without_hot_keys
def test_as_of_join_returns_latest_match(spark, hot):
    rows = [*generate_skewed_rows(seed=4), (1, None, 999, None)]
    history = generate_skewed_rows(seed=5, size=60)
    expected = []
    for person_id, time, *_ in rows:
        has_join_keys = person_id is not None and time is not None
        candidates = [
            (t, n)
            for p, t, n, _ in history
            if has_join_keys and p == person_id and t <= time
        ]
        expected.append(max(candidates)[1] if candidates else None)
    result = join_as_of(
        create_skewed_df(spark, rows),
        "id",
        "time",
        create_skewed_df(spark, history),
        "time",
        ["id"],
        hot,
    )
    assert values(result, "latest.id", by="id") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot, how):
    skewed_df = create_skewed_df(spark, generate_skewed_rows(seed=6))
    names_df = create_df(
        spark, [(1, "hot"), (2, "usual"), (None, "none")], "person_id long, name string"
    )
    salted_df = salted_join(skewed_df, names_df, "person_id", hot, how)
    assert Counter(salted_df.collect()) == Counter(
        skewed_df.join(names_df, "person_id", how).collect()
    )


def test_null_key_can_be_hot(spark, hot):
    split_dfs = hot.split(create_df(spark, [(1,), (2,), (None,)], "key long"), "key")
    assert [values(df, "key") for df in split_dfs] == [[2], [None, 1]]


def test_hot_keys_exceed_threshold_and_get_buckets_by_row_count(spark, as_if_large):
    df = create_df(spark, [(1,)] * 30 + [(None,)] * 9 + [(2,)] * 8, "key long")
    assert dict(find_hot_keys(df, "key").keys.collect()) == {1: 16, None: 8}


def test_split_handles_thousands_of_hot_keys(spark, as_if_large):
    df = spark.range(30_000).selectExpr("id % 3000 AS key")
    regular_df, hot_df = find_hot_keys(df, "key").split(df, "key")
    assert (regular_df.count(), hot_df.count()) == (0, 30_000)


@pytest.mark.parametrize(("words", "most"), [(1 << 20, 110), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives(spark, as_if_large, tune, words, most):
    tune(BLOOM_FILTER_WORDS, words)
    retained_ids = set(
        values(prefilter(spark.range(10_000), spark.range(0, 10_000, 100)), "id")
    )
    assert retained_ids >= set(range(0, 10_000, 100)) and len(retained_ids) <= most


def test_key_ranges_exclude_gap_to_outlier_key(spark):
    keys = [-7, *range(1_000_000, 1_100_000, 7)]
    ranges = compute_key_ranges(
        create_df(spark, [(key,) for key in [None, *keys]], "key long")
    )
    assert ranges[0] == (-7, -7) and len(ranges) <= MAX_RANGES
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)
    assert compute_key_ranges(spark.range(0)) == []


def test_only_declared_placeholder_columns_may_be_missing(spark):
    schema = layout("id int, Village string?, Gender string")
    with pytest.raises(ValueError, match="computed for Gender$"):
        conform_to_schema(
            spark.range(1).selectExpr("id", "'F' AS Gendre"),
            schema,
            schema.placeholders,
        )


def test_broadcasts_only_lookups_known_to_be_small(spark, clinic, tune):
    sites_df = Sources(spark, clinic())["site_location"]
    assert is_small(sites_df)
    assert not is_small(spark.createDataFrame([], "unknown_size int"))
    tune(SMALL_TABLE_BYTES, 100)
    assert broadcast_if_small(sites_df) is sites_df


def find_reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    for vertex in sorted(neighbours):
        visited, frontier = set(), {vertex}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for current in frontier for neighbour in neighbours[current]
            } - visited
        yield vertex, len(neighbours[vertex]), min(visited), len(visited)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(7)
    chain_edges = [(vertex, vertex + 1) for vertex in range(-100, 100)]
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *star_edges[:5], (3000, 3000)]
    result = connected_components(create_df(spark, edges, "a long, b long"))
    columns = ["vertex", "degree", "component", "component_size"]
    assert values(result, *columns) == list(find_reference_components(edges))


def test_connected_components_ignores_self_loops_and_null_edges(spark):
    assert connected_components(
        create_df(spark, [(1, 1), (2, None)], "a long, b long")
    ).isEmpty()


def test_hot_obs_group_is_packed_in_order_across_chunks(spark, clinic, as_if_large):
    obs_ids = range(-3 * IDS_PER_CHUNK, 3 * IDS_PER_CHUNK, IDS_PER_CHUNK // 5)
    members = [
        make_observation(n, 1, 7, obs_group_id=1, value_text=str(n))
        for n in reversed(obs_ids)
    ]
    empty_obs = make_observation(1, 1, 5, obs_group_id=1)
    packed_df = pack_obs(Sources(spark, clinic(obs=[*members, empty_obs]))["obs"])
    assert values(packed_df, "members", "obs") == [
        (31, " ## ".join(f"!!7={n}!!" for n in obs_ids))
    ]
