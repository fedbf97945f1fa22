"""Tests for join, sequence, graph and similarity operators against brute-force references.

Each test runs twice: with the default plan for small inputs, and with broadcast joins disabled.
"""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from footfall.operators.communities import detect_communities
from footfall.operators.components import connected_components
from footfall.operators.correlation import correlated_pairs
from footfall.operators.joins import (
    BROADCAST_THRESHOLD_SETTING,
    lookup_join,
    spread_join,
)
from footfall.operators.overlap import Audiences
from footfall.operators.pagerank import pagerank
from footfall.operators.range_sums import top_range_sums
from footfall.operators.sequences import moves
from footfall.operators.set_similarity import similar_sets
from tests.support.samples import at, make_df, collect_sorted, visits

EDGE_SCHEMA = "src string, dst string, weight bigint"
ADJACENCY_SCHEMA = "node int, peer array<int>, weight array<bigint>"


@pytest.fixture(autouse=True, params=["broadcast", "shuffled"])
def join_strategy(request, setting):
    if request.param == "shuffled":
        setting(BROADCAST_THRESHOLD_SETTING, "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def make_nodes_df(spark, names):
    return make_df(spark, "node string", [(name,) for name in names])


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def audiences():
    """Return groups of similar sets of varying sizes, most containing the same two crawlers."""
    rng = Random(3)
    sets = {}
    for group in range(25):
        base_members = rng.sample(range(120), rng.choice([2, 4, 6, 12, 40]))
        for variant in range(4):
            members = [*base_members, "robot", "other robot", rng.randrange(120)]
            sets[f"{group}.{variant}"] = {
                str(member) for member in members if rng.random() < 0.8
            }
    return {**sets, "twin": max(sets.values(), key=len)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, spread_join])
def test_joins_match_builtin_join(spark, join, how):
    left_keys = ["hot"] * 3000 + ["cold", "unmatched", None]
    left = make_df(spark, "id int, key string", enumerate(left_keys)).repartition(4)
    right = make_df(
        spark, "tag int, key string", enumerate(["hot", "hot", "cold", "unused", None])
    )
    assert collect_sorted(join(left, right, ["key"], how)) == collect_sorted(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("join", [lookup_join, spread_join])
def test_joins_distribute_skewed_key_across_partitions(spark, setting, join):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    left = spark.range(0, 64_000, 1, 32).withColumn("key", floor(col("id") / 60_000))
    joined_df = join(left, make_df(spark, "key bigint", [(0,), (1,)]), ["key"])
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 16_000


def test_top_range_sums_ranks_steady_and_bursty_companies(spark):
    rng = Random(11)
    values = {(period, "steady"): 12 for period in range(-40, 100)}
    for period, company in product(range(-40, 100), range(40)):
        if rng.random() < 0.1:
            values[period, f"bursty {company}"] = rng.choice([1, 12, 100, 100])
    ranges = {("daily", *sorted(rng.choices(range(-50, 110), k=2))) for _ in range(300)}
    expected = []
    for grain, start, stop in ranges:
        totals = Counter()
        for (period, cik), value in values.items():
            if start <= period < stop:
                totals[cik] += value
        top_n = sorted(totals, key=lambda cik: (-totals[cik], cik))[:3]
        expected += [
            (grain, start, stop, cik, totals[cik], top_n.index(cik) + 1)
            for cik in top_n
        ]

    cells = [("daily", *key, value) for key, value in values.items()]
    actual_df = top_range_sums(
        make_df(spark, "grain string, first bigint, stop bigint", ranges),
        make_df(spark, "grain string, number bigint, cik string, value bigint", cells),
        n=3,
    )
    assert collect_sorted(actual_df) == sorted(expected)


@pytest.mark.parametrize("reach", [1, 3])
def test_transitions_span_time_bucket_boundaries(spark, reach):
    rng = Random(4)
    rows, expected = [], []
    for ip in "ab":
        offsets = np.cumsum(rng.choices([0, 0, 1, 700, 1800, 1801], k=400)).tolist()
        history = [
            (at("2017-06-05") + timedelta(seconds=s), rng.choice("xyz"))
            for s in offsets
        ]
        rows += [(str(ts), cik, ip) for ts, cik in history]
        ordered = sorted(set(history))
        for steps in range(1, reach + 1):
            for (src_ts, src), (dst_ts, dst) in zip(ordered, ordered[steps:]):
                if src != dst and dst_ts - src_ts <= timedelta(minutes=30):
                    expected.append((ip, src, dst, steps))
    assert collect_sorted(moves(visits(spark, rows), reach)) == sorted(expected)


def test_connected_components_merges_long_chains_and_hubs_across_tasks(spark):
    chain = [f"c{i:03}" for i in range(150)]
    Random(5).shuffle(chain)
    spokes = [f"s{i:03}" for i in range(70)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes),
        ("loop", "loop"),
    ]
    components = [chain, [*spokes, "hub"], ["loop"], ["alone"]]
    actual_df = connected_components(
        make_nodes_df(spark, [node for members in components for node in members]),
        make_df(spark, "a string, b string", edges),
        edges_per_task=40,
    )
    expected = [
        (node, min(members), len(members)) for members in components for node in members
    ]
    assert collect_sorted(actual_df) == sorted(expected)


def test_pagerank_converges_to_exact_solution(spark):
    rng = np.random.default_rng(6)
    weights = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.15)
    # Node 0 is a hub, node 1 is a dangling node, and nodes 2 and 3 link only to each other.
    weights[:, 0] += 5
    weights[1:4] = 0
    weights[2, 3] = weights[3, 2] = weights[4, 1] = 1
    np.fill_diagonal(weights, 0)
    edges = [
        (f"{a:02}", f"{b:02}", int(weights[a, b])) for a, b in zip(*weights.nonzero())
    ]

    weights[1] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * transitions.T, np.full(30, 0.15 / 30)
    )
    scores = [
        score
        for _, score in collect_sorted(pagerank(make_df(spark, EDGE_SCHEMA, edges)))
    ]
    assert scores == pytest.approx(expected.tolist(), rel=5e-4)
    assert sum(scores) == pytest.approx(1)


def test_detect_communities_recovers_planted_partition(spark):
    rng = Random(7)
    names = [f"{group}{i}" for group in "abcd" for i in range(8)]
    edge_weights = {
        (a, b): rng.randint(3, 9) if a[0] == b[0] else 1
        for a, b in combinations(names, 2)
        if rng.random() < (0.8 if a[0] == b[0] else 0.1)
    }
    edges = [
        (*edge, weight)
        for pair, weight in edge_weights.items()
        for edge in permutations(pair)
    ]
    names.append("z")
    adjacency = [(node, [], []) for node in range(len(names))]
    for a, b, weight in edges:
        _, peers, weights = adjacency[names.index(a)]
        peers.append(names.index(b))
        weights.append(weight)
    members_df, modularity = detect_communities(
        make_df(spark, ADJACENCY_SCHEMA, adjacency)
    )

    actual = defaultdict(str)
    for node, community in collect_sorted(members_df):
        actual[community] += names[node][0]
    assert sorted(actual.values()) == ["a" * 8, "b" * 8, "c" * 8, "d" * 8, "z"]
    internal_weight, strengths = 0, Counter()
    for a, b, weight in edges:
        internal_weight += weight * (a[0] == b[0])
        strengths[a[0]] += weight
    expected_fraction = sum(
        (strength / strengths.total()) ** 2 for strength in strengths.values()
    )
    assert modularity == pytest.approx(
        internal_weight / strengths.total() - expected_fraction
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_detect_communities_does_not_oscillate_on_two_node_graph(spark, seed):
    adjacency_df = make_df(spark, ADJACENCY_SCHEMA, [(0, [1], [5]), (1, [0], [5])])
    members_df, modularity = detect_communities(adjacency_df, seed)
    assert (collect_sorted(members_df), modularity) == ([(0, 0), (1, 0)], 0)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_matches_brute_force(spark, audiences, threshold):
    rows = [
        (name, member) for name, members in audiences.items() for member in members
    ] * 2
    eligible = sorted(name for name, members in audiences.items() if len(members) >= 3)
    pairs = [
        (a, b, jaccard(audiences[a], audiences[b]))
        for a, b in combinations(eligible, 2)
    ]
    actual_df = similar_sets(
        make_df(spark, "set string, member string", rows), threshold, min_size=3
    )
    assert collect_sorted(actual_df) == [pair for pair in pairs if pair[2] >= threshold]


def test_closest_peers_count_every_visitor(spark, audiences):
    rows = [
        ("2017-06-05", cik, ip) for cik, members in audiences.items() for ip in members
    ] * 2
    expected = []
    for cik, visitors in audiences.items():
        peers = sorted(
            (-jaccard(visitors, peer_visitors), peer, len(visitors & peer_visitors))
            for peer, peer_visitors in audiences.items()
            if peer != cik and visitors & peer_visitors
        )
        for rank, (neg_similarity, peer, shared) in enumerate(peers[:5], 1):
            expected.append((cik, rank, peer, shared, -neg_similarity))
    assert collect_sorted(Audiences.of(visits(spark, rows)).closest_peers(5)) == sorted(
        expected
    )


def test_correlated_pairs_are_found_in_every_tile(spark):
    rng = np.random.default_rng(8)
    series = rng.poisson(np.tile(rng.integers(0, 20, (6, 15)), (10, 1)))
    correlations = np.corrcoef(series)
    rows = [(f"{key:02}", values) for key, values in enumerate(series.tolist())]
    actual_df = correlated_pairs(
        make_df(spark, "key string, series array<bigint>", rows), 0.7, 8
    )
    assert collect_sorted(actual_df) == [
        (f"{a:02}", f"{b:02}", pytest.approx(correlations[a, b]))
        for a, b in combinations(range(60), 2)
        if correlations[a, b] >= 0.7
    ]
