"""Compare shared operators with brute-force Python on the small- and large-table code paths."""

import math
from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import parse_timestamp
from tests.comparison import query_duckdb, assert_same_rows
from tests.sessions import as_if_large, session_settings
from viewrank.operators.audience import count_distinct_ids_by_period
from viewrank.operators.graphs import (
    connected_components,
    compute_hop_distances,
    page_rank,
)
from viewrank.operators.joins import join_lookup
from viewrank.operators.quantiles import compute_exact_quantiles
from viewrank.operators.ranks import with_row_number
from viewrank.operators.similarity import (
    compute_cooccurrences,
    cosine,
    jaccard,
    find_similar_items,
)
from viewrank.plans.recommend import show_flow_rank
from viewrank.sources.folders import Folder
from viewrank.sources.scratch import materialize, get_scratch_root


@pytest.fixture(params=["small", "large"])
def table(spark, request):
    with as_if_large(spark) if request.param == "large" else nullcontext():
        yield lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(table, how):
    rows = (
        [(1, n) for n in range(40)]
        + [(None, n) for n in range(20)]
        + [(2, 0), (2, 0), (3, 0)]
    )
    facts_df = table(rows, "key int, detail int")
    lookup_df = table(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")], "key int, value string"
    )
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how, spread_by=["detail"])
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("detail", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(spark, detail):
    facts_df = materialize(
        spark.range(40_000, numPartitions=8).selectExpr("0L AS key", f"{detail} d")
    )
    lookup_df = spark.range(5).groupBy(F.col("id").alias("key")).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], spread_by=["d"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert (
        sum(partition_sizes.values()) == 40_000
        and max(partition_sizes.values()) < 20_000
    )


def test_row_numbers_are_consecutive_across_range_partitions(table):
    group_sizes = {"hot": 500, None: 30, "small": 1}
    rows = [
        (group, value) for group, size in group_sizes.items() for value in range(size)
    ]
    Random(1).shuffle(rows)
    numbered_df = with_row_number(
        table(rows, "g string, value int"), ["g"], [F.desc("value")], "n"
    )
    assert_same_rows(
        numbered_df,
        [(group, value, group_sizes[group] - value) for group, value in rows],
    )


def test_distinct_counts_over_overlapping_periods(table):
    rng = Random(2)
    start_time = parse_timestamp("1969-12-25")
    timestamps = [start_time + timedelta(hours=5 * n) for n in range(80)]
    rows = [
        (rng.choice("ab"), rng.choice([None, *"uvwxyz"]), rng.choice(timestamps), 1)
        for _ in range(150)
    ]
    rows += [("a", "edge", ts + timedelta(microseconds=1), 1) for ts in timestamps[::9]]
    periods = {(rng.choice(timestamps), rng.choice(timestamps)) for _ in range(40)}
    periods |= {
        (parse_timestamp("0001-01-01"), parse_timestamp("9999-12-31 23:59:59")),
        (parse_timestamp("1960-01-01"), timestamps[9]),
    }

    expected = []
    for start, end in periods:
        for group in "ab":
            ids = [row[1] for row in rows if row[0] == group and start <= row[2] <= end]
            if ids:
                expected.append((start, end, group, len(set(ids) - {None}), len(ids)))
    counts_df = count_distinct_ids_by_period(
        table(rows, "g string, device string, playback_start timestamp_ntz, plays int"),
        table(list(periods), "period_start timestamp_ntz, period_end timestamp_ntz"),
        ["g"],
        {"viewers": "device"},
        ["plays"],
    )
    assert_same_rows(counts_df, expected)


def test_quantiles_are_exact(table):
    rng = Random(3)
    values = sorted(rng.choice([0, rng.randint(-(10**6), 10**6)]) for _ in range(200))
    counts = [("g", value, count) for value, count in Counter(values).items()]
    histogram_df = table(counts, "g string, v long, n long")
    quantiles_df = compute_exact_quantiles(
        histogram_df, ["g"], "v", "n", {"low": 1, "mid": 50, "high": 99}
    )
    assert_same_rows(quantiles_df, [("g", values[1], values[99], values[197])])


@pytest.mark.parametrize("measure", [jaccard, cosine])
def test_nearest_neighbours_match_brute_force(table, measure):
    rng, vectors = Random(4), defaultdict(dict)
    for item in [-(2**40), *range(24)]:
        for feature in [
            "everything",
            *rng.sample([*"abcdefghij", ""], rng.randint(0, 6)),
        ]:
            vectors[item][feature] = 1 if measure is jaccard else rng.randint(1, 9)

    def compute_similarity(a, b):
        if measure is jaccard:
            return len(a.keys() & b.keys()) / len(a.keys() | b.keys())
        dot = sum(a[feature] * b.get(feature, 0) for feature in a)
        return dot / math.hypot(*a.values()) / math.hypot(*b.values())

    expected = []
    for item, a in vectors.items():
        pairs = [
            (other, len(a.keys() & b.keys()), compute_similarity(a, b))
            for other, b in vectors.items()
        ]
        neighbours = [pair for pair in pairs if pair[0] != item and pair[1] >= 2]
        neighbours.sort(key=lambda pair: (-round(pair[2], 9), pair[0]))
        expected += [(item, rank, *pair) for rank, pair in enumerate(neighbours[:3], 1)]
    rows = [
        (item, *entry) for item, vector in vectors.items() for entry in vector.items()
    ]
    features_df = table(rows, "item long, feature string, weight int")
    assert_same_rows(
        find_similar_items(features_df, measure, 3, min_shared=2, decimals=9), expected
    )


def test_cooccurrences_of_hot_feature_are_distributed_across_partitions(spark):
    features_df = spark.range(2000).selectExpr(
        "id AS item", "'busy' AS feature", "1 AS weight"
    )
    pairs_df = compute_cooccurrences(materialize(features_df))
    partition_sizes = dict(
        pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def _count_checkpoints(spark):
    return len(Folder(spark, f"{get_scratch_root(spark)}/viewrank").names())


def test_connected_components_of_long_chain_star_and_pair(spark):
    checkpoints_before = _count_checkpoints(spark)
    chain = [f"c{n:04}" for n in range(600)]
    star = [f"s{n}" for n in range(300)]
    edges = [*pairwise(chain), *[("", leaf) for leaf in star], ("x", "y"), ("y", "x")]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "source string, target string")
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [{"x", "y"}, {"", *star}, set(chain)]
    assert _count_checkpoints(spark) == checkpoints_before + 1


@pytest.mark.parametrize("size", [9, 61, 3001])
def test_hop_distances_use_shortest_path_in_cycle_graph(spark, size):
    checkpoints_before = _count_checkpoints(spark)
    groups = [([f"d{n}", f"d{(n + 1) % size}"],) for n in range(size)] + [
        (["far", "away"],)
    ]
    sources_df = spark.createDataFrame([("d0",), ("d0",), ("alone",)], "node string")
    distances_df = compute_hop_distances(
        spark.createDataFrame(groups, "members array<string>"), sources_df
    )
    assert_same_rows(
        distances_df,
        [(f"d{n}", min(n, size - n)) for n in range(size)] + [("alone", 0)],
    )
    assert _count_checkpoints(spark) == checkpoints_before + 1


def test_hop_distances_match_breadth_first_search_on_random_groups(spark):
    rng = Random(5)
    groups = [rng.sample(range(900), rng.choice([2, 2, 2, 3, 10])) for _ in range(300)]
    expected, frontier = {}, {groups[0][0], groups[1][0]}
    while frontier:
        expected |= dict.fromkeys(frontier, max(expected.values(), default=-1) + 1)
        frontier = {
            node for group in groups if frontier & set(group) for node in group
        } - expected.keys()
    sources_df = spark.createDataFrame([groups[0][:1], groups[1][:1]], "node long")
    groups_df = spark.createDataFrame(
        [(group,) for group in groups], "members array<long>"
    )
    assert_same_rows(compute_hop_distances(groups_df, sources_df), expected.items())


def _solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def test_page_rank_with_dangling_node_hub_and_closed_cycle(spark):
    edges = [(n, 0, n) for n in range(1, 40)] + [
        (0, 50, 1),
        (0, 60, 3),
        (50, 51, 1),
        (51, 50, 1),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    assert dict(page_rank(edges_df).collect()) == pytest.approx(
        _solve_page_rank(edges), rel=1e-3
    )


def test_show_flow_rank_converges_to_fixed_point(spark, small_dir):
    transitions = query_duckdb(small_dir, "SELECT * FROM show_moves")
    rows = show_flow_rank(spark, small_dir).collect()
    assert {row.show_id: row.score for row in rows} == pytest.approx(
        _solve_page_rank(transitions), 1e-3
    )
    assert sum(row.score for row in rows) == pytest.approx(1)
    for row in rows:
        assert row.moves_in == sum(
            count for _, target, count in transitions if target == row.show_id
        )
