"""Iterative graph algorithms over edge lists with `source` and `target` columns.

Each algorithm runs to convergence, with no iteration limit. Iterations are materialized to shared
storage to truncate lineage, so losing an executor only recomputes part of one iteration. Each
iteration's table is released once the next is written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import materialize, release, materialize_and_release

# Nodes above this degree are not contracted, as that would create too many shortcut edges.
MAX_CONTRACTION_DEGREE = 16
# Number of PageRank steps between convergence checks.
STEPS_PER_PASS = 6
# Target number of a node's edges per salt bucket (`lane`). Its score is replicated to each bucket.
EDGES_PER_LANE = 50_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reverse_edge)))


def _relabel(
    rows: DataFrame, column: str, representatives: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("new_label")
    )
    joined = join_lookup(rows, lookup, [column], "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key for a node.

    Seed 0 sorts by node ID, which contracts star graphs in a single iteration.
    """
    priority = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
    return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node of its `component`.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    The hash is reseeded per iteration, so even a long chain shrinks by a constant factor each
    time (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merge_history: list[DataFrame] = []
    edges = materialize(edges)
    while not merge_history or not edges.isEmpty():
        priorities = [
            _random_priority(end, len(merge_history)) for end in ("source", "target")
        ]
        representatives = materialize(
            _symmetrize_edges(edges)
            .groupBy(F.col("source").alias("node"))
            .agg(F.min(F.least(*priorities))["node"].alias("leader"))
        )
        merge_history.append(representatives)
        relabelled = _relabel(
            _relabel(edges, "source", representatives, "target"),
            "target",
            representatives,
            "source",
        )
        contracted_edges = relabelled.filter(F.col("source") != F.col("target")).select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges = materialize_and_release(edges, contracted_edges.distinct())
    release(edges)

    labels = merge_history.pop()
    for representatives in reversed(merge_history):
        labels = materialize_and_release(
            labels, _relabel(representatives, "leader", labels, "node")
        )
        release(representatives)
    return labels.select("node", F.col("leader").alias("component"))


def build_star_edges(groups: DataFrame) -> DataFrame:
    """Connect each group with edges from the first of its `members` to all the others."""
    targets = F.explode(F.slice("members", 2, F.size("members"))).alias("target")
    return groups.select(F.col("members")[0].alias("source"), targets)


def _join_on_endpoint(
    edges: DataFrame, end: str, nodes: DataFrame, how: str
) -> DataFrame:
    """Join edges on the endpoint `end` (`node` or `via`) to a table with one row per `node`."""
    lookup = nodes.withColumnRenamed("node", end)
    return join_lookup(edges, lookup, [end], how, spread_by=["node", "via"])


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(
        F.col("node").isNotNull() & ~F.col("node").eqNullSafe(F.col("via"))
    )
    return valid_edges.groupBy("node", "via").agg(F.min("hops").alias("hops"))


def _settle_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Remove the `frontier` nodes and propagate their final distances to their neighbours."""
    remaining_edges = _join_on_endpoint(
        edges, "node", frontier.select("node"), "left_anti"
    )
    joined = _join_on_endpoint(
        remaining_edges,
        "via",
        frontier.select("node", F.col("hops").alias("so_far")),
        "left",
    )
    return joined.select(
        "node",
        F.when(F.col("so_far").isNull(), F.col("via")).alias("via"),
        (F.col("hops") + F.zeroifnull("so_far")).alias("hops"),
    )


def _select_contractible_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes, with their adjacency lists in `ways`."""

    def precedes_neighbour(edge: Column) -> Column:
        node_hash, neighbour_hash = (
            F.xxhash64(F.lit(seed), node) for node in (F.col("node"), edge["via"])
        )
        return edge["via"].isNull() | (node_hash < neighbour_hash)

    capped_edges = top_n(edges, ["node"], ["via", "hops"], MAX_CONTRACTION_DEGREE + 1)
    edge_list = F.collect_list(F.struct("via", "hops")).alias("ways")
    adjacency = capped_edges.groupBy("node").agg(edge_list)
    return adjacency.filter(
        (F.size("ways") <= MAX_CONTRACTION_DEGREE)
        & F.forall("ways", precedes_neighbour)
    )


def _contract_nodes(edges: DataFrame, removed_nodes: DataFrame) -> DataFrame:
    """Drop `removed_nodes` from the graph, adding a shortcut edge for each path through them."""
    for end in ("node", "via"):
        edges = _join_on_endpoint(edges, end, removed_nodes.select("node"), "left_anti")
    paths = removed_nodes.withColumn("inward", F.explode("ways")).withColumn(
        "onward", F.explode("ways")
    )
    shortcuts = paths.select(
        F.col("onward.via").alias("node"),
        F.col("inward.via").alias("via"),
        (F.col("inward.hops") + F.col("onward.hops")).alias("hops"),
    )
    return _keep_shortest_edges(edges.unionByName(shortcuts))


def _resolve_contracted_distances(
    removed_nodes: DataFrame, distances: DataFrame
) -> DataFrame:
    """Compute `hops` for one iteration's `removed_nodes` from the remaining nodes' `distances`."""
    edges = removed_nodes.select("node", F.inline("ways"))
    joined = _join_on_endpoint(
        edges, "via", distances.withColumnRenamed("hops", "so_far"), "left"
    )
    reachable = joined.filter(F.col("via").isNull() | F.col("so_far").isNotNull())
    return reachable.groupBy("node").agg(
        F.min(F.col("hops") + F.zeroifnull("so_far")).alias("hops")
    )


def compute_hop_distances(groups: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from any of `start_nodes`, with its shortest distance in `hops`.

    Each of the `groups` is a small clique whose `members` are one hop apart. An edge records the
    distance in `hops` to `node` from `via`, or from the start nodes if `via` is null. Each
    iteration settles the nearest frontier, as in breadth-first search. It also contracts a random
    subset of low-degree nodes into shortcut edges between their neighbours, so a long chain shrinks
    by a constant factor instead of needing one iteration per hop. A backward pass over the
    iterations then resolves the distances of all removed nodes.
    """
    members = groups.select(F.explode("members").alias("node"), "members")
    clique_edges = members.select(
        "node", F.explode("members").alias("via"), F.lit(1).alias("hops")
    )
    start_edges = start_nodes.select("node", F.lit(0).alias("hops"))
    edges = materialize(
        _keep_shortest_edges(
            clique_edges.unionByName(start_edges, allowMissingColumns=True)
        )
    )

    removal_history: list[DataFrame] = []
    is_start_edge = F.col("via").isNull()
    while (
        min_hops := edges.filter(is_start_edge).agg(F.min("hops")).first()[0]
    ) is not None:
        frontier = edges.filter(is_start_edge & (F.col("hops") == min_hops))
        remaining_edges = _settle_frontier(edges, frontier)
        settled = frontier.select(
            "node", F.array(F.struct("via", "hops")).alias("ways")
        )
        removal_history.append(
            materialize(
                _select_contractible_nodes(
                    remaining_edges, len(removal_history)
                ).unionByName(settled)
            )
        )
        edges = materialize_and_release(
            edges, _contract_nodes(remaining_edges, removal_history[-1])
        )

    distances = materialize_and_release(edges, edges.select("node", "hops").limit(0))
    for removed_nodes in reversed(removal_history):
        distances = materialize_and_release(
            distances,
            distances.unionByName(
                _resolve_contracted_distances(removed_nodes, distances)
            ),
        )
        release(removed_nodes)
    return distances


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's `share` of its source's outgoing weight, and add a self-loop per node.

    Self-loops have a null `share`. They keep nodes with no incoming edges in the result, and carry
    each node's previous score and number of salt buckets (`lanes`).
    """
    sources = nodes.select(F.col("node").alias("source"), "total", "lanes")
    normalized_edges = join_lookup(
        edges, sources, ["source"], spread_by=["target"]
    ).select(
        "source",
        "target",
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        (F.col("weight") / F.col("total")).alias("share"),
    )
    self_loops = sources.drop("total").withColumns(
        {"target": F.col("source"), "lane": F.lit(0)}
    )
    return normalized_edges.unionByName(self_loops, allowMissingColumns=True)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a PageRank `score` per `node`, weighted by edge `weight`, to a relative `tolerance`.

    Dangling nodes distribute their score uniformly, like teleportation, so scores are proportional
    to the solution of y = 1 + damping * inflow(y). If one step changes no y by more than e, every
    y has a relative error of at most e, or 2e / (1 - e) after normalizing to a sum of 1.

    Scores are shuffle-joined to edges, since a broadcast would collect all of them in every step.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node"), "weight"
    )
    out_weight = F.when(F.col("end") == 0, F.col("weight"))
    num_salts = F.floor(F.count(out_weight) / EDGES_PER_LANE) + 1
    nodes = endpoints.groupBy("node").agg(
        F.sum(out_weight).alias("total"), num_salts.alias("lanes")
    )
    scores = checkpoint = materialize(nodes.withColumn("score", F.lit(1.0)))
    num_nodes = scores.count()
    if num_nodes == 0:
        return scores
    transitions = materialize(_normalize_edge_weights(edges, scores))

    def update_scores(current_scores: DataFrame) -> DataFrame:
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        sources = current_scores.select(F.col("node").alias("source"), salt, "score")
        joined = transitions.join(sources.hint("shuffle_hash"), ["source", "lane"])
        inflow = F.zeroifnull(F.sum(F.col("score") * F.col("share")))
        return joined.groupBy(F.col("target").alias("node")).agg(
            (1 + damping * inflow).alias("score"),
            F.max(F.when(F.col("share").isNull(), F.col("score"))).alias("previous"),
            F.max("lanes").alias("lanes"),
        )

    while True:
        for _ in range(STEPS_PER_PASS):
            scores = update_scores(scores)
        scores = checkpoint = materialize_and_release(checkpoint, scores)
        max_delta, total, previous_total = scores.agg(
            F.max(F.abs(F.col("score") - F.col("previous"))),
            F.sum("score"),
            F.sum("previous"),
        ).first()
        if max_delta <= tolerance / (2 + tolerance):
            release(transitions)
            return scores.select("node", (F.col("score") / total).alias("score"))
        # The total score converges slowest, so rescale it to its estimated steady-state value.
        scale_factor = num_nodes / (num_nodes + previous_total - total)
        scores = scores.withColumn("score", F.col("score") * scale_factor)
