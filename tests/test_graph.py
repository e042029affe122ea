"""Test the graph operators against single-machine reference implementations."""

import random
from itertools import combinations, permutations

import pytest

from postwharf.operators import cooccurrence, graph
from postwharf.operators.communities import find_communities
from postwharf.operators.cooccurrence import find_most_similar_items
from postwharf.sources.scratch import ScratchSpace
from tests.compare import collect_sorted_rows
from tests.made_up import make_df


def make_edges_df(spark, edges):
    return make_df(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def walk_from(start, edges):
    visited = {start}
    while frontier := {b for a, b in edges if a in visited} - visited:
        visited |= frontier
    return {str(node) for node in visited}


def test_forest_roots_handles_long_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    with ScratchSpace(spark) as scratch:
        actual = collect_sorted_rows(
            graph.find_forest_roots(
                make_edges_df(spark, chain + cycles).toDF("node", "parent"), scratch
            )
        )
    assert actual == sorted(
        [(str(node), "0", node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
    )


DIAMOND_CHAIN = [
    edge
    for n in range(40)
    for side in "lr"
    for edge in ((n, f"{side}{n}"), (f"{side}{n}", n + 1))
]
DEAD_ENDS = [
    ("x", "y"),
    ("y", "x"),
    ("y", 20),
    ("lost", 30),
    ("lost", "after"),
    (40, 0),
]
BIDIRECTIONAL_CHAIN = [edge for n in range(100) for edge in ((n, n + 1), (n + 1, n))]


@pytest.mark.parametrize(
    "edges",
    [DEAD_ENDS + DIAMOND_CHAIN, BIDIRECTIONAL_CHAIN],
    ids=["ladder", "two-way chain"],
)
def test_reachable_nodes_handles_reconverging_paths(spark, edges):
    edges_df = make_edges_df(spark, edges).selectExpr(
        "*", "monotonically_increasing_id() AS order"
    )
    assert {
        node
        for (node,) in collect_sorted_rows(graph.find_reachable_nodes(edges_df, "0"))
    } == walk_from(0, edges) - {"0"}


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(1, 150, 110),
        [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(99)],
    ],
)
def test_connected_components(spark, edges):
    undirected_edges = edges + [(b, a) for a, b in edges]
    component_by_node = {
        str(node): min(walk_from(node, undirected_edges))
        for node, _ in undirected_edges
    }
    expected = sorted(
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    )
    assert (
        collect_sorted_rows(graph.connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_page_rank_matches_power_iteration(spark):
    weights = {
        (str(a), str(b)): a % 3 + b % 2 + 1
        for a, b in random_edges(2, 30, 50)
        if a != b
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (a, _), weight in weights.items() if a == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (a, b), weight in weights.items():
            contributions[b] += ranks[a] * weight / out_weights[a]
        ranks = {
            node: 0.2 / len(nodes) + 0.8 * contribution
            for node, contribution in contributions.items()
        }

    edges_df = make_df(
        spark,
        [(*edge, weights[edge]) for edge in weights],
        "source string, target string, weight long",
    )
    assert dict(
        collect_sorted_rows(graph.page_rank(edges_df, damping=0.8, iterations=7))
    ) == pytest.approx(ranks, rel=1e-12)


def test_find_communities_recovers_ring_of_cliques(spark):
    cliques = [{f"{clique}-{member}" for member in range(5)} for clique in range(6)]
    bridges = [(f"{clique}-0", f"{(clique + 1) % 6}-1") for clique in range(6)]
    edges = [edge for group in (*cliques, *bridges) for edge in permutations(group, 2)]
    with ScratchSpace(spark) as scratch:
        actual = collect_sorted_rows(
            find_communities(
                make_edges_df(spark, edges).selectExpr("*", "1.0d AS weight"), scratch
            )
        )
    communities = {
        frozenset(node for node, label in actual if label == community)
        for _, community in actual
    }
    assert communities == set(map(frozenset, cliques))


def brute_force_partners(baskets, k):
    baskets_by_item = {}
    for basket_id, basket in enumerate(baskets):
        for item in basket or ():
            baskets_by_item.setdefault(item, set()).add(basket_id)
    neighbors = {item: [] for item in baskets_by_item}
    for a, b in combinations(baskets_by_item, 2):
        if overlap := len(baskets_by_item[a] & baskets_by_item[b]):
            for item, neighbor in ((a, b), (b, a)):
                neighbors[item].append(
                    (
                        -overlap / len(baskets_by_item[a] | baskets_by_item[b]),
                        neighbor,
                        overlap,
                    )
                )
    return sorted(
        (item, rank, neighbor, overlap, -neg_jaccard)
        for item in neighbors
        for rank, (neg_jaccard, neighbor, overlap) in enumerate(
            sorted(neighbors[item])[:k], start=1
        )
    )


@pytest.mark.parametrize("narrow_basket", [0, 4, 1000])
def test_similar_items_match_brute_force_for_any_basket_size_threshold(
    spark, narrow_basket
):
    rng = random.Random(3)
    baskets = [
        [f"t{rng.randrange(90)}" for _ in range(size)]
        for size in [1, 2, 3, 4] * 20 + [6, 30, 40, 60]
    ]
    baskets += [baskets[-2], baskets[2], [], None]
    result_df = find_most_similar_items(
        make_df(spark, [(basket,) for basket in baskets], "items array<string>"),
        3,
        narrow_basket,
    )
    assert collect_sorted_rows(result_df) == brute_force_partners(baskets, 3)


def test_overlapping_wide_baskets_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_meet_in_tiles = cooccurrence._meet_in_tiles

    def spy_meet_in_tiles(*args):
        row_counts.append(original_meet_in_tiles(*args).count())
        return original_meet_in_tiles(*args)

    monkeypatch.setattr(cooccurrence, "_meet_in_tiles", spy_meet_in_tiles)
    windows = [
        [f"{n:03}" for n in range(start, start + 40)] for start in range(0, 561, 4)
    ]
    baskets = [*windows, [f"{n:03}" for n in range(600)]]
    result_df = find_most_similar_items(
        make_df(spark, [(basket,) for basket in baskets], "items array<string>"), 3
    )
    assert collect_sorted_rows(result_df) == brute_force_partners(baskets, 3)
    assert sum(row_counts) < 600


def test_large_basket_is_not_exploded_into_pairs(spark):
    items = [f"{n:05}" for n in range(50_000)]
    result_df = find_most_similar_items(
        make_df(spark, [(items,), (items[:25_000],)], "items array<string>"), 2
    )
    assert result_df.count() == 2 * len(items)
    assert collect_sorted_rows(result_df.filter("item = '49999'")) == [
        ("49999", 1, "25000", 1, 1.0),
        ("49999", 2, "25001", 1, 1.0),
    ]
