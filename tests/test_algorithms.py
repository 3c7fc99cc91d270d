"""Test the graph, fuzzy matching and frequent itemset algorithms against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feedmill.operators.fuzzy import match_within_one_edit
from feedmill.operators.graphs import connected_components, page_rank
from feedmill.operators.itemsets import find_frequent_itemsets
from feedmill.plans.reporting import site_rank
from tests.support import generate_all_strings, create_df, sort_rows, query, rows_of


def solve_page_rank(nodes, weights):
    adjacency = np.array([[weights.get((a, b), 0.0) for b in nodes] for a in nodes])
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    n = len(nodes)
    scores = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n))
    return dict(zip(nodes, scores))


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    ids = random.Random(4).sample(range(-1000, 1000), 400)
    chain = ids[:250]
    star = ids[250:380]
    ring = ids[380:390]
    isolated = ids[390:]
    edges = [*itertools.pairwise(chain), *((leaf, star[0]) for leaf in star)]
    edges += list(itertools.pairwise([*ring, ring[0]])) * 2
    components_df = connected_components(
        create_df(spark, [(node,) for node in ids], "node bigint"),
        create_df(spark, edges, "a bigint, b bigint"),
    )
    expected_components = [chain, star, ring, *([node] for node in isolated)]
    assert rows_of(components_df) == sort_rows(
        (node, min(members), len(members))
        for members in expected_components
        for node in members
    )


def test_page_rank_handles_dangling_nodes_cycles_and_isolated_nodes(spark, either_size):
    weights = {
        ("a", "b"): 5,
        ("b", "a"): 1,
        ("c", "a"): 1,
        ("c", "d"): 3,
        ("e", "c"): 2,
    }
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores_df = page_rank(
        create_df(spark, [(node,) for node in "abcdef"], "node string"),
        create_df(spark, edges, "source string, target string, weight bigint"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank("abcdef", weights), rel=1e-4
    )


@pytest.mark.parametrize("warehouse", ["odd_dir", "sample_dir"])
def test_site_rank_matches_exact_solution(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    rows = query(
        data_dir, "SELECT DISTINCT user_id, event_time, site_domain FROM impressions"
    )
    visits = sorted(row for row in rows if None not in row)
    transitions = Counter(
        (a[2], b[2])
        for a, b in itertools.pairwise(visits)
        if a[0] == b[0] and a[2] != b[2]
    )
    out_degree, in_degree = (
        Counter(edge[i] for edge in transitions.elements()) for i in (0, 1)
    )
    scores = solve_page_rank(sorted({visit[2] for visit in visits}), transitions)
    assert rows_of(site_rank(spark, data_dir)) == [
        (site, in_degree[site], out_degree[site], pytest.approx(score, rel=1e-4))
        for site, score in scores.items()
    ]


def test_site_rank_returns_no_rows_for_empty_input(spark, empty_dir):
    assert rows_of(site_rank(spark, empty_dir)) == []


def test_fuzzy_match_has_no_missing_or_duplicate_candidates(spark):
    names = generate_all_strings("ab😀", 4)[1:]
    candidates = list(enumerate(random.Random(5).choices(names, k=25)))
    expected = []
    for name in names:
        distances = {i: edit_distance(name, candidate) for i, candidate in candidates}
        if (min_distance := min(distances.values())) <= 1:
            nearest_ids = [
                i for i, distance in distances.items() if distance == min_distance
            ]
            expected.append((name, min_distance, min(nearest_ids), len(nearest_ids)))
    matches_df = match_within_one_edit(
        create_df(spark, [(name,) for name in names], "name string"),
        create_df(spark, candidates, "id bigint, name string"),
    )
    assert rows_of(matches_df, "name", "distance", "id", "candidates") == sort_rows(
        expected
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 8))) for _ in range(60)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in itertools.combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, rows, "basket int, item string"), 9, max_size=3
    )
    assert rows_of(itemsets_df) == sort_rows(
        (list(itemset), n) for itemset, n in counts.items() if n >= 9
    )
