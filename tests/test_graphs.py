"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from foldcensus.graphs.chains import resolve_chains
from foldcensus.graphs.components import connected_components
from foldcensus.graphs.links import BLOCK_LINKS
from foldcensus.graphs.modules import find_modules
from foldcensus.graphs.pagerank import compute_pagerank
from foldcensus.queries import domains
from tests.support import (
    LARGE_DATA_CONF,
    is_family_code,
    reference_connected_components,
    read_table_rows,
)

CLIQUES = [range(start, start + 6) for start in range(0, 36, 6)]


def make_edges_df(spark, weights):
    rows = [(*pair, weight) for pair, weight in weights.items()]
    return spark.createDataFrame(rows, "node BIGINT, neighbour BIGINT, weight BIGINT")


def adjacency_matrix(nodes, weights):
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[node_index[a], node_index[b]] = weight
    return matrix + matrix.T


def reference_pagerank(matrix, damping):
    """Compute the stationary distribution using the power method."""
    uniform = 1 / len(matrix)
    strength = matrix.sum(axis=1, keepdims=True)
    transition = np.where(strength > 0, matrix / np.maximum(strength, 1), uniform)
    return np.linalg.matrix_power(damping * transition + (1 - damping) * uniform, 512)[
        0
    ]


def modularity(matrix, modules):
    """Compute modularity, summing integer-valued terms so that comparisons are exact."""
    strength, total = matrix.sum(axis=1), matrix.sum()
    same_module = np.equal.outer(modules, modules)
    return (
        (matrix * total - np.outer(strength, strength)) * same_module
    ).sum() / total**2


def load_family_graph(data_dir):
    family_sets = defaultdict(set)
    for hit in read_table_rows(data_dir, "stored_hits"):
        if is_family_code(hit["cath_id"]):
            family_sets[hit["organism"], hit["structure_id"]].add(hit["cath_id"])
    pair_counts = Counter(
        pair
        for codes in family_sets.values()
        for pair in combinations(sorted(codes), 2)
    )
    nodes = sorted(set().union(*family_sets.values()))
    return nodes, adjacency_matrix(
        nodes, {pair: n for pair, n in pair_counts.items() if n >= 2}
    )


def ring_of_cliques():
    """Return edge weights for six 6-node cliques, each joined to the next by a low-weight edge."""
    clique_edges = {pair: 5 for clique in CLIQUES for pair in combinations(clique, 2)}
    return clique_edges | {(start, (start + 7) % 36): 1 for start in range(0, 36, 6)}


def test_resolves_long_chains_and_detects_cycles(spark):
    pointers = [
        *pairwise(range(70)),
        (100, 101),
        (101, None),
        (200, 201),
        (201, 202),
        (202, 201),
    ]
    chains = resolve_chains(
        spark.createDataFrame(pointers, "node INT, target INT")
    ).collect()
    expected = {node: (69, 69 - node) for node in range(69)} | {
        100: (None, 2),
        101: (None, 1),
    }
    assert {
        row.node: (row.target, row.n_steps) for row in chains if row.ends
    } == expected
    assert {row.node for row in chains if not row.ends} == {200, 201, 202}


@pytest.mark.parametrize("block_links", [BLOCK_LINKS, 60])
def test_connected_components_on_path_star_and_random_graphs(spark, block_links):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((599, leaf) for leaf in range(300, 599)),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    rng.shuffle(edges)
    actual = connected_components(
        make_edges_df(spark, dict.fromkeys(edges, 1)), block_links
    )
    expected = reference_connected_components(range(900), edges)
    assert sorted(actual.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_normalised_pagerank_matches_reference(spark):
    weights = ring_of_cliques() | {(0, 36): 20, (37, 38): 2}
    scores = dict(compute_pagerank(make_edges_df(spark, weights), 0.85).collect())
    all_scores = np.array([scores.get(node, 1) for node in range(40)])
    expected = reference_pagerank(adjacency_matrix(range(40), weights), 0.85)
    assert all_scores / all_scores.sum() == pytest.approx(expected, rel=1e-9)


def test_recovers_planted_modules(spark):
    modules = defaultdict(set)
    for node, module in find_modules(make_edges_df(spark, ring_of_cliques())).collect():
        modules[module].add(node)
    assert sorted(modules.values(), key=min) == [set(clique) for clique in CLIQUES]


def test_modules_are_independent_of_partitioning(spark, settings):
    rng = random.Random(5)
    pairs = rng.sample(list(combinations(range(40), 2)), 120)
    edges = make_edges_df(spark, {pair: rng.randint(1, 3) for pair in pairs})
    single_partition_rows = sorted(find_modules(edges.coalesce(1)).collect())
    settings(LARGE_DATA_CONF)
    assert sorted(find_modules(edges.repartition(7)).collect()) == single_partition_rows


def test_family_centrality(spark, data_dir):
    nodes, matrix = load_family_graph(data_dir)
    codes, strengths, scores = zip(
        *sorted(domains.family_centrality(spark, data_dir).collect())
    )
    assert list(codes) == nodes
    assert list(strengths) == matrix.sum(axis=1).tolist()
    assert np.array(scores) == pytest.approx(reference_pagerank(matrix, 0.85), rel=1e-9)


def test_merging_family_modules_does_not_increase_modularity(spark, data_dir):
    nodes, matrix = load_family_graph(data_dir)
    rows = sorted(domains.family_modules(spark, data_dir).collect())
    assert [row.cath_id for row in rows] == nodes
    modules = np.array([nodes.index(row.module) for row in rows])
    for row, module, weights in zip(rows, modules, matrix):
        members = np.flatnonzero(modules == module)
        assert (module, row.module_size, row.strength) == (
            members[0],
            len(members),
            weights.sum(),
        )
        assert row.inside_share == (
            weights[members].sum() / row.strength if row.strength else None
        )

    baseline_modularity = modularity(matrix, modules)
    assert baseline_modularity >= 0
    for a, b in combinations(set(modules[matrix.any(axis=1)]), 2):
        assert (
            modularity(matrix, np.where(modules == a, b, modules))
            <= baseline_modularity
        )


def test_sample_network_has_high_modularity(spark, sample_dir):
    nodes, matrix = load_family_graph(sample_dir)
    rows = sorted(domains.family_modules(spark, sample_dir).collect())
    assert modularity(matrix, np.array([nodes.index(row.module) for row in rows])) > 0.4
