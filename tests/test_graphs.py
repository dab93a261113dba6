import random
from itertools import combinations

import pytest

from postlytics.graphs import components
from postlytics.graphs.influence import page_rank
from postlytics.graphs.spreading import distance_from_most_linked
from postlytics.jobs import sql_parts as sql
from tests import brute_force
from tests.builders import make_df
from tests.comparing import assert_rows, collect_rows, run_sql

EDGE_SCHEMA = "src string, dst string"

RETWEET_EDGES_SQL = f"WITH {sql.FLAT} SELECT screen_name AS src, retweeted_screen_name AS dst FROM flat WHERE src <> dst"
MENTION_EDGES_SQL = f"WITH {sql.FLAT} FROM (SELECT screen_name AS src, unnest(mentions) AS dst FROM flat) WHERE src <> dst"
STATED_COUNTRIES_SQL = f"""
WITH {sql.FLAT}, {sql.COUNTRIES}
SELECT screen_name, country FROM flat JOIN countries ON country = {sql.last_location_token("location")}
WHERE screen_name IS NOT NULL
"""
TAG_PAIRS_SQL = f"""
WITH {sql.CLEAN}, {sql.TAG_USES}
SELECT a.ht, b.ht, count(DISTINCT row_no) FROM tag_uses AS a JOIN tag_uses AS b USING (row_no)
WHERE a.ht < b.ht GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(query, data_dir):
    return run_sql(query, data_dir)[1]


def make_path_edges(nodes):
    return list(zip(nodes, nodes[1:], strict=False))


@pytest.mark.parametrize("steps", [1, 7])
def test_page_rank_handles_dangling_node(spark, nothing_is_small, steps):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("d", "c")]
    ranks_df = page_rank(
        make_df(spark, EDGE_SCHEMA, [*edges, ("c", "c")]), steps, damping=0.5
    )
    assert_rows(ranks_df, brute_force.page_rank(edges, steps, 0.5).items())


def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, nothing_is_small, monkeypatch
):
    nodes = [f"n{i:03}" for i in range(300)]
    edges = make_path_edges(nodes[:130]) + [(nodes[-1], node) for node in nodes[200:-1]]
    calls = []
    small_star = components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda *args: calls.append(1) or small_star(*args)
    )
    assert_rows(
        components.connected_components(make_df(spark, EDGE_SCHEMA, edges)),
        brute_force.connected_components(edges).items(),
    )
    assert len(calls) <= 10


def test_hop_distances_on_bidirectional_path(spark):
    forward_edges = make_path_edges([f"n{i:02}" for i in range(15)])
    edges = [
        *forward_edges,
        *((b, a) for a, b in forward_edges),
        ("fan1", "n00"),
        ("fan2", "n00"),
        ("far", "away"),
    ]
    assert_rows(
        distance_from_most_linked(make_df(spark, EDGE_SCHEMA, edges)),
        brute_force.hop_distances(edges),
    )


def test_two_core_prunes_dangling_path_and_keeps_bridge(spark):
    tail_edges = make_path_edges(["a", *(f"tail{i}" for i in range(40))])
    edges = (
        make_path_edges("abca")
        + make_path_edges("xyzx")
        + make_path_edges(["c", "bridge1", "bridge2", "x"])
        + tail_edges
    )
    expected = brute_force.components_with_degrees(edges)
    assert len(expected) == 8
    assert_rows(components.find_rings(make_df(spark, EDGE_SCHEMA, edges)), expected)


def assert_good_communities(communities_df, weighted_edges):
    rows = collect_rows(communities_df)
    membership = dict(rows)
    weights = {(a, b): weight for a, b, weight in weighted_edges}
    assert sorted(node for node, _ in rows) == sorted(
        brute_force.build_adjacency(weights)
    )
    component_by_node = brute_force.connected_components(
        [(a, b) for a, b in weights if membership[a] == membership[b]]
    )
    assert membership == {
        node: component_by_node.get(node, node) for node in membership
    }
    if weights:
        greedy_modularity = brute_force.modularity(
            weights, brute_force.greedy_communities(weights)
        )
        assert brute_force.modularity(weights, membership) >= 0.9 * greedy_modularity


def make_random_weighted_edges(seed, n_nodes):
    rng = random.Random(seed)
    density = rng.choice([0.5, 0.7, 0.9])
    pairs = combinations([f"t{i:02}" for i in range(n_nodes)], 2)
    return [(*pair, rng.randint(1, 9)) for pair in pairs if rng.random() < density]
