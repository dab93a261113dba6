"""Connected components of the account graph. ``edges`` holds each undirected edge once, as ``src`` and ``dst``."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from postlytics.graphs.links import symmetrize_links
from postlytics.plans.joins import (
    fits_broadcast_expr,
    left_join_skewed,
    force_shuffle_join,
)
from postlytics.plans.scratch import IterationState, materialize

# If leaf pruning has not converged after this many iterations, the graph has long dangling chains.
_PLAIN_PEELS = 6


def connected_components(
    edges: DataFrame, node_col: str = "screen_name", broadcast: bool = True
) -> DataFrame:
    """Label each node in ``edges`` with its ``component``: the smallest node name reachable from it.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), rewiring edges to smaller node names until each component is a star. The edge count
    never grows, and the number of iterations is logarithmic in the length of a chain.
    Unless ``broadcast`` is false, each step broadcasts a small graph's labels or a large graph's hot keys.
    """
    state = IterationState("stars")
    oriented_edges = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    stars, metrics = state.save(
        oriented_edges,
        small=fits_broadcast_expr(oriented_edges),
        moved=F.count("*") > 0,
    )
    while metrics["moved"]:
        small = metrics["small"]
        large_star_df = _large_star(stars, small, broadcast)
        if not small:
            large_star_df, _ = state.save(large_star_df)
        rewired = (
            _small_star(large_star_df, small, broadcast)
            .groupBy("src", "dst")
            .agg(F.max("moved").alias("moved"))
        )
        stars, metrics = state.save(
            rewired, small=fits_broadcast_expr(rewired), moved=F.max("moved")
        )
    return _min_neighbours(stars, node_col).select(
        node_col, col("smallest").alias("component")
    )


def _min_neighbours(stars: DataFrame, key: str) -> DataFrame:
    """Return each node's degree and the ``smallest`` name among the node and its neighbours."""
    neighbours = symmetrize_links(stars).groupBy(col("src").alias(key))
    return neighbours.agg(
        F.min(least("src", "dst")).alias("smallest"), F.count("*").alias("n_links")
    )


def _join_min_neighbour(
    stars: DataFrame, end: str, small: bool, broadcast: bool
) -> DataFrame:
    """Join each edge with the ``smallest`` name among its ``end`` node and that node's neighbours.

    The join can be skewed because the centre of a large component is a hot key.
    """
    neighbours = _min_neighbours(stars, end)
    if not broadcast:
        # The rebalance hint adds a plain shuffle before the join, so adaptive query execution can split the hot key.
        return stars.join(force_shuffle_join(neighbours.hint("rebalance")), end)
    return (
        stars.join(F.broadcast(neighbours), end)
        if small
        else left_join_skewed(stars, neighbours, end, "n_links")
    )


def _large_star(stars: DataFrame, small: bool, broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    is_rewired = col("smallest") != col("dst")
    joined_df = _join_min_neighbour(stars, "dst", small, broadcast)
    return joined_df.select(
        "src", col("smallest").alias("dst"), is_rewired.alias("moved")
    )


def _small_star(stars: DataFrame, small: bool, broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_rewired = col("smallest") != col("dst")
    return _join_min_neighbour(stars, "src", small, broadcast).select(
        when(is_rewired, col("dst")).otherwise(col("src")).alias("src"),
        col("smallest").alias("dst"),
        (col("moved") | is_rewired).alias("moved"),
    )


def circles(edges: DataFrame) -> DataFrame:
    """Return each linked account's component as ``circle``, named after its smallest member, with ``circle_size``."""
    members = materialize(
        connected_components(edges).withColumnRenamed("component", "circle"), "circles"
    )
    sizes = members.groupBy("circle").agg(
        F.count("*").alias("circle_size"), F.count("*").alias("n_rows")
    )
    return left_join_skewed(members, sizes, "circle", weight="n_rows")


def find_rings(edges: DataFrame) -> DataFrame:
    """Return the accounts in the graph's 2-core, with their degree (``n_partners``) and component (``ring``) in it.

    Leaves (nodes of degree 1) are pruned until none remain. That takes one iteration per node of a
    dangling chain, so after ``_PLAIN_PEELS`` iterations whole chains are detected and removed at once.
    """
    core_state = IterationState("core")
    degree_state = IterationState("partners")
    prune_state = IterationState("loose")
    core, _ = core_state.save(edges)
    for iteration in count():
        degrees = (
            symmetrize_links(core)
            .groupBy(col("src").alias("screen_name"))
            .agg(F.count("*").alias("n_partners"))
        )
        degrees, metrics = degree_state.save(degrees, n=F.min("n_partners"))
        if metrics["n"] != 1:
            return degrees.join(
                connected_components(core).withColumnRenamed("component", "ring"),
                "screen_name",
            )
        to_prune = degrees.filter(col("n_partners") == 1).select("screen_name")
        if iteration >= _PLAIN_PEELS:
            to_prune, _ = prune_state.save(
                to_prune.unionByName(_find_dangling_chains(core, degrees, to_prune))
            )
        core, _ = core_state.save(_filter_by_endpoints(core, to_prune, "left_anti"))


def _find_dangling_chains(
    core: DataFrame, degrees: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return the nodes of unbranched chains that end in a leaf."""
    chains = connected_components(
        _filter_by_endpoints(core, degrees.filter(col("n_partners") <= 2), "left_semi")
    )
    dangling_components = chains.join(leaves, "screen_name", "left_semi").select(
        "component"
    )
    return chains.join(dangling_components, "component", "left_semi").select(
        "screen_name"
    )


def _filter_by_endpoints(edges: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            accounts.select(col("screen_name").alias(endpoint)), endpoint, how
        )
    return edges
