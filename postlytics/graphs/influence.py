"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, when

from postlytics.plans.joins import left_join_skewed
from postlytics.plans.scratch import materialize, materialize_with_metrics
from postlytics.plans.shapes import union_all

# Number of hops per query plan before lineage is truncated. Within a plan, Spark can reuse the edge shuffle.
_HOPS_PER_PLAN = 5


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each linked account's PageRank (``influence``) after ``steps`` synchronous iterations. Ranks sum to 1.

    Self-loops are ignored and duplicate edges add weight. A dangling node (one without outgoing edges)
    distributes its rank over all accounts.

    Each iteration gives every account the same base rank, which then propagates one edge per iteration.
    An account's rank is therefore a sum over ``hop``: the base rank from that many iterations ago, times
    the ``flow`` that reaches the account in that many hops if every account sends 1. Flows are independent
    of the base ranks, which are derived from the flow totals. After the first hop, only accounts with
    incoming edges propagate any flow, which excludes the many accounts that only retweet others.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    weights = materialize(
        _normalize_link_weights(edges).withColumn("share", damping * col("share")),
        "link-shares",
    )
    endpoints = weights.select(col("dst").alias("src"), "share").unionByName(
        weights.select("src"), allowMissingColumns=True
    )
    first_hop = endpoints.groupBy("src").agg(F.sum("share").alias("flow"))
    accounts, metrics = materialize_with_metrics(first_hop, "accounts", n=count("*"))
    if not metrics["n"]:
        return accounts.toDF("screen_name", "influence")

    flows = _propagate_flows(accounts.filter(col("flow").isNotNull()), weights, steps)
    flow_by_hop = dict(flows.groupBy("hop").agg(F.sum("flow")).collect())
    base_ranks: list[float] = (
        []
    )  # Newest first, so base_ranks[hop] has propagated that many hops.
    for _ in range(steps + 1):
        propagated_mass = sum(
            base_rank * flow_by_hop.get(hop, 0)
            for hop, base_rank in enumerate(base_ranks, 1)
        )
        base_ranks.insert(0, (1 - propagated_mass) / metrics["n"])

    zero_hop_flows = accounts.select("src", lit(0).alias("hop"), lit(1.0).alias("flow"))
    influence = F.sum(col("flow") * get(lit(base_ranks), "hop")).alias("influence")
    return (
        flows.unionByName(zero_hop_flows)
        .groupBy(col("src").alias("screen_name"))
        .agg(influence)
    )


def _propagate_flows(
    first_hop_flows: DataFrame, weights: DataFrame, steps: int
) -> DataFrame:
    """Compute the ``flow`` reaching each account ``src`` at each ``hop`` up to ``steps`` from the first-hop flows."""
    # Only the latest flows (age 0) propagate along edges. Self-loops retain all flows and increment their age.
    forward_edges = weights.join(first_hop_flows, "src", "left_semi").withColumn(
        "is_latest", lit(True)
    )
    self_loops = first_hop_flows.select(
        "src",
        col("src").alias("dst"),
        lit(1.0).alias("share"),
        explode(lit([True, False])).alias("is_latest"),
    )
    transitions = materialize(forward_edges.unionByName(self_loops), "relays")
    age = col("age")
    next_age = when(col("src") == col("dst"), age + 1).otherwise(0)

    flow_batches = [first_hop_flows.withColumn("hop", lit(1))]
    for start_hop in range(1, steps, _HOPS_PER_PLAN):
        end_hop = min(start_hop + _HOPS_PER_PLAN, steps)
        flows = (
            flow_batches[-1]
            .filter(col("hop") == start_hop)
            .withColumn("age", start_hop - col("hop"))
        )
        for _ in range(start_hop, end_hop):
            flows = (
                flows.withColumn("is_latest", age == 0)
                .join(transitions, ["src", "is_latest"])
                .groupBy(col("dst").alias("src"), next_age.alias("age"))
                .agg(F.sum(col("flow") * col("share")).alias("flow"))
            )
        flows = flows.select("src", (end_hop - age).alias("hop"), "flow").filter(
            col("hop") > start_hop
        )
        flow_batches.append(materialize(flows, "flows"))
    return union_all(flow_batches)


def _normalize_link_weights(edges: DataFrame) -> DataFrame:
    """Return the distinct edges without self-loops, each with its ``share`` of the outgoing weight of its ``src``."""
    edges = edges.filter(col("src") != col("dst"))
    weighted_edges = materialize(
        edges.groupBy("src", "dst").agg(count("*").alias("weight")), "link-weights"
    )
    src_totals = weighted_edges.groupBy("src").agg(
        count("*").alias("n_links"), F.sum("weight").alias("total")
    )
    share = (col("weight") / col("total")).alias("share")
    return left_join_skewed(weighted_edges, src_totals, "src", weight="n_links").select(
        "src", "dst", share
    )
