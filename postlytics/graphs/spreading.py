"""Breadth-first label propagation from seed accounts, one hop per step."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from postlytics.graphs.links import symmetrize_links, mention_links
from postlytics.operators.countries import keep_known_countries
from postlytics.plans.scratch import (
    IterationState,
    materialize,
    create_scratch_folder,
    write_measured,
)
from postlytics.plans.shapes import first_per_group

_PRUNE_INTERVAL = 6


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, choose_label: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label all reachable accounts by breadth-first search, returning ``screen_name``, ``value`` and ``step``.

    ``seeds`` are labelled in step 0. Each later step joins the edges whose ``dst`` is in the frontier with
    that account's ``value``, and ``choose_label`` reduces them to one ``src`` and ``value`` per account.
    Each step writes a new partition of one directory, so no account is written twice and the plan does not
    grow. Edges from visited accounts are pruned periodically, which keeps the long tail of the search cheap.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(spark, "spread").path
    edge_state = IterationState("open-links")
    next_frontier = seeds.toDF("dst", "value")
    recent_paths = []
    for step in count():
        recent_paths.append(f"{scratch_dir}/step={step}")
        frontier, metrics = write_measured(
            next_frontier, recent_paths[-1], n=F.count("*")
        )
        if not metrics["n"]:
            visited = spark.read.schema(f"{frontier.schema.toDDL()}, step int").parquet(
                scratch_dir
            )
            return visited.withColumnRenamed("dst", "screen_name")
        visited = (
            spark.read.schema(frontier.schema)
            .parquet(*recent_paths)
            .select(col("dst").alias("src"))
        )
        if len(recent_paths) == _PRUNE_INTERVAL:
            edges, _ = edge_state.save(edges.join(visited, "src", "left_anti"))
            recent_paths = []
        next_frontier = (
            choose_label(edges.join(frontier, "dst"))
            .join(visited, "src", "left_anti")
            .toDF("dst", "value")
        )


def distance_from_most_linked(edges: DataFrame) -> DataFrame:
    """Compute each account's shortest-path length (``hops``) to the account with the highest in-degree.

    ``via`` is the next account on a shortest path, with ties broken by the smallest name.
    """
    edges = materialize(edges.distinct(), "links")
    hub = edges.groupBy("dst").count().orderBy(desc("count"), "dst").limit(1)

    def choose_min_neighbour(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("src").agg(F.min("dst").alias("value"))

    visited = propagate_labels(
        hub.select("dst", lit(None).cast("string")), edges, choose_min_neighbour
    )
    return visited.select(
        "screen_name", col("step").alias("hops"), col("value").alias("via")
    )


def infer_author_country(posts: DataFrame, countries: DataFrame) -> DataFrame:
    """Infer a ``country`` for every account that reports one or is connected by mentions to an account that does.

    Authors are seeded with the most frequent country in their posts. In each later ``round``, unlabelled
    accounts take the most frequent country among their labelled neighbours. Ties go to the smallest name.
    """
    located_posts = keep_known_countries(
        posts.filter(col("screen_name").isNotNull()), countries
    )
    seeds = _majority_vote(
        located_posts.select(
            col("screen_name").alias("src"), col("country").alias("value")
        )
    )
    neighbours = materialize(
        symmetrize_links(mention_links(posts)).distinct(), "neighbours"
    )
    return propagate_labels(seeds, neighbours, _majority_vote).toDF(
        "screen_name", "country", "round"
    )


def _majority_vote(votes: DataFrame) -> DataFrame:
    counts = votes.groupBy("src", "value").count()
    return first_per_group(counts, ["src"], [desc("count"), "value"]).select(
        "src", "value"
    )
