"""Shared helpers for near-duplicate detection: splitting buckets into bounded tiles, and clustering matches.

Candidate pairs are generated in chunks and never leave the task, which emits at most one edge per row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from postlytics.graphs.components import connected_components
from postlytics.llm.batches import Batches, concat_ranges, run_starts, rebatch_by_group
from postlytics.plans.scratch import materialize

_TILE_KEY = ["bucket", "tile"]


def assign_tiles(entries: DataFrame, rows_per_part: int) -> DataFrame:
    """Assign the ``node`` entries of each ``bucket`` to tiles so that every pair occurs in exactly one tile.

    Singleton buckets are dropped. Large buckets are split by hash into parts of about ``rows_per_part`` rows, with
    one tile for each part (``side`` 0) and one for each pair of parts (``side`` -1 and 1).
    """
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    part_counts = materialize(
        bucket_sizes.select(
            "bucket", ceil(col("count") / rows_per_part).alias("parts")
        ),
        "bucket-parts",
    )
    node_part = pmod(xxhash64("node"), "parts")
    other_part = col("other")
    return (
        entries.join(part_counts, "bucket")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            "bucket",
            (
                least(node_part, other_part) * col("parts")
                + greatest(node_part, other_part)
            ).alias("tile"),
            signum(node_part - other_part).cast("byte").alias("side"),
            "node",
        )
    )


def partition_by_tile(tiled: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Partitions are not coalesced, since even small ones can be compute-heavy."""
    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.repartition(n_partitions, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def iter_tile_batches(
    batches: Batches, batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the output of :func:`partition_by_tile` in batches of whole tiles, with each row's tile index."""
    for batch in rebatch_by_group(batches, _TILE_KEY, batch_size):
        yield batch, np.cumsum(
            run_starts(*(batch[key].to_numpy() for key in _TILE_KEY))
        )


class Postings(NamedTuple):
    """Row indices sorted by key. Row ``r`` pairs with the ``n_partners[r]`` rows starting at ``listed[first[r]]``."""

    listed: np.ndarray
    first: np.ndarray
    n_partners: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, sides: np.ndarray) -> "Postings":
        """Pair rows sharing a key once: within side 0, and side -1 with side 1. Keys must not span tiles."""
        sort_keys = 2 * keys + (sides > 0)
        order = np.argsort(sort_keys, kind="stable")
        next_pos = np.argsort(order) + 1
        right_start, end = (
            np.searchsorted(sort_keys[order], 2 * keys + offset) for offset in (1, 2)
        )
        start = np.select([sides == 0, sides < 0], [next_pos, right_start], end)
        return cls(order, start, end - start)

    def pairs(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs for the given rows as parallel arrays of row indices."""
        counts = self.n_partners[rows]
        return (
            np.repeat(np.arange(rows.start, rows.stop), counts),
            self.listed[concat_ranges(self.first[rows], counts)],
        )


class UnionFind:
    """Union-find over the rows of a batch, which reduces any number of edges to one per row."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._index = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        left = self._root[self._index[left]]
        right = self._root[self._index[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self._nodes[self._root[self._index]]


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component in the graph defined by ``links`` (``node``, ``root``).

    Adds the component's minimum node as ``component`` and its minimum ``first_id`` as ``component_id``.
    """
    edges = (
        links.filter(col("node") != col("root"))
        .selectExpr("node AS src", "root AS dst")
        .distinct()
    )
    members = materialize(
        nodes.select("node", "first_id").join(
            connected_components(edges, "node"), "node"
        ),
        "members",
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    assignments = members.join(component_ids, "component").select(
        "node", "component", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
