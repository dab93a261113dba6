"""Near-duplicate detection for embeddings using learnt binary codes, multi-index hashing and exact reranking.

Identical vectors are first deduplicated into one node. Each substring of a node's code is its bucket in one hash
table, and vectors are only shuffled for nodes that share a bucket. A pair is compared only in the first table where
it collides, so each link is counted once without materialising the edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    when,
    xxhash64,
)

from postlytics.llm.batches import Batches, to_list_array, map_batches, chunk_slices
from postlytics.llm.itq import BinaryCoder, fit_coder, l2_normalize
from postlytics.llm.linking import (
    UnionFind,
    Postings,
    assign_tiles,
    partition_by_tile,
    iter_tile_batches,
    with_component_ids,
)
from postlytics.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metrics,
)

# A bucket key holds the table index in its high bits and the code substring in its low bits.
_TABLE_SHIFT = 48
_ROWS_PER_BATCH = 2048
_VALUES_PER_CHUNK = 1 << 21


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each dimension, most frequent dimension first."""
    dimensions = vectors.value_lengths().to_numpy()
    unique_dimensions, counts = np.unique(dimensions, return_counts=True)
    for dimension in unique_dimensions[np.argsort(-counts, kind="stable")]:
        row_idx = np.flatnonzero(dimensions == dimension)
        yield row_idx, l2_normalize(
            vectors.take(row_idx).flatten().to_numpy().reshape(-1, dimension)
        )


def _fit_coder_on_sample(
    nodes: DataFrame, n_nodes: int, min_cosine: float, recall: float, sample_size: int
) -> BinaryCoder:
    hash_key = xxhash64("embedding")
    sampled = nodes.filter(
        pmod(hash_key, lit(max(1, n_nodes // (2 * sample_size)))) == 0
    )
    vectors = (
        sampled.select("embedding")
        .orderBy(hash_key)
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    _, unit_vectors = next(_group_by_dimension(vectors), (None, np.ones((1, 1))))
    return fit_coder(unit_vectors, n_nodes, min_cosine, recall)


def _find_similarity_links(
    nodes: DataFrame, coder: BinaryCoder, min_cosine: float, part_rows: int
) -> DataFrame:
    """Return the batch-local union-find ``root`` and match count ``n_partners`` for each linked ``node``."""
    radius = coder.radius

    def encode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                for row_idx, unit_vectors in _group_by_dimension(chunk["embedding"]):
                    codes = coder.substrings(unit_vectors)
                    yield *chunk.take(row_idx).columns, to_list_array(
                        codes.ravel(), [codes.shape[1]] * len(row_idx)
                    )

    def rerank(
        rows: pa.RecordBatch, tiles: np.ndarray, unit_vectors: np.ndarray
    ) -> tuple:
        ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        buckets = rows["bucket"].to_numpy()
        codes = rows["code"].flatten().to_numpy().reshape(len(rows), -1)
        postings = Postings.of(tiles, rows["side"].to_numpy())
        forest = UnionFind(ids)
        n_matches = np.zeros_like(ids)
        for probes in chunk_slices(
            postings.n_partners,
            _VALUES_PER_CHUNK // (codes.shape[1] + unit_vectors.shape[1]),
        ):
            left, right = postings.pairs(probes)
            bit_diffs = codes[left] ^ codes[right]
            first_collisions = np.flatnonzero(
                (bit_diffs == 0).argmax(axis=1) == buckets[left] >> _TABLE_SHIFT
            )
            near = first_collisions[
                np.bitwise_count(bit_diffs[first_collisions]).sum(axis=1) <= radius
            ]
            matches = near[
                np.einsum(
                    "ij,ij->i", unit_vectors[left[near]], unit_vectors[right[near]]
                )
                >= min_cosine
            ]
            left, right = left[matches], right[matches]
            np.add.at(n_matches, left, copies[right])
            np.add.at(n_matches, right, copies[left])
            forest.link(left, right)
        is_linked = n_matches > 0
        return ids[is_linked], forest.roots()[is_linked], n_matches[is_linked]

    def search(batches: Batches) -> Iterator[tuple]:
        for batch, tiles in iter_tile_batches(batches, _ROWS_PER_BATCH):
            for row_idx, unit_vectors in _group_by_dimension(batch["embedding"]):
                yield rerank(batch.take(row_idx), tiles[row_idx], unit_vectors)

    vectors = nodes.select("node", "copies", "embedding")
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    encoded = map_batches(
        vectors,
        encode,
        f"node long, copies long, embedding {vector_type}, code array<long>",
    )
    encoded = materialize(encoded, "codes")
    bucket = shiftleft(col("pos").cast("long"), _TABLE_SHIFT) + col("col")
    entries = encoded.select("node", posexplode("code")).select(
        "node", bucket.alias("bucket")
    )
    tiled = partition_by_tile(assign_tiles(entries, part_rows).join(encoded, "node"))
    return map_batches(tiled, search, "node long, root long, n_partners long")


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    sample_size: int = 8192,
    part_rows: int = 512,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether the row has that id) for each row. Pairs below the threshold are never
    linked. Pairs at the threshold are found with probability ``recall``, and closer pairs with higher probability.
    The codes are fitted on a hash-based sample of at most ``sample_size`` distinct vectors; all vectors are indexed.

    Vectors that are null, empty, zero, or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other. A component with only null ids has a null
    ``component_id`` and is kept. Other columns are ignored, and empty input returns no rows.
    """
    rows = vectors.select(
        col("vec_id").cast("long"),
        when(_is_valid_vector(col("embedding")), col("embedding")).alias("embedding"),
    )
    valid = rows.filter(col("embedding").isNotNull())

    def build_components() -> DataFrame:
        deduplicated = valid.groupBy("embedding").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        # Materialise the non-deterministic ids before use so a task retry cannot reassign them.
        with_ids = deduplicated.withColumn("node", monotonically_increasing_id())
        nodes, metrics = materialize_with_metrics(
            with_ids, "distinct-vectors", n=count("*")
        )
        coder = _fit_coder_on_sample(
            nodes, metrics["n"], min_cosine, recall, sample_size
        )
        links = materialize(
            _find_similarity_links(nodes, coder, min_cosine, part_rows), "vector-links"
        )
        match_counts = links.groupBy("node").agg(
            F.sum("n_partners").alias("n_partners")
        )
        n_links = col("copies") - 1 + coalesce("n_partners", lit(0))
        components = with_component_ids(nodes, links).join(match_counts, "node", "left")
        return components.select("embedding", n_links.alias("n_links"), "component_id")

    linked = valid.join(
        materialize_and_clean_up(
            vectors.sparkSession, "vector-groups", build_components
        ),
        "embedding",
    )
    invalid = rows.filter(col("embedding").isNull()).withColumns(
        {"n_links": lit(0), "component_id": col("vec_id")}
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return linked.unionByName(invalid).select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )
