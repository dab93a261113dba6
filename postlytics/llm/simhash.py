"""SimHash near-duplicate detection using an inverted index on (position, byte) and a count filter.

Fingerprints at Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes, so one half contains at least
half of those matches. Each such combination of positions is a band: fingerprints that match on a band are shuffled
to the same bucket, which keeps the posting lists short. Within a bucket, each pair's matching bytes are counted from
the posting lists of the remaining positions, and pairs that reach ``8 - d`` are verified by exact Hamming distance.
There are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    shiftleft,
    shiftright,
)
from xxhash import xxh64_intdigest

from postlytics.llm.batches import Batches, map_batches, chunk_slices, iter_text_chunks
from postlytics.llm.columns import (
    ROW_KEY,
    pack_rows,
    row_key,
    unpack_rows,
    text_or_empty,
)
from postlytics.llm.linking import (
    UnionFind,
    Postings,
    assign_tiles,
    partition_by_tile,
    iter_tile_batches,
    with_component_ids,
)
from postlytics.plans.scratch import materialize_and_clean_up, materialize
from postlytics.plans.shapes import first_per_group

_SEED = 42
_BYTES = 8
_ROWS_PER_BATCH = 50_000
_HITS_PER_CHUNK = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text.

    A bit is set if it is set in more than half of the shingle hashes. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Iterator[tuple]:
        for batch, texts in iter_text_chunks(batches):
            yield *batch.columns[:-1], [
                fingerprint(text, shingle_words) for text in texts
            ]

    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        *row_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    return map_batches(
        texts_df,
        fingerprint_batches,
        "doc_id long, key_id long, key_text long, node long",
    )


def _bucket_keys(node: Column, min_matches: int) -> Iterator[Column]:
    """Yield one bucket key per band: a position bitmask in the high 32 bits and the band's bytes in the low 32."""
    for half in (range(_BYTES // 2), range(_BYTES // 2, _BYTES)):
        for band in combinations(half, (min_matches + 1) // 2):
            bucket = lit(sum(1 << position for position in band) << 32)
            for offset, position in enumerate(band):
                bucket += shiftleft(
                    shiftright(node, 8 * position).bitwiseAND(0xFF), 8 * offset
                )
            yield bucket


def hamming_links(
    nodes_df: DataFrame, max_distance: int = 3, part_rows: int = 2048
) -> DataFrame:
    """Return (``node``, ``root``) edges between the distinct 64-bit ``node`` values.

    The edges form the same connected components as linking every pair within Hamming distance ``max_distance``.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"Only distances from 0 to {_BYTES - 1} guarantee a shared byte"
        )
    min_matches = _BYTES - max_distance

    def find_links(batches: Batches) -> Iterator[tuple]:
        for batch, tiles in iter_tile_batches(batches, _ROWS_PER_BATCH):
            hashes = batch["node"].to_numpy()
            sides = batch["side"].to_numpy()
            bands = batch["bucket"].to_numpy() >> 32
            inverted_index = []
            for position in range(_BYTES):
                postings = Postings.of(
                    tiles << 8 | (hashes >> 8 * position) & 0xFF, sides
                )
                postings.n_partners[(bands >> position) & 1 == 1] = 0
                inverted_index.append(postings)
            union_find = UnionFind(hashes)
            for probes in chunk_slices(
                sum(postings.n_partners for postings in inverted_index), _HITS_PER_CHUNK
            ):
                hits = [
                    left * len(batch) + right
                    for left, right in (
                        postings.pairs(probes) for postings in inverted_index
                    )
                ]
                pairs, match_counts = np.unique(
                    np.concatenate(hits), return_counts=True
                )
                left, right = np.divmod(pairs, len(batch))
                is_candidate = (
                    match_counts + np.bitwise_count(bands[left]) >= min_matches
                )
                left, right = left[is_candidate], right[is_candidate]
                within_distance = (
                    np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
                    <= max_distance
                )
                union_find.link(left[within_distance], right[within_distance])
            roots = union_find.roots()
            yield hashes[roots != hashes], roots[roots != hashes]

    # At least one guaranteed match must lie outside the band, because pairs are found through the posting lists.
    buckets = (
        _bucket_keys(col("node"), min_matches)
        if min_matches > 1
        else [lit(0).cast("long")]
    )
    bucketed_df = nodes_df.select("node", explode(array(*buckets)).alias("bucket"))
    return map_batches(
        partition_by_tile(assign_tiles(bucketed_df, part_rows)),
        find_links,
        "node long, root long",
    )


def _group_fingerprints(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(
        _compute_fingerprints(docs_df, shingle_words), "fingerprints"
    )

    def build_groups() -> DataFrame:
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id")),
            "distinct-fingerprints",
        )
        return with_component_ids(nodes_df, hamming_links(nodes_df, max_distance)).drop(
            "first_id"
        )

    return fingerprints_df.join(
        materialize_and_clean_up(
            docs_df.sparkSession, "fingerprint-groups", build_groups
        ),
        "node",
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Texts are split on ASCII whitespace, and A to Z are lowercased. A null or blank text has fingerprint zero, which
    is matched like any other. Rows are matched on text only, so a duplicate id can appear in two groups.
    A group containing only null ids has a null ``component_id``. Texts are never truncated, other columns are
    ignored, and empty input produces an empty result.
    """
    hex_fingerprint = format_string("%016x", "node").alias("fingerprint")
    return _group_fingerprints(docs_df, shingle_words, max_distance).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, breaking ties by hash."""
    min_id_df = _group_fingerprints(docs_df, shingle_words, max_distance).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    representatives_df = first_per_group(min_id_df, ["component"], ["key_text"])
    distinct_df = first_per_group(
        pack_rows(docs_df), ROW_KEY, [col("row.doc_id").isNull()]
    )
    return unpack_rows(distinct_df.join(representatives_df, ROW_KEY, "left_semi"))
