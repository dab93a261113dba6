"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). It yields longest common prefix (LCP) lengths as a by-product and skips
resolved rows, similar to Egidi and Manzini (2017). Each symbol is a byte value plus one. Every string ends in the
``END`` sentinel, and all sentinels are treated as distinct.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from postlytics.llm.batches import concat_ranges, run_starts

END = 0
# Ranks and positions within a shard must fit into 16 bits.
MAX_SHARD_SYMBOLS = (1 << 16) - 257


def build_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix tripling: each pass sorts by three ranks at once."""
    is_end = shard == END
    ranks = np.where(is_end, np.cumsum(is_end), shard + is_end.sum()).astype(np.uint64)
    suffix_array = np.arange(len(shard))
    tied, prefix_len = suffix_array.copy(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        first, second, third = (
            ranks.take(suffixes + step * prefix_len, mode="clip") for step in range(3)
        )
        keys = np.sort(
            first << 48 | second << 32 | third << 16 | suffixes.astype(np.uint64)
        )
        suffix_array[tied] = suffixes = (keys & 0xFFFF).astype(np.intp)
        block_starts = run_starts(keys >> 16)
        ranks[suffixes] = np.maximum.accumulate(tied * block_starts)
        tied, prefix_len = tied[~_singleton_mask(block_starts)], 3 * prefix_len
    return suffix_array


def _singleton_mask(block_starts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows in single-row blocks."""
    is_singleton = block_starts.copy()
    is_singleton[:-1] &= block_starts[1:]
    return is_singleton


class Interleave(NamedTuple):
    """BWT merge result: the ``rows`` still tied, in merged order, with block boundaries in ``interval_starts``.

    ``common`` holds the length in symbols of each query row's longest match with any other query row.
    """

    rows: np.ndarray
    interval_starts: np.ndarray
    common: np.ndarray


def merge_transforms(
    bwts: Sequence[np.ndarray], query_rows: np.ndarray, depth: int
) -> Interleave:
    """Interleave the suffixes that start ``depth`` symbols before ``query_rows``, ordered by those symbols.

    Rows are indexed across the concatenated BWTs, and the initial interleave is in shard order. If the rows are
    sorted by h symbols, a stable sort on the preceding symbol orders the extended suffixes by h + 1 symbols and
    splits the blocks of ties. Rows in singleton blocks are resolved and dropped from later passes. Only the BWTs
    are read; suffixes are never compared directly.
    """
    concatenated_bwt = np.concatenate(bwts)
    offsets = np.cumsum([0, *map(len, bwts)])
    inverse_lf = np.concatenate(
        [np.argsort(bwt, kind="stable") + offset for bwt, offset in zip(bwts, offsets)]
    )
    lf_mapping = np.empty_like(inverse_lf)
    lf_mapping[inverse_lf] = np.arange(len(inverse_lf))

    rows = query_rows
    query_indices = np.arange(len(query_rows))
    lcp = np.full(len(query_rows), depth)
    block_starts = query_indices == 0
    for match_len in range(depth):
        symbols = concatenated_bwt.take(rows)
        order = np.argsort(symbols, kind="stable")
        block_starts = run_starts(
            symbols.take(order), np.cumsum(block_starts, dtype=np.int32).take(order)
        )
        is_singleton = _singleton_mask(block_starts)
        lcp[query_indices.take(order[is_singleton])] = match_len
        order = order[~is_singleton]
        block_starts = block_starts[~is_singleton]
        rows = lf_mapping.take(rows.take(order))
        query_indices = query_indices.take(order)
        if not len(rows):
            break
    return Interleave(rows, block_starts, lcp)


def longest_common_prefixes(strings: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return the maximum LCP length of each ``window_size``-byte window with any other window, in input order.

    Refinement scans backwards, so the BWTs are built from the reversed strings. Strings are assigned to shards
    round-robin, because similar strings arrive together and would make a shard slow to sort.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes) - 1
    symbols = (
        np.frombuffer(
            b"".join(string[::-1] + b"\0" for string in strings), np.uint8
        ).astype(np.uint16)
        + 1
    )
    symbols[ends] = END
    n_shards = max(2, -(-len(strings) // (MAX_SHARD_SYMBOLS // sizes.max())))
    shards = (
        concat_ranges((ends - sizes + 1)[shard::n_shards], sizes[shard::n_shards])
        for shard in range(n_shards)
    )
    suffix_arrays = [
        positions[build_suffix_array(symbols[positions])] for positions in shards
    ]

    # Identify each window by its exclusive end position in the reversed string.
    window_ends = -concat_ranges(-ends, np.maximum(sizes - window_size, 0))
    position_to_window = np.full(len(symbols), -1, np.int32)
    position_to_window[window_ends] = np.arange(len(window_ends))
    row_to_window = position_to_window[np.concatenate(suffix_arrays)]
    rows = np.flatnonzero(row_to_window >= 0)
    lcp = np.empty_like(rows)
    lcp[row_to_window[rows]] = merge_transforms(
        [symbols[sa - 1] for sa in suffix_arrays], rows, window_size
    ).common
    return lcp
