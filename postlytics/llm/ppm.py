"""Prediction by partial matching, with escape method C and full exclusion (Cleary and Witten, 1984; Moffat, 1990).

Each n-gram is packed into an integer: the lowest byte is the symbol and the higher bytes are its context, with the
oldest byte most significant. The trie is stored level by level in sorted arrays. A context's parent is that context
without its oldest byte.
"""

from collections.abc import Sequence

import numpy as np

from postlytics.llm.batches import concat_ranges, run_starts

ALPHABET = 256
# This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text symbol.
BOUNDARY = b"\xff"


def extract_ngrams(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text symbol, and the n-gram count per text."""
    padded = b"".join(BOUNDARY * 7 + text + BOUNDARY for text in texts)
    lengths = np.array([len(text) + 1 for text in texts])
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    return (
        truncate_context(windows, order)[
            concat_ranges(np.cumsum(lengths + 7) - lengths - 7, lengths)
        ],
        lengths,
    )


def truncate_context(grams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to its most recent ``order`` bytes."""
    return grams & (1 << 8 * (order + 1)) - 1


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or zero for missing keys."""
    indices = np.searchsorted(keys, query_keys)
    return np.append(values, 0)[indices] * (np.append(keys, -1)[indices] == query_keys)


class TrieLevel:
    """Next-symbol counts for all contexts of one order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.edges, edge_indices = np.unique(
            truncate_context(grams[counts > 0], order), return_inverse=True
        )
        self.counts = np.bincount(edge_indices, counts[counts > 0])
        self._firsts = np.flatnonzero(run_starts(self.edges >> 8))

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's symbol followed its context."""
        return _lookup_or_zero(self.edges, self.counts, grams)

    def sum_over_context(
        self, grams: np.ndarray, edge_values: np.ndarray
    ) -> np.ndarray:
        """Sum ``edge_values`` over all symbols seen after each n-gram's context."""
        return _lookup_or_zero(
            self.edges[self._firsts] >> 8,
            np.add.reduceat(edge_values, self._firsts),
            grams >> 8,
        )


def log10_probabilities(trie: Sequence[TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Return each symbol's log10 probability, backing off from its longest context until the symbol is found.

    A context's escape count is its number of distinct symbols. After an escape, that context's symbols are
    excluded at the next lower order. Below order 0, the remaining symbols are uniformly distributed.
    """
    probabilities = np.ones(len(grams))
    pending = np.arange(len(grams))
    excluded_count = 0
    n_excluded = 0
    for order, level in reversed(list(enumerate(trie))):
        grams = truncate_context(grams, order)
        count = level.count(grams)
        n_symbols = level.sum_over_context(grams, np.ones(len(level.edges)))
        escape = n_symbols - n_excluded
        total = level.sum_over_context(grams, level.counts) - excluded_count + escape
        # A context with no symbols left after exclusion escapes with probability 1.
        probabilities[pending] *= np.where(
            escape > 0, np.where(count > 0, count, escape) / np.maximum(total, 1), 1
        )
        pending = pending[count == 0]
        grams = grams[count == 0]
        n_excluded = n_symbols[count == 0]
        if order:
            excluded_count = level.sum_over_context(
                grams, trie[order - 1].count(truncate_context(level.edges, order - 1))
            )
    probabilities[pending] /= ALPHABET - n_excluded
    return np.log10(probabilities)
