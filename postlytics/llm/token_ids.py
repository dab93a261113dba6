"""Encode text as token ids from a ``tokenizers`` vocabulary, packed as little-endian unsigned 32-bit integers."""

import os
import string
import struct
from collections.abc import Iterable, Sequence
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 100
_PUNCTUATION = string.punctuation.encode()
_SPACING_PROBE = b" One  two,\tthree\r\n\n4 \x0b\x0cfive "


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to exactly the same ids as the tokenizer, without adding special tokens.

    Tokenizers that drop whitespace, split words from punctuation and use an end-of-word suffix encode each word
    independently. Since most words recur, their ids are stored in a bounded cache. Other tokenizers are called on
    whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._ends_word = self._word_ends()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if self._ends_word is None:
            return self._tokenize(texts)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(filterfalse(self._known.__contains__, distinct_words))
        ids = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.binary()
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _word_ends(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None if the tokenizer does not encode words independently."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        probes = {_SPACING_PROBE: _SPACING_PROBE.split()}
        probes |= {b"word%c" % char: [b"word", b"%c" % char] for char in _PUNCTUATION}
        if not suffix or self._tokenize(probes) != [
            b"".join(self._tokenize(parts)) for parts in probes.values()
        ]:
            return None
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode words and cache their ids.

        A word with trailing punctuation is assembled from its stem and suffix, which are usually already cached.
        """
        alphabetic_words = set()
        other_words = set()
        stems = {}
        for word in words:
            if word.isalpha() or word.decode().isalpha():
                alphabetic_words.add(word)
            elif (stem := word.rstrip(_PUNCTUATION))[
                -1:
            ].isalpha() and stem.decode().isalpha():
                stems[word] = stem
                other_words.add(word[len(stem) :])
            else:
                other_words.add(word)
        cache = self._known
        alphabetic_words.update(filterfalse(cache.__contains__, stems.values()))
        self._learn_together(sorted(alphabetic_words))
        other_words = list(other_words.difference(cache))
        cache.update(zip(other_words, self._tokenize(other_words)))
        cache.update(
            {
                word: cache[stem] + cache[word[len(stem) :]]
                for word, stem in stems.items()
            }
        )

    def _learn_together(self, words: list[bytes]) -> None:
        """Encode and cache alphabetic words in batches.

        Each batch is encoded as one text, which halves the cost, and its ids are split at end-of-word tokens.
        """
        batches = [
            words[offset : offset + _WORDS_PER_CALL]
            for offset in range(0, len(words), _WORDS_PER_CALL)
        ]
        for batch, ids in zip(batches, self._tokenize(map(b" ".join, batches))):
            end_offsets = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1
            ) * ID_BYTES
            ids_per_word = [
                ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
            ]
            # Normalization can split one word into several; fall back to per-word encoding in that case.
            self._known.update(
                zip(
                    batch,
                    (
                        ids_per_word
                        if len(ids_per_word) == len(batch)
                        else self._tokenize(batch)
                    ),
                )
            )

    def _tokenize(self, texts: Iterable[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [pack_ids(encoding.ids) for encoding in encodings]
