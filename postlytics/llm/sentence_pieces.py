"""SentencePiece encoding and decoding, with source byte offsets for each encoded token."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from postlytics.llm.batches import (
    CHUNK_BYTES,
    Batches,
    select_ids_and_bytes,
    to_list_array,
    map_batches,
    chunk_slices,
    iter_text_chunks,
)
from postlytics.llm.piece_normalizer import Normalizer, without_normalization


class AlignedEncoder:
    """Normalises and tokenises text, then maps the token boundaries back to source byte offsets."""

    def __init__(self, model: bytes):
        self._normalizer = Normalizer.of_model(model)
        self._cutter = sp = SentencePieceProcessor(
            model_proto=without_normalization(model)
        )
        self._piece_bytes = np.array(
            [
                1 if sp.is_byte(i) else len(sp.id_to_piece(i).encode())
                for i in range(sp.vocab_size())
            ]
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, including BOS and EOS, and the source byte offsets of the token boundaries."""
        normalized, offsets = self._normalizer.normalize(text)
        ids = np.array(
            [
                self._cutter.bos_id(),
                *self._cutter.encode(normalized),
                self._cutter.eos_id(),
            ],
            "<u4",
        )
        sizes = self._piece_bytes[ids]
        if (ids == self._cutter.unk_id()).any():
            # Without byte fallback, a single UNK id can cover any number of consecutive unknown characters.
            sizes[1:-1] = [
                len(piece.encode())
                for piece in self._cutter.encode_as_pieces(normalized)
            ]
        sizes[[0, -1]] = 0
        return ids, offsets[np.append(0, np.cumsum(sizes))].astype(np.int32)


def encode_documents(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenise each document, with BOS and EOS ids and without sampling. Requires no shuffle.

    Returns ``doc_id``, ``n_tokens``, the ``ids`` as little-endian unsigned 32-bit integers, and ``offsets``:
    token ``i`` maps to the UTF-8 bytes ``offsets[i]:offsets[i + 1]`` of the original text. The span is empty
    for BOS and EOS, and for all but the last token when one character produces several.
    ``decoded`` holds the text decoded from the ids if ``round_trip`` is set, and is null otherwise.

    Null or empty text produces only BOS and EOS. Each row is encoded independently and without truncation,
    regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(batches: Batches) -> Iterator[tuple]:
        encoder = AlignedEncoder(model.value)
        decoder = SentencePieceProcessor(model_proto=model.value)
        for rows, texts in iter_text_chunks(batches):
            ids, offsets = zip(*map(encoder.encode, texts))
            n_tokens = np.array([len(row) for row in ids])
            yield (
                rows["doc_id"],
                n_tokens,
                [row.tobytes() for row in ids],
                to_list_array(np.concatenate(offsets), n_tokens + 1),
                [decoder.decode(row.tolist()) if round_trip else None for row in ids],
            )

    schema = (
        "doc_id long, n_tokens long, ids binary, offsets array<int>, decoded string"
    )
    return map_batches(select_ids_and_bytes(docs), encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` from :func:`encode_documents`, returning ``doc_id`` and ``text``. Null ids decode to ''."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Batches) -> Iterator[tuple]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for rows in chunk_slices(
                pc.binary_length(batch["ids"]).to_numpy(), CHUNK_BYTES
            ):
                ids = (
                    np.frombuffer(row, "<u4").tolist()
                    for row in batch["ids"][rows].to_pylist()
                )
                yield batch["doc_id"][rows], [
                    decoder.decode(row) if row else "" for row in ids
                ]

    ids = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(ids, decode, "doc_id long, text string")
