"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each input partition keeps a fixed number of windows open (best-k-fit; Csirik and Johnson, 2001). A piece goes to
the window with the tightest fit. If none fits, the fullest window is emitted to make room for a new one. Only
the windows that are still open at the end are shuffled, to be merged with those of adjacent partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    shiftright,
    sort_array,
    struct,
)

from postlytics.llm.batches import (
    Batches,
    select_ids_and_bytes,
    map_batches,
    iter_text_chunks,
)
from postlytics.llm.token_ids import ID_BYTES, TextEncoder, pack_ids
from postlytics.plans.scratch import materialize

_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, leftover boolean"
_CHUNK_BYTES = 6 << 20
_WINDOWS_PER_BATCH = 256
_PARTITIONS_PER_MERGE = 16
# A sequence id encodes the partition id, a flag bit for merged leftovers, and a counter.
_COUNTER_BITS = 32
_PARTITION_SHIFT = _COUNTER_BITS + 1


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes


@dataclass
class Window:
    """A sequence being packed. ``room`` is its free capacity; ``leftover`` means it was open when the input ended."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[Window]:
    """Pack pieces of at most ``capacity`` tokens in input order, keeping at most ``max_open`` windows open."""
    free_capacity = attrgetter("room")
    open_windows: list[Window] = []
    for piece in pieces:
        length = len(piece.ids) // ID_BYTES
        best_fit_idx = bisect_left(open_windows, length, key=free_capacity)
        window = (
            open_windows.pop(best_fit_idx)
            if best_fit_idx < len(open_windows)
            else Window(capacity)
        )
        window.pieces.append(piece)
        window.room -= length
        insort(open_windows, window, key=free_capacity)
        if window.room == 0 or len(open_windows) > max_open:
            yield open_windows.pop(0)
    for window in open_windows:
        window.leftover = True
        yield window


def _windows_to_columns(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> list[tuple]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset, window.leftover))
            offset += len(piece.ids) // ID_BYTES
    return list(zip(*rows))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_open: int = 256,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, the document's
    ``doc_tokens``, the ``ids`` as little-endian unsigned 32-bit integers, and its ``sequence_id`` and ``offset``
    (pieces are contiguous). Only documents longer than a sequence are split. Sequence ids are not consecutive.

    A null or empty text produces a piece containing only the end id. Rows with a null or duplicate id are packed
    like any other. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        encoder = TextEncoder(tokenizer_bc.value)
        end_token = pack_ids([end_id])
        for batch, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            for doc_id, encoded_text in zip(
                batch["doc_id"].to_pylist(), encoder.encode(texts)
            ):
                ids = encoded_text + end_token
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, capacity):
                    yield Piece(
                        doc_id,
                        start,
                        n_tokens,
                        ids[start * ID_BYTES : (start + capacity) * ID_BYTES],
                    )

    def pack_partition(batches: Batches) -> Iterator[list[tuple]]:
        windows = pack_best_fit(tokenize_and_split(batches), capacity, max_open)
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        while columns := _windows_to_columns(
            islice(windows, _WINDOWS_PER_BATCH), sequence_ids
        ):
            yield columns

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in leftovers.select(Piece._fields).to_pylist()]
        pieces.sort(key=lambda piece: (-len(piece.ids), piece.doc_id or 0, piece[1:]))
        sequence_ids = count(
            leftovers["merge"][0].as_py() << _PARTITION_SHIFT | 1 << _COUNTER_BITS
        )
        columns = _windows_to_columns(
            pack_best_fit(pieces, capacity, max_open * _PARTITIONS_PER_MERGE),
            sequence_ids,
        )
        return pa.table(columns, schema=leftovers.drop_columns("merge").schema)

    # Packing depends on input order, so materialize the result before any downstream use.
    packed = materialize(
        map_batches(select_ids_and_bytes(docs), pack_partition, _SCHEMA), "packed"
    )
    merge_key = floor(
        shiftright("sequence_id", _PARTITION_SHIFT) / _PARTITIONS_PER_MERGE
    )
    merged = (
        packed.filter("leftover")
        .withColumn("merge", merge_key)
        .groupBy("merge")
        .applyInArrow(merge_leftovers, _SCHEMA)
    )
    length = (octet_length("ids") / ID_BYTES).cast("long")
    return (
        packed.filter(~col("leftover"))
        .unionByName(merged)
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            "doc_tokens",
            "ids",
            "sequence_id",
            "offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` for a data loader: its unpadded ``ids``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
