"""Helpers for processing Arrow record batches in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.llm.columns import text_or_empty

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its output as columns: lists, NumPy arrays or Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def select_ids_and_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``. Null text becomes empty, and malformed sequences become U+FFFD."""
    text = make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    return docs.select(col("doc_id").cast("long"), text, *extra_cols)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(batch, texts)`` chunks with about ``chunk_bytes`` bytes in the binary ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def rebatch_by_group(
    batches: Batches,
    keys: Sequence[str],
    n_rows: int,
    split_threshold: float = math.inf,
) -> Batches:
    """Rebatch rows sorted by numeric ``keys`` into batches of about ``n_rows`` rows without splitting groups.

    Once the buffer exceeds ``split_threshold`` rows, it is flushed even if its last group is incomplete.
    """

    def get_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            np.flatnonzero(run_starts(*(batch[key].to_numpy() for key in keys))),
            len(batch),
        )

    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = get_group_bounds(rows)
        *complete, pending = (
            rows[bounds[run.start] : bounds[run.stop]]
            for run in chunk_slices(np.diff(bounds), n_rows)
        )
        yield from complete
        if len(pending) > split_threshold:
            yield pending
            pending = None
    if pending is not None:
        yield pending


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
