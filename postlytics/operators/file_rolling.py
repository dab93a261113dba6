"""Assign recorded feed lines to files that roll over by line count and arrival time.

Each file boundary depends on all previous boundaries. However, the first file to open in a block of lines always
starts within ``max_lines`` of the start of that block. Each block therefore maps every possible ``entry`` offset to
an entry offset in the next block, and a prefix scan over these transitions resolves the actual offsets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    unix_micros,
)

from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize, materialize_with_metrics

BLOCK_LINES = 1 << 19

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def assign_files(feed_df: DataFrame, max_lines: int, max_seconds: int) -> DataFrame:
    """Add each line's 0-based ``position``, ordered by arrival time and id, and its 1-based ``file_no``.

    A line starts a new file if the current file has ``max_lines`` lines or started at least ``max_seconds`` before
    the line arrived. Lines with a null arrival time sort first and never share a file with timestamped lines.
    """
    if max_lines < 1 or max_seconds < 1:
        raise ValueError("max_lines and max_seconds must be positive")
    lines_df, n_lines = _assign_positions(feed_df)
    block_size = max(BLOCK_LINES, max_lines)

    def find_next_starts(block: pa.Table) -> np.ndarray:
        """For each line in a block, return the offset of the next file if a file were to start at that line."""
        timestamps = np.sort(block["micros"].to_numpy())
        start_times = timestamps[:block_size]
        return np.minimum(
            np.searchsorted(timestamps, start_times + max_seconds * 10**6),
            np.arange(len(start_times)) + max_lines,
        )

    def compute_transitions(block: pa.Table) -> pa.Table:
        exit_offsets = find_next_starts(block)
        n_files = np.ones(len(exit_offsets), np.int64)
        while len(unresolved := np.flatnonzero(exit_offsets < len(exit_offsets))):
            n_files[unresolved] += n_files[exit_offsets[unresolved]]
            exit_offsets[unresolved] = exit_offsets[exit_offsets[unresolved]]
        entries = np.arange(min(max_lines, len(exit_offsets)))
        transitions = {
            "entry": entries,
            "exit": exit_offsets[entries] - block_size,
            "n_files": n_files[entries],
        }
        return pa.table({"block": block["block"][: len(entries)], **transitions})

    def assign_file_numbers(block: pa.Table) -> pa.Table:
        next_starts = find_next_starts(block)
        block_no, offset, files_before = (
            block[name][0].as_py() for name in ("block", "entry", "files_before")
        )
        is_file_start = np.zeros(len(next_starts), np.int64)
        while offset < len(next_starts):
            is_file_start[offset], offset = 1, next_starts[offset]
        position = block_no * block_size + np.arange(len(is_file_start))
        return pa.table(
            {"position": position, "file_no": files_before + is_file_start.cumsum()}
        )

    # Each block overlaps the start of the next, because its last file may extend past the block boundary.
    position = col("position")
    block_ids = sequence(
        *(
            floor(greatest(pos, lit(0)) / block_size)
            for pos in (position - max_lines, position)
        )
    )
    micros = coalesce(unix_micros("received_at"), lit(-(1 << 62)))
    timestamps_df = lines_df.select(
        explode(block_ids).alias("block"), micros.alias("micros")
    )
    transitions_df = timestamps_df.groupBy("block").applyInArrow(
        compute_transitions, "block long, entry long, exit long, n_files long"
    )
    entries_df = materialize(
        _resolve_block_entries(transitions_df, -(-n_lines // block_size)),
        "block-entries",
    )
    resolved_df = timestamps_df.join(broadcast_if_small(entries_df), "block")
    return lines_df.join(
        resolved_df.groupBy("block").applyInArrow(
            assign_file_numbers, "position long, file_no long"
        ),
        "position",
    )


def _assign_positions(feed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines with a global ``position``, and the total line count.

    The sorted rows are materialized so that task retries cannot change their order.
    """
    sorted_df = feed_df.repartitionByRange(
        "received_at", "line_id"
    ).sortWithinPartitions("received_at", "line_id", "line")
    sorted_df = sorted_df.select(
        "received_at", "line_id", "line", monotonically_increasing_id().alias("row")
    )
    sorted_df, metrics = materialize_with_metrics(
        sorted_df, "ordered-lines", n=count("*")
    )
    sorted_df = sorted_df.withColumn("part", shiftright("row", _ROW_BITS))
    # One row per shuffle partition.
    partitions_df = sorted_df.groupBy("part").agg(
        count("*").alias("n"), F.max("row").alias("last_row")
    )
    offsets_df = partitions_df.select(
        "part",
        (F.sum("n").over(Window.orderBy("part")) - 1 - col("last_row")).alias("shift"),
    )
    indexed_df = sorted_df.join(broadcast(offsets_df), "part").withColumn(
        "position", col("row") + col("shift")
    )
    return indexed_df.drop("part", "row", "shift"), metrics["n"]


def _resolve_block_entries(transitions_df: DataFrame, n_blocks: int) -> DataFrame:
    """Resolve each block's ``entry`` offset and ``files_before`` count by recursively merging adjacent blocks."""
    if n_blocks <= 1:
        return transitions_df.sparkSession.range(1).selectExpr(
            "id AS block", "id AS entry", "id AS files_before"
        )
    transitions_df = materialize(transitions_df, "crossings")
    even_df = transitions_df.filter("block % 2 = 0").selectExpr(
        "block div 2 AS block", "entry", "exit AS middle", "n_files"
    )
    odd_df = transitions_df.filter("block % 2 = 1").selectExpr(
        "block div 2 AS block", "entry AS middle", "exit", "n_files AS n_more"
    )
    merged_df = even_df.join(odd_df, ["block", "middle"], "left").selectExpr(
        "block", "entry", "exit", "n_files + n_more AS n_files"
    )
    # Use a left join because the last block has no transition if its entry offset is past the last line.
    resolved_df = _resolve_block_entries(merged_df, -(-n_blocks // 2)).join(
        even_df, ["block", "entry"], "left"
    )
    split_blocks_expr = "stack(2, 2 * block, entry, files_before, 2 * block + 1, middle, files_before + n_files)"
    return resolved_df.selectExpr(
        f"{split_blocks_expr} AS (block, entry, files_before)"
    )
