"""Exact-substring deduplication: remove every byte of any window that also occurs elsewhere in the corpus.

A global index would need one shuffle per byte of depth. Instead, windows are partitioned so that identical ones are
co-located, and each task merges the Burrows-Wheeler transforms of its own shards:

1. A window's *anchor* is its minimizer, the substring at the position with the smallest hash, so identical windows
   have identical anchors. Consecutive windows that share an anchor form a *segment*, and segments with the same
   anchor form a *group*.
2. A segment that is alone in its group has no duplicates. The others are *candidates*. Candidates are deduplicated
   within their group by a 64-bit digest, keeping a count of the copies.
3. A group that is too large for one task is split on progressively more of the bytes around the anchor, which never
   separates identical windows.
4. Merging puts identical windows in the same interval. Only unique windows are emitted, because each maps back to
   exactly one location. All other candidate windows are duplicates.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_digest

from postlytics.llm.batches import (
    Batches,
    map_batches,
    run_starts,
    iter_text_chunks,
    rebatch_by_group,
)
from postlytics.llm.bwt_merge import MAX_SHARD_SYMBOLS, longest_common_prefixes
from postlytics.llm.columns import (
    ROW_KEY,
    pack_rows,
    let,
    row_key,
    unpack_rows,
    text_or_empty,
)
from postlytics.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metrics,
)
from postlytics.plans.shapes import union_all

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_PASS = 1 << 18
_SEGMENTS_PER_MERGE = 1024
# Columns that locate a segment: its row key, start offset, window count and offset from its start to its anchor.
_PLACE = [*ROW_KEY, "start", "n_windows", "lead"]


def _anchor_bytes(length: int) -> int:
    return max(_HASHED_BYTES, length // 3)


def _split_into_segments(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield segment arrays whose rows are ``start``, ``n_windows``, ``lead``, ``group``, ``digest`` and ``copies``.

    Long text is processed in chunks. Periodic text can repeat the same segment up to once per byte, so consecutive
    identical segments are run-length encoded.
    """
    anchor_bytes = _anchor_bytes(length)
    n_anchor_positions = length - anchor_bytes + 1
    for base in range(0, len(text) - length + 1, _WINDOWS_PER_PASS):
        chunk = text[base : base + _WINDOWS_PER_PASS + length - 1]
        hashes = (
            np.ndarray(len(chunk) - anchor_bytes + 1, "<u8", chunk, strides=1)
            * _HASH_MULTIPLIER
        )
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, n_anchor_positions - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.flatnonzero(run_starts(minima))
        stops, anchors = np.append(starts[1:], len(minima)), (
            minima[starts] & 0xFFFFFFFF
        ).astype(np.int64)
        groups = [xxh3_64_digest(chunk[i : i + anchor_bytes]) for i in anchors.tolist()]
        digests = [
            xxh3_64_digest(chunk[i : stop + length - 1])
            for i, stop in zip(starts.tolist(), stops.tolist())
        ]
        segment_keys = np.frombuffer(b"".join(groups + digests), np.int64).reshape(
            2, -1
        )
        runs = np.flatnonzero(run_starts(*segment_keys))
        segments = np.array(
            [base + starts, stops - starts, anchors - starts, *segment_keys]
        )
        yield np.vstack([segments[:, runs], np.diff(runs, append=len(starts))])


def _candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    def extract_segments(batches: Batches) -> Iterator[tuple]:
        for rows, chunk in iter_text_chunks(batches):
            parts = [
                (row, part)
                for row, text in enumerate(chunk)
                for part in _split_into_segments(text, length)
            ]
            if parts:
                row_idx = np.repeat(
                    [row for row, _ in parts], [part.shape[1] for _, part in parts]
                )
                yield *rows.select(ROW_KEY).take(row_idx).columns, *np.hstack(
                    [part for _, part in parts]
                )

    schema = ", ".join(
        f"`{name}` long" for name in [*_PLACE, "group", "digest", "copies"]
    )
    segments = materialize(map_batches(texts, extract_segments, schema), "segments")
    shared_anchors = (
        segments.groupBy("group")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("group")
    )
    return segments.join(materialize(shared_anchors, "anchors"), "group", "left_semi")


def _deduplicate_candidates(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct candidate, with its total ``copies``, its ``bytes`` and one arbitrary location."""
    distinct = candidates.groupBy("group", "digest").agg(
        F.sum("copies").alias("copies"), *(first(name).alias(name) for name in _PLACE)
    )
    # Materialise before the next shuffle: first() is non-deterministic, so a retried task may pick another location.
    distinct = materialize(distinct, "distinct-suspects")
    segments_by_doc = distinct.groupBy(ROW_KEY).agg(
        collect_list(struct("group", "copies", "start", "n_windows", "lead")).alias(
            "segments"
        )
    )

    def with_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes",
            _slice(col("text"), segment["start"], segment["n_windows"] + length - 1),
        )

    joined = texts.join(materialize(segments_by_doc, "wanted-segments"), ROW_KEY)
    return joined.select(*ROW_KEY, inline(transform("segments", with_bytes)))


def _slice(data: Column, start: Column, size: Column) -> Column:
    return substring(data, (start + 1).cast("int"), size.cast("int"))


def _split_groups(segments: DataFrame, length: int, stride: int) -> DataFrame:
    """Regroup windows by anchor offset, in bands of width ``stride``, and by the bytes shared within each band.

    Identical windows stay in the same group. With a stride of 1, each group contains only identical windows.
    """
    anchor_offset, band = col("lead"), col("band")
    bands = sequence(
        floor((anchor_offset - col("n_windows") + 1) / stride),
        floor(anchor_offset / stride),
    )
    last_window = anchor_offset - band * stride
    first_window = greatest(last_window - stride + 1, lit(0))
    n_windows = least(last_window + 1, col("n_windows")) - first_window
    subsegments = segments.withColumn("band", explode(bands)).select(
        *ROW_KEY,
        "copies",
        (col("start") + first_window).alias("start"),
        n_windows.alias("n_windows"),
        (anchor_offset - first_window).alias("lead"),
        xxhash64(
            "group", band, _slice(col("bytes"), last_window, lit(length - stride + 1))
        ).alias("group"),
        _slice(col("bytes"), first_window, n_windows + length - 1).alias("bytes"),
    )
    return subsegments.groupBy("group", "bytes").agg(
        F.sum("copies").alias("copies"), *(first(name).alias(name) for name in _PLACE)
    )


def _unique_windows(segments: DataFrame, length: int, max_group_size: int) -> DataFrame:
    """Return the runs of windows (``ROW_KEY``, ``start``, ``n_windows``) that occur only once in the segments."""

    def find_unique_runs(batches: Batches) -> Iterator[tuple]:
        for rows in rebatch_by_group(batches, ["group"], _SEGMENTS_PER_MERGE):
            n_windows = rows["n_windows"].to_numpy()
            row_offsets = np.cumsum(n_windows) - n_windows
            lcp = longest_common_prefixes(rows["bytes"].to_pylist(), length)
            unique_idx = np.flatnonzero(
                (lcp < length) & np.repeat(rows["copies"].to_numpy() == 1, n_windows)
            )
            row_idx = np.searchsorted(row_offsets, unique_idx, "right") - 1
            starts = (
                rows["start"].to_numpy()[row_idx] + unique_idx - row_offsets[row_idx]
            )
            runs = np.flatnonzero(run_starts(row_idx, starts - np.arange(len(starts))))
            yield *rows.select(ROW_KEY).take(row_idx[runs]).columns, starts[
                runs
            ], np.diff(runs, append=len(starts))

    mergeable_dfs, singleton_dfs = [], []
    for stride in (round(length**0.5), 1, None):
        segments = materialize(segments, "suspect-bytes")
        sizes = segments.groupBy("group").agg(
            count("*").alias("n_segments"), F.sum("copies").alias("n_copies")
        )
        is_oversized = col("n_segments") > max_group_size if stride else lit(False)
        outliers = sizes.filter(is_oversized | (col("n_copies") == 1)).select(
            "group", is_oversized.alias("crowded")
        )
        outliers, metrics = materialize_with_metrics(
            outliers, "group-sizes", crowded=F.max("crowded"), n=count("*")
        )
        if not metrics["n"]:
            mergeable_dfs.append(segments)
            break
        segments = materialize(
            segments.join(outliers, "group", "left"), "sized-suspects"
        )
        mergeable_dfs.append(segments.filter(col("crowded").isNull()).drop("crowded"))
        singleton_dfs.append(
            segments.filter(~col("crowded")).select(*ROW_KEY, "start", "n_windows")
        )
        if not metrics["crowded"]:
            break
        segments = _split_groups(segments.filter("crowded"), length, stride)

    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        union_all(mergeable_dfs)
        .drop("lead")
        .repartition(n_partitions, "group")
        .sortWithinPartitions("group")
    )
    unique_runs = map_batches(
        grouped,
        find_unique_runs,
        "key_id long, key_text long, start long, n_windows long",
    )
    return union_all([unique_runs, *singleton_dfs])


def _covered_spans(runs: Column, length: int) -> Column:
    """Return the maximal byte spans of a text's duplicate windows, given its runs of candidate and unique windows.

    Every unique window is also a candidate, so alternate intervals between the sorted bounds hold the duplicates.
    """

    def bounds_to_spans(bounds: Column) -> Column:
        start_idx = F.filter(
            sequence(lit(0), F.size(bounds) - 2, lit(2)),
            lambda i: bounds[i] < bounds[i + 1],
        )
        return transform(
            start_idx, lambda i: _span(bounds[i], bounds[i + 1] + length - 1)
        )

    def merge_spans(spans: Column) -> Column:
        def gap_before(i: Column) -> Column:
            return coalesce(
                get(spans, i - 1)["end"] < get(spans, i)["start"], lit(True)
            )

        firsts = F.filter(spans, lambda _, i: gap_before(i))
        lasts = F.filter(spans, lambda _, i: gap_before(i + 1))
        return zip_with(firsts["start"], lasts["end"], _span)

    return let(
        let(sort_array(concat(runs["start"], runs["end"])), bounds_to_spans),
        merge_spans,
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def find_repeats(
    docs: DataFrame, length: int = 200, max_group_size: int = 1024
) -> DataFrame:
    """Add or replace the ``repeats`` column: the maximal spans (``start``, ``end``) of duplicated UTF-8 bytes.

    A byte is duplicated if it lies in a window of ``length`` bytes that also occurs elsewhere in the same text or
    another, including overlapping occurrences. Every occurrence is marked, including the first. Text that is null,
    empty or shorter than ``length`` has no spans. Each row is a separate document regardless of its id, so
    duplicate rows match each other.

    ``max_group_size`` limits the number of segments that must be processed in the same task and does not affect
    the result. Text is never truncated, other columns pass through, and empty input returns no rows.
    """
    if not _HASHED_BYTES <= length <= MAX_SHARD_SYMBOLS // 2:
        raise ValueError(
            f"length must be between {_HASHED_BYTES} and {MAX_SHARD_SYMBOLS // 2} bytes"
        )
    spark = docs.sparkSession
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("text"))

    def compute_spans() -> DataFrame:
        candidates = materialize_and_clean_up(
            spark, "suspects", lambda: _candidate_segments(texts, length)
        )
        unique_runs = _unique_windows(
            _deduplicate_candidates(candidates, texts, length), length, max_group_size
        )
        end = (col("start") + col("copies") * col("n_windows")).alias("end")
        runs = union_all(
            rows.select(
                *ROW_KEY,
                struct("start", end, lit(is_unique).alias("single")).alias("run"),
            )
            for rows, is_unique in (
                (candidates, False),
                (unique_runs.withColumn("copies", lit(1)), True),
            )
        )
        runs_by_doc = runs.groupBy(ROW_KEY).agg(collect_set("run").alias("runs"))
        return runs_by_doc.select(
            *ROW_KEY, _covered_spans(col("runs"), length).alias("repeats")
        )

    rows = pack_rows(docs).join(
        materialize_and_clean_up(spark, "repeats", compute_spans), ROW_KEY, "left"
    )
    return unpack_rows(rows, repeats=coalesce("repeats", array()))


def remaining_bytes(text: Column, repeats: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside the ``repeats`` spans. A span may start or end mid-character."""
    ends = concat(array(lit(0).cast("long")), repeats["end"])
    starts = concat(repeats["start"], array(octet_length(text).cast("long")))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            ends,
            starts,
            lambda end, start: _slice(data, end, start - end).cast("string"),
        )

    return concat_ws("", let(text.cast("binary"), extract_gaps)).cast("binary")


def remaining_text(text: Column, repeats: Column) -> Column:
    """Remove every character that overlaps a span in ``repeats``. Null text stays null."""

    def widen_spans(data: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            positions = sequence(offset, offset + 3 * step)
            char_starts = F.filter(
                positions,
                lambda pos: ~_slice(data, pos, lit(1)).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(char_starts, 0), offset)

        return transform(
            repeats,
            lambda span: _span(
                find_boundary(span["start"], -1), find_boundary(span["end"], 1)
            ),
        )

    remaining = let(
        let(text.cast("binary"), widen_spans),
        lambda spans: remaining_bytes(text, spans),
    )
    return when(F.size(repeats) > 0, remaining.cast("string")).otherwise(text)
