"""Feed capture: ingest matching posts into a landing directory as rolling files of raw JSON lines."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.feed import with_text
from postlytics.operators.keywords import PhraseMatcher
from postlytics.sources.folders import Folder
from postlytics.streaming.live_table import foreach_batch_writer, start_query

# Files roll over by line count or elapsed time, never by size.
ROLL_LINES = 10_000
ROLL_SECONDS = 600
ROLL_INTERVAL = f"{ROLL_SECONDS} seconds"


def land_stream(
    lines: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    max_lines: int = ROLL_LINES,
    interval: str | None = ROLL_INTERVAL,
    filter_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Apply ``filter_batch`` to a stream and append its ``line`` column to text files, exactly once across restarts.

    Each micro-batch is written to its own subdirectory, which is overwritten on replay. With ``interval=None``
    the query processes all available data and stops.
    """
    landing = Folder(lines.sparkSession, landing_dir)
    checkpoint = Folder(lines.sparkSession, checkpoint_dir)
    if landing.has("_spark_metadata"):
        raise ValueError(
            f"{landing_dir} belongs to a file sink, whose log would hide new lines from readers"
        )
    if not landing.has("."):
        landing.make()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        # Batch IDs are only unique per checkpoint, so the query ID keeps two captures from overwriting each other.
        query_id = json.loads(checkpoint.read_note("metadata"))["id"]
        writer = (
            filter_batch(batch)
            .select("line")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", max_lines)
        )
        writer.text(f"{landing_dir}/{query_id}-{load_id}")

    return start_query(
        foreach_batch_writer(lines, write_batch), checkpoint_dir, interval
    )


def capture(
    feed: DataFrame,
    phrases: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    max_lines: int = ROLL_LINES,
    interval: str | None = ROLL_INTERVAL,
) -> StreamingQuery:
    """Ingest the raw lines of ``feed`` that are JSON objects whose text matches a tracked phrase."""
    matcher = PhraseMatcher(phrases)
    return land_stream(
        feed,
        landing_dir,
        checkpoint_dir,
        max_lines,
        interval,
        lambda batch: matcher.keep_matching(with_text(batch)),
    )
