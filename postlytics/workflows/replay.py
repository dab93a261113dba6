"""Rebuild a landing directory from a recorded feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct, zeroifnull

from postlytics.operators.file_rolling import assign_files
from postlytics.plans.scratch import materialize_with_metrics, scratch_scope
from postlytics.sources.folders import Folder
from postlytics.sources.text_files import read_lines
from postlytics.streaming.capture import ROLL_LINES, ROLL_SECONDS


def replay_feed(
    feed: DataFrame,
    output_dir: str,
    max_lines: int = ROLL_LINES,
    max_seconds: int = ROLL_SECONDS,
) -> DataFrame:
    """Write all lines in order, using the capture's file rolling policy, and return the file manifest.

    Each file is written to ``output_dir/landing/file_no=N``. The manifest, in ``output_dir/manifest``, records its
    ``path``, first and last line, line count and size in bytes. A rerun overwrites each file, even if the feed has
    grown. Raises ``ValueError`` before writing if stale files from an earlier replay would remain.
    """
    spark = feed.sparkSession
    landing = Folder(spark, output_dir) / "landing"
    manifest_dir = f"{output_dir}/manifest"
    with scratch_scope():
        lines = assign_files(feed, max_lines, max_seconds)
        lines, metrics = materialize_with_metrics(
            lines, "filed-lines", n_files=zeroifnull(F.max("file_no"))
        )
        if landing.has(f"file_no={metrics['n_files'] + 1}"):
            raise ValueError(
                f"{landing.path} holds a longer replay, whose last files would double lines"
            )
        if not landing.has("."):
            landing.make()
        sorted_lines = (
            lines.repartition("file_no")
            .sortWithinPartitions("file_no", "position")
            .select("file_no", "line")
        )
        writer = sorted_lines.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=0
        )
        writer.partitionBy("file_no").text(landing.path)
        manifest = _build_manifest(lines, read_lines(spark, landing.path))
        manifest.write.mode("overwrite").parquet(manifest_dir)
    return spark.read.schema(manifest.schema).parquet(manifest_dir)


def _build_manifest(lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    arrival_order = struct("received_at", "line_id")
    file_bounds = lines.groupBy("file_no").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.min(arrival_order)["line_id"].alias("first_line_id"),
        F.max(arrival_order)["line_id"].alias("last_line_id"),
    )
    file_stats = (
        landed_lines.select(
            col("_metadata.file_path").alias("path"), "_metadata.file_size"
        )
        .groupBy("path")
        .agg(count("*").alias("n_lines"), F.max("file_size").alias("n_bytes"))
        .withColumn(
            "file_no",
            regexp_extract("path", r"/file_no=(\d+)/[^/]+$", 1).try_cast("long"),
        )
    )
    return file_bounds.join(file_stats, "file_no").select(
        *file_bounds.columns, "n_lines", "n_bytes", "path"
    )
