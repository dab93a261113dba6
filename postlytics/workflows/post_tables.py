"""Post tables loaded from the raw feed: validation, daily archiving, upserts by id and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    unix_micros,
    unix_seconds,
    when,
    width_bucket,
)

from postlytics.functions.times import utc_date
from postlytics.operators.cleaning import with_created
from postlytics.operators.feed import classify_lines, extract_deleted_ids
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize, scratch_scope
from postlytics.plans.shapes import first_per_group
from postlytics.schemas import POST
from postlytics.sources.json_posts import parse_posts
from postlytics.sources.loads import FeedLedger, load_name
from postlytics.sources.stored_table import Partitioning, StoredTable, by_id_range


class ValidatedFeed:
    """Routes feed lines by kind, in a single pass, into three Parquet tables under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def write(self, feed: DataFrame) -> None:
        """Classify every line and overwrite the tables. Invalid lines never fail the write."""
        is_invalid = col("kind").isin("malformed", "no_id")
        table = (
            when(col("post").isNotNull(), "posts")
            .when(is_invalid, "quarantine")
            .otherwise("ignored")
        )
        classified = classify_lines(feed).select(
            "post.*",
            "line_id",
            "kind",
            when(is_invalid, col("line")).alias("line"),
            table.alias("table"),
        )
        classified.write.option("partitionOverwriteMode", "static").parquet(
            self._folder, "overwrite", partitionBy="table"
        )

    def posts(self) -> DataFrame:
        """Return the valid posts with the post schema. Fields with a type mismatch are null."""
        return self._read(POST, "posts")

    def quarantine(self) -> DataFrame:
        """Return the raw lines that are malformed or have no post id."""
        return self._read("line_id bigint, kind string, line string", "quarantine")

    def verdicts(self) -> DataFrame:
        """Return the ``line_id``, ``kind`` and post ``id`` of every line."""
        return self._read(
            "line_id bigint, kind string, id bigint", "posts", "quarantine", "ignored"
        )

    def _read(self, schema: str, *tables: str) -> DataFrame:
        df = self._spark.read.schema(f"{schema}, `table` string").parquet(self._folder)
        return df.filter(col("table").isin(*tables)).drop("table")


class PostArchive:
    """An archive of all received posts, including duplicates, partitioned by UTC creation date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{POST}, received_at timestamp_ltz, day date"
        self.table = StoredTable(
            spark, path, schema, Partitioning("day", "date", col("day")), clustered=True
        )
        self._ledger = FeedLedger(spark, path)

    def add(self, feed: DataFrame, n_loads: int = 1) -> None:
        """Append new lines that have a post id, in ``n_loads`` batches covering equal ``received_at`` intervals.

        Late-arriving posts are appended to the partition for their creation date.
        """

        def append_batch(lines: DataFrame, load_id: str) -> None:
            posts = with_created(parse_posts(lines).filter(col("id").isNotNull()))
            self.table.append(
                posts.withColumn("day", utc_date(col("created"))), load_id
            )

        received_micros = unix_micros("received_at")
        start, end = (
            micros or 0
            for micros in feed.agg(
                F.min(received_micros), F.max(received_micros)
            ).first()
        )
        bucket = width_bucket(
            coalesce(received_micros - start, lit(0)),
            lit(0),
            lit(end - start + 1),
            n_loads,
        )
        self._ledger.resume(feed, append_batch)
        for bucket_no in range(1, n_loads + 1):
            self._ledger.take(feed.filter(bucket == bucket_no), append_batch)

    def summary(self) -> DataFrame:
        """Return daily counts of rows, distinct ids, distinct authors and rows that arrived on a later day."""
        is_late = utc_date(unix_seconds("received_at")) > col("day")
        return (
            self.table.read()
            .groupBy("day")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("id").alias("n_ids"),
                count_distinct("user.screen_name").alias("n_authors"),
                count_if(is_late).alias("n_late"),
            )
        )


class CurrentPosts:
    """A current-state table with one row per post id.

    ``action`` records each row's origin: ``kept`` if unchanged since the initial load, ``replaced`` if the feed
    has since updated it, and ``inserted`` if its id has only ever come from the feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, f"{POST}, action string", by_id_range(), clustered=True
        )

    def create(self, posts: DataFrame) -> None:
        """Run the initial load, deduplicating each id by highest retweet count, then highest follower count."""
        order = [
            desc(name)
            for name in (
                "retweet_count",
                "user.followers_count",
                "user.screen_name",
                "text",
            )
        ]
        deduplicated = first_per_group(
            posts.filter(col("id").isNotNull()), ["id"], order
        )
        self.table.create(
            by_id_range().cluster(deduplicated).withColumn("action", lit("kept")),
            "first-content",
        )

    def merge_feed(self, feed: DataFrame) -> None:
        """Upsert the latest feed record for each id, replacing all columns of matched rows."""

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            initial_ids = existing.filter(col("action") != "inserted").select(
                "id", lit("replaced").alias("action")
            )
            labelled = updates.join(initial_ids, "id", "left").fillna(
                {"action": "inserted"}
            )
            return existing.join(
                broadcast_if_small(updates.select("id")), "id", "left_anti"
            ).unionByName(labelled)

        latest = first_per_group(
            parse_posts(feed).filter(col("id").isNotNull()), ["id"], [desc("line_id")]
        )
        with scratch_scope():
            self.table.merge(latest.drop(*feed.columns), load_name(feed), upsert)


def delivered_posts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table for posts as received, including duplicates, that supports deletes by id."""
    return StoredTable(spark, path, POST, by_id_range(), clustered=True)


def apply_delete_notices(table: StoredTable, feed: DataFrame) -> None:
    """Remove the posts that the feed reports as deleted from a table that is partitioned by id range.

    Only partitions whose range covers a deleted id are rewritten.
    """
    with scratch_scope():
        ids = materialize(extract_deleted_ids(feed), "deleted-ids")
        partitions = table.partitions_of(ids)
        table.rewrite(
            partitions,
            load_name(ids),
            lambda df: df.join(broadcast_if_small(ids), "id", "left_anti"),
        )
