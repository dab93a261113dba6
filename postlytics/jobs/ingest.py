"""Ingestion jobs for the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import unpack_to_text_files, resolve_output_dir, read_flat
from postlytics.operators import feed_profile, keywords
from postlytics.sources.json_posts import scan_posts
from postlytics.sources.tables import read_table, stream_table
from postlytics.sources.text_files import read_lines
from postlytics.streaming import capture
from postlytics.workflows.analysis import run_capture
from postlytics.workflows.post_tables import ValidatedFeed
from postlytics.workflows.replay import replay_feed

_IS_TRACKED = f"""EXISTS (
    FROM tracked_phrases
    WHERE len({sql.split_into_words("phrase")}) > 0 AND list_has_all({sql.split_into_words("text")}, {sql.split_into_words("phrase")}))"""


def capture_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write feed lines that match a tracked phrase to rolling text files and return all lines written so far.

    Processes the available data and stops. Rerunning with the same ``output_dir`` resumes from the checkpoint.
    When run continuously, :func:`~postlytics.streaming.capture.capture` also rolls its files every ten minutes.
    """
    feed = stream_table(spark, data_dir, "feed_lines")
    phrases = read_table(spark, data_dir, "tracked_phrases")
    return read_lines(
        spark,
        run_capture(feed, phrases, resolve_output_dir(spark, output_dir, "capture")),
    )


CAPTURED = f"json_type(doc, '$.text') = 'VARCHAR' AND {_IS_TRACKED}"
CAPTURE_STREAM_SQL = f"WITH {sql.DOCS} SELECT line FROM (SELECT *, doc ->> '$.text' AS text FROM docs) WHERE {CAPTURED}"


def land_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every feed line to rolling text files, for feeds already filtered upstream."""
    job_dir = resolve_output_dir(spark, output_dir, "landing")
    feed = stream_table(spark, data_dir, "feed_lines")
    capture.land_stream(
        feed, f"{job_dir}/landing", f"{job_dir}/checkpoint", interval=None
    ).awaitTermination()
    return read_lines(spark, f"{job_dir}/landing")


LAND_STREAM_SQL = "SELECT line FROM feed_lines"


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored posts that match a tracked phrase, using the same filter as the streaming capture."""
    posts = read_flat(spark, data_dir).select("id", "screen_name", "text")
    return keywords.filter_by_keywords(
        posts, read_table(spark, data_dir, "tracked_phrases")
    )


TRACK_KEYWORDS_SQL = (
    f"WITH {sql.FLAT} SELECT id, screen_name, text FROM flat WHERE {_IS_TRACKED}"
)


def load_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed's JSON files as the SQL table ``raw_posts`` and return its main fields.

    Lines that do not contain a post produce a row of nulls instead of failing the job.
    """
    posts = scan_posts(
        spark, unpack_to_text_files(spark, data_dir, "feed_lines"), table="raw_posts"
    )
    return posts.select(
        "id",
        "created_at",
        "source",
        "favorited",
        "retweet_count",
        "text",
        "user.*",
        col("retweeted_status.text").alias("retweeted_text"),
        col("retweeted_status.user.screen_name").alias("retweeted_screen_name"),
        array_size("entities.urls").alias("n_urls"),
        array_size("entities.user_mentions").alias("n_mentions"),
        array_size("entities.hashtags").alias("n_hashtags"),
    )


LOAD_RAW_POSTS_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT id, created_at, source, favorited, retweet_count, text, screen_name, name, friends_count, followers_count,
       statuses_count, verified, location, retweeted_text, retweeted_screen_name,
       len(urls)::INTEGER AS n_urls, len(mentions)::INTEGER AS n_mentions, len(tags)::INTEGER AS n_hashtags
FROM feed_posts WHERE NOT is_blank
"""


def validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each feed line, store the usable posts and quarantine invalid lines."""
    validated = ValidatedFeed(
        spark, f"{resolve_output_dir(spark, output_dir, 'validation')}/feed"
    )
    validated.write(read_table(spark, data_dir, "feed_lines"))
    return validated.verdicts()


def _type_mismatch_sql(path: str) -> str:
    return f"(json_type(doc, '$.{path}') <> 'NULL' AND {path.removeprefix('user.')} IS NULL)"


VALIDATE_FEED_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT line_id,
       CASE WHEN is_blank THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_has_any(json_keys(doc), ['delete', 'limit']) THEN 'notice'
            WHEN id IS NULL THEN 'no_id'
            WHEN {_type_mismatch_sql("retweet_count")} OR {_type_mismatch_sql("favorited")} OR {_type_mismatch_sql("user.verified")}
              OR {_type_mismatch_sql("user.friends_count")} OR {_type_mismatch_sql("user.followers_count")}
              OR {_type_mismatch_sql("user.statuses_count")} THEN 'mistyped'
            ELSE 'post' END AS kind,
       CASE WHEN kind IN ('post', 'mistyped') THEN id END AS id
FROM feed_posts
"""


def profile_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and type in the raw feed, when it was seen, and whether the post schema declares it."""
    return feed_profile.profile_feed_schema(read_table(spark, data_dir, "feed_lines"))


def replay_feed_to_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lines: int = capture.ROLL_LINES,
    max_seconds: int = capture.ROLL_SECONDS,
) -> DataFrame:
    """Rebuild a landing directory from the recorded feed and return one row per file.

    Files roll over by recorded time and line count.
    """
    feed = read_table(spark, data_dir, "feed_lines")
    landing_dir = resolve_output_dir(spark, output_dir, "replay")
    return replay_feed(feed, landing_dir, max_lines, max_seconds).drop("path")
