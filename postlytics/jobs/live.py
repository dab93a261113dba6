"""Streaming jobs. Each processes the available data, stops, and returns its output table.

Rerunning a job with the same ``output_dir`` resumes with the input files added since the last run. To run
a job continuously, call ``start`` on its class in :mod:`postlytics.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import resolve_output_dir, read_countries, read_lexicon
from postlytics.sources.tables import stream_table
from postlytics.streaming.authors import AuthorSessions, PolarityCounts
from postlytics.streaming.posts import DistinctPosts, FirstHourRetweets, ScoredPosts
from postlytics.streaming.windows import CaptureHealth, CountrySentiment, HashtagLeaders


def stream_post_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, clean and score the feed's posts as they arrive, appending them to a table."""
    job = ScoredPosts(
        spark,
        resolve_output_dir(spark, output_dir, "scored-posts"),
        read_lexicon(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_lines")).drop("received_at")


STREAM_POST_SCORES_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT line_id, id, screen_name, count(rating) AS n_matches, avg(rating) AS rating
FROM (SELECT *, unnest(string_split(lower(text), ' ')) AS word FROM feed_posts WHERE {sql.IS_CLEAN})
LEFT JOIN lexicon USING (word) GROUP BY ALL
"""


def stream_distinct_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the feed's posts, regardless of how far apart the duplicates arrive."""
    job = DistinctPosts(spark, resolve_output_dir(spark, output_dir, "distinct-posts"))
    return job.catch_up(stream_table(spark, data_dir, "feed_lines")).select(
        "id", "line_id", "retweet_count", "text"
    )


# Keeps the first record per post ID, assuming the feed arrives in line order.
STREAM_DISTINCT_POSTS_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT DISTINCT ON (id) id, line_id, retweet_count, text FROM feed_posts WHERE id IS NOT NULL ORDER BY line_id
"""


def stream_hashtag_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the ten most used hashtags per 15-minute tumbling window."""
    job = HashtagLeaders(
        spark, resolve_output_dir(spark, output_dir, "hashtag-leaders")
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_HASHTAG_LEADERS_SQL = f"""
WITH {sql.CLEAN}, {sql.TAG_USES},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, created) AS window_start, ht, count(*) AS countht
    FROM tag_uses WHERE created IS NOT NULL GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY countht DESC, ht)::INTEGER AS rank,
       ht, countht
FROM counts QUALIFY rank <= 10
"""


def stream_polarity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running author scores and counts of positive, negative and neutral authors."""
    job = PolarityCounts(
        spark,
        resolve_output_dir(spark, output_dir, "polarity"),
        read_lexicon(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_POLARITY_COUNTS_SQL = (
    f"WITH {sql.RATINGS}, {sql.POLARITY} SELECT * FROM polarity_counts"
)


def stream_country_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute sentiment per country over one-hour windows that slide every 15 minutes."""
    job_dir = resolve_output_dir(spark, output_dir, "country-mood")
    job = CountrySentiment(
        spark, job_dir, read_lexicon(spark, data_dir), read_countries(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_COUNTRY_SENTIMENT_SQL = f"""
WITH {sql.SCORED}, {sql.COUNTRIES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM scored JOIN countries ON country = {sql.last_location_token("location")} WHERE created IS NOT NULL)
SELECT window_start, country, count(*) AS n_posts, {sql.POOLED_MEAN_RATING} AS rating FROM windowed GROUP BY ALL
"""


def stream_author_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each author's posts, splitting on gaps over 15 minutes, to detect continuously active accounts."""
    job = AuthorSessions(spark, resolve_output_dir(spark, output_dir, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH {sql.FLAT},
gaps AS (
    SELECT *, date_diff('second', lag(created) OVER (PARTITION BY screen_name ORDER BY created), created) AS gap
    FROM flat WHERE screen_name IS NOT NULL AND created IS NOT NULL)
SELECT screen_name, min(created) AS first_at, max(created) AS last_at, count(*) AS n_posts,
       count(*) FILTER (is_retweet) AS n_retweets
FROM (SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY screen_name ORDER BY created) AS session FROM gaps)
GROUP BY screen_name, session
"""


def stream_first_hour_retweets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join retweets to their original posts as both arrive, to measure each post's first-hour engagement."""
    job = FirstHourRetweets(spark, resolve_output_dir(spark, output_dir, "first-hours"))
    return job.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_FIRST_HOUR_RETWEETS_SQL = f"""
WITH {sql.FLAT},
pairs AS (
    SELECT original.id, retweet.id AS retweet_id, date_diff('second', original.created, retweet.created) AS delay
    FROM flat AS original JOIN flat AS retweet
        ON retweet.retweeted_screen_name = original.screen_name AND retweet.retweeted_text = original.text
    WHERE NOT original.is_retweet AND original.id IS NOT NULL AND retweet.id IS NOT NULL)
SELECT id, count(DISTINCT retweet_id) AS n_retweets, min(delay) AS first_delay
FROM pairs WHERE delay BETWEEN 0 AND 3600 GROUP BY id
"""


def stream_capture_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor captured lines, malformed records, rate-limit notices and delivery lag per ten-minute window."""
    job = CaptureHealth(spark, resolve_output_dir(spark, output_dir, "capture-health"))
    return job.catch_up(stream_table(spark, data_dir, "feed_lines"))


STREAM_CAPTURE_HEALTH_SQL = f"""
WITH {sql.FEED_POSTS},
timed AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
           CASE WHEN id IS NOT NULL THEN date_diff('second', created, date_trunc('second', received)) END AS lag
    FROM feed_posts)
SELECT time_bucket(INTERVAL 10 MINUTE, received) AS window_start, count(*) AS n_lines,
       count(*) FILTER (doc IS NULL AND NOT is_blank) AS n_malformed,
       count(*) FILTER (list_contains(json_keys(doc), 'limit')) AS n_limits,
       count(id) AS n_posts, count(*) FILTER (lag > 600) AS n_late, max(lag) AS max_lag
FROM timed GROUP BY window_start
"""
