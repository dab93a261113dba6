"""Time series jobs for post volume and sentiment. All dates and windows are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import read_flat, read_scored
from postlytics.operators import keywords, timeline
from postlytics.sources.tables import read_table


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and sentiment into gap-filled 15-minute windows, with a one-hour rolling mean rating."""
    return timeline.sentiment_timeline(read_scored(spark, data_dir))


SENTIMENT_TIMELINE_SQL = f"""
WITH {sql.SCORED},
dated AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, created) AS window_start FROM scored),
calendar AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE)) AS window_start
    FROM dated),
quarters AS (
    SELECT window_start, count(row_no) AS n_posts, coalesce(sum(n_matches), 0)::BIGINT AS n_matches,
           sum(total_rating) AS total
    FROM calendar LEFT JOIN dated USING (window_start) GROUP BY window_start)
SELECT window_start, n_posts, n_matches, total / n_matches AS rating,
       sum(total) OVER last_hour / sum(n_matches) OVER last_hour AS rating_hour
FROM quarters WINDOW last_hour AS (ORDER BY window_start ROWS 3 PRECEDING)
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in post volume (e.g. after a goal) and label each with its top hashtag."""
    return timeline.volume_spikes(read_flat(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {sql.FLAT},
dated AS (SELECT date_trunc('minute', created) AS minute, tags FROM flat WHERE created IS NOT NULL),
hot AS (
    SELECT minute, count(*) AS n FROM dated GROUP BY minute
    WINDOW history AS (ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY n >= 3 AND 20 * n >= coalesce(sum(count(*)) OVER history, 0)),
runs AS (SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run FROM hot),
leaders AS (
    SELECT run, ht FROM runs JOIN (SELECT minute, unnest(tags) AS ht FROM dated) USING (minute) WHERE ht IS NOT NULL
    GROUP BY run, ht QUALIFY row_number() OVER (PARTITION BY run ORDER BY count(*) DESC, ht) = 1)
SELECT min(minute) AS spike_start, max(minute) + INTERVAL 1 MINUTE AS spike_end, sum(n)::BIGINT AS n_posts,
       max(n) AS peak_posts, ht AS top_hashtag
FROM runs LEFT JOIN leaders USING (run) GROUP BY run, ht
"""


def tracked_phrase_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, share of posts and sentiment for each tracked phrase."""
    return keywords.tracked_phrase_daily(
        read_scored(spark, data_dir), read_table(spark, data_dir, "tracked_phrases")
    )


TRACKED_PHRASE_DAILY_SQL = f"""
WITH {sql.SCORED},
dated AS (
    SELECT *, {sql.split_into_words("text")} AS words, created::DATE AS day, count(*) OVER (PARTITION BY created::DATE) AS n_day
    FROM scored WHERE created IS NOT NULL),
phrases AS (SELECT DISTINCT phrase, {sql.split_into_words("phrase")} AS wanted FROM tracked_phrases WHERE len(wanted) > 0)
SELECT phrase, day, count(*) AS n_posts, count(*) / n_day AS share, {sql.POOLED_MEAN_RATING} AS rating
FROM dated JOIN phrases ON list_has_all(words, wanted) GROUP BY phrase, day, n_day
"""
