"""Jobs that track authors over time. They use all posts, without cleaning."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import read_flat
from postlytics.operators import authors

_SNAPSHOTS = f"{sql.FLAT}, snapshots AS (FROM flat WHERE screen_name IS NOT NULL AND created IS NOT NULL)"


def author_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's profile location history as contiguous, versioned intervals (SCD Type 2)."""
    return authors.location_history(read_flat(spark, data_dir))


AUTHOR_LOCATION_HISTORY_SQL = f"""
WITH {_SNAPSHOTS},
numbered AS (
    SELECT screen_name, location, created,
           row_number() OVER (PARTITION BY screen_name ORDER BY created, id NULLS FIRST, location NULLS FIRST) AS place
    FROM snapshots),
runs AS (
    SELECT screen_name, location, min(place) AS first_place, min(created) AS valid_from, count(*) AS n_posts
    FROM (SELECT *, place - row_number() OVER (PARTITION BY screen_name, location ORDER BY place) AS run FROM numbered)
    GROUP BY screen_name, location, run)
SELECT screen_name, (row_number() OVER history)::INTEGER AS version, location, valid_from,
       lead(valid_from) OVER history AS valid_to, n_posts
FROM runs WINDOW history AS (PARTITION BY screen_name ORDER BY first_place)
"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each author's follower count between their first and last captured posts."""
    return authors.follower_growth(read_flat(spark, data_dir))


FOLLOWER_GROWTH_SQL = f"""
WITH {_SNAPSHOTS}
SELECT screen_name,
       first(followers_count ORDER BY created, followers_count DESC) AS first_followers,
       first(followers_count ORDER BY created DESC, followers_count DESC) AS last_followers,
       last_followers::BIGINT - first_followers AS gain,
       gain * 86400 / date_diff('second', min(created), max(created)) AS gain_per_day
FROM snapshots WHERE followers_count IS NOT NULL GROUP BY screen_name HAVING min(created) < max(created)
"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily author retention, with cohorts defined by the date of each author's first post."""
    return authors.author_retention(read_flat(spark, data_dir))


AUTHOR_RETENTION_SQL = f"""
WITH {_SNAPSHOTS},
cohorts AS (
    SELECT screen_name, min(created::DATE) AS cohort_day, count(*) OVER (PARTITION BY min(created::DATE)) AS size
    FROM snapshots GROUP BY screen_name)
SELECT cohort_day, (created::DATE - cohort_day)::INTEGER AS days_later, count(DISTINCT screen_name) AS n_authors,
       n_authors / size AS share
FROM snapshots JOIN cohorts USING (screen_name) GROUP BY cohort_day, days_later, size
"""
