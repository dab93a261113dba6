"""Individual pipeline stages exposed as standalone jobs, for inspecting the reports' intermediate data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import read_clean, read_countries, read_flat
from postlytics.operators import cleaning, countries, rankings, scoring


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts before cleaning, with the author's profile flattened into top-level columns."""
    count_cols = ("statuses_count", "friends_count", "followers_count")
    return read_flat(spark, data_dir).select(
        "id", "source", "text", "screen_name", "name", *count_cols, "location"
    )


FLATTEN_POSTS_SQL = f"""
WITH {sql.FLAT}
SELECT id, source, text, screen_name, name, statuses_count, friends_count, followers_count, location FROM flat
"""


def drop_blank_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a usable text and location, without filtering out spam."""
    return cleaning.drop_blank_posts(read_flat(spark, data_dir)).select(
        "id", "screen_name", "text", "location"
    )


DROP_BLANK_POSTS_SQL = f"""
WITH {sql.FLAT}
SELECT id, screen_name, text, location FROM flat
WHERE regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches(location, '[a-zA-Z0-9]')
"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each clean post's text on spaces and return one row per raw token, with its zero-based position."""
    tokenized_df = scoring.split_words(read_clean(spark, data_dir))
    return tokenized_df.select(
        "id", "screen_name", posexplode("words").alias("position", "piece")
    )


SPLIT_WORDS_SQL = f"""
WITH {sql.CLEAN}
SELECT id, screen_name, generate_subscripts(pieces, 1)::INTEGER - 1 AS position, unnest(pieces) AS piece
FROM (SELECT *, string_split(text, ' ') AS pieces FROM clean)
"""


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the clean posts, with the post id."""
    return rankings.explode_hashtags(read_clean(spark, data_dir)).select("id", "ht")


EXPLODE_HASHTAGS_SQL = f"WITH {sql.CLEAN}, {sql.TAG_USES} SELECT id, ht FROM tag_uses"


def keep_known_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean posts whose location ends in a known country, i.e. those covered by the country reports."""
    matched_df = countries.keep_known_countries(
        read_clean(spark, data_dir), read_countries(spark, data_dir)
    )
    return matched_df.select("id", "screen_name", "location", "country")


KEEP_KNOWN_COUNTRIES_SQL = f"""
WITH {sql.CLEAN}, {sql.COUNTRIES}
SELECT id, screen_name, location, country FROM clean JOIN countries ON country = {sql.last_location_token("location")}
"""
