"""Jobs that clean posts and evaluate the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import read_clean, read_flat
from postlytics.operators import cleaning, spam
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.sources.tables import read_table

_COUNTS = ("statuses_count", "friends_count", "followers_count")


def clean_posts(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return non-spam posts with a usable text and location, the base dataset for all reports."""
    return read_clean(spark, data_dir, rules).select(
        "id",
        "source",
        "text",
        "screen_name",
        "name",
        *_COUNTS,
        "location",
        col("retweeted_status.user.screen_name").alias("retweeted_screen_name"),
        array_size("hashtags").alias("n_hashtags"),
        array_size("user_mentions.screen_name").alias("n_mentions"),
    )


CLEAN_POSTS_SQL = f"""
WITH {sql.CLEAN}
SELECT id, source, text, screen_name, name, statuses_count, friends_count, followers_count, location,
       retweeted_screen_name, len(tags)::INTEGER AS n_hashtags, len(mentions)::INTEGER AS n_mentions
FROM clean
"""


def remove_spam(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the posts that pass the four spam rules, whether or not they have a location."""
    non_spam_posts = cleaning.remove_spam(read_flat(spark, data_dir), rules)
    return non_spam_posts.select("id", "screen_name", "text", *_COUNTS, "location")


REMOVE_SPAM_SQL = f"""
WITH {sql.FLAT}
SELECT id, screen_name, text, statuses_count, friends_count, followers_count, location FROM flat WHERE {sql.IS_NOT_SPAM}
"""


def cleaning_funnel(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Count the posts dropped by each of the six cleaning rules, to show what the reports exclude."""
    return cleaning.cleaning_funnel(read_flat(spark, data_dir), rules)


CLEANING_FUNNEL_SQL = f"""
WITH {sql.FLAT},
tested AS (
    SELECT [statuses_count > 50, friends_count / nullif(followers_count, 0) > 0.01, length(text) > 10,
            coalesce(len(tags), 0) < 10, regexp_matches(text, '[a-zA-Z0-9]'), regexp_matches(location, '[a-zA-Z0-9]')]
           AS passes
    FROM flat),
failures AS (SELECT list_filter([1, 2, 3, 4, 5, 6], lambda n: passes[n] IS NOT TRUE) AS failed FROM tested),
rules(step, rule) AS (
    VALUES (1, 'statuses'), (2, 'ratio'), (3, 'length'), (4, 'hashtags'), (5, 'text'), (6, 'location'))
SELECT step, rule,
       (SELECT count(*) FROM failures WHERE list_contains(failed, step)) AS n_failing,
       (SELECT count(*) FROM failures WHERE failed = [step]) AS n_only,
       (SELECT count(*) FROM failures WHERE failed[1] = step) AS n_dropped,
       (SELECT count(*) FROM failures WHERE coalesce(failed[1], 7) > step) AS n_left
FROM rules
"""


def spam_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts kept and a confusion matrix against manual labels for 36 spam threshold combinations."""
    return spam.spam_threshold_sweep(
        read_flat(spark, data_dir), read_table(spark, data_dir, "post_labels")
    )


SPAM_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.FLAT},
grid AS (
    SELECT [10, 50, 200][n // 12 + 1] AS min_statuses, [0.001, 0.01, 0.1][n // 4 % 3 + 1]::DOUBLE AS min_ratio,
           [10, 20][n // 2 % 2 + 1] AS min_length, [5, 10][n % 2 + 1] AS max_hashtags
    FROM range(36) AS settings(n)),
outcomes AS (
    SELECT grid.*, spam,
           (statuses_count > min_statuses AND friends_count / nullif(followers_count, 0) > min_ratio
            AND length(text) > min_length AND coalesce(len(tags), 0) < max_hashtags) IS TRUE AS kept
    FROM grid LEFT JOIN flat ON true LEFT JOIN post_labels ON post_id = id)
SELECT min_statuses, min_ratio, min_length, max_hashtags, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (spam AND NOT kept) AS spam_dropped, count(*) FILTER (spam AND kept) AS spam_kept,
       count(*) FILTER (NOT spam AND NOT kept) AS genuine_dropped, count(*) FILTER (NOT spam AND kept) AS genuine_kept
FROM outcomes GROUP BY ALL
"""


def spam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts posted by three or more accounts, excluding retweets, and count how many posts pass cleaning."""
    return spam.spam_campaigns(read_flat(spark, data_dir))


SPAM_CAMPAIGNS_SQL = rf"""
WITH {sql.FLAT}
SELECT trim(regexp_replace(lower(text), '[ \t-\r]+', ' ', 'g'), ' ') AS message,
       count(DISTINCT screen_name) AS n_authors, count(*) AS n_posts, count(*) FILTER ({sql.IS_CLEAN}) AS n_clean
FROM flat WHERE NOT is_retweet AND screen_name IS NOT NULL AND length(message) > 20
GROUP BY message HAVING n_authors >= 3
"""


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the metrics used by the spam rules, to help tune their thresholds."""
    return spam.profile_quantiles(read_flat(spark, data_dir))
