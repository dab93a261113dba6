"""Top-k reports over the clean posts. The first six also overwrite their CSV directory in ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import export_and_reload, read_clean
from postlytics.operators import rankings
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules

_REPORTS = f"WITH {sql.CLEAN}, {sql.RANKINGS}"


def _export_and_reload_ranking(
    report: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    return rankings.sort_ranking(export_and_reload(report, name, output_dir))


def top_hashtags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``k`` most used hashtags."""
    report = rankings.top_hashtags(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "top_hashtags", output_dir)


TOP_HASHTAGS_SQL = f"{_REPORTS} SELECT * FROM top_hashtags"


def top_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``k`` profile locations by post count."""
    report = rankings.top_locations(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "top_locations", output_dir)


TOP_LOCATIONS_SQL = f"{_REPORTS} SELECT * FROM top_locations"


def top_authors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``k`` authors by post count."""
    report = rankings.top_authors(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "top_authors", output_dir)


TOP_AUTHORS_SQL = f"{_REPORTS} SELECT * FROM top_authors"


def top_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 3,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``k`` client applications by post count."""
    report = rankings.top_clients(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "top_clients", output_dir)


TOP_CLIENTS_SQL = f"{_REPORTS} SELECT * FROM top_clients"


def most_followed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``k`` posts by author follower count; an author can appear more than once."""
    report = rankings.most_followed(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "most_followed", output_dir)


MOST_FOLLOWED_SQL = f"{_REPORTS} SELECT * FROM most_followed"


def most_retweeted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``k`` most retweeted authors in the captured data."""
    report = rankings.most_retweeted(read_clean(spark, data_dir, rules), k)
    return _export_and_reload_ranking(report, "most_retweeted", output_dir)


MOST_RETWEETED_SQL = f"{_REPORTS} SELECT * FROM most_retweeted"


def most_followed_authors(
    spark: SparkSession, data_dir: str, k: int = 10, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` distinct authors by follower count."""
    return rankings.most_followed(
        read_clean(spark, data_dir, rules), k, per_author=True
    )


MOST_FOLLOWED_AUTHORS_SQL = f"""
WITH {sql.CLEAN}
SELECT screen_name, max(followers_count) AS followers_count FROM clean
WHERE screen_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def most_retweeted_posts(
    spark: SparkSession, data_dir: str, k: int = 10, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` original posts by distinct retweeters, with those accounts' potential reach."""
    return rankings.most_retweeted_posts(read_clean(spark, data_dir, rules), k)


MOST_RETWEETED_POSTS_SQL = f"""
WITH {sql.CLEAN},
retweeters AS (
    SELECT retweeted_screen_name AS original_author, retweeted_text AS original_text, screen_name,
           count(*) AS n, max(followers_count) AS followers
    FROM clean WHERE original_author IS NOT NULL AND original_text IS NOT NULL AND screen_name IS NOT NULL
    GROUP BY ALL)
SELECT original_author, original_text, count(*) AS n_retweeters, sum(n)::BIGINT AS n_retweets,
       sum(followers)::BIGINT AS reach
FROM retweeters GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""


def extract_client(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Extract each post's client application from its HTML anchor."""
    return rankings.extract_client(read_clean(spark, data_dir, rules))


EXTRACT_CLIENT_SQL = f"""
WITH {sql.CLEAN}
SELECT id, screen_name, label AS source, label[2:] AS client FROM (SELECT *, {sql.CLIENT} AS label FROM clean)
"""


def client_share(
    spark: SparkSession, data_dir: str, k: int = 3, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` clients, each with its percentage of their combined post count."""
    return rankings.client_share(
        rankings.top_clients(read_clean(spark, data_dir, rules), k)
    )


CLIENT_SHARE_SQL = f"{_REPORTS} SELECT * FROM client_share"


def top_authors_per_quarter_hour(
    spark: SparkSession, data_dir: str, k: int = 10, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``k`` most active authors per 15-minute window."""
    return rankings.top_authors_per_quarter_hour(read_clean(spark, data_dir, rules), k)


TOP_AUTHORS_PER_QUARTER_HOUR_SQL = f"""
WITH {sql.CLEAN},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, created) AS window_start, screen_name, count(*) AS cnt_id
    FROM clean WHERE created IS NOT NULL AND id IS NOT NULL AND screen_name IS NOT NULL GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY cnt_id DESC, screen_name)::INTEGER AS rank,
       screen_name, cnt_id
FROM counts QUALIFY rank <= 10
"""


def shared_link_hosts(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Count links, distinct URLs and distinct authors for each host that posts link to."""
    return rankings.shared_link_hosts(read_clean(spark, data_dir, rules))


SHARED_LINK_HOSTS_SQL = rf"""
WITH {sql.CLEAN}
SELECT regexp_replace(regexp_extract(lower(url), '^https?://([^/?#:]*)', 1), '^www\.', '') AS host,
       count(*) AS n_links, count(DISTINCT url) AS n_urls, count(DISTINCT screen_name) AS n_authors
FROM (SELECT screen_name, unnest(urls) AS url FROM clean) WHERE host <> '' GROUP BY host
"""
