"""Top-k reports over clean posts.

Each report pre-aggregates by key before the shuffle and keeps ``k`` rows per task after it, avoiding
a global sort. Ties are broken by ascending key, and null keys are not ranked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
)

from postlytics.functions.scores import percent
from postlytics.functions.text import extract_client_name, extract_url_host
from postlytics.functions.times import QUARTER_HOUR, period_index, period_start
from postlytics.operators.cleaning import filter_dated_posts
from postlytics.plans.shapes import top_per_group


def sort_ranking(report: DataFrame) -> DataFrame:
    """Sort a (label, value) report by value descending, then by label ascending with nulls last."""
    label_col, value_col = report.columns[:2]
    return report.orderBy(desc(value_col), asc_nulls_last(label_col))


def _most_frequent(
    df: DataFrame, key: str, count_alias: str, k: int, counted: str = "*"
) -> DataFrame:
    counts = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count(counted).alias(count_alias))
    )
    return sort_ranking(counts).limit(k)


def explode_hashtags(flat_posts: DataFrame) -> DataFrame:
    """Explode hashtags into ``ht``, one row per occurrence. Case is preserved and null tags are dropped."""
    return flat_posts.withColumn("ht", explode("hashtags.text")).filter(
        col("ht").isNotNull()
    )


def extract_client(clean_posts: DataFrame) -> DataFrame:
    """Extract each post's client application as ``source`` (with the leading ``>``) and ``client`` (without)."""
    return clean_posts.select(
        "id",
        "screen_name",
        extract_client_name("source").alias("source"),
        extract_client_name("source", keep_marker=False).alias("client"),
    )


def top_hashtags(clean_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the most used hashtags. A tag that appears twice in a post counts twice."""
    return _most_frequent(explode_hashtags(clean_posts), "ht", "countht", k)


def top_locations(clean_posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the raw profile locations with the most posts."""
    return _most_frequent(clean_posts, "location", "cnt", k)


def top_authors(clean_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the authors with the most posts, counting only posts with a non-null id."""
    return _most_frequent(clean_posts, "screen_name", "cnt_id", k, counted="id")


def top_clients(
    clean_posts: DataFrame, k: int = 3, keep_marker: bool = True
) -> DataFrame:
    """Return the clients with the most posts. Sources that are not HTML anchors count under an empty name."""
    return _most_frequent(
        clean_posts.select(extract_client_name("source", keep_marker).alias("source")),
        "source",
        "cnt_source",
        k,
    )


def client_share(clients: DataFrame) -> DataFrame:
    """Add each client's percentage of the total posts across the ``k`` rows of :func:`top_clients`."""
    total = clients.agg(F.sum("cnt_source")).scalar()
    return clients.withColumn("pct", percent(col("cnt_source"), total))


def most_followed(
    clean_posts: DataFrame, k: int = 10, per_author: bool = False
) -> DataFrame:
    """Return the top posts by follower count. With ``per_author``, keep only each author's maximum."""
    follower_counts = clean_posts.select("screen_name", "followers_count")
    if per_author:
        with_author = follower_counts.filter(col("screen_name").isNotNull())
        follower_counts = with_author.groupBy("screen_name").agg(
            F.max("followers_count").alias("followers_count")
        )
    return sort_ranking(follower_counts).limit(k)


def most_retweeted(clean_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the authors with the most captured retweets. The platform's own retweet count is not used."""
    return _most_frequent(
        clean_posts.select("retweeted_status.user.screen_name"),
        "screen_name",
        "cnt_screen_name",
        k,
    )


def most_retweeted_posts(clean_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the posts with the most distinct retweeters; ``reach`` sums each retweeter's maximum follower count."""
    retweets = clean_posts.select(
        col("retweeted_status.user.screen_name").alias("original_author"),
        col("retweeted_status.text").alias("original_text"),
        "screen_name",
        "followers_count",
    )
    key_cols = ["original_author", "original_text"]
    return (
        retweets.dropna(subset=[*key_cols, "screen_name"])
        .groupBy(*key_cols, "screen_name")
        .agg(count("*").alias("n_retweets"), F.max("followers_count").alias("reach"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_retweeters"),
            F.sum("n_retweets").alias("n_retweets"),
            F.sum("reach").alias("reach"),
        )
        .orderBy(desc("n_retweeters"), *key_cols)
        .limit(k)
    )


def top_authors_per_quarter_hour(clean_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the most active authors in each clock-aligned 15-minute window."""
    window_start = period_start(
        period_index(col("created"), QUARTER_HOUR), QUARTER_HOUR
    )
    counts = (
        filter_dated_posts(
            clean_posts.filter(col("id").isNotNull() & col("screen_name").isNotNull())
        )
        .groupBy(window_start.alias("window_start"), "screen_name")
        .agg(count("*").alias("cnt_id"))
    )
    ranked = top_per_group(counts, ["window_start"], [desc("cnt_id"), "screen_name"], k)
    return ranked.select("window_start", "rank", "screen_name", "cnt_id")


def shared_link_hosts(clean_posts: DataFrame) -> DataFrame:
    """Count links, distinct URLs and distinct authors for each linked host."""
    links = clean_posts.select("screen_name", explode("urls.expanded_url").alias("url"))
    return (
        links.withColumn("host", extract_url_host("url"))
        .filter(col("host") != "")
        .groupBy("host")
        .agg(
            count("*").alias("n_links"),
            count_distinct("url").alias("n_urls"),
            count_distinct("screen_name").alias("n_authors"),
        )
    )
