"""Compute the aggregates for all standard reports in a single pass over the posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from postlytics.functions.scores import score_aggregates
from postlytics.functions.text import extract_client_name
from postlytics.operators import sentiment
from postlytics.operators.rankings import sort_ranking
from postlytics.plans.joins import fits_broadcast_expr
from postlytics.plans.scratch import materialize_with_metrics


def _tally(scored_posts: DataFrame) -> DataFrame:
    def build_entry(
        kind: str,
        label: Column,
        location: Column | None = None,
        followers: Column | None = None,
    ) -> Column:
        values = {
            "kind": kind,
            "label": label,
            "location": location,
            "followers": followers,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    post_entries = array(
        build_entry(
            "author", col("screen_name"), col("location"), col("followers_count")
        ),
        build_entry("client", extract_client_name("source")),
        build_entry("retweeted", col("retweeted_status.user.screen_name")),
    )
    hashtag_entries = coalesce(
        transform("hashtags.text", lambda tag: build_entry("hashtag", tag)), array()
    )
    return (
        scored_posts.select(
            "id",
            "n_matches",
            "total_rating",
            inline(concat(post_entries, hashtag_entries)),
        )
        .groupBy("kind", "label", "location", "followers")
        .agg(
            count("*").alias("n_posts"), count("id").alias("n_ids"), *score_aggregates()
        )
    )


def build_standard_reports(scored_posts: DataFrame) -> dict[str, DataFrame]:
    """Build the eight standard reports, keyed by name. Posts are scanned once; only aggregates are materialized."""
    aggregates = _tally(scored_posts)
    aggregates, metrics = materialize_with_metrics(
        aggregates, "tallies", small=fits_broadcast_expr(aggregates)
    )
    if metrics["small"]:
        # Data small enough to broadcast also fits in one partition, which lets every report avoid a shuffle.
        aggregates = aggregates.coalesce(1)
    totals = aggregates.filter("kind = 'author'").withColumnRenamed(
        "label", "screen_name"
    )
    authors = sentiment.author_ratings_from_totals(totals)

    def get_top_k(
        k: int, kind: str, label_col: str = "label", count_col: str = "n_posts"
    ) -> DataFrame:
        filtered = aggregates.filter((col("kind") == kind) & col(label_col).isNotNull())
        return sort_ranking(
            filtered.groupBy(label_col).agg(F.sum(count_col).alias("n"))
        ).limit(k)

    def get_most_followed(k: int) -> DataFrame:
        top_rows = sort_ranking(
            totals.select("screen_name", "followers", "n_posts")
        ).limit(k)
        posts = top_rows.withColumn(
            "post", explode(sequence(lit(1), least("n_posts", lit(k))))
        )
        return sort_ranking(posts.select("screen_name", "followers")).limit(k)

    return {
        "top_hashtags": get_top_k(10, "hashtag"),
        "top_locations": get_top_k(5, "author", label_col="location"),
        "top_authors": get_top_k(10, "author", count_col="n_ids"),
        "top_clients": get_top_k(3, "client"),
        "most_followed": get_most_followed(10),
        "most_retweeted": get_top_k(10, "retweeted"),
        "location_sentiment": sentiment.location_ratings(
            totals, authors, metrics["small"]
        ),
        "polarity_counts": sentiment.polarity_counts(authors),
    }
