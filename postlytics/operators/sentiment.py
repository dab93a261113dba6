"""Sentiment of posts, authors and locations.

The means are intentionally weighted differently at each level. An author's rating pools all their
matched words. A location's rating averages author ratings weighted by post count. A country's rating,
in :mod:`postlytics.operators.countries`, averages its distinct locations.

``scored_posts`` refers to clean posts scored by :func:`~postlytics.operators.scoring.score_posts`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    try_divide,
    when,
)

from postlytics.functions.scores import (
    POLARITIES,
    mean_rating,
    percent,
    polarity,
    pooled_mean_rating,
    score_aggregates,
)
from postlytics.operators.scoring import score_phrases
from postlytics.plans.joins import fits_broadcast_expr, left_join_skewed
from postlytics.plans.scratch import materialize, materialize_with_metrics


def post_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Return each post's match count, mean rating and polarity. Rows with the same id are not merged."""
    return scored_posts.select(
        "id",
        "screen_name",
        "n_matches",
        mean_rating(),
        polarity(mean_rating()).alias("polarity"),
    )


def author_sentiment(rated_words: DataFrame) -> DataFrame:
    """Compute each author's mean word rating, sorted descending. Null authors are grouped into one row."""
    return (
        rated_words.groupBy("screen_name")
        .agg(avg("rating").alias("rating"))
        .orderBy(desc("rating"))
    )


def author_ratings(scored_posts: DataFrame) -> DataFrame:
    """Compute each author's ``n_posts`` and pooled ``rating``, which is null if no words match."""
    return scored_posts.groupBy("screen_name").agg(
        count("*").alias("n_posts"), pooled_mean_rating()
    )


def phrase_aware_sentiment(clean_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute hits and mean rating per non-null author using :func:`~postlytics.operators.scoring.score_phrases`."""
    return (
        score_phrases(
            clean_posts.filter(col("screen_name").isNotNull()).select(
                "screen_name", "text"
            ),
            lexicon,
        )
        .filter(col("n_hits") > 0)
        .groupBy("screen_name")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            (F.sum("total_rating") / F.sum("n_hits")).alias("rating"),
        )
    )


def attach_author_sentiment(df: DataFrame, authors: DataFrame) -> DataFrame:
    """Left-join the author's ``rating`` from :func:`author_ratings` to each row; null for a null author."""
    return left_join_skewed(
        df, materialize(authors, "author-ratings"), "screen_name", weight="n_posts"
    )


def author_location_totals(scored_posts: DataFrame) -> DataFrame:
    """Aggregate ``n_posts`` and scores by author and location, which is enough to derive location ratings."""
    return scored_posts.groupBy("screen_name", "location").agg(
        count("*").alias("n_posts"), *score_aggregates()
    )


def author_ratings_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up :func:`author_location_totals` to the same result as :func:`author_ratings`."""
    return totals.groupBy("screen_name").agg(
        F.sum("n_posts").alias("n_posts"), pooled_mean_rating()
    )


def location_ratings(
    activity: DataFrame, authors: DataFrame, broadcast_authors: bool = False
) -> DataFrame:
    """Average author ratings per location, weighted by post count; null if none of its authors is rated.

    ``activity`` holds ``n_posts`` per ``screen_name`` and ``location``, and ``authors`` has the schema of
    :func:`author_ratings`. Set ``broadcast_authors`` only after checking that ``authors`` fits in a broadcast.
    """
    activity = activity.filter(col("location").isNotNull()).select(
        "screen_name", "location", "n_posts"
    )
    if broadcast_authors:
        rated = activity.join(broadcast(authors.drop("n_posts")), "screen_name", "left")
    else:
        rated = left_join_skewed(activity, authors, "screen_name", "n_posts")
    n_posts = col("n_posts")
    rating = col("rating")
    weighted_mean = try_divide(
        F.sum(n_posts * rating), F.sum(when(rating.isNotNull(), n_posts))
    )
    return rated.groupBy("location").agg(weighted_mean.alias("rating"))


def location_sentiment(
    scored_posts: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Compute the rating of each raw location in a single pass over the posts.

    ``keep`` filters rows by location before the join with author ratings, which are still computed from all posts.
    """
    totals = author_location_totals(scored_posts)
    totals, metrics = materialize_with_metrics(
        totals, "author-locations", small=fits_broadcast_expr(totals)
    )
    return location_ratings(
        keep(totals), author_ratings_from_totals(totals), metrics["small"]
    )


def polarity_counts(authors: DataFrame) -> DataFrame:
    """Count authors with positive, negative and zero ratings in a single row. Unrated authors are excluded."""
    return authors.agg(
        *(
            count_if(polarity(col("rating")) == label).alias(label)
            for label in POLARITIES
        )
    )


def polarity_share(counts: DataFrame) -> DataFrame:
    """Unpivot the result of :func:`polarity_counts` into three labelled rows with percentages."""
    return (
        counts.withColumn("total", sum(col(label) for label in POLARITIES))
        .unpivot("total", list(POLARITIES), "sentiment", "n")
        .select("sentiment", "n", percent(col("n"), col("total")).alias("pct"))
    )


def mention_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Compute the post count, distinct author count and pooled rating per mentioned account, excluding retweets."""
    return (
        scored_posts.filter(
            col("retweeted_status").isNull()
            & (array_size("user_mentions.screen_name") > 0)
        )
        .withColumn("mentioned", explode(array_distinct("user_mentions.screen_name")))
        .filter(col("mentioned").isNotNull())
        .groupBy("mentioned")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("screen_name").alias("n_authors"),
            pooled_mean_rating(),
        )
    )
