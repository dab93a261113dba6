"""Diagnostics for tuning the spam rules and detecting spam that they miss."""

from collections.abc import Sequence
from dataclasses import asdict, fields
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from postlytics.functions.text import normalize_message
from postlytics.operators.cleaning import SpamRules, follow_ratio, is_clean
from postlytics.plans.joins import fits_broadcast
from postlytics.plans.shapes import with_column_once

DEFAULT_GRID = tuple(
    SpamRules(*thresholds)
    for thresholds in product((10, 50, 200), (0.001, 0.01, 0.1), (10, 20), (5, 10))
)


def spam_threshold_sweep(
    flat_posts: DataFrame, labels: DataFrame, grid: Sequence[SpamRules] = DEFAULT_GRID
) -> DataFrame:
    """For each rule set in ``grid``, count the retained posts and build a confusion matrix against the labels.

    Each post is reduced to one flag per distinct threshold in the grid. Posts are counted by those flags
    and their label, and the grid is evaluated on this small aggregate instead of on every post.
    """
    flags: dict[tuple[str, float], Column] = {}
    for rules in grid:
        flags.update(
            zip(asdict(rules).items(), rules.conditions().values(), strict=True)
        )
    flag_cols = {threshold: f"passes_{index}" for index, threshold in enumerate(flags)}
    posts = flat_posts.select(
        col("id").alias("post_id"),
        *(
            coalesce(condition, lit(False)).alias(flag_cols[threshold])
            for threshold, condition in flags.items()
        ),
        lit(1).alias("n"),
    )

    spam_labels = labels.filter(col("spam").isNotNull()).select("post_id", "spam")
    if fits_broadcast(spam_labels):
        spam_labels = broadcast(spam_labels)
    else:
        # Pre-aggregate so that duplicate posts and null ids do not skew the join.
        posts = posts.groupBy("post_id", *flag_cols.values()).agg(F.sum("n").alias("n"))
    counts = (
        posts.join(spam_labels, "post_id", "left")
        .groupBy("spam", *flag_cols.values())
        .agg(F.sum("n").alias("n"))
    )
    # Add a zero-count row so that every rule set appears in the output even if there are no posts.
    counts = counts.unionByName(
        flat_posts.sparkSession.range(0, 1, 1, 1).toDF("n"), allowMissingColumns=True
    )

    def evaluate_rules(rules: SpamRules) -> Column:
        thresholds = asdict(rules).items()
        passes_rules = least(*(flag_cols[threshold] for threshold in thresholds))
        return struct(
            *(lit(value).alias(name) for name, value in thresholds),
            passes_rules.alias("kept"),
        )

    def count_posts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    passes_rules = col("kept")
    is_spam = col("spam")
    return (
        counts.select(
            "spam", "n", inline(array(*map(evaluate_rules, dict.fromkeys(grid))))
        )
        .groupBy(*(field.name for field in fields(SpamRules)))
        .agg(
            count_posts_if(passes_rules).alias("n_kept"),
            count_posts_if(is_spam & ~passes_rules).alias("spam_dropped"),
            count_posts_if(is_spam & passes_rules).alias("spam_kept"),
            count_posts_if(~is_spam & ~passes_rules).alias("genuine_dropped"),
            count_posts_if(~is_spam & passes_rules).alias("genuine_kept"),
        )
    )


def spam_campaigns(
    flat_posts: DataFrame, min_authors: int = 3, min_length: int = 20
) -> DataFrame:
    """Find messages longer than ``min_length`` posted by at least ``min_authors`` accounts, excluding retweets.

    ``n_clean`` counts the campaign's posts that pass the cleaning rules.
    """
    originals = flat_posts.filter(
        col("retweeted_status").isNull() & col("screen_name").isNotNull()
    )
    return (
        with_column_once(originals, "message", normalize_message("text"))
        .filter(length("message") > min_length)
        .groupBy("message")
        .agg(
            count_distinct("screen_name").alias("n_authors"),
            count("*").alias("n_posts"),
            count_if(is_clean()).alias("n_clean"),
        )
        .filter(col("n_authors") >= min_authors)
    )


def profile_quantiles(
    flat_posts: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute percentiles of the measures used by the spam rules, with a rank error of about ``1 / accuracy``."""
    measures = {
        "statuses_count": col("statuses_count"),
        "followers_count": col("followers_count"),
        "friends_count": col("friends_count"),
        "follow_ratio": follow_ratio(),
        "text_length": length("text"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize(name: str, column: Column) -> Column:
        quantiles = percentile_approx(column.cast("double"), probabilities, accuracy)
        return struct(
            lit(name).alias("measure"),
            count(column).alias("n_values"),
            quantiles.alias("values"),
        )

    return (
        flat_posts.agg(
            array(
                *(summarize(name, column) for name, column in measures.items())
            ).alias("summaries")
        )
        .select(inline("summaries"))
        .select("measure", "n_values", posexplode("values").alias("position", "value"))
        .select(
            "measure",
            get(lit(list(percentiles)), "position").alias("percentile"),
            "n_values",
            "value",
        )
    )
