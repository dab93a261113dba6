"""Evaluate lexicon coverage and accuracy, and the impact of a new lexicon version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, try_divide

from postlytics.functions.scores import mean_rating, polarity
from postlytics.functions.text import tokens
from postlytics.operators.labels import join_labels_with_text
from postlytics.operators.scoring import TokenScoreAggregator, score_posts, word_scores
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize_with_metrics


def word_contributions(clean_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each rated word's match count, author count, total rating and ``share`` of all absolute totals."""
    scores = word_scores(lexicon)
    usage = (
        clean_posts.select("screen_name", explode(tokens("text")).alias("word"))
        .join(broadcast_if_small(scores.select("word")), "word", "left_semi")
        .groupBy("word")
        .agg(
            count("*").alias("n_uses"), count_distinct("screen_name").alias("n_authors")
        )
    )
    totals = (
        scores.join(usage, "word", "left")
        .fillna(0, ["n_uses", "n_authors"])
        .withColumns(
            {name: col(name) * col("n_uses") for name in ("n_matches", "total_rating")}
        )
        .select("word", "n_matches", "n_authors", "total_rating")
    )
    weight = F.abs("total_rating")
    totals, metrics = materialize_with_metrics(
        totals, "word-totals", weight=F.sum(weight)
    )
    return totals.withColumn("share", try_divide(weight, lit(metrics["weight"])))


def frequent_unrated_words(
    clean_posts: DataFrame, lexicon: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the unrated words that account for at least ``min_share`` of all unrated word occurrences.

    The counts are exact: Spark's partial aggregation already combines frequent words before the
    shuffle, and the lexicon is joined to distinct words instead of to every token.
    """
    counts = (
        clean_posts.select(explode(tokens("text")).alias("word"))
        .filter(col("word") != "")
        .groupBy("word")
        .agg(count("*").alias("n_uses"))
        .join(broadcast_if_small(word_scores(lexicon)), "word", "left")
        .filter(col("n_matches").isNull())
        .select("word", "n_uses")
    )
    return counts.filter(
        col("n_uses") / counts.agg(F.sum("n_uses")).scalar() >= min_share
    )


def lexicon_change_impact(
    clean_posts: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Count non-null authors by their polarity under two lexicon versions, in one pass over the posts."""

    def get_scores(lexicon: DataFrame, version: str) -> DataFrame:
        return word_scores(lexicon).toDF(
            "word", f"{version}_matches", f"{version}_total"
        )

    def polarity_expr(version: str) -> Column:
        rating = try_divide(F.sum(f"{version}_total"), F.sum(f"{version}_matches"))
        return polarity(rating).alias(f"{version}_polarity")

    scorer = TokenScoreAggregator(
        get_scores(old, "old").join(get_scores(new, "new"), "word", "full").fillna(0)
    )
    return (
        scorer(
            clean_posts.filter(col("screen_name").isNotNull()).select(
                "screen_name", "text"
            )
        )
        .groupBy("screen_name")
        .agg(polarity_expr("old"), polarity_expr("new"))
        .groupBy("old_polarity", "new_polarity")
        .agg(count("*").alias("n_authors"))
    )


def lexicon_accuracy(
    posts: DataFrame, lexicon: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the confusion matrix of hand-labelled ``polarity`` against the lexicon's ``predicted`` polarity."""
    labelled_posts = join_labels_with_text(
        posts, labels.filter(col("polarity").isNotNull())
    )
    counts = (
        score_posts(labelled_posts, lexicon)
        .groupBy("polarity", polarity(mean_rating()).alias("predicted"))
        .agg(count("*").alias("n_posts"))
    )
    return counts.withColumn(
        "share", col("n_posts") / F.sum("n_posts").over(Window.partitionBy("polarity"))
    )
