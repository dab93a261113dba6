"""Filter posts by the phrases tracked by the stream capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    forall,
    length,
    lit,
    struct,
    transform,
)

from postlytics.functions.scores import pooled_mean_rating
from postlytics.functions.text import split_into_words
from postlytics.functions.times import utc_date
from postlytics.operators.cleaning import filter_dated_posts
from postlytics.plans.lookup import WordLookup
from postlytics.plans.shapes import with_column_once


class PhraseMatcher:
    """Match phrases whose words all appear in a post's ``text``, ignoring order and case.

    Each phrase is indexed by its longest word and is checked only against posts that contain that word,
    so the cost per post does not grow with the number of phrases. Phrases with no words never match.
    """

    def __init__(self, phrases: DataFrame):
        tokenized = phrases.select(
            "phrase", split_into_words("phrase").alias("words")
        ).filter(array_size("words") > 0)
        longest = array_max(
            transform("words", lambda word: struct(length(word), word.alias("word")))
        )
        by_longest_word = tokenized.groupBy(longest["word"].alias("word"))
        self.lookup = WordLookup(
            by_longest_word.agg(collect_set(struct("phrase", "words")).alias("entry"))
        )

    def with_phrases(self, posts: DataFrame) -> DataFrame:
        """Add a ``phrases`` column with each post's distinct matching phrases, in their original form."""
        matched = array_distinct(
            F.filter(flatten(array_compact("_entries")), _matches_all_words)["phrase"]
        )
        return self._with_candidates(posts).select(
            *posts.columns, matched.alias("phrases")
        )

    def keep_matching(self, posts: DataFrame) -> DataFrame:
        """Return the posts that match at least one phrase, without duplicating or modifying rows."""
        has_match = exists(
            "_entries", lambda candidates: exists(candidates, _matches_all_words)
        )
        flagged = with_column_once(self._with_candidates(posts), "_matches", has_match)
        return flagged.filter("_matches").select(posts.columns)

    def _with_candidates(self, posts: DataFrame) -> DataFrame:
        tokenized = posts.withColumn(
            "_words", split_into_words(coalesce("text", lit("")))
        )
        return self.lookup.attach(tokenized, col("_words"), "_entries")


def _matches_all_words(candidate: Column) -> Column:
    return forall(candidate["words"], lambda word: array_contains("_words", word))


def filter_by_keywords(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Keep the posts that match any of the phrases."""
    return PhraseMatcher(phrases).keep_matching(posts)


def tracked_phrase_daily(scored_posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Compute each phrase's post count, share of all posts and pooled rating per UTC day.

    Every post is also counted under a null phrase, which gives the daily total in the same pass.
    """
    counts = (
        PhraseMatcher(phrases)
        .with_phrases(filter_dated_posts(scored_posts))
        .withColumn("phrase", explode(array_append("phrases", None)))
        .groupBy("phrase", utc_date(col("created")).alias("day"))
        .agg(count("*").alias("n_posts"), pooled_mean_rating())
    )
    day_total = F.max("n_posts").over(Window.partitionBy("day"))
    shares = counts.select(
        "phrase",
        "day",
        "n_posts",
        (col("n_posts") / day_total).alias("share"),
        "rating",
    )
    return shares.filter(col("phrase").isNotNull())
