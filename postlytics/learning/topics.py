"""Topic extraction by community detection on a graph of words that co-occur more often than chance.

Posts are too short for topic models that estimate a mixture per document. Aggregating word pairs across all
posts needs no such estimate, no random initialization and no predefined number of topics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from postlytics.functions.scores import pooled_mean_rating, score_aggregates
from postlytics.functions.text import split_into_words
from postlytics.graphs.communities import communities
from postlytics.plans.joins import force_shuffle_join
from postlytics.plans.lookup import WordLookup
from postlytics.plans.scratch import materialize, materialize_with_metrics
from postlytics.plans.shapes import top_per_group

# Thresholds for treating two words as associated: co-occurrence count, lift (observed / expected)
# and log-likelihood ratio against independence.
MIN_MEETINGS, MIN_LIFT, MIN_EVIDENCE = 3, 3, 10
# Smaller communities are fixed phrases or names, and are dropped unless no larger community exists.
MIN_TOPIC_WORDS = 4

# Matches the retweet prefix, hashtags, mentions and URLs.
_MARKUP_PATTERN = r"\ART\b|[#@][\p{L}\p{N}_]+|(?i:https?://|www\.)\S+"


def post_topics(
    scored_posts: DataFrame, n_words: int = 10, window_size: int = 8
) -> DataFrame:
    """Return one row per ``topic``, named after the first of its ``top_words``, by descending post count.

    Each post is assigned to the topic with the highest weighted vote from its words, or to the null topic if none
    match. ``n_posts`` and ``share`` give a topic's volume, and ``rating`` is the mean over its posts' lexicon matches.
    Posts are deduplicated by their words for topic detection, so a viral post does not form its own topic.
    Two words co-occur if they are at most ``window_size`` distinct words apart, so cost is linear in text length.
    """
    distinct_words = array_distinct(
        split_into_words(regexp_replace("text", _MARKUP_PATTERN, " "))
    )
    texts, metrics = materialize_with_metrics(
        scored_posts.groupBy(distinct_words.alias("words")).agg(
            count("*").alias("n_posts"), *score_aggregates()
        ),
        "texts",
        n_posts=F.sum("n_posts"),
    )
    vocabulary = _topic_words(
        materialize(_word_associations(texts, window_size), "associations")
    )

    lookup = WordLookup(
        vocabulary.select("word", struct("topic", "loyalty").alias("entry"))
    )
    topic_stats = (
        lookup.attach(texts, col("words"), "votes")
        .groupBy(_top_voted_topic(col("votes")).alias("topic"))
        .agg(F.sum("n_posts").alias("n_posts"), pooled_mean_rating())
    )
    words_by_rank = sort_array(collect_list(struct("rank", "word")))["word"]
    top_words = top_per_group(
        vocabulary, ["topic"], [desc("strength"), "word"], n_words
    )
    top_word_lists = top_words.groupBy("topic").agg(words_by_rank.alias("leaders"))
    summary_df = topic_stats.join(
        force_shuffle_join(top_word_lists), "topic", "left"
    ).select(
        get("leaders", 0).alias("topic"),
        array_join("leaders", " ").alias("top_words"),
        "n_posts",
        (col("n_posts") / lit(metrics["n_posts"])).alias("share"),
        "rating",
    )
    return summary_df.orderBy(desc("n_posts"), "topic")


def _word_associations(texts: DataFrame, window_size: int) -> DataFrame:
    """Return associated pairs (``src``, ``dst``) with their co-occurrence count (``weight``) and per-word totals."""
    position = col("position")
    weight = col("weight")
    tokens_df = texts.select("words", posexplode("words").alias("position", "word"))
    n_pairs = least(position, lit(window_size)) + least(
        array_size("words") - position - 1, lit(window_size)
    )
    word_totals = (
        tokens_df.groupBy("word")
        .agg(F.sum(n_pairs).alias("n"))
        .filter(col("n") >= MIN_MEETINGS)
    )
    word_totals, metrics = materialize_with_metrics(
        word_totals, "word-totals", n=F.sum("n")
    )
    n_cooccurrences = metrics["n"] or 1
    pairs = (
        tokens_df.select(
            "word", explode(F.slice("words", position + 2, window_size)).alias("other")
        )
        .groupBy(
            least("word", "other").alias("src"), greatest("word", "other").alias("dst")
        )
        .agg(count("*").alias("weight"))
        .filter(weight >= MIN_MEETINGS)
    )
    expected_count = col("src_total") / n_cooccurrences * col("dst_total")
    log_likelihood_ratio = (
        weight * log(weight / expected_count) - weight + expected_count
    )
    return (
        pairs.join(force_shuffle_join(word_totals.toDF("src", "src_total")), "src")
        .join(force_shuffle_join(word_totals.toDF("dst", "dst_total")), "dst")
        .filter(
            (weight >= MIN_LIFT * expected_count)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
    )


def _topic_words(associations: DataFrame) -> DataFrame:
    """Assign each ``word`` to a ``topic`` by community detection.

    ``strength`` is the word's within-topic co-occurrence count, and ``loyalty`` is that count divided by its total.
    """
    membership = materialize(
        communities(associations.select("src", "dst", "weight")), "word-communities"
    )
    edges_with_topic = associations.join(
        force_shuffle_join(membership.toDF("src", "topic")), "src"
    )
    intra_topic_edges = edges_with_topic.join(
        force_shuffle_join(membership.toDF("dst", "topic")), ["dst", "topic"]
    )
    endpoints = (
        struct(col(side).alias("word"), col(f"{side}_total").alias("total"))
        for side in ("src", "dst")
    )
    word_scores = (
        intra_topic_edges.select("topic", "weight", inline(array(*endpoints)))
        .groupBy("topic", "word")
        .agg(
            F.sum("weight").alias("strength"),
            (F.sum("weight") / F.max("total")).alias("loyalty"),
        )
    )
    topic_sizes = membership.groupBy(col("community").alias("topic")).count()
    topic_sizes, metrics = materialize_with_metrics(
        topic_sizes, "topic-sizes", size=F.max("count")
    )
    topics = topic_sizes.filter(
        col("count") >= min(MIN_TOPIC_WORDS, metrics["size"] or 0)
    )
    return materialize(
        word_scores.join(force_shuffle_join(topics), "topic", "left_semi"),
        "topic-words",
    )


def _top_voted_topic(votes: Column) -> Column:
    """Return the ``topic`` with the highest total ``loyalty``, in a single pass over the sorted non-null votes."""

    def make_topic_score(total: Column, topic: Column) -> Column:
        return struct(total.alias("total"), topic.alias("topic"))

    def merge_vote(acc: Column, vote: Column) -> Column:
        running_total = when(
            acc["current"]["topic"] == vote["topic"], acc["current"]["total"]
        ).otherwise(0.0)
        current = make_topic_score(running_total + vote["loyalty"], vote["topic"])
        return struct(
            current.alias("current"), greatest(current, acc["best"]).alias("best")
        )

    zero_score = make_topic_score(lit(0.0), lit(None).cast("string"))
    initial_acc = struct(zero_score.alias("current"), zero_score.alias("best"))
    return aggregate(sort_array(array_compact(votes)), initial_acc, merge_vote)["best"][
        "topic"
    ]
