"""Machine learning jobs that train models on the posts.

The classifiers save their model to ``output_dir/model`` and their holdout metrics to ``output_dir/metrics``.
"""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs.inputs import (
    resolve_output_dir,
    read_flat,
    read_lexicon,
    read_scored,
)
from postlytics.learning import polarity, segments, spam_filter, topics, word_ratings
from postlytics.plans.scratch import materialize
from postlytics.sources.tables import read_table


def learn_post_polarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a polarity model on manual labels and classify every post, including those the lexicon cannot score."""
    job_dir = resolve_output_dir(spark, output_dir, "polarity-model")
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    lexicon = read_lexicon(spark, data_dir)
    polarity.train(posts, labels, lexicon, f"{job_dir}/model")
    predictions = materialize(
        polarity.predict(posts, lexicon, f"{job_dir}/model"), "polarities"
    )
    polarity.evaluate(predictions, labels).write.json(f"{job_dir}/metrics", "overwrite")
    return predictions


def learn_spam_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a spam classifier on manual labels and score every post, as a replacement for the four fixed rules."""
    job_dir = resolve_output_dir(spark, output_dir, "spam-model")
    labels = read_table(spark, data_dir, "post_labels")
    features = materialize(
        spam_filter.extract_post_features(read_flat(spark, data_dir)), "post-measures"
    )
    spam_filter.train(features, labels, f"{job_dir}/model")
    scores = spam_filter.predict(features, f"{job_dir}/model")
    spam_filter.evaluate(scores, labels).write.json(f"{job_dir}/metrics", "overwrite")
    return scores


def learn_word_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn an event-specific lexicon, including slang, from manual labels and write it as TSV files."""
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    ratings = word_ratings.learn_word_ratings(
        posts, labels, read_lexicon(spark, data_dir)
    )
    word_ratings.write_word_ratings(
        ratings, f"{resolve_output_dir(spark, output_dir, 'word-ratings')}/word_ratings"
    )
    return ratings


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by account size and activity, such as casual fans, broadcasters and bots."""
    return segments.author_segments(read_flat(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics beyond hashtags from the clean posts, with each topic's top terms, volume and sentiment."""
    return topics.post_topics(read_scored(spark, data_dir))
