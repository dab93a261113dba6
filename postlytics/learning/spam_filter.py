"""Spam classifier: logistic regression on account and post structure features, trained on manual labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    greatest,
    length,
    lit,
    log1p,
    struct,
    when,
)

from postlytics.functions.text import has_ascii_letter_or_digit
from postlytics.operators.cleaning import DEFAULT_RULES
from postlytics.plans.scratch import materialize_with_metrics, scratch_scope
from postlytics.plans.shapes import with_column_once

THRESHOLD = 0.5
# L2 regularization strength relative to the summed log loss, so its effect shrinks as the training set grows.
L2_PENALTY = 3.0


def _feature_columns() -> dict[str, Column]:
    counts = {
        "statuses": F.col("statuses_count"),
        "friends": F.col("friends_count"),
        "followers": F.col("followers_count"),
        "retweets": F.col("retweet_count"),
        "characters": length("text"),
        "hashtags": array_size("hashtags"),
        "links": array_size("urls"),
        "mentions": array_size("user_mentions.screen_name"),
    }
    flags = {
        "verified": F.col("verified"),
        "retweet": F.col("retweeted_status.user.screen_name").isNotNull(),
        "located": has_ascii_letter_or_digit("location"),
        **{
            f"passes_{rule}": condition
            for rule, condition in DEFAULT_RULES.conditions().items()
        },
    }
    return {
        **{
            f"log_{name}": log1p(greatest(count, lit(0)))
            for name, count in counts.items()
        },
        **{name: when(flag, 1.0).otherwise(0.0) for name, flag in flags.items()},
    }


def extract_post_features(flat_posts: DataFrame) -> DataFrame:
    """Return one row of non-null numeric features per post ``id``, deduplicating deterministically."""
    feature_struct = struct(
        *(col.alias(name) for name, col in _feature_columns().items())
    )
    features_df = with_column_once(
        flat_posts.filter(F.col("id").isNotNull()), "measures", feature_struct
    )
    return (
        features_df.groupBy("id")
        .agg(F.min("measures").alias("measures"))
        .select("id", "measures.*")
    )


def _with_feature_vector(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )


def train(features_df: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Fit and save a model on the :func:`extract_post_features` rows labelled in the ``train`` fold."""
    # Smooth the class priors with one all-zero example per class, so that neither class has zero probability.
    smoothing_df = features_df.sparkSession.range(0, 2, 1, 1).toDF("label")
    train_df = (
        _join_labels(features_df, labels, "train")
        .unionByName(smoothing_df, allowMissingColumns=True)
        .fillna(0)
    )
    with scratch_scope():
        train_df, metrics = materialize_with_metrics(
            train_df, "spam-examples", n=F.count("*")
        )
        classifier = LogisticRegression(
            regParam=L2_PENALTY / metrics["n"], maxIter=50, tol=1e-4
        )
        classifier.fit(_with_feature_vector(train_df)).write().overwrite().save(
            model_dir
        )


def predict(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Score each post with the saved model, returning a ``spam_score`` between 0 and 1 and an ``is_spam`` flag."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _with_feature_vector(features_df)
    )
    scores = predictions.select(
        "id", vector_to_array(F.col("probability"))[1].alias("spam_score")
    )
    return scores.withColumn("is_spam", F.col("spam_score") >= THRESHOLD)


def evaluate(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the labelled post count and ROC AUC for the ``test`` fold.

    ``area_under_roc`` is null unless the fold contains both classes.
    """
    with scratch_scope():
        test_df, metrics = materialize_with_metrics(
            _join_labels(scores, labels, "test"),
            "spam-test",
            n=F.count("*"),
            mixed=F.min("label") < F.max("label"),
        )
        auc = (
            BinaryClassificationEvaluator(rawPredictionCol="spam_score").evaluate(
                test_df
            )
            if metrics["mixed"]
            else None
        )
    result_cols = (
        lit(metrics["n"]).cast("long").alias("n_posts"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    return scores.sparkSession.range(0, 1, 1, 1).select(*result_cols)


def _join_labels(posts: DataFrame, labels: DataFrame, fold: str) -> DataFrame:
    fold_labels = labels.filter((F.col("fold") == fold) & F.col("spam").isNotNull())
    return posts.join(
        fold_labels.select(
            F.col("post_id").alias("id"), F.col("spam").cast("long").alias("label")
        ),
        "id",
    )
