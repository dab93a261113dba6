"""Polarity classifier for posts: logistic regression on words and lexicon scores, trained on manual labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    element_at,
    greatest,
    least,
    lit,
    signum,
)

from postlytics.functions.scores import POLARITIES
from postlytics.functions.text import split_into_words
from postlytics.operators.labels import join_labels_with_text, deduplicate_post_texts
from postlytics.operators.scoring import score_phrases
from postlytics.plans.scratch import materialize_with_metrics, scratch_scope

# L2 regularization strength relative to the summed log loss, so its effect shrinks as the training set grows.
L2_PENALTY = 3.0


def train(
    posts: DataFrame,
    labels: DataFrame,
    lexicon: DataFrame,
    model_dir: str,
    n_features: int = 1 << 16,
) -> None:
    """Fit a model on the ``train`` fold and save it to ``model_dir``.

    Terms are hashed into ``n_features`` buckets, so every word contributes and the model size stays fixed.
    """
    train_labels = labels.filter(
        (col("fold") == "train") & col("polarity").isin(*POLARITIES)
    )
    label = array_position(lit(list(POLARITIES)), col("polarity")) - 1
    train_df = _with_terms(join_labels_with_text(posts, train_labels), lexicon).select(
        label.alias("label"), "terms"
    )
    # Smooth the class priors with one empty example per class, so that no class has zero probability.
    smoothing_df = posts.sparkSession.range(0, len(POLARITIES), 1, 1).select(
        "id", lit(["sign=0"])
    )
    with scratch_scope():
        train_df, metrics = materialize_with_metrics(
            train_df.union(smoothing_df), "polarity-examples", n=count("*")
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
        )
        classifier = LogisticRegression(
            family="multinomial",
            regParam=L2_PENALTY / metrics["n"],
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        Pipeline(stages=[hashing_tf, classifier]).fit(
            train_df
        ).write().overwrite().save(model_dir)


def predict(posts: DataFrame, lexicon: DataFrame, model_dir: str) -> DataFrame:
    """Return the ``predicted`` polarity and its probability (``confidence``) for each post ``id`` with text."""
    scored_df = PipelineModel.load(model_dir).transform(
        _with_terms(deduplicate_post_texts(posts), lexicon)
    )
    max_prob = array_max("chances")
    predicted = element_at(
        lit(list(POLARITIES)), array_position("chances", max_prob).cast("int")
    )
    probabilities_df = scored_df.select(
        "id", vector_to_array(col("probability")).alias("chances")
    )
    return probabilities_df.select(
        "id", predicted.alias("predicted"), max_prob.alias("confidence")
    )


def evaluate(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the labelled post count and ``accuracy`` for the ``test`` fold."""
    test_labels = labels.filter((col("fold") == "test") & col("polarity").isNotNull())
    is_correct = (col("predicted") == col("polarity")).cast("int")
    test_df = predictions.join(test_labels, col("id") == col("post_id"))
    return test_df.agg(count("*").alias("n_posts"), avg(is_correct).alias("accuracy"))


def _with_terms(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``terms``: the words plus two synthetic tokens encoding the clipped lexicon score and its sign."""
    score = F.round(greatest(least(col("total_rating"), lit(6)), lit(-6))).cast("int")
    score_tokens = array(
        concat(lit("total="), score), concat(lit("sign="), signum(score).cast("int"))
    )
    return score_phrases(texts, lexicon).withColumn(
        "terms", concat(split_into_words("text"), score_tokens)
    )
