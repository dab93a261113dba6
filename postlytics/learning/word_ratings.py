"""Learn a sentiment lexicon from manual labels by ridge regression of post polarity on words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    var_pop,
)

from postlytics.functions.text import tokens
from postlytics.operators.labels import join_labels_with_text
from postlytics.plans.joins import fits_broadcast_expr
from postlytics.plans.scratch import IterationState, materialize_with_metrics
from postlytics.sources.reports import write_csv

TARGETS = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}


def learn_word_ratings(
    posts: DataFrame,
    labels: DataFrame,
    lexicon: DataFrame,
    min_posts: int = 5,
    l2_penalty: float = 5.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return a ``weight`` and an ``in_lexicon`` flag for each word in at least ``min_posts`` training posts.

    A post's prediction is an intercept plus the weights of its distinct words. The loss is the sum of squared
    errors against ``TARGETS``, plus ``l2_penalty`` times the sum of squared weights. The final loss is guaranteed
    to be within a relative ``tolerance`` of the minimum.
    """
    if l2_penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and max_gap must be positive")
    train_labels = labels.filter(
        (col("fold") == "train") & col("polarity").isin(*TARGETS)
    )
    target = create_map(*(lit(item) for pair in TARGETS.items() for item in pair))[
        col("polarity")
    ]
    distinct_words = array_remove(array_distinct(tokens("text")), "")
    train_df = join_labels_with_text(posts, train_labels).select(
        distinct_words.alias("words"), target.alias("target")
    )
    lexicon_words = lexicon.select("word", lit(True).alias("in_lexicon")).distinct()
    weights = _fit_ridge(train_df, min_posts, l2_penalty, tolerance).join(
        lexicon_words, "word", "left"
    )
    return weights.fillna({"in_lexicon": False}).select(
        "word", "n_posts", "in_lexicon", "weight"
    )


def write_word_ratings(ratings: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with words and weights as TSV. Words containing a tab or line break are quoted."""
    write_csv(ratings.select("word", "weight"), output_dir, separator="\t")


def _fit_ridge(
    train_df: DataFrame, min_posts: int, penalty: float, max_gap: float
) -> DataFrame:
    """Solve the centred normal equations by preconditioned conjugate gradients, with one row per word.

    Only scalar aggregates are collected to the driver. The optimality gap is bounded by the squared residual norm
    divided by the penalty.
    """
    train_df, stats = materialize_with_metrics(
        train_df.withColumn("example", monotonically_increasing_id()),
        "word-examples",
        n=count("*"),
        mean=avg("target"),
        variance=var_pop("target"),
    )
    n_examples = max(stats["n"], 1)
    tokens_df = train_df.select("example", "target", explode("words").alias("word"))
    n_posts, weight, residual, direction = map(
        col, ("n_posts", "weight", "residual", "direction")
    )
    preconditioned_residual = residual / (
        n_posts * (1 - n_posts / n_examples) + penalty
    )
    words_df = (
        tokens_df.groupBy("word")
        .agg(
            count("*").alias("n_posts"),
            F.sum(col("target") - (stats["mean"] or 0.0)).alias("goal"),
        )
        .filter(n_posts >= min_posts)
        .withColumns(
            {"residual": col("goal"), "weight": lit(0.0), "direction": lit(0.0)}
        )
    )
    state = IterationState("word-weights")
    prev_rho = None
    mean_prediction = 0.0
    while True:
        words_df, metrics = state.save(
            words_df,
            explained=F.sum(weight * (col("goal") + residual)),
            gap=F.sum(residual * residual) / penalty,
            alignment=F.sum(residual * preconditioned_residual),
            mean_scaled=F.sum(n_posts * preconditioned_residual) / n_examples,
            small=fits_broadcast_expr(words_df),
        )
        gap = metrics["gap"]
        if not gap or gap <= max_gap * (
            n_examples * stats["variance"] - metrics["explained"] - gap
        ):
            return words_df
        beta = metrics["alignment"] / prev_rho if prev_rho else 0.0
        prev_rho = metrics["alignment"]
        mean_prediction = metrics["mean_scaled"] + beta * mean_prediction
        words_df = words_df.withColumn(
            "direction", preconditioned_residual + beta * direction
        )
        directions_df = words_df.select("word", "direction")
        gram_product_df = (
            tokens_df.join(
                broadcast(directions_df) if metrics["small"] else directions_df, "word"
            )
            .groupBy("example")
            .agg(
                (F.sum(direction) - mean_prediction).alias("prediction"),
                collect_list("word").alias("words"),
            )
            .select("prediction", explode("words").alias("word"))
            .groupBy("word")
            .agg(F.sum("prediction").alias("response"))
        )
        matvec = col("response") + penalty * direction
        words_df, step_metrics = state.save(
            words_df.join(gram_product_df, "word"), curvature=F.sum(direction * matvec)
        )
        step = metrics["alignment"] / step_metrics["curvature"]
        words_df = words_df.withColumns(
            {"weight": weight + step * direction, "residual": residual - step * matvec}
        )
        words_df = words_df.drop("response")
