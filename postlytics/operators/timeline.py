"""Post volume and sentiment over time."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from postlytics.functions.scores import mean_rating, score_aggregates
from postlytics.functions.times import MINUTE, QUARTER_HOUR, period_index, period_start
from postlytics.operators.cleaning import filter_dated_posts
from postlytics.operators.rankings import explode_hashtags
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize, materialize_with_metrics
from postlytics.plans.shapes import first_per_group


def sentiment_timeline(scored_posts: DataFrame) -> DataFrame:
    """Compute post count, match count and rating per quarter hour from the first post to the last, filling gaps.

    ``rating_hour`` is a rolling pooled mean over a quarter hour and the three before it. Each score is
    replicated to the next three quarter hours and summed by key, which avoids an unpartitioned window.
    """
    quarter_hours, bounds = materialize_with_metrics(
        filter_dated_posts(scored_posts)
        .groupBy(period_index(col("created"), QUARTER_HOUR).alias("quarter"))
        .agg(F.count("*").alias("n_posts"), *score_aggregates()),
        "quarter-hours",
        start=coalesce(F.min("quarter"), lit(0)),
        end=coalesce(F.max("quarter") + 1, lit(0)),
    )
    lag = col("age")
    rolling_stats = (
        quarter_hours.withColumn("age", explode(sequence(lit(0), lit(3))))
        .groupBy((col("quarter") + lag).alias("quarter"))
        .agg(
            *(
                F.sum(when(lag == 0, col(name))).alias(name)
                for name in ("n_posts", "n_matches", "total_rating")
            ),
            try_divide(F.sum("total_rating"), F.sum("n_matches")).alias("rating_hour"),
        )
    )
    time_spine = scored_posts.sparkSession.range(bounds["start"], bounds["end"]).toDF(
        "quarter"
    )
    window_start = period_start(col("quarter"), QUARTER_HOUR).alias("window_start")
    return (
        time_spine.join(rolling_stats, "quarter", "left")
        .fillna(0, ["n_posts", "n_matches"])
        .select(window_start, "n_posts", "n_matches", mean_rating(), "rating_hour")
    )


def volume_spikes(
    flat_posts: DataFrame,
    min_posts: int = 3,
    factor: float = 3,
    lookback_minutes: int = 60,
) -> DataFrame:
    """Find runs of consecutive spike minutes, each with its post volume and top hashtag.

    A spike minute has at least ``min_posts`` posts and at least ``factor`` times the mean of the preceding
    ``lookback_minutes``, including empty ones. Hashtags are counted in a second pass, for spike minutes only.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    posts = filter_dated_posts(flat_posts).withColumn(
        "minute", period_index(col("created"), MINUTE)
    )
    spike_minutes = _find_spike_minutes(posts, min_posts, factor, lookback_minutes)
    # Within a run, volume grows by the factor every lookback window, so a 64-bit count bounds the run length.
    max_run_length = lookback_minutes * (math.ceil(63 / math.log2(factor)) + 1)
    run_minutes = materialize(
        _with_run_start(spike_minutes, max_run_length), "hot-minutes"
    )

    tag_counts = (
        explode_hashtags(
            posts.join(
                broadcast_if_small(run_minutes.select("minute", "first_minute")),
                "minute",
            )
        )
        .groupBy("first_minute", col("ht").alias("top_hashtag"))
        .count()
    )
    top_tags = first_per_group(
        tag_counts, ["first_minute"], [desc("count"), "top_hashtag"]
    )
    spikes = run_minutes.groupBy("first_minute").agg(
        period_start(F.min("minute"), MINUTE).alias("spike_start"),
        period_start(F.max("minute") + 1, MINUTE).alias("spike_end"),
        F.sum("n_posts").alias("n_posts"),
        F.max("n_posts").alias("peak_posts"),
    )
    return spikes.join(top_tags, "first_minute", "left").drop("first_minute", "count")


def _find_spike_minutes(
    posts: DataFrame, min_posts: int, factor: float, lookback_minutes: int
) -> DataFrame:
    lag = col("age")
    count = col("count")
    n_posts = col("n_posts")
    return (
        posts.groupBy("minute")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(lookback_minutes))))
        .groupBy((col("minute") + lag).alias("minute"))
        .agg(
            F.sum(when(lag == 0, count)).alias("n_posts"),
            F.sum(when(lag > 0, count).otherwise(0)).alias("n_before"),
        )
        .filter(
            (n_posts >= min_posts)
            & (n_posts * lookback_minutes >= factor * col("n_before"))
        )
        .select("minute", "n_posts")
    )


def _with_run_start(minutes: DataFrame, max_run_length: int) -> DataFrame:
    """Add each run's ``first_minute``. Each time block includes the previous one so runs can cross block boundaries."""
    block_index = period_index(col("minute"), max_run_length)
    run_id = col("minute") - row_number().over(
        Window.partitionBy("block").orderBy("minute")
    )
    return (
        minutes.withColumn("block", explode(array(block_index, block_index + 1)))
        .withColumn("run", run_id)
        .withColumn(
            "first_minute", F.min("minute").over(Window.partitionBy("block", "run"))
        )
        .filter(col("block") == block_index)
        .drop("block", "run")
    )
