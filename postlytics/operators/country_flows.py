"""Retweet flows between countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    last,
    lit,
    max_by,
    when,
)

from postlytics.functions.scores import pooled_mean_rating, score_aggregates
from postlytics.functions.times import DAY, period_index
from postlytics.operators.cleaning import filter_dated_posts
from postlytics.operators.countries import keep_known_countries, with_country
from postlytics.plans.scratch import materialize


def country_retweet_flows(
    scored_df: DataFrame, flat_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Aggregate retweet count, distinct retweeters and pooled rating by source and destination country.

    Retweets are taken from ``scored_df``. The source is the original author's last known country in ``flat_df`` as
    of the retweet time. The destination is the country of the retweet's own location. Either is null if unknown.
    """
    original_author = col("retweeted_status.user.screen_name")
    retweets_df = (
        with_country(
            filter_dated_posts(scored_df.filter(original_author.isNotNull())),
            countries_df,
        )
        .groupBy(
            original_author.alias("writer"),
            "created",
            col("country").alias("to_country"),
            "screen_name",
        )
        .agg(count("*").alias("n_retweets"), *score_aggregates())
    )
    retweets_df = materialize(retweets_df, "placed-retweets")
    history_df = keep_known_countries(
        filter_dated_posts(flat_df.filter(col("screen_name").isNotNull())), countries_df
    )
    origins_df = _lookup_country_as_of(
        retweets_df,
        history_df.select(col("screen_name").alias("writer"), "created", "country"),
    )
    return (
        retweets_df.join(
            materialize(origins_df, "retweet-origins"), ["writer", "created"]
        )
        .groupBy("from_country", "to_country")
        .agg(
            F.sum("n_retweets").alias("n_retweets"),
            count_distinct("screen_name").alias("n_retweeters"),
            pooled_mean_rating(),
        )
    )


def _lookup_country_as_of(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Look up each author's ``from_country`` as of each of their timestamps in ``events_df``.

    Ties within a second resolve to the country that sorts first. To limit skew from very active authors, a window
    partition holds either one row per second of a single author's day, or one row per day of a single author.
    """
    lookup_keys_df = events_df.select("writer", "created", lit(True).alias("asked"))
    timeline_df = (
        history_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .groupBy("writer", period_index(col("created"), DAY).alias("day"), "created")
        .agg(F.min("country").alias("country"), F.max("asked").alias("asked"))
    )
    timeline_df = materialize(timeline_df, "writer-seconds")
    prior_days_window = (
        Window.partitionBy("writer")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_df = (
        timeline_df.groupBy("writer", "day")
        .agg(
            max_by("country", when(col("country").isNotNull(), col("created"))).alias(
                "country"
            )
        )
        .withColumn(
            "country", last("country", ignorenulls=True).over(prior_days_window)
        )
    )
    intraday_window = Window.partitionBy("writer", "day").orderBy(
        asc_nulls_first("created")
    )
    return (
        timeline_df.unionByName(start_of_day_df, allowMissingColumns=True)
        .withColumn(
            "from_country", last("country", ignorenulls=True).over(intraday_window)
        )
        .filter("asked")
        .select("writer", "created", "from_country")
    )
