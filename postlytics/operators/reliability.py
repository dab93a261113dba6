"""Measure how sensitive a country's sentiment is to individual authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    zeroifnull,
)

from postlytics.operators.countries import keep_known_countries
from postlytics.operators.sentiment import (
    attach_author_sentiment,
    author_location_totals,
    author_ratings_from_totals,
)
from postlytics.plans.joins import broadcast_if_small, left_join_skewed
from postlytics.plans.scratch import materialize


def country_sentiment_jackknife(
    scored_posts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute each country's sentiment, jackknife ``std_error``, and ``lowest`` and ``highest`` leave-one-out means.

    Only non-null authors with a rating count, and the three statistics are null for a country with just one. Instead
    of re-aggregating for each left-out author, their contribution is subtracted from the location and country sums.
    """
    totals = materialize(author_location_totals(scored_posts), "author-locations")
    with_country = keep_known_countries(
        totals.select("screen_name", "location", "n_posts"), countries
    )
    rated = attach_author_sentiment(
        with_country, author_ratings_from_totals(totals)
    ).filter(col("rating").isNotNull())
    contributions = materialize(
        rated.withColumn("part", col("n_posts") * col("rating")), "author-parts"
    )
    location_sums = contributions.groupBy("country", "location").agg(
        F.sum("part").alias("location_sum"),
        F.sum("n_posts").alias("location_posts"),
        count("*").alias("n_authors"),
    )
    location_sums = materialize(location_sums, "location-sums")

    mean = col("location_sum") / col("location_posts")
    mean_without_author = try_divide(
        col("location_sum") - col("part"), col("location_posts") - col("n_posts")
    )
    author_effects = (
        left_join_skewed(
            contributions, location_sums.drop("country"), "location", weight="n_authors"
        )
        .groupBy("country", "screen_name")
        .agg(
            F.sum(zeroifnull(mean_without_author) - mean).alias("shift"),
            count_if(mean_without_author.isNull()).alias("n_lost"),
        )
    )
    country_sums = location_sums.groupBy("country").agg(
        F.sum(mean).alias("total"), count("*").alias("n_locations")
    )
    leave_one_out_mean = try_divide(
        col("total") + col("shift"), col("n_locations") - col("n_lost")
    )
    return (
        author_effects.join(broadcast_if_small(country_sums), "country")
        .groupBy("country")
        .agg(
            count("*").alias("n_authors"),
            F.max(col("total") / col("n_locations")).alias("sentiment"),
            sqrt(var_pop(leave_one_out_mean) * (count("*") - 1)).alias("std_error"),
            F.min(leave_one_out_mean).alias("lowest"),
            F.max(leave_one_out_mean).alias("highest"),
        )
    )
