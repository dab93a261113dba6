"""Resolve free-text profile locations to countries.

``countries_df`` has one row per uppercase ``country``, as returned by
:func:`~postlytics.sources.text_files.load_countries`.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    substring_index,
)

from postlytics.functions.scores import pooled_mean_rating, score_aggregates
from postlytics.functions.text import last_location_token, place_name
from postlytics.functions.times import utc_date
from postlytics.operators.cleaning import with_created
from postlytics.operators.rankings import explode_hashtags
from postlytics.operators.sentiment import location_sentiment
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.lookup import WordLookup
from postlytics.plans.scratch import materialize
from postlytics.plans.shapes import first_per_group, top_per_group, with_column_once

Match = Literal["last_token", "suffix"]

MAX_NAME_WORDS = 5


def normalize_location(df: DataFrame) -> DataFrame:
    """Add ``last_token``: the text after the location's last space, stripped and uppercased."""
    return df.withColumn("last_token", last_location_token("location"))


def with_country(
    df: DataFrame, countries_df: DataFrame, match: Match = "last_token"
) -> DataFrame:
    """Add the ``country`` matching the end of each row's location, or null if there is no match.

    ``last_token`` matches only the last word, so "South X" resolves to "X". ``suffix`` uses the
    longest match within the last ``MAX_NAME_WORDS`` words and tolerates a trailing space.
    """
    if match == "last_token":
        join_condition = col("last_token") == col("country")
        return (
            normalize_location(df)
            .join(broadcast_if_small(countries_df), join_condition, "left")
            .drop("last_token")
        )
    if match != "suffix":
        raise ValueError(f"match must be 'last_token' or 'suffix', not {match!r}")
    country_lookup = WordLookup(
        countries_df.select(col("country").alias("word"), col("country").alias("entry"))
    )
    suffixes = array(
        *(substring_index("_place", " ", -n) for n in range(MAX_NAME_WORDS, 0, -1))
    )
    matches_df = country_lookup.attach(
        df.withColumn("_place", place_name("location")), suffixes, "_names"
    )
    return with_column_once(
        matches_df, "country", get(array_compact("_names"), 0)
    ).drop("_place", "_names")


def keep_known_countries(
    df: DataFrame, countries_df: DataFrame, match: Match = "last_token"
) -> DataFrame:
    """Keep rows whose location ends in a known country, and add that ``country``."""
    return with_country(df, countries_df, match).filter(col("country").isNotNull())


def match_countries(flat_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return each distinct location with its last token, whether that token is a country, and its post count."""
    locations_df = (
        flat_df.filter(col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("n_posts"))
    )
    matches_df = normalize_location(with_country(locations_df, countries_df))
    return matches_df.select(
        "location",
        "last_token",
        col("country").isNotNull().alias("is_country"),
        "n_posts",
    )


def infer_town_countries(
    flat_df: DataFrame, countries_df: DataFrame, min_agreement: float = 0.8
) -> DataFrame:
    """Infer the ``country`` of town-only locations from authors whose location is "Town, Country".

    The town is the text before the first comma. Each author counts as one vote per (town, country) pair.
    The top country has ``n_authors`` votes and is accepted if its vote share, ``agreement``, is at least
    ``min_agreement``, so ambiguous town names shared by many countries stay unresolved.
    """
    usage_df = (
        flat_df.filter(col("location").isNotNull())
        .groupBy("location", "screen_name")
        .agg(count("*").alias("n"))
    )
    usage_df = with_country(usage_df, countries_df, "suffix").withColumn(
        "town", place_name(substring_index("location", ",", 1))
    )
    usage_df = materialize(usage_df.filter(col("town") != ""), "town-uses")
    votes_df = (
        usage_df.dropna(subset=["country", "screen_name"])
        .filter(col("location").contains(","))
        .groupBy("town", "country")
        .agg(count_distinct("screen_name").alias("n_authors"))
        .withColumn(
            "agreement",
            col("n_authors") / F.sum("n_authors").over(Window.partitionBy("town")),
        )
    )
    towns_df = first_per_group(votes_df, ["town"], [desc("n_authors"), "country"])
    # Materialize both join sides so adaptive query execution can split partitions skewed by common towns.
    towns_df = materialize(towns_df.filter(col("agreement") >= min_agreement), "towns")
    resolved_df = (
        usage_df.filter(col("country").isNull()).drop("country").join(towns_df, "town")
    )
    totals_df = resolved_df.groupBy(
        "location", "country", "n_authors", "agreement"
    ).agg(F.sum("n").alias("n_posts"))
    return totals_df.select("location", "country", "n_posts", "n_authors", "agreement")


def country_sentiment(
    locations_df: DataFrame, countries_df: DataFrame, match: Match = "last_token"
) -> DataFrame:
    """Aggregate a location report into an unweighted mean rating per country, sorted by country name."""
    return (
        keep_known_countries(locations_df, countries_df, match)
        .groupBy(col("country").alias("location"))
        .agg(avg("rating").alias("sentiment"))
        .orderBy("location")
    )


def country_sentiment_of_posts(
    scored_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Compute :func:`country_sentiment` from scored posts by last token, without rating unmatched locations."""
    locations_df = location_sentiment(
        scored_df, keep=lambda df: keep_known_countries(df, countries_df)
    )
    by_country = locations_df.groupBy(last_location_token("location").alias("location"))
    return by_country.agg(avg("rating").alias("sentiment")).orderBy("location")


def top_hashtags_by_country(
    clean_df: DataFrame, countries_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most used hashtags for each country."""
    hashtags_df = explode_hashtags(keep_known_countries(clean_df, countries_df))
    counts_df = hashtags_df.groupBy("country", "ht").agg(count("*").alias("countht"))
    return top_per_group(counts_df, ["country"], [desc("countht"), "ht"], k).select(
        "country", "rank", "ht", "countht"
    )


def sentiment_by_country_and_day(
    scored_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Aggregate post count, author count and pooled rating by country and UTC day; ``level`` identifies subtotals.

    Posts are pre-aggregated by author, country and day to reduce the number of rows that the cube expands.
    """
    author_days_df = (
        with_country(with_created(scored_df), countries_df)
        .groupBy("country", utc_date(col("created")).alias("day"), "screen_name")
        .agg(count("*").alias("n_posts"), *score_aggregates())
    )
    level = get(
        lit(["country_day", "country", "day", "total"]), grouping_id().cast("int")
    )
    cube_df = author_days_df.cube("country", "day").agg(
        level.alias("level"),
        F.sum("n_posts").alias("n_posts"),
        count_distinct("screen_name").alias("n_authors"),
        pooled_mean_rating(),
    )
    return cube_df.select("level", "country", "day", "n_posts", "n_authors", "rating")
