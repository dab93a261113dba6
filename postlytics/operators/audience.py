"""Approximate distinct author counts using theta sketches.

A sketch retains the smallest ``2 ** SKETCH_BITS`` author hashes. It is exact up to that cardinality,
has about 1% error above it, and is unaffected by row order or duplicates. Sketches support union
and intersection, so audiences can be compared without rescanning the posts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from postlytics.functions.times import utc_date
from postlytics.operators.cleaning import filter_dated_posts
from postlytics.operators.countries import keep_known_countries
from postlytics.operators.rankings import explode_hashtags, top_hashtags

SKETCH_BITS = 13


def _authors_sketch() -> Column:
    # Sketches skip empty strings, so add a prefix to count empty names. Null names stay null.
    return theta_sketch_agg(concat(lit("@"), "screen_name"), SKETCH_BITS)


def union_sketches(sketches: Column) -> Column:
    """Return an aggregate expression that unions the sketches in a group."""
    return theta_union_agg(sketches, SKETCH_BITS)


def hashtag_authors(clean_df: DataFrame) -> DataFrame:
    """Return the exact usage count and approximate distinct author count for each hashtag."""
    return (
        explode_hashtags(clean_df)
        .groupBy("ht")
        .agg(
            count("*").alias("countht"),
            theta_sketch_estimate(_authors_sketch()).alias("n_authors"),
        )
    )


def daily_audience_sketches(flat_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Build one ``authors`` sketch per country and UTC day."""
    posts_df = filter_dated_posts(
        keep_known_countries(
            flat_df.filter(col("screen_name").isNotNull()), countries_df
        )
    )
    return posts_df.groupBy("country", utc_date(col("created")).alias("day")).agg(
        _authors_sketch().alias("authors")
    )


def rolling_audience(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct authors per country, using only the daily sketches."""
    age, authors = col("age"), col("authors")
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("country", date_add("day", age).alias("day"))
        .agg(
            F.max(when(age == 0, theta_sketch_estimate(authors))).alias("authors_day"),
            theta_sketch_estimate(union_sketches(authors)).alias("authors_week"),
        )
        .filter(col("authors_day").isNotNull())
    )


def audience_overlap(clean_df: DataFrame, k: int = 10) -> DataFrame:
    """Estimate the Jaccard similarity of the author sets for each pair of the ``k`` most used hashtags."""
    top_hashtags_df = broadcast(top_hashtags(clean_df, k).select("ht"))
    audiences_df = (
        explode_hashtags(clean_df)
        .join(top_hashtags_df, "ht")
        .groupBy("ht")
        .agg(_authors_sketch().alias("authors"))
    )
    pairs_df = (
        audiences_df.agg(
            sort_array(collect_list(struct("ht", "authors"))).alias("leaders")
        )
        .select("leaders", posexplode("leaders").alias("position", "a"))
        .select("a", explode(F.slice("leaders", col("position") + 2, k)).alias("b"))
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.authors", "b.authors")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.authors", "b.authors", SKETCH_BITS)
    )
    overlap = intersection_size / greatest(union_size, intersection_size, lit(1))
    return pairs_df.select(
        col("a.ht").alias("ht_a"), col("b.ht").alias("ht_b"), overlap.alias("overlap")
    )
