"""K-means segmentation of authors by account size and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from postlytics.plans.scratch import materialize_with_metrics

_PROFILE_COUNTS = ("followers_count", "friends_count", "statuses_count")


def author_segments(flat_posts: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return ``n_posts`` and a ``segment`` from 0 to ``k - 1`` for each author with a non-null screen name.

    Authors are clustered on their post count and their maximum follower, friend and status counts. These span
    many orders of magnitude, so they are log-transformed and standardized to zero mean and unit variance.
    """
    max_counts = (greatest(F.max(name), lit(0)).alias(name) for name in _PROFILE_COUNTS)
    log_cols = {name: log1p(name) for name in ("n_posts", *_PROFILE_COUNTS)}
    posts_with_author = flat_posts.filter(F.col("screen_name").isNotNull())
    authors_df, metrics = materialize_with_metrics(
        posts_with_author.groupBy("screen_name").agg(
            count("*").alias("n_posts"), *max_counts
        ),
        "author-sizes",
        **{f"mean_{name}": avg(col) for name, col in log_cols.items()},
        **{
            f"spread_{name}": when(F.min(col) < F.max(col), stddev_pop(col))
            for name, col in log_cols.items()
        },
    )
    scaled = [
        (col - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name, col in log_cols.items()
        if metrics[f"spread_{name}"]
    ]
    if not scaled:
        return authors_df.select("screen_name", "n_posts", lit(0).alias("segment"))

    points_df = authors_df.withColumn("point", array(*scaled)).withColumn(
        "features", array_to_vector(F.col("point"))
    )
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.005, predictionCol="segment").fit(
        points_df
    )
    clustered_df = model.transform(points_df)
    used_segments = {
        row["segment"] for row in clustered_df.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(k)) - used_segments):
        clustered_df = _fill_empty_segment(clustered_df, empty_segment)
    return clustered_df.select("screen_name", "n_posts", "segment")


def _fill_empty_segment(clustered_df: DataFrame, empty_segment: int) -> DataFrame:
    """Fill an empty k-means cluster with the maximum point of the first cluster that has distinct points, if any."""
    bounds_df = clustered_df.groupBy("segment").agg(
        F.min("point").alias("low"), F.max("point").alias("high")
    )
    source_cluster = (
        bounds_df.filter(F.col("low") != F.col("high")).orderBy("segment").first()
    )
    if source_cluster is None:
        return clustered_df
    is_max_point = F.col("point") == lit(source_cluster["high"])
    return clustered_df.withColumn(
        "segment", when(is_max_point, empty_segment).otherwise(F.col("segment"))
    )
