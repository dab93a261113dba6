"""Edge lists of the account graph, with ``src`` and ``dst`` columns. Null names and self-loops are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, inline, least, struct


def retweet_links(posts: DataFrame) -> DataFrame:
    """Return one edge per retweet, from the retweeter to the original author."""
    edges = posts.select(
        col("screen_name").alias("src"),
        col("retweeted_status.user.screen_name").alias("dst"),
    )
    return edges.filter(col("src") != col("dst"))


def mention_links(posts: DataFrame) -> DataFrame:
    """Return one edge per mention, from the post's author to the mentioned account."""
    edges = posts.select(
        col("screen_name").alias("src"),
        explode("user_mentions.screen_name").alias("dst"),
    )
    return edges.filter(col("src") != col("dst"))


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return one row per pair of accounts with edges in both directions."""
    is_ascending = col("src") < col("dst")
    return (
        edges.groupBy(
            greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
        )
        .agg((F.max(is_ascending) != F.min(is_ascending)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )


def symmetrize_links(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving all other columns."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(struct("src", "dst"), reverse_edge)), *other_cols)
