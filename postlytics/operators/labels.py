"""Join manual labels to posts. A post has one label but can have many rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from postlytics.plans.joins import fits_broadcast


def deduplicate_post_texts(posts: DataFrame) -> DataFrame:
    """Return one ``text`` per post ``id``, taking the minimum when duplicates differ."""
    valid_posts = posts.filter(col("id").isNotNull() & col("text").isNotNull())
    return valid_posts.groupBy("id").agg(F.min("text").alias("text"))


def join_labels_with_text(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each label to the text of its post, renaming ``post_id`` to ``id``.

    If the label ids fit in a broadcast, a semi join filters the posts before any text is shuffled.
    Otherwise all posts are deduplicated first, and the join reuses that step's partitioning.
    """
    labels = labels.withColumnRenamed("post_id", "id")
    ids = labels.select("id")
    if fits_broadcast(ids):
        posts = posts.join(broadcast(ids), "id", "left_semi")
    return deduplicate_post_texts(posts).join(labels, "id")
