"""Parse raw feed lines and classify them as posts, notices or invalid records."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    schema_of_variant,
    unix_seconds,
    when,
)

from postlytics.functions.text import is_blank
from postlytics.functions.times import parse_created_at
from postlytics.schemas import POST
from postlytics.sources.json_posts import parse_objects

# A variant is null only if its key is absent, not if the key holds a JSON null.
_NOTICE_KEYS = "`delete` variant, `limit` variant"

_TYPED_POST_FIELDS = ("retweet_count", "favorited")
_TYPED_USER_FIELDS = ("friends_count", "followers_count", "statuses_count", "verified")


def classify_lines(feed_df: DataFrame) -> DataFrame:
    """Add each line's ``kind``, and the parsed ``post`` for the kinds ``post`` and ``mistyped``.

    The kind is the first match among ``blank``, ``malformed`` (not a complete JSON object),
    ``notice`` (deletion or rate limit), ``no_id``, ``mistyped`` (a counter or flag has the
    wrong type) and ``post``.
    """
    post_string_schema = ", ".join(f"{name} string" for name in _TYPED_POST_FIELDS)
    user_string_schema = ", ".join(f"{name} string" for name in _TYPED_USER_FIELDS)
    # Any value can be parsed as a string, so a field with a string value but no typed value is mistyped.
    raw_values = when(
        col("is_flawed"),
        from_json("line", f"{post_string_schema}, user struct<{user_string_schema}>"),
    )
    paths = [*_TYPED_POST_FIELDS, *(f"user.{name}" for name in _TYPED_USER_FIELDS)]
    is_mistyped = reduce(
        or_,
        (
            col(f"written.{path}").isNotNull() & col(f"parsed.{path}").isNull()
            for path in paths
        ),
    )
    kind = (
        when(is_blank("line"), "blank")
        .when(col("parsed").isNull(), "malformed")
        .when(
            col("parsed.delete").isNotNull() | col("parsed.limit").isNotNull(), "notice"
        )
        .when(col("parsed.id").isNull(), "no_id")
        .when(is_mistyped, "mistyped")
        .otherwise("post")
    )
    post = when(
        col("kind").isin("post", "mistyped"),
        col("parsed").dropFields("delete", "limit"),
    )
    parsed_df = parse_objects(feed_df, f"{POST}, {_NOTICE_KEYS}").withColumn(
        "written", raw_values
    )
    return parsed_df.withColumn("kind", kind).select(
        *feed_df.columns, "kind", post.alias("post")
    )


def extract_deleted_ids(feed_df: DataFrame) -> DataFrame:
    """Return the distinct post ids referenced by the feed's delete notices."""
    # JSON keys may contain Unicode escapes, but only \u006x and \u007x can encode the letters in "delete".
    candidates_df = feed_df.filter(
        reduce(or_, map(col("line").contains, ("delete", r"\u006", r"\u007")))
    )
    notices_df = parse_objects(
        candidates_df, "`delete` struct<status: struct<id: bigint>>"
    )
    return notices_df.select("parsed.delete.status.id").dropna().distinct()


def with_text(feed_df: DataFrame) -> DataFrame:
    """Add ``text`` from the JSON object's top-level string field of that name, or null if there is none."""
    value = col("parsed.text")
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return parse_objects(feed_df, "text variant").select(
        *feed_df.columns, text.alias("text")
    )


def capture_health(
    feed_df: DataFrame, window: str = "10 minutes", late_after: int = 600
) -> DataFrame:
    """Compute ingestion metrics per arrival-time window.

    Reports counts of lines, malformed lines, rate-limit notices, posts and late posts, and the maximum delivery
    lag in seconds.
    """
    is_post = col("parsed.id").isNotNull()
    lines_df = parse_objects(
        feed_df, "id bigint, created_at string, `limit` variant"
    ).select(
        "received_at",
        (col("parsed").isNull() & ~is_blank("line")).alias("is_malformed"),
        col("parsed.limit").isNotNull().alias("is_limit"),
        is_post.alias("is_post"),
        when(
            is_post, unix_seconds("received_at") - parse_created_at("parsed.created_at")
        ).alias("lag"),
    )
    metrics_df = lines_df.groupBy(F.window("received_at", window)).agg(
        count("*").alias("n_lines"),
        count_if("is_malformed").alias("n_malformed"),
        count_if("is_limit").alias("n_limits"),
        count_if("is_post").alias("n_posts"),
        count_if(col("lag") > late_after).alias("n_late"),
        F.max("lag").alias("max_lag"),
    )
    return metrics_df.select(
        col("window.start").alias("window_start"), *metrics_df.columns[1:]
    )
