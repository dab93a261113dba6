"""Test that estimates stay within their error bounds on inputs large enough to fill the sketches."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from postlytics.jobs import cleaning
from postlytics.jobs import sql_parts as sql
from postlytics.operators import audience
from postlytics.operators.cleaning import flatten_posts
from tests.builders import make_df, post
from tests.comparing import collect_rows, run_sql


def make_author_posts_df(spark, start, stop, **fields):
    """Build one post per author, with authors numbered from ``start`` to ``stop`` (exclusive)."""
    author_ids = explode(sequence(lit(start), lit(stop - 1)))
    numbered_df = make_df(spark, "posts", [post(**fields)]).withColumn("n", author_ids)
    user_struct = col("user").withField("screen_name", format_string("fan%d", "n"))
    return numbered_df.repartition(4, "n").withColumn("user", user_struct).drop("n")


def test_hashtag_audience_and_overlap_estimates_are_within_tolerance(spark):
    null_author_df = make_df(spark, "posts", [post(author=None, tags=["c", "d"])])
    author_posts_df = make_author_posts_df(spark, 0, 60_000, tags=["a"]).union(
        make_author_posts_df(spark, 40_000, 80_000, tags=["b"])
    )
    posts_df = flatten_posts(author_posts_df.union(null_author_df))

    author_counts = dict(
        collect_rows(audience.hashtag_authors(posts_df).drop("countht"))
    )
    assert author_counts == pytest.approx(
        {"a": 60_000, "b": 40_000, "c": 0, "d": 0}, rel=0.04
    )
    assert (
        dict(
            collect_rows(
                audience.hashtag_authors(posts_df.union(posts_df).coalesce(1)).drop(
                    "countht"
                )
            )
        )
        == author_counts
    )

    overlap = {
        a + b: share
        for a, b, share in collect_rows(audience.audience_overlap(posts_df))
    }
    assert overlap == pytest.approx(
        {"ab": 0.25, "ac": 0, "ad": 0, "bc": 0, "bd": 0, "cd": 0}, abs=0.02
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_quantiles_are_within_a_tenth_of_a_percentile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns, posts = run_sql(
        f"""WITH {sql.FLAT}
        SELECT statuses_count, followers_count, friends_count,
               friends_count / nullif(followers_count, 0) AS follow_ratio, length(text) AS text_length FROM flat""",
        data_dir,
    )
    values_by_column = {
        name: sorted(row[i] for row in posts if row[i] is not None)
        for i, name in enumerate(columns)
    }
    rows = collect_rows(cleaning.approx_profile_quantiles(spark, data_dir))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    expected_counts = [
        (name, percentile, len(values))
        for name, values in values_by_column.items()
        if values
        for percentile in percentiles
    ]
    assert [row[:3] for row in rows] == expected_counts
    for name, percentile, n, value in rows:
        below = bisect_left(values_by_column[name], value)
        at_or_below = bisect_right(values_by_column[name], value)
        assert below < at_or_below
        assert (
            100 * below / n <= percentile + 0.1
            and 100 * at_or_below / n >= percentile - 0.1
        )
