"""Time-series boundary cases with hand-calculated expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import timestamp_seconds

from postlytics.functions.times import parse_created_at
from postlytics.operators import timeline
from postlytics.operators.scoring import score_posts
from tests.builders import (
    make_clean_posts_df,
    make_flat_posts_df,
    make_df,
    timestamp_at,
    post,
)
from tests.comparing import assert_rows, collect_rows


def test_parses_only_valid_timestamps_in_platform_format(spark):
    cases = {
        "Tue Jun 24 00:00:09 +0000 2025": timestamp_at(9),
        "Fri Jun 24 02:30:00 +0230 2025": timestamp_at(0),
        "Mon Jun 23 01:00:00 -2300 2025": timestamp_at(0),
        "Sat Feb 29 00:00:00 +0000 2025": None,
        "Tue Jun 24 24:00:00 +0000 2025": None,
        "Tue Jun 24 00:00:60 +0000 2025": None,
        "Tue Jux 24 00:00:00 +0000 2025": None,
        "Tue Jun 24 00:00:00 +0000 2025\n": None,
        "Tue Jun 24 00:00:00 UTC 2025": None,
        "2025-06-24T00:00:00Z": None,
        "": None,
        None: None,
    }
    parsed_df = make_df(spark, "at string", cases).withColumn(
        "time", timestamp_seconds(parse_created_at("at"))
    )
    assert dict(collect_rows(parsed_df)) == cases


def test_timeline_fills_gaps_and_rolling_hour_mean_excludes_older_posts(spark):
    posts = [
        post(text="a good start", at=899),
        post(text="bad bad finish", at=5 * 900),
        post(at="unreadable"),
    ]
    scored_df = score_posts(
        make_clean_posts_df(spark, posts),
        make_df(spark, "lexicon", [("good", 2), ("bad", -1)]),
    )
    empty_windows = [
        (timestamp_at(step * 900), 0, 0, None, 2.0 if step < 4 else None)
        for step in range(1, 5)
    ]
    expected = [
        (timestamp_at(0), 1, 1, 2.0, 2.0),
        *empty_windows,
        (timestamp_at(4500), 1, 2, -1.0, -1.0),
    ]
    assert_rows(timeline.sentiment_timeline(scored_df), expected)


def test_spike_is_not_split_by_time_bucket_boundary_at_unix_epoch(spark):
    timestamps = [
        "Wed Dec 31 23:58:00 +0000 1969",
        "Wed Dec 31 23:59:59 +0000 1969",
        "Thu Jan 01 00:00:00 +0000 1970",
    ]
    spikes_df = timeline.volume_spikes(
        make_flat_posts_df(spark, [post(at=ts) for ts in timestamps] * 3)
    )
    assert_rows(
        spikes_df,
        [(datetime(1969, 12, 31, 23, 58), datetime(1970, 1, 1, 0, 1), 9, 3, None)],
    )


def test_spike_requires_three_times_the_trailing_mean(spark):
    baseline_posts = [post(at=minute * 60) for minute in range(60) for _ in range(2)]
    spike_posts = [
        post(at=3600, tags=tags)
        for tags in (["b", "b"], ["a"], ["a", None], [], [], None)
    ]
    next_minute_posts = [post(at=3660, tags=["b"])] * 6
    assert_rows(
        timeline.volume_spikes(
            make_flat_posts_df(spark, baseline_posts + spike_posts + next_minute_posts)
        ),
        [(timestamp_at(3600), timestamp_at(3660), 6, 6, "a")],
    )
    with pytest.raises(ValueError):
        timeline.volume_spikes(make_flat_posts_df(spark, []), factor=1)
