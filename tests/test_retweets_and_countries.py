"""Test retweet flows between countries and jackknife error estimates for country sentiment."""

import random

from postlytics.jobs import countries
from tests.builders import post, write_tables
from tests.comparing import assert_rows

LOOKUP_TABLES = {
    "lexicon": [("good", 3), ("bad", -3)],
    "country_lines": ["Aland", "Boria"],
}


def make_retweet(author, original_text, at, original_author="star"):
    return post(
        author=author, retweet_of=original_author, original_text=original_text, at=at
    )


def test_retweet_source_is_original_author_country_as_of_retweet_time(spark, tmp_path):
    three_days = 3 * 86_400
    posts = [
        post(author="star", at=10, location="Boria", statuses=0),
        post(author="star", at=20, location="nowhere"),
        *(
            post(author="star", at=three_days + 50, location=location)
            for location in ("Boria", "Aland")
        ),
        post(author="ann", at=9, retweet_of="star", location="Aland"),
        post(
            author="ann",
            at=10,
            retweet_of="star",
            location="Aland",
            text="good good match",
        ),
        post(
            author="ann",
            at=three_days,
            retweet_of="star",
            location="Aland",
            text="a rather bad match",
        ),
        post(author=None, at=three_days + 50, retweet_of="star"),
    ]
    flows_df = countries.country_retweet_flows(
        spark, write_tables(tmp_path, posts=posts, **LOOKUP_TABLES)
    )
    assert_rows(
        flows_df,
        [
            (None, "ALAND", 1, 1, None),
            ("BORIA", "ALAND", 2, 1, 1.0),
            ("ALAND", None, 1, 0, None),
        ],
    )


def test_jackknife_leaves_out_one_author_at_a_time(spark, tmp_path):
    posts = [
        post(author="ann", location="Port Aland", text="a very good day"),
        post(author="bob", location="Port Aland", text="a very bad day"),
        post(author="cat", location="Aland", text="a very good day"),
        post(author="cat", location="Boria"),
        post(author="unrated", location="Aland"),
    ]
    # Excluding ann, bob or cat changes Aland's sentiment from 1.5 to 0, 3 or 0, respectively.
    jackknife_df = countries.country_score_reliability(
        spark, write_tables(tmp_path, posts=posts, **LOOKUP_TABLES)
    )
    assert_rows(
        jackknife_df,
        [("ALAND", 3, 1.5, 2.0, 0.0, 3.0), ("BORIA", 1, 3.0, None, None, None)],
    )
