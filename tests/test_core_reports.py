"""Test cleaning rules, rankings and sentiment aggregations against hand-computed results for fifteen posts."""

import pytest
from pyspark.sql.functions import col

from postlytics.operators import cleaning, countries, rankings, scoring, sentiment
from postlytics.sources.text_files import parse_countries
from tests.builders import make_clean_posts_df, make_flat_posts_df, make_df, post
from tests.comparing import assert_rows, collect_rows

WEB_SOURCE = '<a href="x">Web</a>'
POSTS = [
    post(
        1,
        "ann",
        "GREAT great win today",
        0,
        "Port, Aland",
        ["Cup", "cup", "Cup"],
        followers=900,
        retweet_of="org",
    ),
    post(
        2,
        "ann",
        "bad  result today",
        0,
        "Aland",
        ["Cup"],
        followers=901,
        retweet_of="org",
    ),
    post(
        3,
        "bob",
        "awful match, good!",
        location="Port, Aland",
        source=WEB_SOURCE,
        retweet_of="ann",
    ),
    post(4, "bob", location="Port, Aland", source=WEB_SOURCE),
    post(5, "cy", "not good and bad", location="Hill, Bervia", tags=None),
    post(6, "dee", location="Cape, South Coast", source="web"),
    post(7, None, "superb goal", location="Dorland ", source=None, statuses=51),
    post(8, statuses=50),
    post(9, friends=1),
    post(10, followers=0),
    post(11, text="0123456789"),
    post(12, tags=["x"] * 10),
    post(13, text="!!! ??? ... !!!"),
    post(14, location="東京"),
    post(15, location=None),
]
LEXICON = [
    ("good", 2),
    ("great", 3),
    ("superb", 5),
    ("win", 1),
    ("bad", -2),
    ("awful", -4),
    ("not good", -2),
]


@pytest.fixture(scope="module")
def posts(spark):
    return make_clean_posts_df(spark, POSTS)


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_df(spark, "lexicon", LEXICON)


@pytest.fixture(scope="module")
def scored(posts, lexicon):
    return scoring.score_posts(posts, lexicon)


@pytest.fixture(scope="module")
def country_list(spark):
    return parse_countries(
        make_df(
            spark,
            "country_lines",
            ["Aland", "ALAND", "Bervia\t", "", "South Coast", "Dorland"],
        )
    )


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_spam_thresholds_are_exclusive_and_null_hashtags_pass(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert ids(cleaning.remove_spam(make_flat_posts_df(spark, POSTS))) == [
            1,
            2,
            3,
            4,
            5,
            6,
            7,
            13,
            14,
            15,
        ]
        assert ids(make_clean_posts_df(spark, POSTS)) == [1, 2, 3, 4, 5, 6, 7]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_spam_thresholds_are_configurable(spark):
    lenient_rules = cleaning.SpamRules(
        min_statuses=49, min_ratio=0.001, min_length=9, max_hashtags=11
    )
    assert set(range(1, 16)) - set(
        ids(cleaning.remove_spam(make_flat_posts_df(spark, POSTS), lenient_rules))
    ) == {10}


def test_cleaning_is_idempotent_and_preserves_nested_fields(posts):
    assert (
        cleaning.drop_blank_posts(cleaning.remove_spam(posts)).collect()
        == posts.collect()
    )
    first_post = posts.filter("id = 1").first()
    assert [tag.text for tag in first_post.hashtags] == ["Cup", "cup", "Cup"]
    assert (first_post.retweeted_status.text, first_post.user_mentions) == (
        "the original text",
        [],
    )


def test_cleaning_funnel_distinguishes_first_failures_from_sole_failures(spark):
    assert collect_rows(
        cleaning.cleaning_funnel(make_flat_posts_df(spark, [*POSTS, {}]))
    ) == [
        (1, "statuses", 2, 1, 2, 14),
        (2, "ratio", 3, 2, 2, 12),
        (3, "length", 2, 1, 1, 11),
        (4, "hashtags", 1, 1, 1, 10),
        (5, "text", 2, 1, 1, 9),
        (6, "location", 3, 2, 2, 7),
    ]


def test_rankings_break_ties_by_key_and_skip_null_keys(posts):
    assert collect_rows(rankings.top_hashtags(posts)) == [("Cup", 3), ("cup", 1)]
    assert collect_rows(rankings.top_locations(posts, 3)) == [
        ("Port, Aland", 3),
        ("Aland", 1),
        ("Cape, South Coast", 1),
    ]
    assert collect_rows(rankings.top_authors(posts)) == [
        ("ann", 2),
        ("bob", 2),
        ("cy", 1),
        ("dee", 1),
    ]
    assert collect_rows(rankings.most_retweeted(posts)) == [("org", 2), ("ann", 1)]


def test_most_followed_ranks_posts_unless_per_author_is_set(posts):
    assert collect_rows(rankings.most_followed(posts, 3)) == [
        ("ann", 901),
        ("ann", 900),
        ("bob", 100),
    ]
    assert collect_rows(rankings.most_followed(posts, 3, per_author=True)) == [
        ("ann", 901),
        ("bob", 100),
        ("cy", 100),
    ]


def test_top_clients_and_client_share(posts):
    assert collect_rows(rankings.top_clients(posts, keep_marker=False)) == [
        ("App", 3),
        ("Web", 2),
        ("", 1),
    ]
    assert_rows(
        rankings.client_share(rankings.top_clients(posts, 2)),
        [(">App", 3, 60.0), (">Web", 2, 40.0)],
    )


def test_author_sentiment_averages_all_matched_words(posts, lexicon):
    words_df = scoring.explode_words(scoring.split_words(posts))
    rated_df = scoring.rate_words(words_df, lexicon)
    assert (words_df.count(), rated_df.count()) == (23, 8)
    assert collect_rows(sentiment.author_sentiment(rated_df)) == [
        (None, 5.0),
        ("ann", 1.25),
        ("cy", 0.0),
        ("bob", -4.0),
    ]


def test_sentiment_averages_posts_by_location_and_locations_by_country(
    scored, country_list
):
    locations_df = sentiment.location_sentiment(scored)
    unrated = [("Cape, South Coast", None), ("Dorland ", None)]
    assert_rows(
        locations_df,
        [("Port, Aland", -2.25), ("Aland", 1.25), ("Hill, Bervia", 0.0), *unrated],
    )
    by_last_word = [("ALAND", -0.5), ("BERVIA", 0.0)]
    assert (
        collect_rows(countries.country_sentiment(locations_df, country_list))
        == by_last_word
    )
    by_suffix = [*by_last_word, ("DORLAND", None), ("SOUTH COAST", None)]
    assert (
        collect_rows(
            countries.country_sentiment(locations_df, country_list, match="suffix")
        )
        == by_suffix
    )


def test_town_country_is_inferred_by_author_consensus(spark, country_list):
    majority_posts = [
        post(author=name, location="Cape, South Coast") for name in "abcd"
    ]
    single_author_posts = [post(author="e", location="Cape, Aland")] * 9
    tied_posts = [
        post(author="a", location="Port, Aland"),
        post(author="b", location="Port, Bervia"),
    ]
    no_country_posts = [
        post(location=location)
        for location in (
            " cape ",
            " cape ",
            "Cape,somewhere",
            "Port",
            "Nowhere",
            "",
            None,
        )
    ]
    inferred_df = countries.infer_town_countries(
        make_flat_posts_df(
            spark, majority_posts + single_author_posts + tied_posts + no_country_posts
        ),
        country_list,
    )
    assert_rows(
        inferred_df,
        [
            (" cape ", "SOUTH COAST", 2, 4, 0.8),
            ("Cape,somewhere", "SOUTH COAST", 1, 4, 0.8),
        ],
    )


def test_polarity_counts_include_null_author_and_exclude_unrated_authors(scored):
    counts_df = sentiment.polarity_counts(sentiment.author_ratings(scored))
    assert collect_rows(counts_df) == [(2, 1, 1)]
    assert_rows(
        sentiment.polarity_share(counts_df),
        [("positive", 2, 50.0), ("negative", 1, 25.0), ("neutral", 1, 25.0)],
    )


def test_percentages_round_half_up(spark):
    counts_df = make_df(
        spark, "positive bigint, negative bigint, neutral bigint", [(1, 247, 1752)]
    )
    assert collect_rows(sentiment.polarity_share(counts_df).select("pct")) == [
        (0.1,),
        (12.4,),
        (87.6,),
    ]


def test_phrase_scoring_uses_longest_non_overlapping_matches(spark):
    lexicon = make_df(
        spark,
        "lexicon",
        [("good", 2), ("not good", -2), ("not good at all", -5), ("good luck", 1)],
    )
    texts = [
        "Not GOOD!",
        "not good at all, good",
        "not good luck",
        "not good at",
        "nothing",
        None,
    ]
    scored_df = scoring.score_phrases(make_df(spark, "text string", texts), lexicon)
    assert collect_rows(scored_df.drop("text")) == [
        (1, -2.0),
        (2, -3.0),
        (1, -2.0),
        (1, -2.0),
        (0, 0.0),
        (0, 0.0),
    ]


def test_long_text_is_scored_without_truncation(spark, lexicon):
    scored_df = scoring.score_posts(
        make_clean_posts_df(spark, [post(text="filler " * 50_000 + "superb")]), lexicon
    )
    assert collect_rows(sentiment.post_sentiment(scored_df)) == [
        (1, "zed", 1, 5.0, "positive")
    ]


def test_results_do_not_depend_on_partitioning(scored):
    repartitioned_df = scored.repartition(5, col("id"))
    assert_rows(
        sentiment.location_sentiment(repartitioned_df),
        collect_rows(sentiment.location_sentiment(scored)),
    )
