"""Small test cases with hand-calculated expected results. All posts are synthetic."""

from datetime import date

import pytest

from postlytics.jobs.catalog import all_jobs
from postlytics.operators.cleaning import SpamRules
from tests.builders import post, write_tables
from tests.comparing import assert_rows

HOUR, DAY = 3600, 86_400
FIRST_DAY = date(2025, 6, 24)
SECOND_DAY = date(2025, 6, 25)
LEXICON = [("good", 2), ("bad", -3)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, posts, options=None, **tables):
        data_dir = write_tables(
            tmp_path, **{"posts": posts, "lexicon": LEXICON, **tables}
        )
        return all_jobs()[job_name](spark, data_dir, **(options or {}))

    return run_job


def test_mention_sentiment(run):
    posts = [
        post(author="ann", text="good good show", mentions=["bo", "bo", "ann"]),
        post(author=None, text="a bad evening", mentions=["bo", None]),
        post(mentions=["Bo"]),
        post(text="bad bad retweet", mentions=["bo"], retweet_of="bo"),
    ]
    assert_rows(
        run("mention_sentiment", posts),
        [("bo", 2, 1, 1 / 3), ("ann", 1, 1, 2.0), ("Bo", 1, 1, None)],
    )


def test_tracked_phrase_daily(run):
    texts = [
        "a good FINAL, this cup",
        "cup of bad tea",
        "a cupboard final",
        "nothing of note",
    ]
    posts = [
        *(post(text=text) for text in texts),
        post(text="one more cup", at=DAY),
        post(text="undated cup", at="?"),
    ]
    assert_rows(
        run(
            "tracked_phrase_daily",
            posts,
            tracked_phrases=["Cup final", "cup", "cup", "!"],
        ),
        [
            ("Cup final", FIRST_DAY, 1, 0.25, 2.0),
            ("cup", FIRST_DAY, 2, 0.5, -0.5),
            ("cup", SECOND_DAY, 1, 1.0, None),
        ],
    )


def test_spam_campaigns(run):
    spam_text = "win a free ticket now"
    posts = [post(author="a", text=spam_text)] * 2 + [
        post(author="A", text=" WIN a\tfree  ticket now ")
    ]
    posts += [
        post(author="b", text=spam_text, statuses=1),
        post(author=None, text=spam_text),
        post(text=spam_text, retweet_of="a"),
    ]
    posts += [post(author=name, text=spam_text[:-1]) for name in "abc"]
    assert_rows(run("spam_campaigns", posts), [(spam_text, 3, 4, 3)])


def test_spam_threshold_sweep(run):
    posts = [
        post(1, statuses=50),
        post(2, statuses=51),
        post(2, statuses=201),
        post(3, statuses=11),
        post(4),
    ]
    labels = [
        (1, None, True, "train"),
        (2, None, False, "test"),
        (3, None, None, "train"),
    ]
    sweep_df = run("spam_threshold_sweep", posts, post_labels=labels)
    assert sweep_df.count() == 36
    assert_rows(
        sweep_df.filter("min_ratio = 0.01 AND max_hashtags = 10").drop(
            "min_ratio", "max_hashtags"
        ),
        [(10, 10, 5, 0, 1, 0, 2), (50, 10, 3, 1, 0, 0, 2), (200, 10, 1, 1, 0, 1, 1)]
        + [(min_statuses, 20, 0, 1, 0, 2, 0) for min_statuses in (10, 50, 200)],
    )


def test_word_contributions(run):
    posts = [
        post(author="ann", text="Good good good! bad"),
        post(author=None, text="good enough today"),
    ]
    lexicon = [*LEXICON, ("good", 1), ("unused", 5), ("unrated", None)]
    expected = [
        ("good", 6, 1, 9, 0.75),
        ("bad", 1, 1, -3, 0.25),
        ("unused", 0, 0, 0, 0.0),
    ]
    assert_rows(run("word_contributions", posts, lexicon=lexicon), expected)


def test_lexicon_change_impact(run):
    text_by_author = {
        "a": "good and bad",
        "b": "good enough",
        "c": "a fine morning",
        "d": "no mood here",
        "e": "good as ever",
    }
    posts = [
        *(post(author=name, text=text) for name, text in text_by_author.items()),
        post(author=None, text="bad all round"),
    ]
    assert_rows(
        run(
            "lexicon_change_impact",
            posts,
            lexicon_lines=["good\t1", "bad\t-1", "fine\t1", "mood\tnone"],
        ),
        [
            ("negative", "neutral", 1),
            ("positive", "positive", 2),
            ("unscored", "positive", 1),
            ("unscored", "unscored", 1),
        ],
    )


def test_shared_link_hosts(run):
    posts = [
        post(
            author="ann",
            urls=[
                "HTTPS://WWW.A.example/x",
                "http://a.example:80",
                "http://a.example:80",
                "a.example",
            ],
        ),
        post(
            author=None,
            urls=[
                "http://a.example?q",
                "http://www.www.b.example#top",
                "http:///x",
                None,
            ],
        ),
    ]
    assert_rows(
        run("shared_link_hosts", posts),
        [("a.example", 4, 3, 1), ("www.b.example", 1, 1, 0)],
    )


def test_sentiment_by_country_and_day(run):
    posts = [
        post(author="ann", text="a good morning", location="Port, aland"),
        post(author="ann", text="a bad evening", location="Aland", at="?"),
        post(author="bo", location="Nowhere"),
    ]
    assert_rows(
        run("sentiment_by_country_and_day", posts, country_lines=["Aland"]),
        [
            ("country_day", "ALAND", FIRST_DAY, 1, 1, 2.0),
            ("country_day", "ALAND", None, 1, 1, -3.0),
            ("country_day", None, FIRST_DAY, 1, 1, None),
            ("country", "ALAND", None, 2, 1, -0.5),
            ("country", None, None, 1, 1, None),
            ("day", None, FIRST_DAY, 2, 2, 2.0),
            ("day", None, None, 1, 1, -3.0),
            ("total", None, None, 3, 2, -0.5),
        ],
    )


def test_first_hour_retweets_with_multiple_versions_of_original_post(run):
    originals = [
        post(1, "ann", text, offset)
        for text, offset in (("hello", 0), ("hello", 3000), ("hallo", 0))
    ]
    retweet_offsets = {
        10: [-1],
        11: [7],
        12: [3000],
        13: [6600],
        14: [6601],
        15: [100, 5000],
    }
    posts = [
        post(post_id, retweet_of="ann", original_text="hello", at=offset)
        for post_id, offsets in retweet_offsets.items()
        for offset in offsets
    ]
    posts += [
        post(post_id, retweet_of="ann", original_text="hallo", at=50)
        for post_id in (11, 16)
    ]
    posts += [*originals, post(2, "ann", "hello", 4000)]
    assert_rows(run("stream_first_hour_retweets", posts), [(1, 5, 0), (2, 3, 1000)])


def test_top_hashtags_accepts_custom_k_and_spam_rules(run):
    posts = [post(tags=["a"]), post(tags=["b", "b"], statuses=20)]
    assert_rows(
        run("top_hashtags", posts, {"k": 1, "rules": SpamRules(min_statuses=10)}),
        [("b", 2)],
    )
