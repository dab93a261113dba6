"""Explicit schemas for the input tables. Schema inference is never used."""

# The post fields used by the analyses, in the platform's raw format. All fields are nullable.
POST = """
    id bigint,
    created_at string,
    source string,
    favorited boolean,
    retweet_count int,
    retweeted_status struct<text: string, user: struct<screen_name: string, name: string>>,
    entities struct<
        urls: array<struct<expanded_url: string>>,
        user_mentions: array<struct<screen_name: string, name: string>>,
        hashtags: array<struct<text: string>>>,
    text string,
    user struct<
        screen_name: string, name: string,
        friends_count: int, followers_count: int, statuses_count: int,
        verified: boolean, location: string>
"""

INPUT_TABLES = {
    "posts": POST,
    "feed_lines": "line_id bigint, received_at timestamp_ltz, line string",
    "post_labels": "post_id bigint, polarity string, spam boolean, fold string",
    "archive_lines": "file_name string, line string",
    "lexicon": "word string, rating int",
    "lexicon_lines": "line string",
    "country_lines": "line string",
    "tracked_phrases": "phrase string",
}
