"""Jobs that score posts, authors and locations using the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import (
    export_and_reload,
    resolve_output_dir,
    read_clean,
    read_lexicon,
    read_scored,
)
from postlytics.operators import scoring, sentiment
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.sources.tables import DEFAULT_DATABASE, save_table


def _post_words(spark: SparkSession, data_dir: str, rules: SpamRules) -> DataFrame:
    return scoring.explode_words(
        scoring.split_words(read_clean(spark, data_dir, rules))
    )


def _polarity_counts(spark: SparkSession, data_dir: str, rules: SpamRules) -> DataFrame:
    matched_posts = read_scored(spark, data_dir, rules).filter("n_matches > 0")
    return sentiment.polarity_counts(sentiment.author_ratings(matched_posts))


def build_word_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Save the lowercased words of the clean posts to the ``post_words`` table, overwriting it if it exists."""
    tables_dir = resolve_output_dir(spark, output_dir, "tables")
    return save_table(
        _post_words(spark, data_dir, rules), DEFAULT_DATABASE, "post_words", tables_dir
    )


BUILD_WORD_TABLE_SQL = (
    f"WITH {sql.CLEAN}, {sql.TOKENS} SELECT id, screen_name, word FROM tokens"
)


def rate_words(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Join the words of the clean posts to the lexicon, returning the matches and ratings used for scoring."""
    return scoring.rate_words(
        _post_words(spark, data_dir, rules), read_lexicon(spark, data_dir)
    )


RATE_WORDS_SQL = f"""
WITH {sql.CLEAN}, {sql.TOKENS} SELECT id, screen_name, word, rating FROM tokens JOIN lexicon USING (word)
"""


def post_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sentiment score and polarity of each clean post."""
    return sentiment.post_sentiment(read_scored(spark, data_dir, rules))


POST_SENTIMENT_SQL = f"""
WITH {sql.SCORED}
SELECT id, screen_name, n_matches, total_rating / n_matches AS rating, {sql.polarity_label("total_rating")} AS polarity
FROM scored
"""


def author_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the mean word rating across each author's clean posts, in descending order."""
    return sentiment.author_sentiment(rate_words(spark, data_dir, rules))


AUTHOR_SENTIMENT_SQL = f"WITH {sql.RATINGS} SELECT * FROM authors"


def phrase_aware_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Compute author ratings, ignoring punctuation and matching multi-word phrases such as "not good"."""
    return sentiment.phrase_aware_sentiment(
        read_clean(spark, data_dir, rules), read_lexicon(spark, data_dir)
    )


PHRASE_AWARE_SENTIMENT_SQL = f"""
WITH RECURSIVE {sql.CLEAN},
entries AS (SELECT {sql.split_into_words("word")} AS entry, avg(rating) AS rating FROM lexicon GROUP BY 1),
places AS (
    SELECT row_no, screen_name, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, {sql.split_into_words("text")} AS words FROM clean WHERE screen_name IS NOT NULL)),
longest AS MATERIALIZED (
    SELECT row_no, screen_name, place, place + max(len(entry)) AS next, arg_max(rating, len(entry)) AS rating
    FROM places JOIN entries ON entry[1] = word
    WHERE rating IS NOT NULL AND entry = words[place:place + len(entry) - 1] GROUP BY row_no, screen_name, place),
hits AS (
    SELECT row_no, min(place) AS place, arg_min(next, place) AS next FROM longest GROUP BY row_no
    UNION ALL
    SELECT row_no, min(longest.place), arg_min(longest.next, longest.place)
    FROM hits JOIN longest USING (row_no) WHERE longest.place >= hits.next GROUP BY row_no)
SELECT screen_name, count(*) AS n_hits, avg(rating) AS rating FROM hits JOIN longest USING (row_no, place) GROUP BY 1
"""


def attach_author_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each clean post with its author's overall rating."""
    posts = read_clean(spark, data_dir, rules).select("id", "screen_name", "location")
    return sentiment.attach_author_sentiment(
        posts, sentiment.author_ratings(read_scored(spark, data_dir, rules))
    )


ATTACH_AUTHOR_SENTIMENT_SQL = f"""
WITH {sql.RATINGS} SELECT id, screen_name, location, rating FROM clean LEFT JOIN authors USING (screen_name)
"""


def location_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the mean author rating across each profile location's posts and export it as CSV."""
    report = sentiment.location_sentiment(read_scored(spark, data_dir, rules))
    return export_and_reload(report, "location_sentiment", output_dir)


LOCATION_SENTIMENT_SQL = f"WITH {sql.RATINGS} SELECT * FROM locations"


def polarity_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Count positive, negative and neutral authors and export the counts as CSV."""
    return export_and_reload(
        _polarity_counts(spark, data_dir, rules), "polarity_counts", output_dir
    )


POLARITY_COUNTS_SQL = (
    f"WITH {sql.RATINGS}, {sql.POLARITY} SELECT * FROM polarity_counts"
)


def polarity_share(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the percentages of positive, negative and neutral authors, one row per polarity."""
    return sentiment.polarity_share(_polarity_counts(spark, data_dir, rules))


POLARITY_SHARE_SQL = f"WITH {sql.RATINGS}, {sql.POLARITY} SELECT * FROM polarity_share"


def mention_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Return the post count, distinct author count and mean sentiment for each mentioned account."""
    return sentiment.mention_sentiment(read_scored(spark, data_dir, rules))


MENTION_SENTIMENT_SQL = f"""
WITH {sql.SCORED}
SELECT mentioned, count(*) AS n_posts, count(DISTINCT screen_name) AS n_authors, {sql.POOLED_MEAN_RATING} AS rating
FROM (SELECT *, unnest(list_distinct(mentions)) AS mentioned FROM scored WHERE NOT is_retweet)
WHERE mentioned IS NOT NULL GROUP BY mentioned
"""
