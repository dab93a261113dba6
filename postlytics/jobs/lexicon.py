"""Maintenance jobs for the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import (
    unpack_to_text_files,
    resolve_output_dir,
    read_clean,
    read_lexicon,
)
from postlytics.operators import lexicon_quality
from postlytics.sources import text_files
from postlytics.sources.tables import DEFAULT_DATABASE, read_table, save_table


def load_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``lexicon`` table from the next version's TSV file and return the table.

    The table is seeded with the current version and then fully replaced.
    """
    tables_dir = resolve_output_dir(spark, output_dir, "tables")
    save_table(read_lexicon(spark, data_dir), DEFAULT_DATABASE, "lexicon", tables_dir)
    return text_files.load_lexicon(
        spark,
        unpack_to_text_files(spark, data_dir, "lexicon_lines"),
        DEFAULT_DATABASE,
        tables_dir,
    )


LOAD_LEXICON_SQL = f"WITH {sql.NEXT_LEXICON} SELECT * FROM next_lexicon"


def word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's contribution to the scores, including words with no matches."""
    return lexicon_quality.word_contributions(
        read_clean(spark, data_dir), read_lexicon(spark, data_dir)
    )


WORD_CONTRIBUTIONS_SQL = f"""
WITH {sql.CLEAN}, {sql.TOKENS},
totals AS (
    SELECT word, count(row_no) AS n_matches, count(DISTINCT screen_name) AS n_authors,
           coalesce(sum(rating) FILTER (row_no IS NOT NULL), 0)::BIGINT AS total_rating
    FROM lexicon LEFT JOIN tokens USING (word) WHERE word IS NOT NULL AND rating IS NOT NULL GROUP BY word)
SELECT *, abs(total_rating) / nullif(sum(abs(total_rating)) OVER (), 0) AS share FROM totals
"""


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors by their polarity under the current and next lexicon versions."""
    next_lexicon = text_files.parse_lexicon(
        read_table(spark, data_dir, "lexicon_lines")
    )
    current_lexicon = read_lexicon(spark, data_dir)
    return lexicon_quality.lexicon_change_impact(
        read_clean(spark, data_dir), current_lexicon, next_lexicon
    )


def _author_polarities_sql(lexicon: str) -> str:
    return f"""(
    SELECT screen_name, {sql.polarity_label("sum(rating)")} AS polarity
    FROM tokens LEFT JOIN {lexicon} USING (word) GROUP BY screen_name)"""


LEXICON_CHANGE_IMPACT_SQL = f"""
WITH {sql.CLEAN}, {sql.TOKENS}, {sql.NEXT_LEXICON}
SELECT earlier.polarity AS old_polarity, later.polarity AS new_polarity, count(*) AS n_authors
FROM {_author_polarities_sql("lexicon")} AS earlier JOIN {_author_polarities_sql("next_lexicon")} AS later USING (screen_name)
GROUP BY ALL
"""


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against manual labels."""
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    return lexicon_quality.lexicon_accuracy(
        posts, read_lexicon(spark, data_dir), labels
    )


LEXICON_ACCURACY_SQL = f"""
WITH texts AS (
    SELECT id, polarity, min(text) AS text FROM posts JOIN post_labels ON post_id = id
    WHERE polarity IS NOT NULL AND text IS NOT NULL GROUP BY id, polarity),
verdicts AS (
    SELECT id, polarity, {sql.polarity_label("sum(rating)")} AS predicted
    FROM (SELECT *, unnest(string_split(lower(text), ' ')) AS word FROM texts) LEFT JOIN lexicon USING (word)
    GROUP BY id, polarity)
SELECT polarity, predicted, count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY polarity) AS share
FROM verdicts GROUP BY polarity, predicted
"""


def approx_frequent_unrated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words missing from the lexicon, as candidates for its next version."""
    return lexicon_quality.frequent_unrated_words(
        read_clean(spark, data_dir), read_lexicon(spark, data_dir)
    )


APPROX_FREQUENT_UNRATED_WORDS_SQL = f"""
WITH {sql.CLEAN}, {sql.TOKENS}
SELECT word, count(*) AS n_uses
FROM tokens ANTI JOIN (FROM lexicon WHERE rating IS NOT NULL) USING (word)
WHERE word <> '' GROUP BY word QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
