"""Jobs that build reports from raw files and process the exported reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.ingest import CAPTURED
from postlytics.jobs.inputs import (
    unpack_to_text_files,
    resolve_output_dir,
    read_countries,
    read_scored,
)
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.plans.scratch import scratch_scope
from postlytics.sources.tables import (
    DEFAULT_DATABASE,
    read_table,
    stream_table,
    table_path,
)
from postlytics.sources.text_files import parse_lexicon
from postlytics.workflows import analysis, live_database, reporting, views


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full analysis, from the feed's JSON files and the lexicon file to eight CSV reports.

    Returns all exported rows with the columns ``report``, ``label`` and ``value``.
    """
    with scratch_scope():
        posts_dir = unpack_to_text_files(spark, data_dir, "feed_lines")
        lexicon_dir = unpack_to_text_files(spark, data_dir, "lexicon_lines")
        return analysis.run_analysis(
            spark,
            posts_dir,
            lexicon_dir,
            resolve_output_dir(spark, output_dir, "analysis"),
            rules,
        )


_REPORT_ROWS = """
SELECT 'location_sentiment' AS report, location AS label, rating AS value FROM locations
UNION ALL SELECT 'top_hashtags', * FROM top_hashtags
UNION ALL SELECT 'top_locations', * FROM top_locations
UNION ALL SELECT 'top_authors', * FROM top_authors
UNION ALL SELECT 'top_clients', * FROM top_clients
UNION ALL SELECT 'most_followed', * FROM most_followed
UNION ALL SELECT 'most_retweeted', * FROM most_retweeted
UNION ALL SELECT 'polarity_counts', * FROM polarities
"""

RUN_ANALYSIS_SQL = f"""
WITH {sql.FEED_POSTS}, flat AS (FROM feed_posts), {sql.CLEAN_FROM_FLAT}, {sql.RANKINGS},
     {sql.NEXT_LEXICON}, {sql.ratings_ctes("next_lexicon")}, {sql.POLARITY} {_REPORT_ROWS}"""


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Export all eight reports from a single scan of the stored posts and return the exported rows."""
    reports_dir = resolve_output_dir(spark, output_dir, "reports")
    analysis.export_standard_reports(read_scored(spark, data_dir, rules), reports_dir)
    return analysis.read_exported_reports(spark, reports_dir)


EXPORT_REPORTS_SQL = (
    f"WITH {sql.RATINGS}, {sql.RANKINGS}, {sql.POLARITY} {_REPORT_ROWS}"
)


def capture_to_country_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture the feed by keyword, export location sentiment, and roll it up by country."""
    return analysis.capture_to_country_report(
        stream_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "tracked_phrases"),
        parse_lexicon(read_table(spark, data_dir, "lexicon_lines")),
        read_countries(spark, data_dir),
        resolve_output_dir(spark, output_dir, "capture-report"),
    )


CAPTURE_TO_COUNTRY_REPORT_SQL = f"""
WITH {sql.FEED_POSTS}, flat AS (FROM feed_posts WHERE {CAPTURED}), {sql.CLEAN_FROM_FLAT},
     {sql.NEXT_LEXICON}, {sql.ratings_ctes("next_lexicon")}, {sql.COUNTRY_ROLL_UP}
SELECT * FROM country_sentiment
"""


def publish_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every pipeline stage and report to one SQL database and return the row count of each."""
    posts_path = table_path(data_dir, "posts")
    lexicon_path = table_path(data_dir, "lexicon")
    views.publish_views(
        spark,
        posts_path,
        lexicon_path,
        DEFAULT_DATABASE,
        resolve_output_dir(spark, output_dir, "tables"),
        rules,
    )
    return views.count_published_rows(spark, DEFAULT_DATABASE)


_ROW_COUNTS = [
    f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}"
    for name in views.PUBLISHED_NAMES
]

PUBLISH_VIEWS_SQL = f"""
WITH {sql.RATINGS}, {sql.RANKINGS}, {sql.POLARITY},
raw_posts AS (FROM posts), flat_posts AS (FROM flat), remove_spam AS (FROM flat WHERE {sql.IS_NOT_SPAM}),
clean_posts AS (FROM clean), split_words AS (FROM clean), extract_client AS (FROM clean),
post_words AS (FROM tokens), rate_words AS (FROM tokens JOIN lexicon USING (word)),
author_sentiment AS (FROM authors), location_sentiment AS (FROM locations)
{" UNION ALL ".join(_ROW_COUNTS)}
"""


def capture_to_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_at: str = "2025-07-01T00:00:00Z",
    database: str = live_database.LIVE_DATABASE,
    rules: SpamRules = DEFAULT_RULES,
    lengths: views.RankingLengths = views.DEFAULT_LENGTHS,
) -> DataFrame:
    """Maintain a SQL database over the capture's landing directory and return its reports after each of two stages.

    Stage 1 captures lines received before ``pause_at`` and publishes the database. Stage 2 captures the rest of
    the feed, and the same views then cover all ingested data.
    """
    job_dir = resolve_output_dir(spark, output_dir, "live-database")
    phrases = read_table(spark, data_dir, "tracked_phrases")
    feed = read_table(spark, data_dir, "feed_lines")
    is_before_pause = col("received_at") < to_timestamp(lit(pause_at))

    def run_capture_stage(stream: DataFrame, publish: bool) -> DataFrame:
        return live_database.capture_to_database(
            stream, phrases, lexicon_dir, job_dir, database, rules, lengths, publish
        )

    with scratch_scope():
        lexicon_dir = unpack_to_text_files(spark, data_dir, "lexicon_lines")
        return live_database.replay_in_two_stages(
            feed, is_before_pause, job_dir, run_capture_stage
        )


def _stage_rows_sql(stage: int, arrival_predicate: str) -> str:
    return f"""SELECT {stage} AS stage, * FROM (
    WITH {sql.FEED_POSTS}, flat AS (FROM feed_posts WHERE {arrival_predicate} AND {CAPTURED}), {sql.CLEAN_FROM_FLAT},
         {sql.RANKINGS}, {sql.NEXT_LEXICON}, {sql.ratings_ctes("next_lexicon")}, {sql.POLARITY} {_REPORT_ROWS}
    UNION ALL SELECT 'raw_posts', NULL, count(*) FROM flat)"""


CAPTURE_TO_SQL_SQL = " UNION ALL ".join(
    [
        _stage_rows_sql(1, "epoch_us(received_at) < epoch_us(TIMESTAMP '2025-07-01')"),
        _stage_rows_sql(2, "true"),
    ]
)


def chart_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SpamRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the reports and build the data series for all seven charts from the exported files."""
    reports_dir = resolve_output_dir(spark, output_dir, "reports")
    analysis.export_standard_reports(
        read_scored(spark, data_dir, rules), reports_dir, reporting.CHARTED_REPORTS
    )
    return reporting.build_chart_series(
        spark, reports_dir, read_countries(spark, data_dir)
    )


def _chart_points_sql(chart: str, label: str, value: str, order_by: str) -> str:
    return f"""SELECT '{chart}' AS chart, (row_number() OVER (ORDER BY {order_by}, {label} NULLS LAST))::INTEGER AS point,
       {label} AS label, {value}::DOUBLE AS value FROM {chart}"""


CHART_SERIES_SQL = f"""
WITH {sql.RATINGS}, {sql.RANKINGS}, {sql.POLARITY}, {sql.COUNTRY_ROLL_UP}
{_chart_points_sql("top_hashtags", "ht", "countht", "countht DESC")}
UNION ALL {_chart_points_sql("top_authors", "screen_name", "cnt_id", "cnt_id DESC")}
UNION ALL {_chart_points_sql("most_followed", "screen_name", "followers_count", "followers_count DESC")}
UNION ALL {_chart_points_sql("most_retweeted", "screen_name", "cnt_screen_name", "cnt_screen_name DESC")}
UNION ALL {_chart_points_sql("client_share", "source", "pct", "cnt_source DESC")}
UNION ALL {_chart_points_sql("polarity_share", "sentiment", "pct", "sentiment <> 'positive'")}
UNION ALL {_chart_points_sql("country_sentiment", "location", "sentiment", "location")}
"""


def country_report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per country from the unquoted location report files of earlier captures."""
    reports_dir = unpack_to_text_files(spark, data_dir, "archive_lines")
    return reporting.country_report(
        spark, reports_dir, unpack_to_text_files(spark, data_dir, "country_lines")
    )


COUNTRY_REPORT_FROM_EXPORTS_SQL = f"""
WITH {sql.ARCHIVED_LOCATIONS}, {sql.COUNTRY_ROLL_UP} SELECT * FROM country_sentiment
"""


def read_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite legacy unquoted location reports as CSV that round-trips, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "archive_lines")
    return reporting.repair_reports(
        lines, resolve_output_dir(spark, output_dir, "old-reports")
    )


READ_REPORT_SQL = f"WITH {sql.ARCHIVED_LOCATIONS} SELECT * FROM locations"
