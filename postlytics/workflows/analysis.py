"""Main pipelines: feed ingestion, report export and the country-level rollup."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from postlytics.functions.scores import POLARITIES
from postlytics.operators import sentiment
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules, clean_posts
from postlytics.operators.countries import country_sentiment
from postlytics.operators.scoring import explode_words, score_posts, split_words
from postlytics.operators.tallies import build_standard_reports
from postlytics.plans.parallel import run_concurrently
from postlytics.plans.scratch import materialize, scratch_scope
from postlytics.plans.shapes import union_all
from postlytics.sources.json_posts import scan_posts
from postlytics.sources.reports import REPORT_SCHEMAS, export_reports, read_report
from postlytics.sources.tables import save_table
from postlytics.sources.text_files import load_lexicon, read_lines
from postlytics.streaming.capture import capture


def capture_files(
    spark: SparkSession,
    incoming_dir: str,
    phrases_file: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest JSON Lines files from ``incoming_dir``, filtered by the phrases in ``phrases_file`` (one per line).

    Matching lines are written to ``output_dir/landing``. With an ``interval`` such as "600 seconds", this runs
    until stopped. Otherwise it processes all available files and returns every line ingested so far.
    """
    feed = spark.readStream.text(incoming_dir).toDF("line")
    phrases = read_lines(spark, phrases_file).toDF("phrase")
    return read_lines(spark, run_capture(feed, phrases, output_dir, interval))


def run_capture(
    feed: DataFrame, phrases: DataFrame, output_dir: str, interval: str | None = None
) -> str:
    """Start or resume the capture query in ``output_dir``, await termination and return the landing directory."""
    landing_dir = f"{output_dir}/landing"
    capture(
        feed, phrases, landing_dir, f"{output_dir}/checkpoint", interval=interval
    ).awaitTermination()
    return landing_dir


def run_analysis(
    spark: SparkSession,
    posts_dir: str,
    word_list_file: str,
    output_dir: str,
    rules: SpamRules = DEFAULT_RULES,
    database: str = "analysis_run",
) -> DataFrame:
    """Analyse a directory of JSON posts using a tab-separated lexicon and return the exported rows.

    The eight reports overwrite their directories in ``output_dir/reports``. The lexicon and the tokenized
    posts are saved in ``output_dir/tables`` as the ``lexicon`` and ``post_words`` tables of ``database``.
    The JSON is parsed once, so all reports use the same snapshot even while the capture is adding files.
    """
    tables_dir = f"{output_dir}/tables"
    reports_dir = f"{output_dir}/reports"

    def parse() -> DataFrame:
        return materialize(
            _select_report_columns(clean_posts(scan_posts(spark, posts_dir), rules)),
            "clean-posts",
        )

    def save_words() -> DataFrame:
        return save_table(
            explode_words(split_words(posts)), database, "post_words", tables_dir
        )

    with scratch_scope():
        posts, lexicon = run_concurrently(
            spark,
            [parse, lambda: load_lexicon(spark, word_list_file, database, tables_dir)],
        )
        run_concurrently(
            spark,
            [
                save_words,
                lambda: export_standard_reports(
                    score_posts(posts, lexicon), reports_dir
                ),
            ],
        )
    return read_exported_reports(spark, reports_dir)


def export_standard_reports(
    scored: DataFrame, reports_dir: str, names: Iterable[str] = tuple(REPORT_SCHEMAS)
) -> None:
    """Export the named reports (all eight by default) in a single pass over cleaned, scored posts."""
    with scratch_scope():
        reports = build_standard_reports(scored)
        export_reports(
            scored.sparkSession, {name: reports[name] for name in names}, reports_dir
        )


def _select_report_columns(posts: DataFrame) -> DataFrame:
    retweeted = struct(struct("retweeted_status.user.screen_name").alias("user")).alias(
        "retweeted_status"
    )
    return posts.select(
        "id",
        "screen_name",
        "location",
        "source",
        "followers_count",
        "hashtags",
        retweeted,
        "text",
    )


def read_exported_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Union the eight exported reports as ``report``, ``label`` and ``value``, unpivoting the polarity counts."""

    def read_long_format(name: str) -> DataFrame:
        report = read_report(spark, reports_dir, name)
        if name == "polarity_counts":
            report = report.unpivot([], list(POLARITIES), "label", "value")
        return report.toDF("label", "value").select(
            lit(name).alias("report"), "label", col("value").cast("double")
        )

    return union_all(map(read_long_format, REPORT_SCHEMAS))


def capture_to_country_report(
    feed: DataFrame,
    phrases: DataFrame,
    lexicon: DataFrame,
    countries: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Capture the available data from the streaming ``feed``, then report on all posts ingested so far.

    Writes raw lines to ``output_dir/landing``, exports the location report to ``output_dir/reports`` and
    returns its country-level rollup. Rerunning with the same directory resumes from the checkpoint.
    """
    spark = feed.sparkSession
    landing_dir = run_capture(feed, phrases, output_dir)
    reports_dir = f"{output_dir}/reports"
    with scratch_scope():
        locations = sentiment.location_sentiment(
            score_posts(clean_posts(scan_posts(spark, landing_dir)), lexicon)
        )
        export_reports(spark, {"location_sentiment": locations}, reports_dir)
    return country_sentiment(
        read_report(spark, reports_dir, "location_sentiment"), countries
    )
