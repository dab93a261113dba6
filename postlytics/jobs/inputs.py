"""Input and output helpers shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.cleaning import (
    DEFAULT_RULES,
    SpamRules,
    clean_posts,
    flatten_posts,
)
from postlytics.operators.scoring import score_posts
from postlytics.plans.scratch import generate_unique_path, create_scratch_folder
from postlytics.sources.reports import export_reports, read_report
from postlytics.sources.tables import read_table
from postlytics.sources.text_files import parse_countries, write_lines


def read_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten all posts."""
    return flatten_posts(read_table(spark, data_dir, "posts"))


def read_clean(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Read the posts that pass the cleaning rules."""
    return clean_posts(read_table(spark, data_dir, "posts"), rules)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current sentiment lexicon."""
    return read_table(spark, data_dir, "lexicon")


def read_scored(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Read the clean posts and score them with the current lexicon."""
    return score_posts(
        read_clean(spark, data_dir, rules), read_lexicon(spark, data_dir)
    )


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct country names in uppercase."""
    return parse_countries(read_table(spark, data_dir, "country_lines"))


def unpack_to_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of raw lines, unchanged, to text files in a scratch directory and return its path."""
    return write_lines(
        read_table(spark, data_dir, table_name),
        create_scratch_folder(spark, table_name).path,
    )


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise generate a unique path."""
    return output_dir or generate_unique_path(spark, job_name)


def export_and_reload(
    report: DataFrame, report_name: str, output_dir: str | None
) -> DataFrame:
    """Export a report as CSV, overwriting ``output_dir/report_name``, and read it back."""
    spark = report.sparkSession
    reports_dir = resolve_output_dir(spark, output_dir, report_name)
    export_reports(spark, {report_name: report}, reports_dir)
    return read_report(spark, reports_dir, report_name)
