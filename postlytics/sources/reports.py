"""Read and write reports as directories of headerless CSV files."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, substring_index

from postlytics.plans.parallel import run_concurrently
from postlytics.sources.text_files import read_lines

# The files have no header, so these schemas are applied by column position.
REPORT_SCHEMAS = {
    "top_hashtags": "ht string, countht bigint",
    "top_locations": "location string, cnt bigint",
    "top_authors": "screen_name string, cnt_id bigint",
    "top_clients": "source string, cnt_source bigint",
    "most_followed": "screen_name string, followers_count int",
    "most_retweeted": "screen_name string, cnt_screen_name bigint",
    "location_sentiment": "location string, rating double",
    "polarity_counts": "positive bigint, negative bigint, neutral bigint",
}

# Only quotes are escaped, by doubling. An explicit line separator preserves line breaks inside labels.
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# A valid last field of an unquoted report line: the null marker or a decimal number.
_UNQUOTED_RATING_PATTERN = (
    r"\A(\\N|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
)


def write_csv(rows: DataFrame, folder: str, separator: str = ",") -> None:
    """Overwrite ``folder`` with CSV that round-trips through :func:`read_csv`.

    Values are quoted where needed. Null is written as an empty field and the empty string as ``""``.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Labels that start with the comment character are quoted. Setting it to the byte order mark (BOM)
    # prevents a file from starting with a BOM, which readers would strip.
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, **whitespace_options, comment="\ufeff", sep=separator
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a directory written by :func:`write_csv`, applying ``schema`` by column position."""
    # Empty fields are always null. A nullValue that matches no label prevents "" from also being read as null.
    options = {"multiLine": True, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folder)


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each report to its own subdirectory of ``folder``, overwriting any previous export."""
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{folder}/{name}") for name, df in reports.items()],
    )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the reports exported to ``folder``."""
    return read_csv(spark, f"{folder}/{name}", REPORT_SCHEMAS[name])


def read_unquoted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read legacy location reports, which were exported without quoting, as ``file_name`` and ``line``."""
    return read_lines(spark, folder).select("_metadata.file_name", "line")


def split_unquoted_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted ``location,rating`` lines, adding ``location``, ``rating`` and ``is_good`` columns.

    Locations can contain commas but ratings cannot, so lines are split on the last comma. A line is
    valid if it contains a comma and its last field is a number or the null marker.
    """
    line = col("line")
    rating = substring_index(line, ",", -1)
    return lines.withColumns(
        {
            "location": left(line, length(line) - length(rating) - 1),
            "rating": rating.try_cast("double"),
            "is_good": line.contains(",") & rating.rlike(_UNQUOTED_RATING_PATTERN),
        }
    )
