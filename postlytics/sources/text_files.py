"""Plain text I/O for the lexicon, the country list and directories of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when

from postlytics.functions.text import place_name
from postlytics.sources.tables import save_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of them recursively, into a ``line`` column."""
    return (
        spark.read.schema("line string").option("recursiveFileLookup", True).text(path)
    )


def write_lines(lines: DataFrame, output_dir: str) -> str:
    """Overwrite ``output_dir`` with the ``line`` column as raw text and return the path."""
    lines.select("line").write.mode("overwrite").text(output_dir)
    return output_dir


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Parse non-empty tab-separated lines into ``word`` and ``rating``.

    Words are not normalized. Ratings that are not valid 32-bit integers become null, and extra fields
    are ignored. The CSV reader is unsuitable because it drops whitespace-only lines.
    """
    fields = split("line", "\t")
    rating = get(fields, 1)
    return lines.filter(col("line") != "").select(
        get(fields, 0).alias("word"),
        when(rating.rlike(r"\A[+-]?[0-9]+\z"), rating.try_cast("int")).alias("rating"),
    )


def load_lexicon(
    spark: SparkSession, word_list_file: str, database: str, tables_dir: str
) -> DataFrame:
    """Load a tab-separated word list into the ``lexicon`` table of ``database``, overwriting existing data."""
    return save_table(
        parse_lexicon(read_lines(spark, word_list_file)),
        database,
        "lexicon",
        tables_dir,
    )


def parse_countries(lines: DataFrame) -> DataFrame:
    """Parse one ``country`` per line and return the distinct non-empty names, trimmed and uppercased."""
    return (
        lines.select(place_name("line").alias("country"))
        .filter(col("country") != "")
        .distinct()
    )


def load_countries(spark: SparkSession, country_file: str) -> DataFrame:
    """Read the country list. Names can contain commas, so it is read as text rather than CSV."""
    return parse_countries(read_lines(spark, country_file))
